"""Star schema construction: calendar, product and customer dimensions, facts.

"First" always means smallest ``file_line``, so no dimension depends on
partition order. The first line of each distinct text of a code or customer is
found before the first of them all: Spark sorts the rows of an aggregate that
carries text, such as ``min_by``, and this way sorts only the few distinct
texts and never the lines. Surrogate keys come from the distributed row
numbering in :mod:`tillroll.functions.ranking`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import BROADCAST_ROWS, group_medians, row_positions
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.session import materialize

DEFAULT_AS_OF = dt.date(2023, 12, 31)

FACT_COLUMNS = [
    "file_line",
    "invoice_no",
    "date_id",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "total_amount",
    "is_cancelled",
    "country",
]

# Declared text lengths of the warehouse tables, checked by the audit.
TEXT_LIMITS = {
    "fact_sales": {"invoice_no": 20, "country": 100},
    "dim_product": {"stock_code": 20, "description": 500},
    "dim_customer": {"country": 100},
}


def calendar_bounds(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> tuple[dt.date, dt.date]:
    """Whole years covering the lines' sale dates and ``as_of``.

    One global aggregate of two numbers; the only value brought to the driver.
    """
    row = lines.agg(F.min(F.year("invoice_date")).alias("lo"), F.max(F.year("invoice_date")).alias("hi")).first()
    lo = row["lo"] if row["lo"] is not None else as_of.year
    hi = max(row["hi"] if row["hi"] is not None else as_of.year, as_of.year)
    return dt.date(lo, 1, 1), dt.date(hi, 12, 31)


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date, pad_names: bool = False) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts.

    ISO weekday (Monday 1) and ISO week; English day and month names, unpadded
    unless ``pad_names`` (then blank-padded to 9 characters); ``is_holiday``
    is always false.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_id")
    )
    d = F.col("date_id")

    def name(fmt):
        c = F.date_format(d, fmt)
        return F.rpad(c, 9, " ") if pad_names else c

    return days.select(
        d,
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        name("EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_number"),
        F.month(d).cast("int").alias("month_number"),
        name("MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def product_attributes(lines: DataFrame, with_price: bool = True) -> DataFrame:
    """Per stock code: first line, first description and category, median price.

    Cancelled lines count. The median is exact (mean of the two middle values
    for an even count) and computed without holding a product's prices in one
    task (:func:`tillroll.functions.ranking.group_medians`), so a product
    carrying a large share of all lines does not overload a task. Reports
    that only label products pass ``with_price=False`` and skip it.
    """
    texts = lines.groupBy("stock_code", "description", "category").agg(F.min("file_line").alias("first_line"))
    first = F.min_by(F.struct("description", "category"), F.col("first_line"))
    firsts = texts.groupBy("stock_code").agg(F.min("first_line").alias("first_line"), first.alias("__first"))
    if not with_price:
        return firsts.select(
            "stock_code",
            "first_line",
            F.col("__first.description").alias("description"),
            F.col("__first.category").alias("category"),
        )
    medians = group_medians(lines, "stock_code", "unit_price", "__median")
    return firsts.join(medians, on="stock_code", how="left").select(
        "stock_code",
        "first_line",
        F.col("__first.description").alias("description"),
        F.col("__first.category").alias("category"),
        F.col("__median").cast("decimal(19,5)").alias("unit_price"),
    )


def product_categories(lines: DataFrame) -> DataFrame:
    """Stock code and the category of its first line only."""
    firsts = lines.groupBy("stock_code", "category").agg(F.min("file_line").alias("first_line"))
    return firsts.groupBy("stock_code").agg(F.min_by("category", "first_line").alias("category"))


def product_keys(lines: DataFrame) -> DataFrame:
    """Stock code and its surrogate key (1-based, in order of first appearance) only.

    For facts that need the product key but no product attribute.
    """
    firsts = materialize(lines.groupBy("stock_code").agg(F.min("file_line").alias("first_line")), "product-firsts")
    return row_positions(firsts, ["first_line"], "product_id").select(
        "stock_code", F.col("product_id").cast("bigint")
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Product dimension with a dense 1-based key in order of first appearance."""
    attrs = materialize(product_attributes(lines), "product-attributes")
    keyed = row_positions(attrs, ["first_line"], "product_id")
    return keyed.select(
        F.col("product_id").cast("bigint"),
        "stock_code",
        "description",
        "category",
        "unit_price",
        F.lit(True).alias("is_active"),
    )


def customer_attributes(lines: DataFrame) -> DataFrame:
    """Per identified customer: first line, its country, and the date of the first order.

    Cancellations count for the first order date. Anonymous lines are dropped
    before the shuffle.
    """
    by_country = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_code"), "country")
        .agg(F.min("file_line").alias("first_line"), F.to_date(F.min("invoice_date")).alias("first_order_date"))
    )
    return first_countries(by_country)


def first_countries(known: DataFrame) -> DataFrame:
    """One row per customer from several of :func:`customer_attributes`: the earliest line's country, the earliest order."""
    agg = known.groupBy("customer_code").agg(
        F.min("first_line").alias("first_line"),
        F.min_by(F.struct("country"), F.col("first_line")).alias("__first"),
        F.min("first_order_date").alias("first_order_date"),
    )
    return agg.select("customer_code", "first_line", F.col("__first.country").alias("country"), "first_order_date")


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per identified customer: first line's country, first order date."""
    return customer_attributes(lines).select(
        "customer_code", "country", "first_order_date", F.lit("Unknown").alias("segment"), F.lit(True).alias("is_active")
    )


def sales_lines(lines: DataFrame) -> DataFrame:
    """Clean lines at fact grain, keyed by stock code instead of surrogate key.

    Same rows and measures as :func:`fact_sales`; reports that only need the
    product identity use it and skip the dimension join.
    """
    return lines.select(
        "file_line",
        "invoice_no",
        F.to_date("invoice_date").alias("date_id"),
        "stock_code",
        "customer_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("total_amount"),
        "is_cancelled",
        "country",
        "category",
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when its row count is at most ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def fact_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact table at invoice-line grain, repeats kept.

    The product dimension (one row per code) is broadcast when its size is
    checked to be small; otherwise both sides shuffle on the stock code.
    """
    keys = broadcast_if_small(products.select("stock_code", "product_id"))
    return (
        sales_lines(lines)
        .join(keys, on="stock_code", how="inner")
        .select(*FACT_COLUMNS)
    )


def product_key_merge(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Upsert stored product keys with the codes seen in ``lines``.

    Stored rows keep their key, code, description and price; they become
    active when their code occurs. New codes get keys after the largest
    stored one, in order of first appearance, with description and median
    price as the product dimension defines them.
    """
    seen = lines.select("stock_code").distinct()
    stored = (
        keys.join(seen.withColumn("__seen", F.lit(True)), on="stock_code", how="left")
        .select(
            "product_id",
            "stock_code",
            "description",
            F.col("unit_price").cast("decimal(19,5)").alias("unit_price"),
            (F.col("is_active") | F.coalesce(F.col("__seen"), F.lit(False))).alias("is_active"),
            F.lit(False).alias("is_new"),
        )
    )
    top = keys.agg(F.max("product_id")).first()[0] or 0
    unknown = lines.join(keys.select("stock_code"), on="stock_code", how="left_anti")
    fresh = materialize(product_attributes(unknown), "new-products")
    fresh = row_positions(fresh, ["first_line"], "__pos").select(
        (F.col("__pos") + F.lit(top)).cast("bigint").alias("product_id"),
        "stock_code",
        "description",
        "unit_price",
        F.lit(True).alias("is_active"),
        F.lit(True).alias("is_new"),
    )
    return stored.unionByName(fresh)


def with_broken_rule(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``broken_rule``: the first declared rule of the star that a line would break, or NULL."""
    limits = {c: n for table in ("fact_sales", "dim_product", "dim_customer") for c, n in TEXT_LIMITS[table].items()}
    rule = F.when(F.col("quantity").isNull(), "quantity_missing")
    for column, longest in limits.items():
        rule = rule.when(F.length(column) > longest, f"{column}_too_long")
    return parsed.withColumn("broken_rule", rule)


def audit_star(
    dates: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    facts: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """One row per declared rule of the warehouse with its violation count."""

    def dup(df, *cols):
        return df.agg((F.count(F.lit(1)) - F.count_distinct(*cols)).alias("v"))

    def orphan(child, ckey, parent, pkey):
        c = child.where(F.col(ckey).isNotNull()).select(F.col(ckey).alias("__k"))
        p = parent.select(F.col(pkey).alias("__k"))
        return c.join(p, on="__k", how="left_anti").agg(F.count(F.lit(1)).alias("v"))

    def too_long(df, limits):
        cond = None
        for col, n in limits.items():
            c = F.coalesce(F.length(col) > n, F.lit(False))
            cond = c if cond is None else cond | c
        return df.agg(F.count_if(cond).alias("v"))

    rules = [
        ("dim_date_pk", dup(dates, "date_id")),
        ("dim_product_pk", dup(products, "product_id")),
        ("dim_product_code_unique", dup(products, "stock_code")),
        ("dim_customer_pk", dup(customers, "customer_code")),
        ("rfm_pk", dup(scores, "customer_code", "analysis_date")),
        (
            "fact_not_null",
            facts.agg(
                F.count_if(
                    F.col("invoice_no").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull()
                ).alias("v")
            ),
        ),
        ("fact_date_fk", orphan(facts, "date_id", dates, "date_id")),
        ("fact_product_fk", orphan(facts, "product_id", products, "product_id")),
        ("fact_customer_fk", orphan(facts, "customer_id", customers, "customer_code")),
        ("rfm_customer_fk", orphan(scores, "customer_code", customers, "customer_code")),
    ]
    lengths = [
        too_long(facts, TEXT_LIMITS["fact_sales"]),
        too_long(products, TEXT_LIMITS["dim_product"]),
        too_long(customers, TEXT_LIMITS["dim_customer"]),
    ]
    score_range = scores.agg(
        F.count_if(
            ~(
                F.col("r_score").between(1, 5)
                & F.col("f_score").between(1, 5)
                & F.col("m_score").between(1, 5)
            )
        ).alias("v")
    )
    parts = [df.select(F.lit(name).alias("rule"), F.col("v").cast("bigint").alias("violations")) for name, df in rules]
    length_total = lengths[0].unionByName(lengths[1]).unionByName(lengths[2]).agg(F.sum("v").alias("v"))
    parts.append(length_total.select(F.lit("length_limits").alias("rule"), F.col("v").cast("bigint").alias("violations")))
    parts.append(score_range.select(F.lit("score_range").alias("rule"), F.col("v").cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_dimension_sql(lines_sql: str) -> str:
    """Equivalent DuckDB SQL of the product dimension over the lines of ``lines_sql``."""
    return f"""
WITH c AS ({lines_sql}),
p AS (
  SELECT stock_code, min(file_line) AS first_line,
    arg_min_null(description, file_line) AS description,
    arg_min(category, file_line) AS category,
    CAST(median(CAST(unit_price AS DOUBLE)) AS DECIMAL(19,5)) AS unit_price
  FROM c GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS product_id,
  stock_code, description, category, unit_price, true AS is_active
FROM p
"""


def sales_fact_sql(lines_sql: str) -> str:
    """Equivalent DuckDB SQL of the sales facts over the lines of ``lines_sql``."""
    return f"""
WITH c AS ({lines_sql}), d AS ({product_dimension_sql(lines_sql)})
SELECT c.file_line, c.invoice_no, CAST(c.invoice_date AS DATE) AS date_id, d.product_id,
  c.customer_id, c.quantity, c.unit_price,
  CAST(c.quantity * c.unit_price AS DECIMAL(38,4)) AS total_amount, c.is_cancelled, c.country
FROM c JOIN d USING (stock_code)
"""


# Equivalent DuckDB SQL over ``invoice_lines``.
PRODUCT_DIMENSION_SQL = product_dimension_sql(CLEAN_LINES_SQL)

CUSTOMER_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT customer_id AS customer_code, arg_min_null(country, file_line) AS country,
  CAST(min(invoice_date) AS DATE) AS first_order_date, 'Unknown' AS segment, true AS is_active
FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SALES_FACT_SQL = sales_fact_sql(CLEAN_LINES_SQL)

CALENDAR_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
b AS (SELECT make_date(CAST(min(year(invoice_date)) AS INTEGER), 1, 1) AS lo,
             make_date(CAST(greatest(max(year(invoice_date)), 2023) AS INTEGER), 12, 31) AS hi FROM c),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b)
SELECT date_id, CAST(isodow(date_id) AS INTEGER) AS day_of_week, dayname(date_id) AS day_name,
  CAST(weekofyear(date_id) AS INTEGER) AS week_number, CAST(month(date_id) AS INTEGER) AS month_number,
  monthname(date_id) AS month_name, CAST(quarter(date_id) AS INTEGER) AS quarter,
  CAST(year(date_id) AS INTEGER) AS year, isodow(date_id) >= 6 AS is_weekend, false AS is_holiday
FROM d
"""


PRODUCT_KEY_MERGE_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
seen AS (SELECT DISTINCT stock_code FROM c),
dims AS ({PRODUCT_DIMENSION_SQL}),
fresh AS (SELECT d.* FROM dims d WHERE d.stock_code NOT IN (SELECT stock_code FROM product_keys)),
top AS (SELECT COALESCE(max(product_id), 0) AS m FROM product_keys)
SELECT k.product_id, k.stock_code, k.description, CAST(k.unit_price AS DECIMAL(19,5)) AS unit_price,
  k.is_active OR k.stock_code IN (SELECT stock_code FROM seen) AS is_active, false AS is_new
FROM product_keys k
UNION ALL
SELECT CAST(top.m + row_number() OVER (ORDER BY f.product_id) AS BIGINT), f.stock_code, f.description,
  f.unit_price, true, true
FROM fresh f, top
"""

# Violation counts of a freshly built star: every key, reference, length and range
# rule holds by construction except the NOT NULL rule on fact quantities, which
# counts the lines whose quantity text was unreadable.
AUDIT_STAR_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
r(rule) AS (VALUES ('dim_date_pk'), ('dim_product_pk'), ('dim_product_code_unique'), ('dim_customer_pk'),
  ('rfm_pk'), ('fact_not_null'), ('fact_date_fk'), ('fact_product_fk'), ('fact_customer_fk'),
  ('rfm_customer_fk'), ('length_limits'), ('score_range'))
SELECT rule, CAST(CASE WHEN rule = 'fact_not_null'
  THEN (SELECT count(*) FROM f WHERE invoice_no IS NULL OR quantity IS NULL OR unit_price IS NULL)
  WHEN rule = 'length_limits'
  THEN (SELECT count(*) FROM f WHERE length(invoice_no) > 20 OR length(country) > 100)
     + (SELECT count(*) FROM ({PRODUCT_DIMENSION_SQL}) p WHERE length(stock_code) > 20 OR length(description) > 500)
     + (SELECT count(*) FROM ({CUSTOMER_DIMENSION_SQL}) d WHERE length(country) > 100)
  ELSE 0 END AS BIGINT) AS violations
FROM r
"""
