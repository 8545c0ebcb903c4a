"""Analytical report views over the sales facts.

Every view reads a fact frame with the fact table's columns (``date_id``,
``invoice_no``, ``customer_id``, ``quantity``, ``total_amount``,
``is_cancelled``, ``country``) plus a product identity column, by default
``product_id``; reports that do not need product attributes can run on
:func:`tillroll.operators.star.sales_lines`, keyed by ``stock_code``, and skip
the dimension join.

Scale notes: lines are first reduced to a coarse grain (invoice, customer-day
or customer-invoice) with partial aggregation, so distinct counts, windows
and joins run on far fewer rows than the lines, and a heavy account is
collapsed map-side before any shuffle by customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.functions.ranking import value_ranks
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.star import DEFAULT_AS_OF, SALES_FACT_SQL
from tillroll.session import materialize

MONEY = "decimal(38,4)"


def sales(fact: DataFrame) -> DataFrame:
    """Fact rows that are not cancellations (anonymous sales included)."""
    return fact.where(~F.col("is_cancelled"))


def _month(c: str = "date_id"):
    return F.trunc(F.col(c), "month")


def revenue_daily(fact: DataFrame) -> DataFrame:
    """Per sale day: revenue, distinct orders and customers, average basket. Newest first."""
    inv = sales(fact).groupBy("date_id", "invoice_no", "customer_id").agg(F.sum("total_amount").alias("amt"))
    day = inv.groupBy("date_id").agg(
        F.sum("amt").cast(MONEY).alias("ca_day"),
        F.count_distinct("invoice_no").alias("nb_orders"),
        F.count_distinct("customer_id").alias("nb_customers"),
    )
    return day.select(
        "date_id",
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.year("date_id").cast("int").alias("year"),
        "ca_day",
        F.col("nb_orders").cast("bigint"),
        F.col("nb_customers").cast("bigint"),
        ratio(F.col("ca_day"), F.col("nb_orders"), 2).alias("avg_basket"),
    ).orderBy(F.desc("date_id"))


def revenue_monthly(fact: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month of the latest earlier year with sales.

    ``lag`` over the existing months of one calendar month (at most one row per
    year) gives that year, however far back.
    """
    monthly = sales(fact).groupBy(
        F.year("date_id").cast("int").alias("year"), F.month("date_id").cast("int").alias("month_number")
    ).agg(F.sum("total_amount").cast(MONEY).alias("ca_month"))
    prior = F.lag("ca_month").over(Window.partitionBy("month_number").orderBy("year"))
    out = monthly.withColumn("ca_same_month_n1", prior).withColumn(
        "month_name", F.date_format(F.make_date("year", "month_number", F.lit(1)), "MMMM")
    )
    pct = ratio(F.lit(100) * (F.col("ca_month") - F.col("ca_same_month_n1")), F.col("ca_same_month_n1"), 2)
    return out.select(
        "year", "month_number", "month_name", "ca_month", "ca_same_month_n1", pct.alias("pct_vs_n1")
    ).orderBy("year", "month_number")


def product_sales(fact: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Per product over positive-quantity sales: revenue, units and distinct orders."""
    positive = sales(fact).where(F.col("quantity") > 0)
    per_invoice = positive.groupBy(product_col, "invoice_no").agg(
        F.sum("total_amount").alias("amt"), F.sum("quantity").alias("qty")
    )
    return per_invoice.groupBy(product_col).agg(
        F.sum("amt").cast(MONEY).alias("revenue"),
        F.sum("qty").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).cast("bigint").alias("nb_orders"),
    )


def top_products(fact: DataFrame, products: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Products ranked by revenue (ties share a rank, gaps follow), best first.

    Both sides of the attribute join are keyed by product (one row each), so
    adaptive execution broadcasts the smaller one at run time when its
    measured size allows. The labelled per-product table is written once and
    ranked on the histogram of revenue values, distributed.
    """
    per_product = product_sales(fact, product_col)
    attrs = products.select(product_col, "stock_code", "description", "category")
    if product_col == "stock_code":
        attrs = products.select("stock_code", "description", "category")
    labelled = materialize(per_product.join(attrs, on=product_col, how="inner"), "product-revenue")
    ranked = value_ranks(labelled.withColumn("__neg", -F.col("revenue")), ["__neg"], "revenue_rank")
    return ranked.select(
        "stock_code",
        "description",
        "category",
        "revenue",
        "units_sold",
        "nb_orders",
        F.col("revenue_rank").cast("int"),
    ).orderBy("revenue_rank", "stock_code")


def top_n_products(fact: DataFrame, products: DataFrame, n: int = 10, product_col: str = "product_id") -> DataFrame:
    """Top products by revenue rank; ties at the boundary may exceed ``n`` rows."""
    return top_products(fact, products, product_col).where(F.col("revenue_rank") <= n)


def customer_days(fact: DataFrame) -> DataFrame:
    """Identified sales reduced to (customer, day) with lines and each customer's first sale day.

    The window over a customer holds at most one row per day, so even the
    heaviest account stays a small partition.
    """
    cd = (
        sales(fact)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "date_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return cd.withColumn("first_sale", F.min("date_id").over(Window.partitionBy("customer_id")))


def customer_type_monthly(fact: DataFrame) -> DataFrame:
    """New versus returning customers per month.

    ``new_customers`` counts the month's lines dated on their customer's first
    sale day (lines, not customers), so ``returning_customers`` can be
    negative; the distinct variants count customers.
    """
    cd = customer_days(fact).withColumn("month", _month())
    first_month = F.trunc("first_sale", "month")
    agg = cd.groupBy("month").agg(
        F.sum(F.when(F.col("date_id") == F.col("first_sale"), F.col("lines")).otherwise(0)).alias("new_customers"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct(F.when(first_month == F.col("month"), F.col("customer_id"))).alias("new_distinct"),
    )
    return agg.select(
        F.year("month").cast("int").alias("year"),
        F.month("month").cast("int").alias("month_number"),
        F.date_format("month", "MMMM").alias("month_name"),
        F.col("new_customers").cast("bigint"),
        (F.col("total_customers") - F.col("new_customers")).cast("bigint").alias("returning_customers"),
        F.col("total_customers").cast("bigint"),
        F.col("new_distinct").cast("bigint").alias("new_customers_distinct"),
        (F.col("total_customers") - F.col("new_distinct")).cast("bigint").alias("returning_customers_distinct"),
    ).orderBy("year", "month_number")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per (cohort month, activity month) and retention rate."""
    cd = customer_days(fact)
    cm = cd.select(
        "customer_id",
        F.trunc("first_sale", "month").alias("cohort_month"),
        _month().alias("activity_month"),
    ).distinct()
    grid = cm.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    grid = grid.withColumn(
        "month_number", F.months_between("activity_month", "cohort_month").cast("int")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.select(
        "cohort_month",
        "activity_month",
        "month_number",
        F.col("active_customers").cast("bigint"),
        size.cast("bigint").alias("cohort_size"),
    ).withColumn(
        "retention_rate", ratio(F.lit(100) * F.col("active_customers"), F.col("cohort_size"), 1)
    ).orderBy("cohort_month", "activity_month")


def cohort_ltv(fact: DataFrame) -> DataFrame:
    """Lifetime value per acquisition cohort.

    Lines are first reduced to (customer, invoice) and written once; the
    cohort of each customer is joined to that grain (adaptive execution
    splits a heavy account's partition), then one aggregate per cohort.
    """
    pairs = (
        sales(fact)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.sum("total_amount").alias("amt"),
            F.count("total_amount").alias("amount_lines"),
            F.min("date_id").alias("first_day"),
        )
    )
    # Read twice (cohorts and their join); written once so the lines are scanned once.
    pairs = materialize(pairs, "customer-invoices")
    cohorts = pairs.groupBy("customer_id").agg(F.trunc(F.min("first_day"), "month").alias("cohort_month"))
    joined = pairs.join(cohorts, on="customer_id", how="inner")
    agg = joined.groupBy("cohort_month").agg(
        F.count_distinct("customer_id").alias("nb_customers"),
        F.sum("amt").cast(MONEY).alias("total_revenue"),
        F.sum("amount_lines").alias("amount_lines"),
        F.count_distinct("invoice_no").alias("orders"),
    )
    return agg.select(
        "cohort_month",
        F.col("nb_customers").cast("bigint"),
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("nb_customers"), 2).alias("avg_ltv"),
        ratio(F.col("total_revenue"), F.col("amount_lines"), 2).alias("avg_order_value"),
        F.floor(F.col("orders") / F.col("nb_customers")).cast("bigint").alias("avg_orders_per_customer"),
        ratio(F.col("total_revenue"), F.col("orders"), 2).alias("revenue_per_order"),
        (F.col("orders").cast("double") / F.col("nb_customers").cast("double")).alias("orders_per_customer_exact"),
    ).orderBy("cohort_month")


def cohort_matrix(retention: DataFrame, max_months: int = 12) -> DataFrame:
    """Retention with one row per cohort and one column per month since acquisition."""
    months = list(range(max_months + 1))
    pivoted = (
        retention.where(F.col("month_number").between(0, max_months))
        .groupBy("cohort_month")
        .pivot("month_number", months)
        .agg(F.first("retention_rate"))
    )
    cohorts = retention.select("cohort_month").distinct()
    full = cohorts.join(pivoted, on="cohort_month", how="left")
    return full.select(
        "cohort_month", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in months]
    ).orderBy("cohort_month")


def kpi_summary(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, product_col: str = "product_id") -> DataFrame:
    """Headline figures in one row over sales, anonymous revenue included."""
    month_start = F.trunc(F.lit(as_of), "month")
    s = sales(fact)
    agg = s.agg(
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.sum(F.when(F.col("date_id") >= month_start, F.col("total_amount"))).cast(MONEY).alias("revenue_current_month"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct(product_col).alias("distinct_products"),
    )
    return agg.select(
        "total_revenue",
        "revenue_current_month",
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        ratio(F.col("total_revenue"), F.col("total_orders"), 2).alias("avg_basket"),
        F.col("distinct_products").cast("bigint"),
        ratio(F.col("total_revenue"), F.col("total_customers"), 2).alias("avg_revenue_per_customer"),
    )


def revenue_by_category_monthly(fact: DataFrame, products: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Monthly revenue, units and orders per product category of the dimension."""
    per = sales(fact).groupBy(_month().alias("month"), product_col, "invoice_no").agg(
        F.sum("total_amount").alias("amt"), F.sum("quantity").alias("qty")
    )
    # One row per product: adaptive execution broadcasts it at run time when
    # its measured size is below the broadcast threshold.
    cats = products.select(product_col, "category")
    agg = per.join(cats, on=product_col, how="inner").groupBy("month", "category").agg(
        F.sum("amt").cast(MONEY).alias("revenue"),
        F.sum("qty").cast("bigint").alias("units_sold"),
        F.count_distinct("invoice_no").cast("bigint").alias("nb_orders"),
    )
    return agg.orderBy("month", "category")


def late_arrivals_daily(lines: DataFrame) -> DataFrame:
    """Per load day: clean lines landed, lines more than two days late, largest delay.

    ``lines`` are clean lines that kept their ``loaded_at``.
    """
    # Load day in UTC from the instant itself, whatever the session time zone.
    load_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    delay = F.datediff(load_date, F.to_date("invoice_date"))
    return (
        lines.groupBy(load_date.alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(delay > 2).cast("bigint").alias("late_lines"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
        .orderBy("load_date")
    )


def _ratio_sql(n: str, d: str, s: int) -> str:
    p = 10**s
    ni = f"CAST(({n}) * 10000 AS HUGEINT)"
    di = f"CAST(({d}) * 10000 AS HUGEINT)"
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"sign({ni}) * sign({di}) * ((2 * {p} * abs({ni}) + abs({di})) // (2 * abs({di}))) / {float(p)} END)"
    )


_SALES_SQL = f"SELECT * FROM ({SALES_FACT_SQL}) f WHERE NOT is_cancelled"

# Equivalent DuckDB SQL over ``invoice_lines``.
REVENUE_DAILY_SQL = f"""
SELECT date_id, monthname(date_id) AS month_name, CAST(year(date_id) AS INTEGER) AS year,
  CAST(sum(total_amount) AS DECIMAL(38,4)) AS ca_day, count(DISTINCT invoice_no) AS nb_orders,
  count(DISTINCT customer_id) AS nb_customers,
  {_ratio_sql('sum(total_amount)', 'count(DISTINCT invoice_no)', 2)} AS avg_basket
FROM ({_SALES_SQL}) s GROUP BY date_id
"""

REVENUE_MONTHLY_SQL = f"""
WITH m AS (SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month_number,
             CAST(sum(total_amount) AS DECIMAL(38,4)) AS ca_month FROM ({_SALES_SQL}) s GROUP BY 1, 2),
l AS (SELECT *, lag(ca_month) OVER (PARTITION BY month_number ORDER BY year) AS ca_same_month_n1 FROM m)
SELECT year, month_number, monthname(make_date(year, month_number, 1)) AS month_name, ca_month,
  ca_same_month_n1, {_ratio_sql('100 * (ca_month - ca_same_month_n1)', 'ca_same_month_n1', 2)} AS pct_vs_n1
FROM l
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS (SELECT stock_code, arg_min_null(description, file_line) AS description,
             arg_min(category, file_line) AS category FROM ({CLEAN_LINES_SQL}) c GROUP BY 1),
s AS (SELECT c.stock_code, CAST(sum(c.quantity * c.unit_price) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(c.quantity) AS BIGINT) AS units_sold, count(DISTINCT c.invoice_no) AS nb_orders
      FROM ({CLEAN_LINES_SQL}) c WHERE NOT c.is_cancelled AND c.quantity > 0 GROUP BY 1)
SELECT s.stock_code, p.description, p.category, revenue, units_sold, nb_orders,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM s JOIN p USING (stock_code)
"""

TOP_N_PRODUCTS_SQL = f"SELECT * FROM ({TOP_PRODUCTS_SQL}) t WHERE revenue_rank <= 10"

_CUSTOMER_SALES_SQL = f"""
SELECT *, min(date_id) OVER (PARTITION BY customer_id) AS first_sale
FROM ({_SALES_SQL}) s WHERE customer_id IS NOT NULL
"""

CUSTOMER_TYPE_MONTHLY_SQL = f"""
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month_number,
  monthname(min(date_id)) AS month_name,
  count(*) FILTER (WHERE date_id = first_sale) AS new_customers,
  count(DISTINCT customer_id) - count(*) FILTER (WHERE date_id = first_sale) AS returning_customers,
  count(DISTINCT customer_id) AS total_customers,
  count(DISTINCT customer_id) FILTER (WHERE date_trunc('month', first_sale) = date_trunc('month', date_id)) AS new_customers_distinct,
  count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE date_trunc('month', first_sale) = date_trunc('month', date_id)) AS returning_customers_distinct
FROM ({_CUSTOMER_SALES_SQL}) s GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT CAST(date_trunc('month', first_sale) AS DATE) AS cohort_month,
             CAST(date_trunc('month', date_id) AS DATE) AS activity_month,
             count(DISTINCT customer_id) AS active_customers
           FROM ({_CUSTOMER_SALES_SQL}) s GROUP BY 1, 2),
b AS (SELECT *, CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS month_number FROM a)
SELECT cohort_month, activity_month, month_number, active_customers,
  max(CASE WHEN month_number = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
  {_ratio_sql('100 * active_customers', 'max(CASE WHEN month_number = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)', 1)} AS retention_rate
FROM b
"""

COHORT_LTV_SQL = f"""
SELECT CAST(date_trunc('month', first_sale) AS DATE) AS cohort_month, count(DISTINCT customer_id) AS nb_customers,
  CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_revenue,
  {_ratio_sql('sum(total_amount)', 'count(DISTINCT customer_id)', 2)} AS avg_ltv,
  {_ratio_sql('sum(total_amount)', 'count(total_amount)', 2)} AS avg_order_value,
  CAST(count(DISTINCT invoice_no) // count(DISTINCT customer_id) AS BIGINT) AS avg_orders_per_customer,
  {_ratio_sql('sum(total_amount)', 'count(DISTINCT invoice_no)', 2)} AS revenue_per_order,
  count(DISTINCT invoice_no)::DOUBLE / count(DISTINCT customer_id) AS orders_per_customer_exact
FROM ({_CUSTOMER_SALES_SQL}) s GROUP BY 1
"""

COHORT_MATRIX_SQL = f"""
SELECT cohort_month,
  {', '.join(f"max(CASE WHEN month_number = {k} THEN retention_rate END) AS m{k}" for k in range(13))}
FROM ({COHORT_RETENTION_SQL}) r GROUP BY 1
"""

KPI_SUMMARY_SQL = f"""
SELECT CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_revenue,
  CAST(sum(total_amount) FILTER (WHERE date_id >= DATE '{DEFAULT_AS_OF.replace(day=1)}') AS DECIMAL(38,4)) AS revenue_current_month,
  count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  {_ratio_sql('sum(total_amount)', 'count(DISTINCT invoice_no)', 2)} AS avg_basket,
  count(DISTINCT product_id) AS distinct_products,
  {_ratio_sql('sum(total_amount)', 'count(DISTINCT customer_id)', 2)} AS avg_revenue_per_customer
FROM ({_SALES_SQL}) s
"""

REVENUE_BY_CATEGORY_MONTHLY_SQL = f"""
WITH p AS (SELECT stock_code, arg_min(category, file_line) AS category FROM ({CLEAN_LINES_SQL}) c GROUP BY 1)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, p.category,
  CAST(sum(c.quantity * c.unit_price) AS DECIMAL(38,4)) AS revenue, CAST(sum(c.quantity) AS BIGINT) AS units_sold,
  count(DISTINCT c.invoice_no) AS nb_orders
FROM ({CLEAN_LINES_SQL}) c JOIN p USING (stock_code) WHERE NOT c.is_cancelled GROUP BY 1, 2
"""

LATE_ARRIVALS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_date, count(*) AS lines,
  count(*) FILTER (WHERE CAST(timezone('UTC', l.loaded_at) AS DATE) - CAST(c.invoice_date AS DATE) > 2) AS late_lines,
  CAST(max(CAST(timezone('UTC', l.loaded_at) AS DATE) - CAST(c.invoice_date AS DATE)) AS INTEGER) AS max_delay_days
FROM ({CLEAN_LINES_SQL}) c JOIN invoice_lines l USING (file_line) GROUP BY 1
"""


def product_returns_monthly(fact: DataFrame, product_col: str = "stock_code") -> DataFrame:
    """Per (month, product): units sold, units returned through cancellations, and their ratio.

    Sold units are positive quantities of sales lines; returned units are the
    absolute quantities of cancellation lines. ``return_rate`` is returned over
    sold units: 0 when nothing was returned, NULL when nothing was sold that month.
    """
    sold = ~F.col("is_cancelled") & (F.col("quantity") > 0)
    returned = F.col("is_cancelled") & F.col("quantity").isNotNull()
    agg = fact.groupBy(_month().alias("month"), product_col).agg(
        F.sum(F.when(sold, F.col("quantity"))).cast("bigint").alias("units_sold"),
        F.sum(F.when(returned, F.abs(F.col("quantity")))).cast("bigint").alias("units_returned"),
    )
    units = agg.na.fill(0, ["units_sold", "units_returned"])
    rate = F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold").cast("double"))
    return units.withColumn("return_rate", rate).orderBy("month", product_col)


def customer_country_drift(lines: DataFrame) -> DataFrame:
    """Identified customers whose clean lines carry more than one country value.

    Per (customer, country): lines and their share of the customer's lines,
    with the customer's first-line country (the dimension's) flagged. Lines
    are reduced to (customer, country) first, so a heavy account is a few rows.
    """
    per = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_code"), "country")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("file_line").alias("__first"))
    )
    w = Window.partitionBy("customer_code")
    with_totals = per.withColumns(
        {
            "__countries": F.count(F.lit(1)).over(w),
            "__total": F.sum("lines").over(w),
            "__first_any": F.min("__first").over(w),
        }
    )
    return with_totals.where(F.col("__countries") > 1).select(
        "customer_code",
        "country",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines").cast("double") / F.col("__total").cast("double")).alias("share"),
        (F.col("__first") == F.col("__first_any")).alias("is_dimension_country"),
    )


PRODUCT_RETURNS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, stock_code,
  CAST(COALESCE(sum(quantity) FILTER (WHERE NOT is_cancelled AND quantity > 0), 0) AS BIGINT) AS units_sold,
  CAST(COALESCE(sum(abs(quantity)) FILTER (WHERE is_cancelled AND quantity IS NOT NULL), 0) AS BIGINT) AS units_returned,
  CAST(COALESCE(sum(abs(quantity)) FILTER (WHERE is_cancelled AND quantity IS NOT NULL), 0) AS DOUBLE)
    / NULLIF(CAST(sum(quantity) FILTER (WHERE NOT is_cancelled AND quantity > 0) AS DOUBLE), 0) AS return_rate
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

CUSTOMER_COUNTRY_DRIFT_SQL = f"""
WITH per AS (SELECT customer_id AS customer_code, country, count(*) AS lines, min(file_line) AS first_line
             FROM ({CLEAN_LINES_SQL}) c WHERE customer_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, count(*) OVER (PARTITION BY customer_code) AS n_countries,
        sum(lines) OVER (PARTITION BY customer_code) AS total,
        min(first_line) OVER (PARTITION BY customer_code) AS first_any FROM per)
SELECT customer_code, country, lines, CAST(lines AS DOUBLE) / total AS share, first_line = first_any AS is_dimension_country
FROM t WHERE n_countries > 1
"""
