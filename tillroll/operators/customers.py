"""Reports and jobs on single customers: profiles, recommendations, and removal of inactive ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import normalize_customer, parse_sale_time
from tillroll.functions.ranking import row_positions
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.rfm import RFM_SNAPSHOT_SQL, identified_sales
from tillroll.operators.star import CUSTOMER_DIMENSION_SQL, DEFAULT_AS_OF, PRODUCT_DIMENSION_SQL, SALES_FACT_SQL, broadcast_if_small
from tillroll.session import materialize

#: Rules between products, and inactive customers, up to which they are broadcast.
BROADCAST_RULES, BROADCAST_CUSTOMERS = 200_000, 2_000_000
#: Codes of goods; service codes such as SHIP are never recommended.
PRODUCT_PATTERN = r"^[0-9]{5}"


def customer_profiles(fact: DataFrame, snapshot: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per scored customer: segment, buying rhythm and favourite category.

    ``fact`` holds sales with their product's ``category``. The rhythm is the
    median number of days between days with a sale; the next order is due that
    long after the last one. The category with the highest spend is the
    favourite, the first by name if several tie.
    """
    by_category = identified_sales(fact).groupBy(F.col("customer_id").alias("customer_code"), "category").agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(38,4)").alias("spend"), F.collect_set("date_id").alias("days")
    )
    bought = by_category.groupBy("customer_code").agg(
        F.min(F.struct((-F.col("spend")).alias("order"), "category"))["category"].alias("favourite_category"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
    )
    later = F.slice("days", F.lit(2), F.size("days"))
    gaps = F.zip_with(later, F.slice("days", F.lit(1), F.size("days") - 1), F.datediff)
    middle = lambda place: F.get("gaps", F.floor(place).cast("int")).cast("double")
    rhythm = bought.withColumn("gaps", F.array_sort(gaps)).withColumn(
        "median_gap_days", (middle((F.size("gaps") - 1) / 2) + middle(F.size("gaps") / 2)) / 2
    )
    due = F.date_add(F.array_max("days"), F.ceil("median_gap_days").cast("int"))
    return (
        snapshot.join(customers.select("customer_code", "country"), on="customer_code", how="left")
        .join(rhythm, on="customer_code")
        .select(
            "customer_code", "country", "rfm_segment", "frequency", "monetary",
            F.array_min("days").alias("first_sale"), F.array_max("days").alias("last_sale"), F.size("days").cast("bigint").alias("sale_days"),
            "median_gap_days", due.alias("next_sale_due"), (due < F.lit(as_of)).alias("overdue"), "favourite_category",
        )
    )


# Equivalent DuckDB SQL over ``invoice_lines`` of the customer profiles.
CUSTOMER_PROFILES_SQL = f"""
WITH s AS (
  SELECT f.customer_id AS customer_code, f.date_id, f.total_amount, p.category
  FROM ({SALES_FACT_SQL}) f JOIN ({PRODUCT_DIMENSION_SQL}) p USING (product_id)
  WHERE NOT f.is_cancelled AND f.customer_id IS NOT NULL
),
days AS (SELECT DISTINCT customer_code, date_id FROM s),
gaps AS (SELECT *, date_id - lag(date_id) OVER (PARTITION BY customer_code ORDER BY date_id) AS gap FROM days),
rhythm AS (
  SELECT customer_code, min(date_id) AS first_sale, max(date_id) AS last_sale, count(*) AS sale_days,
    CAST(median(gap) AS DOUBLE) AS median_gap_days FROM gaps GROUP BY customer_code
),
spend AS (SELECT customer_code, category, sum(coalesce(total_amount, 0)) AS spend FROM s GROUP BY ALL),
best AS (
  SELECT customer_code, category FROM spend
  QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY spend DESC, category) = 1
)
SELECT r.customer_code, d.country, n.rfm_segment, n.frequency, n.monetary, first_sale, last_sale, sale_days, median_gap_days,
  last_sale + CAST(ceil(median_gap_days) AS INTEGER) AS next_sale_due,
  last_sale + CAST(ceil(median_gap_days) AS INTEGER) < DATE '{DEFAULT_AS_OF}' AS overdue, b.category AS favourite_category
FROM rhythm r JOIN ({RFM_SNAPSHOT_SQL}) n USING (customer_code) JOIN best b USING (customer_code)
LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) d USING (customer_code)
"""


def recommend_products(fact: DataFrame, rules: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` products for each customer that they haven't bought, by confidence.

    ``rules`` are the pairs of ``bought_together``. A rule applies to customers
    who bought its ``stock_code``; of several rules for one product the most
    confident counts, and is named in ``because_of``.

    Purchases are dealt out by customer, and all that follows happens there: the
    many candidates are never moved. The rules are numbered, best first, so that
    the best one for a product is a smallest number. A product that the customer
    bought shows by the rule 0 from that product to itself.
    """
    goods = rules.where(F.col("stock_code").rlike(PRODUCT_PATTERN) & F.col("with_code").rlike(PRODUCT_PATTERN))
    goods = goods.select((-F.col("confidence")).alias("order"), "stock_code", "with_code")
    numbered = materialize(row_positions(goods, ["order", "stock_code", "with_code"], "rule"), "numbered-rules")
    own = numbered.select(F.col("with_code").alias("stock_code"), "with_code", F.lit(0).alias("rule")).distinct()
    bought = identified_sales(fact).where(F.col("quantity") > 0).select(F.col("customer_id").alias("customer_code"), "stock_code").distinct()
    best = (
        bought.repartition("customer_code")
        .join(broadcast_if_small(numbered.select("stock_code", "with_code", "rule").unionByName(own), BROADCAST_RULES), on="stock_code")
        .groupBy("customer_code", "with_code").agg(F.min("rule").alias("rule")).where(F.col("rule") > 0)
    )
    named = numbered.select("rule", (-F.col("order")).alias("confidence"), F.col("stock_code").alias("because_of"))
    candidates = best.withColumnRenamed("with_code", "stock_code").join(broadcast_if_small(named, BROADCAST_RULES), on="rule")
    order = Window.partitionBy("customer_code").orderBy(F.desc("confidence"), "stock_code")
    placed = candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return placed.select("customer_code", "position", "stock_code", "confidence", "because_of")


def last_activity(raw: DataFrame) -> DataFrame:
    """Day of the last line with a readable date, for every customer code in raw lines, rejected ones included."""
    return (
        raw.select(normalize_customer(F.col("CustomerID")).alias("customer_code"), F.to_date(parse_sale_time(F.col("InvoiceDate"))).alias("day"))
        .where(F.col("customer_code").isNotNull())
        .groupBy("customer_code").agg(F.max("day").alias("last_day"))
    )


def without_identity(raw: DataFrame, gone: DataFrame) -> DataFrame:
    """Raw lines with ``CustomerID`` emptied where it reads as a code in ``gone``, and all else unchanged."""
    named = raw.withColumn("__code", normalize_customer(F.col("CustomerID")))
    marked = named.join(
        broadcast_if_small(gone.select(F.col("customer_code").alias("__code"), F.lit(True).alias("__gone")), BROADCAST_CUSTOMERS), on="__code", how="left"
    )
    return marked.withColumn("CustomerID", F.when(F.col("__gone").isNull(), F.col("CustomerID"))).select(*raw.columns)
