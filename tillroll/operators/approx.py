"""Bounded-memory estimates for very large inputs.

Each operator trades a documented, bounded error for a fixed-size state per
group: HyperLogLog++ for distinct customers, Greenwald-Khanna quantile
summaries for median prices and for customer scores, and a frequent-items
sketch for heavy products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.measures import covering_months
from tillroll.operators.rfm import rfm_scores
from tillroll.operators.star import DEFAULT_AS_OF
from tillroll.operators.views import sales
from tillroll.session import materialize

# Relative standard deviation of the distinct-count sketch (about 16 KB per group).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct identified customers per calendar month (0 when none)."""
    agg = materialize(
        fact.groupBy(F.trunc("date_id", "month").alias("month")).agg(
            F.approx_count_distinct(F.when(~F.col("is_cancelled"), F.col("customer_id")), DISTINCT_RSD).alias(
                "approx_customers"
            )
        ),
        "monthly-distinct-estimates",
    )
    return (
        covering_months(agg, as_of)
        .join(F.broadcast(agg), on="month", how="left")
        .select("month", F.coalesce(F.col("approx_customers"), F.lit(0)).cast("bigint").alias("approx_customers"))
        .orderBy("month")
    )


def approx_median_price(lines: DataFrame) -> DataFrame:
    """Approximate median unit price per stock code, one of the code's prices."""
    return lines.groupBy("stock_code").agg(
        F.percentile_approx("unit_price", 0.5, QUANTILE_ACCURACY).cast("decimal(18,4)").alias("approx_median_price")
    )


def approx_top_products(fact: DataFrame, share: float = 0.0075, k: int = 400, tracked: int = 20_000) -> DataFrame:
    """Products carrying at least ``share`` of positive-quantity sale lines, with estimated counts.

    One pass: the line count and a frequent-items sketch (``approx_top_k``,
    fixed memory of ``tracked`` items per task) in the same aggregate.
    """
    positive = sales(fact).where(F.col("quantity") > 0)
    agg = positive.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(stock_code, {k}, {tracked})").alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("stock_code"), F.col("t.count").cast("bigint").alias("est_lines")
    )
    return items.where(F.col("est_lines") >= F.col("n") * F.lit(share)).select("stock_code", "est_lines")


def approx_rfm_scores(base: DataFrame) -> DataFrame:
    """Quintile scores from approximate cuts instead of exact ones.

    The customers at the cuts come from one sample, so the number of passes
    does not grow with the customers. A cut is off by less than 1% of all customers.
    Ties in frequency and spend are broken by the customer code, as in the
    exact scores.
    """
    return rfm_scores(base, sample=40_000, exact=False)
