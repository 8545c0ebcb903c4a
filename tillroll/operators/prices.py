"""Lines whose unit price is far from what their product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import group_medians
from tillroll.operators.star import broadcast_if_small
from tillroll.session import materialize

KINDS = ("nonpositive", "low", "high")


def outlying_lines(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Lines priced at zero or less, or more than ``factor`` times below or above the product's median price.

    The median is that of the product's positive prices, as in the product
    dimension. A price exactly on a bound is no outlier.
    """
    medians = group_medians(lines.where(F.col("unit_price") > 0), "stock_code", "unit_price", "median_price")
    medians = materialize(medians.withColumn("median_price", F.col("median_price").cast("decimal(19,5)")), "median-prices")
    price, median = F.col("unit_price"), F.col("median_price")
    kind = (
        F.when(price <= 0, KINDS[0])
        .when(price * F.lit(factor) < median, KINDS[1])
        .when(price > median * F.lit(factor), KINDS[2])
    )
    placed = lines.join(broadcast_if_small(medians), on="stock_code", how="left").withColumn("kind", kind)
    return placed.where(F.col("kind").isNotNull()).select(
        "file_line", F.to_date(F.trunc("invoice_date", "month")).alias("month"), "stock_code", "unit_price", "median_price", "kind"
    )


def price_outliers(lines: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per month and product with outliers: their number by kind, their price range, and all lines."""
    found = outliers.groupBy("month", "stock_code").agg(
        F.max("median_price").alias("median_price"),
        *(F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in KINDS),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    every = lines.groupBy(F.to_date(F.trunc("invoice_date", "month")).alias("month"), "stock_code").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return found.join(every, on=["month", "stock_code"]).select(
        "month", "stock_code", "median_price", "lines", *(f"{k}_lines" for k in KINDS), "min_price", "max_price"
    )
