"""Approximate reports over a folder of tables: fixed memory per group, bounded error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, rfm, star
from tillroll.plans.retail import AS_OF, _clean
from tillroll.session import materialize


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Estimated distinct buying customers per calendar month."""
    return approx.approx_distinct_customers_monthly(star.sales_lines(_clean(spark, tables_dir)), as_of)


def approx_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median unit price per stock code."""
    return approx.approx_median_price(_clean(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the most positive-quantity sale lines, by a frequent-items sketch."""
    return approx.approx_top_products(star.sales_lines(_clean(spark, tables_dir)))


def approx_rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer scores from sampled quantile edges."""
    base = materialize(rfm.rfm_base(star.sales_lines(_clean(spark, tables_dir)), as_of), "approx-rfm-base")
    return approx.approx_rfm_scores(base)
