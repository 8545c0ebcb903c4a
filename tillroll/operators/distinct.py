"""Exact distinct counts of any period from stored bitmaps.

Distinct customers of a quarter are not the sum of its months' customers, so
such counts normally read all sales of the period again. Here every customer,
order and product gets a number once, and each day stores one bit for each
number that occurs on it. The bitmaps of several days are combined by OR, and
the count of any period is a count of bits: no sale is read again, and none is
counted twice.

A store is a folder with two tables, each in parts by batch: ``numbers``
(measure, value, number) and ``days`` (measure, date_id, bucket, bits).
Adding a batch reads the numbers and the new sales only. Batches are numbered
in the order in which they are added; adding the last one again replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import row_positions
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.session import materialize
from tillroll.sources.sinks import write_table
from tillroll.sources.tables import read_or_empty

#: What is counted, and the column that identifies it.
MEASURES = {"customers": "customer_id", "orders": "invoice_no", "products": "stock_code"}
NUMBERS = "measure string, value string, number long, batch int"
DAYS = "measure string, date_id date, bucket long, bits binary, batch int"
#: Lengths in months of the periods that ``rolling_counts`` reports.
PERIODS = (1, 3, 12)


def add_sales(sales: DataFrame, store: str, batch: int) -> None:
    """Add a batch of sales to the store; cancelled lines and missing identifiers don't count."""
    spark = sales.sparkSession
    each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).cast("string").alias("value")) for m, c in MEASURES.items()))
    seen = sales.where(~F.col("is_cancelled")).select("date_id", F.explode(each).alias("of")).select("date_id", "of.*")
    seen = materialize(seen.where(F.col("value").isNotNull()).distinct(), "values-by-day")

    known = read_or_empty(spark, f"{store}/numbers", NUMBERS).where(F.col("batch") < batch).drop("batch")
    last = known.agg(F.max("number")).first()[0] or 0
    new = seen.select("measure", "value").distinct().join(known, ["measure", "value"], "left_anti")
    numbered = row_positions(new, ["measure", "value"], "place").select(
        "measure", "value", (F.col("place") + last).cast("long").alias("number")
    )
    numbered = write_table(numbered, f"{store}/numbers/batch={batch}")

    bits = seen.join(known.unionByName(numbered), ["measure", "value"]).groupBy(
        "measure", "date_id", F.bitmap_bucket_number("number").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    write_table(bits, f"{store}/days/batch={batch}")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The bitmaps of all days, one or more for each measure, day and bucket."""
    return read_or_empty(spark, f"{store}/days", DAYS).drop("batch")


def _counts(bits: DataFrame, period: list[str | Column]) -> DataFrame:
    """One row for each period with a count for each measure."""
    whole = bits.groupBy(*period, "measure", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    count = lambda m: F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).cast("long").alias(m)
    return whole.groupBy(*period).agg(*map(count, MEASURES))


def counts_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the distinct customers, orders and products from ``first`` to ``last``, both included."""
    return _counts(days.where(F.col("date_id").between(F.lit(first), F.lit(last))), [])


def rolling_counts(days: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct customers, orders and products of the periods that end with each month.

    One row for each month up to the last one with sales, and each length of
    ``periods`` in months. Days are combined to months first, so a long period
    combines a few bitmaps, not hundreds. Periods without sales have no row.
    """
    months = days.groupBy("measure", F.trunc("date_id", "month").alias("of_month"), "bucket").agg(
        F.bitmap_or_agg("bits").alias("bits")
    )
    months = materialize(months, "month-bitmaps")
    newest = months.agg(F.max("of_month")).first()[0]
    ends = F.array(*(
        F.struct(F.add_months("of_month", later).alias("month"), F.lit(length).alias("months"))
        for length in periods for later in range(length)
    ))
    reach = months.select("measure", "bucket", "bits", F.explode(ends).alias("end")).select("measure", "bucket", "bits", "end.*")
    return _counts(reach.where(F.col("month") <= F.lit(newest).cast("date")), ["month", "months"])


# Equivalent DuckDB SQL over ``invoice_lines`` of the rolling counts.
ROLLING_COUNTS_SQL = f"""
WITH sold AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS of_month, customer_id, invoice_no, stock_code
  FROM ({CLEAN_LINES_SQL}) c WHERE NOT is_cancelled
),
ends AS (
  SELECT months, later FROM (VALUES ({"), (".join(map(str, PERIODS))})) p(months), range({max(PERIODS)}) r(later) WHERE later < months
)
SELECT CAST(of_month + to_months(CAST(later AS INTEGER)) AS DATE) AS month, months, count(DISTINCT customer_id) AS customers,
  count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products
FROM sold, ends WHERE of_month + to_months(CAST(later AS INTEGER)) <= (SELECT max(of_month) FROM sold)
GROUP BY 1, 2
"""
