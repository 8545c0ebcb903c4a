"""Distinct counts from stored bitmaps, against SQL and against sets."""

from __future__ import annotations

import datetime as dt
import random

from duckdb_twin import assert_same_rows, duck
from tillroll.operators import distinct
from tillroll.plans import retail

SALES = "date_id date, customer_id string, invoice_no string, stock_code string, is_cancelled boolean"


def test_rolling_counts_equal_sql(spark, small_dir):
    assert assert_same_rows(retail.rolling_distinct_counts(spark, small_dir), duck(small_dir), distinct.ROLLING_COUNTS_SQL) > 0


def test_batches_add_up_and_can_be_added_again(spark, tmp_path):
    rng, start, store = random.Random(3), dt.date(2023, 1, 1), str(tmp_path / "store")
    rows = [
        (start + dt.timedelta(rng.randrange(90)), rng.choice([None, *map(str, range(60))]), str(rng.randrange(400)), str(rng.randrange(50)), rng.random() < 0.2)
        for _ in range(900)
    ]
    parts = [rows[:300], rows[200:600], [], rows[600:]]
    for batch, part in enumerate(parts):
        distinct.add_sales(spark.createDataFrame(part, SALES), store, batch)
    distinct.add_sales(spark.createDataFrame(parts[-1], SALES), store, len(parts) - 1)
    days = distinct.stored_days(spark, store)
    for first, last in [(0, 89), (10, 10), (25, 60), (95, 99)]:
        first, last = start + dt.timedelta(first), start + dt.timedelta(last)
        inside = [r for r in rows if first <= r[0] <= last and not r[4]]
        got = distinct.counts_between(days, first, last).first()
        assert tuple(got) == tuple(len({r[i] for r in inside} - {None}) for i in (1, 2, 3))


def test_without_sales_there_are_no_counts(spark, tmp_path):
    store = str(tmp_path / "store")
    assert distinct.rolling_counts(distinct.stored_days(spark, store)).count() == 0
    distinct.add_sales(spark.createDataFrame([], SALES), store, 0)
    assert distinct.rolling_counts(distinct.stored_days(spark, store)).count() == 0
