"""Streams stopped and restarted from their checkpoint end where the batch reports do."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from duckdb_twin import assert_same_rows, duck
from tillroll.operators import cleaning, views
from tillroll.sources.tables import read_invoice_lines
from tillroll.streaming import lines as streams


def _land(spark, tables_dir, landing, part, parts):
    """Write the ``part``-th slice (by load time) of the table as new landing files."""
    raw = read_invoice_lines(spark, tables_dir)
    q = [i / parts for i in range(parts + 1)]
    edges = raw.selectExpr("cast(unix_micros(loaded_at) as double) t").approxQuantile("t", q, 0.0)
    lo, hi = edges[part], edges[part + 1]
    t = F.unix_micros("loaded_at")
    cond = (t >= lo) & ((t < hi) if part < parts - 1 else (t <= hi))
    raw.where(cond).repartition(2).write.parquet(os.path.join(landing, f"drop{part}"))


def test_clean_stream_restarts_without_loss_or_repeats(spark, small_dir):
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    landing, out, quarantine, ckpt = (os.path.join(base, n) for n in ("landing", "out", "quarantine", "ckpt"))
    os.makedirs(landing)
    _land(spark, small_dir, landing, 0, 2)
    streams.clean_lines_stream(spark, landing + "/*", out, quarantine, ckpt, files_per_batch=1).awaitTermination()
    _land(spark, small_dir, landing, 1, 2)
    streams.clean_lines_stream(spark, landing + "/*", out, quarantine, ckpt, files_per_batch=1).awaitTermination()
    # A third start with nothing new changes nothing.
    streams.clean_lines_stream(spark, landing + "/*", out, quarantine, ckpt).awaitTermination()
    con = duck(small_dir)
    assert_same_rows(streams.read_clean_lines(spark, out), con, cleaning.CLEAN_LINES_SQL)
    rejected = spark.read.parquet(quarantine).select("file_line", "batch_file", "reason")
    assert_same_rows(rejected, con, cleaning.REJECTED_LINES_SQL)


def test_daily_and_customer_streams_match_batch(spark, small_dir):
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    daily_sink, cust_sink = os.path.join(base, "daily"), os.path.join(base, "customers")
    for part in range(3):
        _land(spark, small_dir, landing, part, 3)
        streams.revenue_daily_stream(spark, landing + "/*", daily_sink, os.path.join(base, "c1")).awaitTermination()
        streams.customer_activity_stream(spark, landing + "/*", cust_sink, os.path.join(base, "c2")).awaitTermination()
    con = duck(small_dir)
    assert_same_rows(streams.read_revenue_daily(spark, daily_sink), con, views.REVENUE_DAILY_SQL)
    assert_same_rows(streams.read_customer_activity(spark, cust_sink), con, streams.CUSTOMER_ACTIVITY_SQL)


def test_parsed_lines_of_a_batch_take_no_memory(spark, small_dir, tmp_path, monkeypatch):
    landing, kept, write = str(tmp_path / "landing"), [], streams.sinks.write_table

    def noting(df, path):
        table = write(df, path)
        kept.extend((info.memSize(), info.diskSize()) for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return table

    monkeypatch.setattr(streams.sinks, "write_table", noting)
    read_invoice_lines(spark, small_dir).write.parquet(landing)
    paths = (str(tmp_path / name) for name in ("out", "quarantine", "checkpoint"))
    streams.clean_lines_stream(spark, landing, *paths).awaitTermination()
    assert kept and all(memory == 0 and disk > 0 for memory, disk in kept)
