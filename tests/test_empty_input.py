"""Every stage accepts an empty export without failing and returns well-formed results."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import cleaning, measures, rfm, star, views
from tillroll.sources.tables import INVOICE_LINES_SCHEMA
from tillroll.streaming import lines as streams

AS_OF = dt.date(2023, 12, 31)


def test_empty_export(spark):
    raw = spark.createDataFrame([], INVOICE_LINES_SCHEMA)
    lines = cleaning.clean_lines(raw)
    counts = cleaning.cleaning_counts(raw).first()
    assert (counts.rows_read, counts.rows_kept) == (0, 0)
    assert star.calendar_bounds(lines, AS_OF) == (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    products = star.dim_product(lines)
    fact = star.fact_sales(lines, products)
    assert products.count() == 0 and fact.count() == 0
    k = views.kpi_summary(fact, AS_OF).first()
    assert k.total_orders == 0 and k.total_revenue is None and k.avg_basket is None
    board = measures.monthly_board(fact, AS_OF).collect()
    assert len(board) == 12 and all(r.orders == 0 and r.revenue is None for r in board)
    assert all(r.trend_icon == "▲" for r in board)
    assert rfm.rfm_scores(rfm.rfm_base(fact, AS_OF)).count() == 0
    assert views.top_products(fact, products).count() == 0
    assert views.cohort_retention(fact).count() == 0
    assert measures.active_customers(fact, AS_OF).first().active_customers == 0
    assert rfm.champion_share(rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(fact, AS_OF)), AS_OF)).first().champion_share is None


def test_streams_of_empty_files(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    spark.createDataFrame([], INVOICE_LINES_SCHEMA).write.parquet(landing)
    streams.revenue_daily_stream(spark, landing, sink, str(tmp_path / "daily")).awaitTermination()
    assert streams.read_revenue_daily(spark, sink).count() == 0
    streams.customer_activity_stream(spark, landing, sink, str(tmp_path / "customers")).awaitTermination()
    assert streams.read_customer_activity(spark, sink).count() == 0
    clean = str(tmp_path / "clean")
    streams.clean_lines_stream(spark, landing, clean, str(tmp_path / "rejected"), str(tmp_path / "lines")).awaitTermination()
    assert streams.read_clean_lines(spark, clean).count() == 0
