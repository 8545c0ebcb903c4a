"""Basket reports and restated months on a few hand-worked sales."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import baskets
from tillroll.plans import retail


@pytest.fixture
def facts(spark):
    """Made-up sales: (invoice, code, quantity, amount, cancelled, day, load time)."""
    rows = [
        ("1", "a", 1, 2, False, "2023-01-05", "2023-01-06"), ("1", "b", 2, 4, False, "2023-01-05", "2023-01-06"),
        ("1", "b", 1, 2, False, "2023-01-05", "2023-02-01"), ("2", "a", 9, 18, False, "2023-01-31", "2023-03-02"),
        ("2", "b", 0, 0, False, "2023-01-31", "2023-03-02"), ("3", "a", 4, 8, False, "2023-02-01", "2023-02-02"),
        ("3", "b", 4, 16, False, "2023-02-01", "2023-02-02"), ("4", "c", None, None, False, "2023-02-01", "2023-02-02"),
        ("C5", "a", -1, -2, True, "2023-02-01", "2023-02-02"),
    ]
    full = [(*r[:5], dt.date.fromisoformat(r[5]), dt.datetime.fromisoformat(r[6] + "T12:00:00")) for r in rows]
    frame = spark.createDataFrame(full, "invoice_no string, stock_code string, quantity int, amount int, is_cancelled boolean, date_id date, loaded_at timestamp")
    return frame.selectExpr("*", "cast(amount AS decimal(38,4)) AS total_amount")


def test_invoice_sizes(facts):
    got = [(r.size_from, r.invoices, r.lines, float(r.revenue), r.lines_per_invoice, r.revenue_share) for r in baskets.invoice_size_distribution(facts).collect()]
    assert got == [(0, 1, 1, 0.0, 1.0, 0.0), (4, 1, 3, 8.0, 3.0, 0.16), (8, 2, 4, 42.0, 2.0, 0.84)]


def test_pairs_in_both_directions(facts):
    got = {(r.stock_code, r.with_code): (r.baskets, r.support, r.confidence, r.lift) for r in baskets.bought_together(facts, 0.5).collect()}
    assert got == {("a", "b"): (2, 2 / 3, 2 / 3, 1.0), ("b", "a"): (2, 2 / 3, 1.0, 1.0)}


def test_restated_months(facts):
    got = [(str(r.month)[:7], str(r.load_month)[:7], r.lines_added, float(r.revenue_known)) for r in baskets.revenue_restatements(facts).collect()]
    assert got == [("2023-01", "2023-01", 2, 6.0), ("2023-01", "2023-02", 1, 8.0), ("2023-01", "2023-03", 2, 26.0), ("2023-02", "2023-02", 3, 24.0)]


def test_reports_agree_with_the_headline_figures(spark, small_dir):
    summary = retail.kpi_summary(spark, small_dir).first()
    sizes = retail.invoice_size_distribution(spark, small_dir).agg({"invoices": "sum", "revenue": "sum"}).first()
    assert sizes["sum(invoices)"] == summary.total_orders
    months = {r.month: r.revenue for r in retail.revenue_total(spark, small_dir).collect()}
    last = {r.month: r.revenue_known for r in retail.revenue_restatements(spark, small_dir).collect()}
    assert all(months[m] == v for m, v in last.items())
    assert retail.bought_together(spark, small_dir).where("support < 0.01").count() == 0
