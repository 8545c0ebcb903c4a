"""Sliced measures, price outliers and revenue by segment on a few hand-worked sales."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from tillroll.operators import prices, rfm, slices
from tillroll.plans import retail

DAY = dt.date.fromisoformat


@pytest.fixture
def facts(spark):
    """Made-up sales: (invoice, day, code, customer, quantity, amount, cancelled, country, category)."""
    rows = [
        ("1", DAY("2022-02-28"), "a", "7", 1, Decimal(10), False, "France", "Gifts"),
        ("2", DAY("2023-01-31"), "a", "7", 1, Decimal(20), False, "France", "Gifts"),
        ("2", DAY("2023-01-31"), "b", "7", 0, Decimal(0), False, "France", "Other"),
        ("3", DAY("2023-02-28"), "b", None, 2, Decimal(30), False, None, "Other"),
        ("4", DAY("2023-02-01"), "a", "8", 1, Decimal(5), False, "France", "Gifts"),
        ("C5", DAY("2023-02-02"), "a", "9", -1, Decimal(-5), True, "Spain", "Gifts"),
    ]
    return spark.createDataFrame(
        rows,
        "invoice_no string, date_id date, stock_code string, customer_id string, quantity long, "
        "total_amount decimal(38,4), is_cancelled boolean, country string, category string",
    )


def test_slices_by_hand(facts):
    found = {(r.grain, str(r.period_start), r.slicer, r.slice_value): r for r in slices.kpi_slices(facts, DAY("2023-12-31")).collect()}
    february = found["month", "2023-02-01", "all", None]
    assert (february.revenue, february.revenue_prev_month, february.revenue_ytd, february.revenue_prev_year) == (35, 20, 55, 10)
    assert (february.revenue_mom, february.revenue_yoy, february.orders, february.customers, february.products) == (0.75, 4.5, 2, 1, 2)
    year = found["year", "2023-01-01", "country", "France"]
    assert (year.revenue, year.revenue_mtd, year.orders, year.customers, year.products) == (25, None, 2, 2, 1)
    day = found["day", "2023-02-28", "country", None]
    assert (day.revenue, day.revenue_prev_year, day.customers, day.revenue_per_customer) == (30, None, 0, None)
    quarter = found["quarter", "2023-01-01", "category", "Other"]
    assert (quarter.revenue, quarter.orders, quarter.avg_basket) == (30, 2, 15.0)
    empty = found["month", "2023-07-01", "all", None]
    assert (empty.revenue, empty.revenue_ytd, empty.orders) == (None, 55, 0)
    # a country with nothing but a cancellation has no slice
    assert not any(key[3] == "Spain" for key in found)
    assert len(found) == 5 * (730 + 24 + 8 + 2)


def test_distinct_counts_move_nothing_for_each_slice(facts):
    plan = slices._distinct_counts(facts, slices.SLICERS, slices.GRAINS)._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert moved and not [keys for keys in moved if "slicer#" in keys and re.search(r"\bvalue#", keys)]


def test_no_facts_no_slices(facts):
    assert slices.kpi_slices(facts.limit(0), DAY("2023-12-31")).count() == 0


def test_slices_agree_with_the_monthly_board(spark, small_dir):
    months = retail.kpi_slices(spark, small_dir).where("grain = 'month' AND slicer = 'all'")
    names = ["revenue", "revenue_mom", "revenue_yoy", "orders", "avg_basket", "customers", "products"]
    board = retail.monthly_kpi_board(spark, small_dir).select("month", *names).collect()
    assert sorted(map(tuple, months.select("period_start", *names).collect())) == sorted(map(tuple, board))


def test_outlying_prices(spark):
    texts = ["2", "2", "2", "10", "10.01", "0.4", "0.39", "0", "-3"]
    rows = [(i, "a", dt.datetime(2023, 5, 2), Decimal(t)) for i, t in enumerate(texts)] + [(20, "new", dt.datetime(2023, 5, 2), Decimal(0))]
    lines = spark.createDataFrame(rows, "file_line long, stock_code string, invoice_date timestamp_ntz, unit_price decimal(18,4)")
    found = prices.outlying_lines(lines)
    assert {r.file_line: r.kind for r in found.collect()} == {4: "high", 6: "low", 7: "nonpositive", 8: "nonpositive", 20: "nonpositive"}
    got = {r.stock_code: r for r in prices.price_outliers(lines, found).collect()}
    assert (got["a"].lines, got["a"].median_price, got["a"].min_price, got["a"].max_price) == (9, 2, -3, Decimal("10.01"))
    assert (got["new"].lines, got["new"].median_price, got["new"].nonpositive_lines) == (1, None, 1)


def test_segment_at_the_time_of_sale(spark, facts):
    at = dt.datetime(2023, 1, 1)
    history = spark.createDataFrame(
        [("7", DAY("2022-03-01"), "Loyal", at), ("7", DAY("2023-01-31"), None, at), ("7", DAY("2023-06-30"), "Lost", at)],
        "customer_code string, analysis_date date, rfm_segment string, created_at timestamp",
    ).selectExpr("*", *(f"1 AS {c}" for c in ("recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")))
    found = rfm.revenue_by_segment_at_sale(facts, history).collect()
    assert sorted((str(r.month), r.rfm_segment, float(r.revenue), r.orders, r.customers) for r in found) == [
        ("2022-02-01", "Unscored", 10.0, 1, 1),
        ("2023-01-01", "Unknown", 20.0, 1, 1),
        ("2023-02-01", "Anonymous", 30.0, 1, 0),
        ("2023-02-01", "Unscored", 5.0, 1, 1),
    ]
