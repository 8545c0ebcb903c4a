"""Approximate reports stay within their error bounds; models fit and generalise."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from tillroll.operators import measures, views
from tillroll.plans import approximate, retail
from tillroll.plans.retail import _clean, _facts
from tillroll.session import materialize


def test_distinct_customer_estimates_within_five_percent(spark, medium_dir):
    exact = {r.month: r.customers for r in retail.unique_customers(spark, medium_dir).collect()}
    est = {r.month: r.approx_customers for r in approximate.approx_distinct_customers_monthly(spark, medium_dir).collect()}
    assert exact.keys() == est.keys()
    for m, v in exact.items():
        assert (est[m] == 0) == (v == 0)
        assert abs(est[m] - v) <= 0.05 * v


def test_median_price_rank_error(spark, medium_dir):
    lines = _clean(spark, medium_dir).select("stock_code", "unit_price").toPandas()
    est = {r.stock_code: r.approx_median_price for r in approximate.approx_median_price(spark, medium_dir).collect()}
    for code, grp in lines.groupby("stock_code"):
        prices = sorted(grp.unit_price)
        n = len(prices)
        ranks = [i + 1 for i, p in enumerate(prices) if p == est[code]]
        assert ranks, code
        assert min(abs(r - (n + 1) / 2) for r in ranks) <= 0.01 * n + 1


def test_heavy_products_found(spark, medium_dir):
    fact = _facts(spark, medium_dir).where(~F.col("is_cancelled") & (F.col("quantity") > 0))
    n = fact.count()
    exact = {r.stock_code: r["count"] for r in fact.groupBy("stock_code").count().collect()}
    est = {r.stock_code: r.est_lines for r in approximate.approx_top_products(spark, medium_dir).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in est
        if c < 0.005 * n:
            assert code not in est
    for code, e in est.items():
        assert abs(e - exact[code]) <= 0.0025 * n


def test_approximate_scores_close_to_exact(spark, medium_dir):
    exact = {r.customer_code: r for r in retail.rfm_scores(spark, medium_dir).collect()}
    est = {r.customer_code: r for r in approximate.approx_rfm_scores(spark, medium_dir).collect()}
    assert exact.keys() == est.keys()
    for s in ("r_score", "f_score", "m_score"):
        diffs = [abs(exact[c][s] - est[c][s]) for c in exact]
        assert max(diffs) <= 1
        assert sum(d > 0 for d in diffs) <= 0.05 * len(diffs)


def _monthly_facts(spark, months):
    """One made-up sale of 100 each month, 30 more in every December."""
    rows = [(dt.date(y, m, 5), 130.0 if m == 12 else 100.0, False) for y, m in months]
    return spark.createDataFrame(rows, "date_id date, total_amount double, is_cancelled boolean")


def test_return_rate_is_zero_without_returns(spark):
    rows = [
        (dt.date(2023, 1, 2), "a", 10, False), (dt.date(2023, 1, 3), "a", -4, True),
        (dt.date(2023, 1, 2), "b", 5, False), (dt.date(2023, 1, 2), "c", -1, True),
    ]
    facts = spark.createDataFrame(rows, "date_id date, stock_code string, quantity int, is_cancelled boolean")
    found = {r.stock_code: (r.units_sold, r.units_returned, r.return_rate) for r in views.product_returns_monthly(facts).collect()}
    assert found == {"a": (10, 4, 0.4), "b": (5, 0, 0.0), "c": (0, 1, None)}


def test_single_measures_compute_only_what_they_need(spark, small_dir):
    plan = measures.monthly_aggregates(_facts(spark, small_dir), "stock_code", ["revenue"])._jdf.queryExecution().toString()
    assert "distinct" not in plan.lower()
