"""Reports on customers and the removal of inactive ones, against SQL, brute force and their laws."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from duckdb_twin import assert_same_rows, duck
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, rfm, slices
from tillroll.plans import jobs, retail
from tillroll.sources.tables import read_invoice_lines


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (retail.champions_by_country, rfm.CHAMPIONS_BY_COUNTRY_SQL),
        (retail.rfm_history_backfill, rfm.SCORES_AT_MONTH_ENDS_SQL),
        (retail.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
        (retail.kpi_cards, slices.KPI_CARDS_SQL),
    ],
    ids=["champions", "month ends", "profiles", "cards"],
)
def test_report_equals_sql(spark, small_dir, report, sql):
    assert assert_same_rows(report(spark, small_dir), duck(small_dir), sql) > 0


def test_recommendations_equal_a_full_search(spark, small_dir):
    facts = retail._facts(spark, small_dir)
    rules = baskets.bought_together(facts, 0.01).collect()
    bought = defaultdict(set)
    for r in rfm.identified_sales(facts).where("quantity > 0").select("customer_id", "stock_code").distinct().collect():
        bought[r.customer_id].add(r.stock_code)
    want = []
    goods = [r for r in rules if re.match("[0-9]{5}", r.stock_code) and re.match("[0-9]{5}", r.with_code)]
    for customer, codes in bought.items():
        best = {}
        for r in goods:
            if r.stock_code in codes and r.with_code not in codes:
                best[r.with_code] = min(best.get(r.with_code, (0, "")), (-r.confidence, r.stock_code))
        ranked = sorted((confidence, code, because) for code, (confidence, because) in best.items())
        want += [(customer, i + 1, code, -c, because) for i, (c, code, because) in enumerate(ranked[:10])]
    assert sorted(map(tuple, retail.recommend_products(spark, small_dir).collect())) == sorted(want) and want


def test_inactive_customers_lose_their_name_only(spark, small_dir, tmp_path):
    as_of = dt.date(2024, 12, 31)  # a year later than the sales, so that more customers are inactive
    raw, root = read_invoice_lines(spark, small_dir), str(tmp_path / "star")
    purged = jobs.purge_inactive_customers(spark, small_dir, root, as_of)
    seen = customers.last_activity(raw).collect()
    gone = {r.customer_code for r in seen if r.last_day is None or r.last_day < dt.date(2022, 12, 31)}
    assert gone and len(gone) < len(seen)
    assert purged.drop("CustomerID").exceptAll(raw.drop("CustomerID")).count() == 0 and purged.count() == raw.count()
    after = {r.customer_code for r in customers.last_activity(purged).collect()}
    assert after == {r.customer_code for r in seen} - gone
    unread = raw.where(F.col("CustomerID").isin("", "0")).count()
    assert purged.where(F.col("CustomerID").isin("", "0")).count() == unread
    tables = jobs.read_star(spark, root)
    assert not gone & {r.customer_code for r in tables["dim_customer"].collect()}
    revenue = lambda facts: facts.where("NOT is_cancelled").agg(F.sum("total_amount"), F.count_distinct("invoice_no")).first()
    assert revenue(tables["fact_sales"]) == revenue(retail._facts(spark, small_dir))


def test_candidates_are_not_moved(spark):
    facts = spark.createDataFrame(
        [("7", "10001", 1, False), ("7", "10002", 1, False), ("8", "10001", 1, False)],
        "customer_id string, stock_code string, quantity long, is_cancelled boolean",
    )
    rules = spark.createDataFrame(
        [("10001", "10002", 0.5), ("10001", "10003", 0.5), ("10002", "10003", 0.75)], "stock_code string, with_code string, confidence double"
    )
    found = customers.recommend_products(facts, rules)
    assert sorted(map(tuple, found.collect())) == [
        ("7", 1, "10003", 0.75, "10002"), ("8", 1, "10002", 0.5, "10001"), ("8", 2, "10003", 0.5, "10001")
    ]
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(customer_code#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(customer_code#\d+, with_code", plan)
