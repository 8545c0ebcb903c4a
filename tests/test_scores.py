"""Scoring rules and the distributed scoring path against equivalent DuckDB SQL."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from duckdb_twin import assert_same_rows, duck
from tillroll.functions.rules import segment_of
from tillroll.operators import rfm, star
from tillroll.plans.retail import _facts


def test_segment_rule_shares(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = Counter(r.s for r in df.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect())
    assert got == {
        "Champions": 20,
        "Loyal Customers": 25,
        "Recent Customers": 20,
        "Potential Loyalist": 6,
        "At Risk": 20,
        "Cant Lose Them": 5,
        "Hibernating": 8,
        "Needs Attention": 21,
    }


def test_scores_with_narrowed_cuts_match_sql(spark, medium_dir):
    base = rfm.rfm_base(_facts(spark, medium_dir))
    scores = rfm.rfm_scores(base, sample=150)
    assert_same_rows(scores, duck(medium_dir), rfm.RFM_SCORES_SQL)


def test_current_view_with_narrowed_cuts_matches_sql(spark, medium_dir):
    from tillroll.plans.retail import _clean

    lines = _clean(spark, medium_dir)
    view = rfm.rfm_current(star.sales_lines(lines), star.dim_customer(lines), sample=150)
    assert_same_rows(view, duck(medium_dir), rfm.RFM_CURRENT_SQL)


def test_score_laws(spark, small_dir):
    scores = rfm.rfm_scores(rfm.rfm_base(_facts(spark, small_dir))).collect()
    assert all(1 <= s.r_score <= 5 and 1 <= s.f_score <= 5 and 1 <= s.m_score <= 5 for s in scores)
    for a in scores:
        for b in scores:
            if a.recency_days < b.recency_days:
                assert a.r_score >= b.r_score
