"""Plan checks: no Python on the row path, no all-pairs joins, pruned scans."""

from __future__ import annotations

import pytest

from tillroll.plans import approximate, retail

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")

PLANS = {
    "clean_invoice_lines": retail.clean_invoice_lines,
    "dedupe_redelivered_lines": retail.dedupe_redelivered_lines,
    "revenue_daily": retail.revenue_daily,
    "revenue_monthly": retail.revenue_monthly,
    "top_products": retail.top_products,
    "customer_type_monthly": retail.customer_type_monthly,
    "cohort_retention": retail.cohort_retention,
    "cohort_ltv": retail.cohort_ltv,
    "kpi_summary": retail.kpi_summary,
    "rfm_scores": retail.rfm_scores,
    "rfm_current": retail.rfm_current,
    "segment_migration": retail.segment_migration,
    "monthly_kpi_board": retail.monthly_kpi_board,
    "country_kpi_board": retail.country_kpi_board,
    "revenue_mtd": retail.revenue_mtd,
    "approx_top_products": approximate.approx_top_products,
}


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_python_or_all_pairs_join(spark, small_dir, name):
    plan = _plan(PLANS[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(retail.kpi_summary(spark, small_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("Description" not in r and "Country" not in r and "batch_file" not in r for r in read)
