"""Every report with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from duckdb_twin import assert_same_rows, duck
from tillroll.operators import augment, cleaning, measures, rfm, star, views
from tillroll.plans import jobs, retail

CASES = {
    "reject_invalid_lines": (retail.reject_invalid_lines, cleaning.REJECTED_LINES_SQL),
    "cleaning_report": (retail.cleaning_report, cleaning.CLEANING_REPORT_SQL),
    "calendar_days": (retail.calendar_days, star.CALENDAR_SQL),
    "dim_product": (retail.dim_product, star.PRODUCT_DIMENSION_SQL),
    "dim_customer": (retail.dim_customer, star.CUSTOMER_DIMENSION_SQL),
    "fact_sales": (retail.fact_sales, star.SALES_FACT_SQL),
    "sample_lines": (retail.sample_lines, augment.SAMPLE_LINES_SQL),
    "perturb_lines": (retail.perturb_lines, augment.PERTURB_LINES_SQL),
    "augment_lines": (retail.augment_lines, augment.AUGMENT_LINES_SQL),
    "rfm_base": (retail.rfm_base, rfm.RFM_BASE_SQL),
    "rfm_scores": (retail.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_snapshot": (retail.rfm_snapshot, rfm.RFM_SNAPSHOT_SQL),
    "segment_counts": (retail.segment_counts, rfm.SEGMENT_COUNTS_SQL),
    "rfm_current": (retail.rfm_current, rfm.RFM_CURRENT_SQL),
    "rfm_current_best_high": (retail.rfm_current_best_high, rfm.RFM_CURRENT_BEST_HIGH_SQL),
    "rfm_history_merge": (retail.rfm_history_merge, rfm.RFM_HISTORY_MERGE_SQL),
    "segment_migration": (retail.segment_migration, rfm.SEGMENT_MIGRATION_SQL),
    "rfm_segment_summary": (retail.rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL),
    "segment_trend": (retail.segment_trend, rfm.SEGMENT_TREND_SQL),
    "apply_segments": (retail.apply_segments, rfm.APPLY_SEGMENTS_SQL),
    "champion_count": (retail.champion_count, rfm.CHAMPION_COUNT_SQL),
    "champion_share": (retail.champion_share, rfm.CHAMPION_SHARE_SQL),
    "revenue_daily": (retail.revenue_daily, views.REVENUE_DAILY_SQL),
    "revenue_monthly": (retail.revenue_monthly, views.REVENUE_MONTHLY_SQL),
    "top_products": (retail.top_products, views.TOP_PRODUCTS_SQL),
    "top_n_products": (retail.top_n_products, views.TOP_N_PRODUCTS_SQL),
    "customer_type_monthly": (retail.customer_type_monthly, views.CUSTOMER_TYPE_MONTHLY_SQL),
    "cohort_retention": (retail.cohort_retention, views.COHORT_RETENTION_SQL),
    "cohort_ltv": (retail.cohort_ltv, views.COHORT_LTV_SQL),
    "cohort_matrix": (retail.cohort_matrix, views.COHORT_MATRIX_SQL),
    "kpi_summary": (retail.kpi_summary, views.KPI_SUMMARY_SQL),
    "revenue_by_category_monthly": (retail.revenue_by_category_monthly, views.REVENUE_BY_CATEGORY_MONTHLY_SQL),
    "late_arrivals_daily": (retail.late_arrivals_daily, views.LATE_ARRIVALS_DAILY_SQL),
    "product_returns_monthly": (retail.product_returns_monthly, views.PRODUCT_RETURNS_MONTHLY_SQL),
    "customer_country_drift": (retail.customer_country_drift, views.CUSTOMER_COUNTRY_DRIFT_SQL),
    "country_kpi_board": (retail.country_kpi_board, measures.COUNTRY_KPI_BOARD_SQL),
    "monthly_kpi_board": (retail.monthly_kpi_board, measures.MONTHLY_KPI_BOARD_SQL),
    "revenue_total": (retail.revenue_total, measures.REVENUE_TOTAL_SQL),
    "revenue_mtd": (retail.revenue_mtd, measures.REVENUE_MTD_SQL),
    "revenue_prev_month": (retail.revenue_prev_month, measures.REVENUE_PREV_MONTH_SQL),
    "revenue_mom": (retail.revenue_mom, measures.REVENUE_MOM_SQL),
    "revenue_ytd": (retail.revenue_ytd, measures.REVENUE_YTD_SQL),
    "revenue_prev_year": (retail.revenue_prev_year, measures.REVENUE_PREV_YEAR_SQL),
    "revenue_yoy": (retail.revenue_yoy, measures.REVENUE_YOY_SQL),
    "order_count": (retail.order_count, measures.ORDER_COUNT_SQL),
    "avg_basket": (retail.avg_basket, measures.AVG_BASKET_SQL),
    "avg_basket_prev_month": (retail.avg_basket_prev_month, measures.AVG_BASKET_PREV_MONTH_SQL),
    "unique_customers": (retail.unique_customers, measures.UNIQUE_CUSTOMERS_SQL),
    "revenue_per_customer": (retail.revenue_per_customer, measures.REVENUE_PER_CUSTOMER_SQL),
    "active_customers": (retail.active_customers, measures.ACTIVE_CUSTOMERS_SQL),
    "products_sold": (retail.products_sold, measures.PRODUCTS_SOLD_SQL),
    "trend_color": (retail.trend_color, measures.TREND_COLOR_SQL),
    "trend_icon": (retail.trend_icon, measures.TREND_ICON_SQL),
    "non_cancelled_share": (retail.non_cancelled_share, measures.NON_CANCELLED_SHARE_SQL),
    "product_key_merge": (retail.product_key_merge, star.PRODUCT_KEY_MERGE_SQL),
    "star_load": (jobs.star_load, jobs.STAR_LOAD_SQL),
    "audit_star": (jobs.audit_star, star.AUDIT_STAR_SQL),
    "register_views": (jobs.register_views, jobs.REGISTER_VIEWS_SQL),
    "export_reports": (jobs.export_reports, jobs.EXPORT_REPORTS_SQL),
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, small_dir, con, name):
    fn, sql = CASES[name]
    assert assert_same_rows(fn(spark, small_dir), con, sql) > 0


def test_revenue_agrees_across_grains(spark, small_dir):
    total = retail.kpi_summary(spark, small_dir).first().total_revenue
    monthly = sum(r.ca_month for r in retail.revenue_monthly(spark, small_dir).collect())
    daily = sum(r.ca_day for r in retail.revenue_daily(spark, small_dir).collect())
    board = sum(r.revenue or 0 for r in retail.revenue_total(spark, small_dir).collect())
    by_category = sum(r.revenue for r in retail.revenue_by_category_monthly(spark, small_dir).collect())
    assert total == monthly == daily == board == by_category


def test_cohort_laws(spark, small_dir):
    rows = retail.cohort_retention(spark, small_dir).collect()
    assert all(r.retention_rate == 100.0 for r in rows if r.month_number == 0)
    sizes = {r.cohort_month: r.cohort_size for r in rows}
    customers = retail.rfm_base(spark, small_dir).count()
    assert sum(sizes.values()) == customers
