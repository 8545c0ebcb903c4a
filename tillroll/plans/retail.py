"""Reports and tables over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` plus keyword options and
returns a DataFrame; ``tables_dir`` holds ``invoice_lines.parquet`` (and
``rfm_history.parquet`` / ``product_keys.parquet`` where used). They chain
the operators: read raw lines, clean them, derive the facts, then the
report. Reports that need no product attribute run on the clean lines keyed
by stock code and skip building the product dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import augment, baskets, cleaning, customers, distinct, measures, prices, returns, rfm, slices, star, views
from tillroll.session import materialize, scratch_path
from tillroll.sources import sinks
from tillroll.sources.tables import read_invoice_lines, read_product_keys, read_rfm_history

AS_OF = star.DEFAULT_AS_OF


def _clean(spark: SparkSession, tables_dir: str, keep_load_columns: bool = False) -> DataFrame:
    return cleaning.clean_lines(read_invoice_lines(spark, tables_dir), keep_load_columns)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales facts keyed by stock code (same rows and amounts as ``fact_sales``)."""
    return star.sales_lines(_clean(spark, tables_dir))


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or scratch_path(spark, "warehouse")


# Cleaning ------------------------------------------------------------------


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and validated export lines with cancellation flag and category."""
    return _clean(spark, tables_dir)


def reject_invalid_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the lines cleaning removes, with their reason, to a quarantine folder."""
    path = quarantine_dir or scratch_path(spark, "quarantine")
    rejected = cleaning.rejected_lines(read_invoice_lines(spark, tables_dir))
    return sinks.write_table(rejected, path)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, removed, kept and cancelled among the kept."""
    return cleaning.cleaning_counts(read_invoice_lines(spark, tables_dir))


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without the copies re-sent in later files."""
    return cleaning.drop_redelivered(read_invoice_lines(spark, tables_dir))


# Star schema ----------------------------------------------------------------


def calendar_days(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Day calendar over whole years covering the sales and ``as_of``."""
    if start is None or end is None:
        lo, hi = star.calendar_bounds(_clean(spark, tables_dir), as_of)
        start, end = start or lo, end or hi
    return star.calendar_days(spark, start, end)


def dim_product(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and write the product dimension."""
    path = f"{_warehouse(spark, warehouse)}/dim_product"
    return sinks.write_table(star.dim_product(_clean(spark, tables_dir)), path)


def dim_customer(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and write the customer dimension (segments not yet applied)."""
    path = f"{_warehouse(spark, warehouse)}/dim_customer"
    return sinks.write_table(star.dim_customer(_clean(spark, tables_dir)), path)


def fact_sales(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the sales facts and write them partitioned by sale month."""
    root = _warehouse(spark, warehouse)
    lines = _clean(spark, tables_dir)
    products = sinks.write_table(star.dim_product(lines), f"{root}/dim_product")
    facts = sinks.with_month_partition(star.fact_sales(lines, products))
    written = sinks.write_table(facts, f"{root}/fact_sales", partition_by=["sale_month"])
    return written.select(*star.FACT_COLUMNS)


def product_key_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored product keys upserted with codes first seen since that load.

    Written to ``out_path``, the location that replaces the stored key table.
    """
    merged = star.product_key_merge(_clean(spark, tables_dir), read_product_keys(spark, tables_dir))
    return sinks.replace_table(merged, out_path or scratch_path(spark, "product_keys"))


# Augmentation ---------------------------------------------------------------


def sample_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """Seeded, repeatable sample of non-cancelled clean lines."""
    return augment.sample_lines(_clean(spark, tables_dir), fraction, seed)


def perturb_lines(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, months: int = 18, seed: int = 42
) -> DataFrame:
    """The sample moved to recent dates with new invoices and jittered values."""
    sample = augment.sample_lines(_clean(spark, tables_dir), 0.10, seed)
    return augment.perturb_lines(sample, as_of, months, seed)


def augment_lines(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, months: int = 18, seed: int = 42
) -> DataFrame:
    """Clean lines plus the synthetic recent sales."""
    return augment.augment_lines(_clean(spark, tables_dir), as_of, months, seed)


# Scores -----------------------------------------------------------------------


def _snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(_facts(spark, tables_dir), as_of)), as_of)


def rfm_base(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and spend per identified customer."""
    return rfm.rfm_base(_facts(spark, tables_dir), as_of)


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Quintile scores, 5 best."""
    return rfm.rfm_scores(rfm.rfm_base(_facts(spark, tables_dir), as_of))


def rfm_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """Scores with analysis date and segment, written as the score table."""
    path = f"{_warehouse(spark, warehouse)}/rfm_scores"
    return sinks.write_table(_snapshot(spark, tables_dir, as_of), path)


def segment_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per segment, largest first."""
    return rfm.segment_counts(_snapshot(spark, tables_dir, as_of))


def rfm_current(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The dashboard's score view (1 best)."""
    return rfm.rfm_current_from_lines(_clean(spark, tables_dir), as_of)


def rfm_current_best_high(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The dashboard's score view with the orders reversed (5 best)."""
    return rfm.rfm_current_from_lines(_clean(spark, tables_dir), as_of, best_is_high=True)


def rfm_history_merge(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out_path: str | None = None
) -> DataFrame:
    """Score history deduplicated and upserted with today's snapshot, written by analysis date."""
    merged = rfm.rfm_history_merge(read_rfm_history(spark, tables_dir), _snapshot(spark, tables_dir, as_of), as_of)
    path = out_path or scratch_path(spark, "rfm_history")
    return sinks.replace_table(merged, path, partition_by=["analysis_date"]).select(*rfm.SNAPSHOT_COLUMNS)


def segment_migration(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per (last stored segment, current segment)."""
    return rfm.segment_migration(read_rfm_history(spark, tables_dir), _snapshot(spark, tables_dir, as_of), as_of)


def rfm_segment_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Size, averages, spend and spend share per segment."""
    return rfm.rfm_segment_summary(_snapshot(spark, tables_dir, as_of))


def segment_trend(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers and share per segment at every analysis date."""
    merged = rfm.rfm_history_merge(read_rfm_history(spark, tables_dir), _snapshot(spark, tables_dir, as_of), as_of)
    return rfm.segment_trend(merged)


def apply_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """Customer dimension with current segments, written in place of the dimension."""
    updated = rfm.segments_from_lines(_clean(spark, tables_dir), as_of)
    return sinks.replace_table(updated, f"{_warehouse(spark, warehouse)}/dim_customer")


def champion_count(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers in the Champions segment."""
    return rfm.champion_count(_snapshot(spark, tables_dir, as_of))


def champion_share(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of scored customers in the Champions segment."""
    return rfm.champion_share(_snapshot(spark, tables_dir, as_of))


# Views ------------------------------------------------------------------------


def revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, orders, customers and basket, newest first."""
    return views.revenue_daily(_facts(spark, tables_dir))


def revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the latest earlier year with that month."""
    return views.revenue_monthly(_facts(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by revenue from positive-quantity sales."""
    lines = _clean(spark, tables_dir)
    return views.top_products(star.sales_lines(lines), star.product_attributes(lines, with_price=False), "stock_code")


def top_n_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` products by revenue, ties included."""
    lines = _clean(spark, tables_dir)
    return views.top_n_products(star.sales_lines(lines), star.product_attributes(lines, with_price=False), n, "stock_code")


def customer_type_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning customers per month."""
    return views.customer_type_monthly(_facts(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of monthly acquisition cohorts."""
    return views.cohort_retention(_facts(spark, tables_dir))


def cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per acquisition cohort."""
    return views.cohort_ltv(_facts(spark, tables_dir))


def cohort_matrix(spark: SparkSession, tables_dir: str, max_months: int = 12) -> DataFrame:
    """Retention matrix: cohorts by months since acquisition."""
    return views.cohort_matrix(views.cohort_retention(_facts(spark, tables_dir)), max_months)


def kpi_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Headline figures in one row."""
    return views.kpi_summary(_facts(spark, tables_dir), as_of, product_col="stock_code")


def revenue_by_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per product category."""
    lines = _clean(spark, tables_dir)
    return views.revenue_by_category_monthly(star.sales_lines(lines), star.product_attributes(lines, with_price=False), "stock_code")


def product_returns_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned through cancellations per month and product, with the return rate."""
    return views.product_returns_monthly(_facts(spark, tables_dir))


def customer_country_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose lines carry several country values, with each value's share."""
    return views.customer_country_drift(_clean(spark, tables_dir))


def late_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines landed per day and how late they were."""
    return views.late_arrivals_daily(_clean(spark, tables_dir, keep_load_columns=True))


# Baskets ----------------------------------------------------------------------


def invoice_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per invoice by invoice size."""
    return baskets.invoice_size_distribution(_facts(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products often bought on one invoice, with support, confidence and lift."""
    return baskets.bought_together(_facts(spark, tables_dir), min_support)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue grew as late lines landed."""
    lines = _clean(spark, tables_dir, keep_load_columns=True)
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    return baskets.revenue_restatements(lines.withColumns({"date_id": F.to_date("invoice_date"), "total_amount": amount}))


def return_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each cancellation by the sale they reverse, for identified customers."""
    lines = cleaning.drop_redelivered(read_invoice_lines(spark, tables_dir))
    return returns.allocate_returns(cleaning.clean_lines(lines))


def price_outliers(spark: SparkSession, tables_dir: str, factor: int = 5, out_path: str | None = None) -> DataFrame:
    """Lines priced far from their product's median per month and product; the lines are written to ``out_path``."""
    lines = cleaning.priced_lines(read_invoice_lines(spark, tables_dir))
    lines = materialize(lines.select("file_line", "stock_code", "invoice_date", "unit_price"), "priced-lines")
    outliers = sinks.write_table(prices.outlying_lines(lines, factor), out_path or scratch_path(spark, "price-outliers"))
    return prices.price_outliers(lines, outliers).orderBy("month", "stock_code")


def revenue_by_segment_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by the segment each customer held when the sale was made."""
    found = rfm.revenue_by_segment_at_sale(_facts(spark, tables_dir), read_rfm_history(spark, tables_dir))
    return found.orderBy("month", "rfm_segment")


# Measures ---------------------------------------------------------------------


def _board(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, needed: list[str] | None = None) -> DataFrame:
    return measures.monthly_board(_facts(spark, tables_dir), as_of, product_col="stock_code", measures=needed)


def monthly_kpi_board(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every monthly dashboard measure, one row per calendar month."""
    return _board(spark, tables_dir, as_of).select(*measures.BOARD_COLUMNS).orderBy("month")


def _measure(*cols: str):
    def run(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
        return _board(spark, tables_dir, as_of, list(cols)).select("month", *cols).orderBy("month")

    return run


def revenue_total(spark: SparkSession, tables_dir: str, include_cancelled: bool = False, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly revenue over sales (or all lines), every calendar month."""
    needed = ["revenue_all_lines" if include_cancelled else "revenue"]
    return measures.revenue_total(_board(spark, tables_dir, as_of, needed), include_cancelled).orderBy("month")


def revenue_mtd(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-to-date revenue for every calendar day."""
    return measures.revenue_mtd(_facts(spark, tables_dir), as_of)


revenue_prev_month = _measure("revenue_prev_month")
revenue_prev_month.__doc__ = "Revenue of the whole previous calendar month."
revenue_mom = _measure("revenue_mom")
revenue_mom.__doc__ = "Month-over-month revenue change as a fraction."
revenue_ytd = _measure("revenue_ytd")
revenue_ytd.__doc__ = "Year-to-date revenue at each month end."
revenue_prev_year = _measure("revenue_prev_year")
revenue_prev_year.__doc__ = "Revenue of the same month one year earlier."
revenue_yoy = _measure("revenue_yoy", "yoy_like_for_like")
revenue_yoy.__doc__ = "Year-over-year growth as the dashboard defines it, and like for like."
avg_basket = _measure("avg_basket")
avg_basket.__doc__ = "Average revenue per order per month."
avg_basket_prev_month = _measure("avg_basket_prev_month")
avg_basket_prev_month.__doc__ = "Average basket of the previous calendar month."
revenue_per_customer = _measure("revenue_per_customer")
revenue_per_customer.__doc__ = "Revenue per identified customer per month."
trend_color = _measure("trend_color")
trend_color.__doc__ = "Colour code of the month-over-month trend."
trend_icon = _measure("trend_icon")
trend_icon.__doc__ = "Arrow symbol of the month-over-month trend."
non_cancelled_share = _measure("non_cancelled_share")
non_cancelled_share.__doc__ = "Share of fact lines that are not cancellations, per month."


def order_count(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct orders per month."""
    return _board(spark, tables_dir, as_of, ["orders"]).select("month", "orders").orderBy("month")


def unique_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct identified customers buying per month."""
    return _board(spark, tables_dir, as_of, ["customers"]).select("month", "customers").orderBy("month")


def products_sold(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct products sold with positive quantity per month."""
    return _board(spark, tables_dir, as_of, ["products"]).select("month", "products").orderBy("month")


def active_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Customers with a sale in the last ``days`` days before ``as_of``."""
    return measures.active_customers(_facts(spark, tables_dir), as_of, days)


def country_kpi_board(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly revenue, change, orders and customers per country."""
    return measures.country_board(_facts(spark, tables_dir), as_of).orderBy("month", "country")


def _facts_with_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = materialize(_clean(spark, tables_dir).drop("description"), "clean-lines")
    # one row for each product: the lines stay where they are if it is small
    categories = star.broadcast_if_small(materialize(star.product_categories(lines), "product-categories"))
    return star.sales_lines(lines).drop("category").join(categories, on="stock_code")


def kpi_slices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The measures by day, month, quarter and year, overall, by country and by product category."""
    return slices.kpi_slices(_facts_with_categories(spark, tables_dir), as_of)


def kpi_cards(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active customers, previous basket, trend and non-cancelled share by period, overall, by country and by category."""
    return slices.kpi_cards(materialize(_facts_with_categories(spark, tables_dir), "facts"), as_of)


def rolling_distinct_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Distinct customers, orders and products of the 1, 3 and 12 months up to each month, from stored bitmaps.

    The bitmaps stay in ``store``, where later sales can be added and any other period counted.
    """
    path = store or scratch_path(spark, "distinct-counts")
    distinct.add_sales(_facts(spark, tables_dir), path, batch=0)
    return distinct.rolling_counts(distinct.stored_days(spark, path))


def champions_by_country(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Champions and their share of scored customers by country, at every stored analysis date and today."""
    merged = rfm.rfm_history_merge(read_rfm_history(spark, tables_dir), _snapshot(spark, tables_dir, as_of), as_of)
    return rfm.champions_by_country(merged, star.dim_customer(_clean(spark, tables_dir)))


def rfm_history_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out_path: str | None = None) -> DataFrame:
    """Score history rebuilt from the sales: all customers at every month end, written by analysis date."""
    history = rfm.scores_at_month_ends(materialize(_facts(spark, tables_dir), "facts"), as_of)
    written = sinks.write_table(history, out_path or scratch_path(spark, "rfm_history"), partition_by=["analysis_date"])
    return written.select(*rfm.SNAPSHOT_COLUMNS)


def customer_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Segment, favourite category, buying rhythm and the day of the next order for every customer."""
    facts = materialize(_facts_with_categories(spark, tables_dir), "facts")
    snapshot = rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(facts, as_of)), as_of)
    return customers.customer_profiles(facts, snapshot, star.dim_customer(_clean(spark, tables_dir)), as_of)


def recommend_products(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Up to ten products for each customer that they haven't bought, by what is bought together."""
    facts = materialize(_facts(spark, tables_dir), "facts")
    rules = materialize(baskets.bought_together(facts, min_support), "rules")
    return customers.recommend_products(facts, rules)
