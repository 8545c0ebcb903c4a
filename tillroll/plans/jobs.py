"""Load and publishing jobs: full star reload, incremental load, audit, exports, SQL views.

The full reload writes every warehouse table from one materialized set of
clean lines. The incremental load keeps a committed high mark of
``loaded_at``; every run writes its outputs under its own run number and
commits the mark last, so a run stopped half-way is simply redone with the
same number and overwrites its own partial output.

Run the full load from the command line::

    python -m tillroll.plans.jobs --tables <folder> --warehouse <folder> [--no-augment] [--months 18]
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import group_medians, row_positions
from tillroll.operators import augment, cleaning, customers, rfm, star, views
from tillroll.session import build_session, materialize, scratch_path
from tillroll.sources import sinks, versions
from tillroll.sources.tables import read_invoice_lines, read_or_empty, read_rfm_history

log = logging.getLogger("tillroll.jobs")

AS_OF = star.DEFAULT_AS_OF


def star_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    as_of: dt.date = AS_OF,
    augment_on: bool = True,
    months: int = 18,
    seed: int = 42,
) -> DataFrame:
    """Full reload of the star schema and the customer scores.

    Reads the raw lines, cleans them, optionally appends the synthetic recent
    sample, then writes ``dim_date``, ``dim_product``, ``fact_sales``
    (partitioned by sale month), ``rfm_scores`` and ``dim_customer`` with
    segments, which together replace the previous version. Returns the written
    fact rows.
    """
    root = warehouse or scratch_path(spark, "warehouse")
    return load_star(read_invoice_lines(spark, tables_dir), root, as_of, augment_on, months, seed)


def load_star(
    raw: DataFrame, root: str, as_of: dt.date = AS_OF, augment_on: bool = True, months: int = 18, seed: int = 42
) -> DataFrame:
    """Clean the raw lines and publish all star tables of :func:`star_load` from them below ``root``."""
    # One parsing pass: the parsed lines are written once, then counted and filtered, and read by all that follows.
    parsed = materialize(cleaning.parsed_lines(raw).drop("batch_file", "loaded_at"), "parsed-lines")
    counts = cleaning.counts_from_parsed(parsed).first().asDict()
    log.info("cleaning: %s", counts)
    lines = cleaning.clean_from_parsed(parsed)
    if augment_on:
        lines = augment.augment_lines(lines, as_of, months, seed)
    spark = raw.sparkSession
    version = versions.new_version(spark, root)
    facts = write_star(lines, versions.version_path(root, version), as_of)
    versions.publish(spark, root, version)
    return facts


def write_star(lines: DataFrame, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the five star tables of written clean lines below ``root``; return the fact rows."""
    sinks.write_table(star.calendar_days(lines.sparkSession, *star.calendar_bounds(lines, as_of)), f"{root}/dim_date")
    products = sinks.write_table(star.dim_product(lines), f"{root}/dim_product")
    facts = sinks.write_table(
        sinks.with_month_partition(star.fact_sales(lines, products)),
        f"{root}/fact_sales",
        partition_by=["sale_month"],
    ).select(*star.FACT_COLUMNS)
    snapshot = sinks.write_table(
        rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(facts, as_of)), as_of), f"{root}/rfm_scores"
    )
    sinks.write_table(rfm.apply_segments(star.dim_customer(lines), snapshot), f"{root}/dim_customer")
    log.info("segments: %s", [tuple(r) for r in rfm.segment_counts(snapshot).collect()])
    return facts


# Equivalent DuckDB SQL over ``invoice_lines`` of the facts the default full load writes.
STAR_LOAD_SQL = star.sales_fact_sql(augment.AUGMENT_LINES_SQL)


def _count_sql(label: str, name: str, sql: str, cap: int | None = None) -> str:
    n = f"(SELECT count(*) FROM ({sql}) q)"
    return f"SELECT '{name}' AS {label}, CAST({n if cap is None else f'least({n}, {cap})'} AS BIGINT) AS row_count"


_REPORT_SQL = [
    ("kpis_summary", "v_kpis_summary", views.KPI_SUMMARY_SQL, None),
    ("ca_monthly", "v_ca_monthly", views.REVENUE_MONTHLY_SQL, None),
    ("ca_daily", "v_ca_daily", views.REVENUE_DAILY_SQL, 365),
    ("top_products", "v_top_products", views.TOP_PRODUCTS_SQL, 50),
    ("rfm_current", "v_rfm_current", rfm.RFM_CURRENT_SQL, None),
    ("cohort_retention", "v_cohort_retention", views.COHORT_RETENTION_SQL, None),
    ("ltv_cohort", "v_ltv_cohort", views.COHORT_LTV_SQL, None),
    ("customer_type", "v_customer_type_monthly", views.CUSTOMER_TYPE_MONTHLY_SQL, None),
]

# Equivalent DuckDB SQL of the exported row counts and of the registered views' row counts.
EXPORT_REPORTS_SQL = " UNION ALL ".join(
    _count_sql("export_name", e, q, cap) for e, _, q, cap in _REPORT_SQL
)
REGISTER_VIEWS_SQL = " UNION ALL ".join(
    _count_sql("view_name", v, q) for _, v, q, _ in _REPORT_SQL
)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published warehouse tables below ``root``."""
    return star_tables(spark, versions.current_path(spark, root))


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that :func:`write_star` wrote below ``root``."""
    return {
        "dim_date": spark.read.parquet(f"{root}/dim_date"),
        "dim_product": spark.read.parquet(f"{root}/dim_product"),
        "dim_customer": spark.read.parquet(f"{root}/dim_customer"),
        "fact_sales": spark.read.parquet(f"{root}/fact_sales").select(*star.FACT_COLUMNS),
        "rfm_scores": spark.read.parquet(f"{root}/rfm_scores"),
    }


def _unaugmented_star(spark: SparkSession, tables_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    root = scratch_path(spark, "warehouse")
    star_load(spark, tables_dir, root, as_of, augment_on=False)
    return read_star(spark, root)


def audit_star(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Violation count per declared rule of the star built without augmentation."""
    return audit_tables(_unaugmented_star(spark, tables_dir, as_of))


def audit_tables(s: dict[str, DataFrame]) -> DataFrame:
    """Violation count per declared rule of a star."""
    return star.audit_star(s["dim_date"], s["dim_product"], s["dim_customer"], s["fact_sales"], s["rfm_scores"])


def publish_star(spark: SparkSession, tables_dir: str, warehouse: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Load a star that obeys its declared rules, and account for the lines of every landing file.

    Copies that arrived again and lines that cleaning rejects are left out.
    Lines that would break a declared rule, because their quantity can't be
    read or a text is too long, are written to ``quarantine`` with that rule.
    The others make the star. It is audited where readers can't see it yet, and
    published only without any violation; otherwise the load fails and readers
    keep the previous version.

    Returns one row for each landing file with the number of its lines of each
    fate, and the revenue of those loaded.
    """
    root = warehouse or scratch_path(spark, "warehouse")
    raw = read_invoice_lines(spark, tables_dir)
    lines = star.with_broken_rule(cleaning.parsed_lines(cleaning.drop_redelivered(raw)))
    lines = materialize(lines, "lines-with-rules")
    version = versions.new_version(spark, root)
    path = versions.version_path(root, version)
    accepted, breaks = F.col("reason").isNull(), F.col("broken_rule").isNotNull()
    sinks.write_table(lines.where(accepted & breaks).drop("reason"), f"{path}/quarantine")
    loaded = lines.where(~breaks)
    write_star(cleaning.clean_from_parsed(loaded), path, as_of)
    broken = [tuple(r) for r in audit_tables(star_tables(spark, path)).where("violations > 0").collect()]
    if broken:
        raise ValueError(f"the new star was not published, it breaks {broken}")
    versions.publish(spark, root, version)

    sale = accepted & ~breaks & ~F.col("is_cancelled")
    fates = lines.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted & breaks).alias("quarantined"),
        F.count_if(accepted & ~breaks).alias("loaded"),
        F.sum(F.when(sale, (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)"))).cast("decimal(38,4)").alias("revenue"),
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return (
        raw.groupBy("batch_file").agg(F.count(F.lit(1)).alias("lines")).join(fates, on="batch_file", how="left")
        .select(
            "batch_file", "lines", (F.col("lines") - F.coalesce("delivered", F.lit(0))).alias("redelivered"),
            count("rejected"), count("quarantined"), count("loaded"), "revenue",
        )
    )


# Equivalent DuckDB SQL of the account that publish_star returns.
PUBLISH_STAR_SQL = f"""
WITH delivered AS (SELECT file_line FROM ({cleaning.REDELIVERY_FREE_LINES_SQL}) d),
clean AS (SELECT * FROM ({cleaning.CLEAN_LINES_SQL}) c),
fates AS (
  SELECT l.batch_file, c.*,
    CASE WHEN d.file_line IS NULL THEN 'redelivered' WHEN c.file_line IS NULL THEN 'rejected'
      WHEN c.quantity IS NULL OR length(c.invoice_no) > 20 OR length(c.stock_code) > 20
        OR length(c.country) > 100 OR length(c.description) > 500 THEN 'quarantined'
      ELSE 'loaded' END AS fate
  FROM invoice_lines l LEFT JOIN delivered d USING (file_line) LEFT JOIN clean c ON c.file_line = l.file_line
)
SELECT batch_file, count(*) AS lines, count(*) FILTER (fate = 'redelivered') AS redelivered,
  count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'quarantined') AS quarantined,
  count(*) FILTER (fate = 'loaded') AS loaded,
  CAST(sum(quantity * unit_price) FILTER (fate = 'loaded' AND NOT is_cancelled) AS DECIMAL(38,4)) AS revenue
FROM fates GROUP BY batch_file
"""


def purge_inactive_customers(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, as_of: dt.date = AS_OF, months: int = 24
) -> DataFrame:
    """Remove the identity of customers without any line in the last ``months``, and return all raw lines.

    Their sales stay as anonymous ones, so no revenue figure changes. The lines
    and the score history without these customers are written below
    ``warehouse``, and the star with its scores is built again from the lines,
    all as one version.
    """
    root = warehouse or scratch_path(spark, "warehouse")
    raw = read_invoice_lines(spark, tables_dir)
    seen = materialize(customers.last_activity(raw), "last-activity")
    active = F.coalesce(F.col("last_day") >= F.add_months(F.lit(as_of), -months), F.lit(False))
    version = versions.new_version(spark, root)
    path = versions.version_path(root, version)
    lines = sinks.write_table(customers.without_identity(raw, seen.where(~active)), f"{path}/invoice_lines")
    history = read_rfm_history(spark, tables_dir).join(seen.where(active), on="customer_code", how="left_semi")
    sinks.write_table(history, f"{path}/rfm_history")
    write_star(materialize(cleaning.clean_lines(lines), "load-lines"), path, as_of)
    versions.publish(spark, root, version)
    return lines


def report_frames(s: dict[str, DataFrame], as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """The eight dashboard reports over a star, by view name."""
    fact, products, customers = s["fact_sales"], s["dim_product"], s["dim_customer"]
    return {
        "v_ca_daily": views.revenue_daily(fact),
        "v_ca_monthly": views.revenue_monthly(fact),
        "v_top_products": views.top_products(fact, products),
        "v_customer_type_monthly": views.customer_type_monthly(fact),
        "v_rfm_current": rfm.rfm_current(fact, customers, as_of),
        "v_cohort_retention": views.cohort_retention(fact),
        "v_ltv_cohort": views.cohort_ltv(fact),
        "v_kpis_summary": views.kpi_summary(fact, as_of),
    }


def register_views(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Register the eight report views for ad hoc SQL; return their row counts."""
    frames = report_frames(_unaugmented_star(spark, tables_dir, as_of), as_of)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}") for name in frames]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


EXPORTS = [
    ("kpis_summary", "v_kpis_summary", None),
    ("ca_monthly", "v_ca_monthly", None),
    ("ca_daily", "v_ca_daily", 365),
    ("top_products", "v_top_products", 50),
    ("rfm_current", "v_rfm_current", None),
    ("cohort_retention", "v_cohort_retention", None),
    ("ltv_cohort", "v_ltv_cohort", None),
    ("customer_type", "v_customer_type_monthly", None),
]


def export_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write the eight dashboard reports as ``NAME.csv`` (UTF-8 with BOM, header) and count their rows.

    Daily revenue keeps the newest 365 days and products the first 50 by rank
    (then code); earlier exports in ``out_dir`` are replaced.
    """
    root = out_dir or scratch_path(spark, "exports")
    counts = write_reports(report_frames(_unaugmented_star(spark, tables_dir, as_of), as_of), root)
    return spark.createDataFrame(counts, "export_name string, row_count bigint")


def write_reports(frames: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    """Write each report of ``EXPORTS`` as a file below ``root``; return names and row counts."""
    counts = []
    for export_name, view, cap in EXPORTS:
        df = frames[view]
        if export_name == "ca_daily":
            df = df.orderBy(F.desc("date_id")).limit(cap)
        elif export_name == "top_products":
            df = df.orderBy("revenue_rank", "stock_code").limit(cap)
        rows = sinks.write_csv_report(df, f"{root}/{export_name}.csv")
        log.info("exported %s: %d rows", export_name, rows)
        counts.append((export_name, rows))
    return counts


#: The amount column of each exported report, added up as a control total.
CONTROL_COLUMNS = {
    "kpis_summary": "total_revenue",
    "ca_monthly": "ca_month",
    "ca_daily": "ca_day",
    "top_products": "revenue",
    "rfm_current": "monetary",
    "ltv_cohort": "total_revenue",
}


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, out_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Refresh the dashboard end to end, and describe the published files.

    Lines that arrived again in a later file are dropped, the others are cleaned and
    loaded as the star, and the eight reports replace those of the last refresh
    in ``out_dir``. The row count and control total of each come from the file as
    written, so a cut or damaged file shows.
    """
    root, target = warehouse or scratch_path(spark, "warehouse"), out_dir or scratch_path(spark, "exports")
    load_star(cleaning.drop_redelivered(read_invoice_lines(spark, tables_dir)), root, as_of, augment_on=False)
    frames = report_frames(read_star(spark, root), as_of)
    write_reports(frames, target)
    described = []
    for name, view, _ in EXPORTS:
        fields = ", ".join(f"`{c}` string" for c in frames[view].columns)
        written = spark.read.schema(fields).option("header", True).option("multiLine", True).option("escape", '"').csv(f"{target}/{name}.csv")
        total = F.sum(F.col(CONTROL_COLUMNS[name]).cast("decimal(38,4)")) if name in CONTROL_COLUMNS else F.lit(None)
        described.append(
            written.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,4)").alias("control_total"))
            .select(F.lit(f"{name}.csv").alias("file_name"), "row_count", "control_total")
        )
    return reduce(DataFrame.unionByName, described)


# Incremental load -------------------------------------------------------------

_MARKS = "load_marks"
_PRICES_SCHEMA = "stock_code string, unit_price decimal(18,4), lines long, load_run int"
_PRODUCTS_SCHEMA = (
    "product_id long, stock_code string, description string, category string, unit_price decimal(19,5), "
    "is_active boolean, first_line long, run_id int"
)
_CUSTOMERS_SCHEMA = (
    "customer_code string, first_line long, country string, first_order_date date, segment string, is_active boolean, run_id int"
)
_FACTS_SCHEMA = (
    "file_line long, invoice_no string, date_id date, product_id long, customer_id string, quantity long, "
    "unit_price decimal(18,4), total_amount decimal(38,4), is_cancelled boolean, country string, load_run int, sale_month date"
)


def _committed_runs(spark: SparkSession, root: str) -> tuple[int, object]:
    marks = read_or_empty(spark, f"{root}/{_MARKS}", "high_mark_us long, run_id int")
    row = marks.agg(F.max("run_id"), F.max("high_mark_us")).first()
    return (row[0] or 0), row[1]


def _merged_products(spark: SparkSession, lines: DataFrame, root: str, run_id: int) -> DataFrame:
    """The product dimension after the lines of run ``run_id``.

    Counts of each code's prices are kept for every run, so the median of a
    code over all runs needs no earlier line. Only codes in ``lines`` are
    computed again.
    """
    prices = lines.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("lines"))
    sinks.write_table(prices, f"{root}/product_prices/load_run={run_id}")
    counted = read_or_empty(spark, f"{root}/product_prices", _PRICES_SCHEMA).where(F.col("load_run") <= run_id)
    batch = materialize(star.product_attributes(lines, with_price=False), "batch-products")
    touched = counted.join(batch.select("stock_code"), on="stock_code", how="left_semi")
    medians = group_medians(touched, "stock_code", "unit_price", "__median", count=F.col("lines"))
    batch = batch.join(medians, on="stock_code", how="left").select(
        "stock_code", "first_line", "description", "category", F.col("__median").cast("decimal(19,5)").alias("unit_price")
    )
    columns = ["product_id", "stock_code", "description", "category", "unit_price", "is_active", "first_line"]
    if run_id == 1:
        keyed = row_positions(batch, ["first_line"], "product_id")
        return keyed.withColumns({"product_id": F.col("product_id").cast("bigint"), "is_active": F.lit(True)}).select(*columns)

    known = read_or_empty(spark, f"{root}/dim_product", _PRODUCTS_SCHEMA).where(F.col("run_id") == run_id - 1).drop("run_id")
    again = batch.select("stock_code", F.struct("first_line", "description", "category", "unit_price").alias("__new"))
    earlier = F.col("__new.first_line") < F.col("first_line")
    text = {c: F.when(earlier, F.col(f"__new.{c}")).otherwise(F.col(c)) for c in ("description", "category")}
    price = F.when(F.col("__new").isNotNull(), F.col("__new.unit_price")).otherwise(F.col("unit_price"))
    updated = (
        known.join(again, on="stock_code", how="left")
        .withColumns({**text, "unit_price": price})
        .withColumn("first_line", F.least("first_line", "__new.first_line"))
        .select(*columns)
    )
    top = known.agg(F.max("product_id")).first()[0] or 0
    fresh = row_positions(batch.join(known.select("stock_code"), on="stock_code", how="left_anti"), ["first_line"], "__pos")
    fresh = fresh.withColumns({"product_id": (F.col("__pos") + F.lit(top)).cast("bigint"), "is_active": F.lit(True)})
    return updated.unionByName(fresh.select(*columns))


def incremental_load_run(spark: SparkSession, raw: DataFrame, root: str, up_to_us: int | None = None) -> bool:
    """Load the lines landed after the committed high mark (and up to ``up_to_us``).

    Marks are ``loaded_at`` in microseconds since the epoch, so no time zone
    is involved in storing or comparing them.

    Products keep the key of their first load; new codes get the next keys in
    order of first appearance. Their description, category and median price
    are those of all lines loaded so far. Customers keep the country of their smallest
    ``file_line`` and their earliest order over all runs. Facts are appended
    under ``load_run``; the mark is committed last. Returns False when there
    was nothing to load.
    """
    last_run, low = _committed_runs(spark, root)
    run_id = last_run + 1
    loaded, at = F.col("loaded_at"), lambda micros: F.timestamp_micros(F.lit(micros))
    batch = raw if low is None else raw.where(loaded > at(low))
    if up_to_us is not None:
        batch = batch.where(loaded <= at(up_to_us))
    high = batch.agg(F.max(F.unix_micros(loaded))).first()[0]
    if high is None:
        return False
    # no later than the mark, should lines land between the two reads
    lines = materialize(cleaning.clean_lines(batch.where(loaded <= at(high))), "increment-lines")

    dyn = {"partitionOverwriteMode": "dynamic"}
    prev_customers = None
    if last_run:
        prev_customers = read_or_empty(spark, f"{root}/dim_customer", _CUSTOMERS_SCHEMA).where(F.col("run_id") == last_run).drop("run_id")

    products = _merged_products(spark, lines, root, run_id)
    (
        products.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").options(**dyn)
        .partitionBy("run_id").parquet(f"{root}/dim_product")
    )
    products = read_or_empty(spark, f"{root}/dim_product", _PRODUCTS_SCHEMA).where(F.col("run_id") == run_id).drop("run_id")

    new_customers = star.customer_attributes(lines)
    if prev_customers is not None:
        known = prev_customers.select("customer_code", "first_line", "country", "first_order_date")
        new_customers = star.first_countries(known.unionByName(new_customers))
    customers = new_customers.withColumns({"segment": F.lit("Unknown"), "is_active": F.lit(True)})
    (
        customers.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").options(**dyn)
        .partitionBy("run_id").parquet(f"{root}/dim_customer")
    )

    # the run's whole folder is replaced, so nothing of a stopped attempt with other lines stays
    facts = sinks.with_month_partition(star.fact_sales(lines, products))
    sinks.write_table(facts, f"{root}/fact_sales/load_run={run_id}", partition_by=["sale_month"])

    commit_mark(spark, root, run_id, int(high))
    log.info("incremental run %d loaded up to %s", run_id, high)
    return True


def commit_mark(spark: SparkSession, root: str, run_id: int, high_mark_us: int) -> None:
    """Record run ``run_id`` as complete up to ``high_mark_us``; later runs start after it."""
    mark = spark.createDataFrame([(run_id, high_mark_us)], "run_id int, high_mark_us bigint")
    mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
        f"{root}/{_MARKS}"
    )


def committed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of committed runs only (a stopped run's partial output is ignored)."""
    last_run, _ = _committed_runs(spark, root)
    facts = read_or_empty(spark, f"{root}/fact_sales", _FACTS_SCHEMA)
    return facts.where(F.col("load_run") <= last_run).select(*star.FACT_COLUMNS)


def incremental_star_load(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, runs: int = 4
) -> DataFrame:
    """Load the whole table in ``runs`` arrival-ordered runs; return the fact table.

    Cut points are approximate quantiles of ``loaded_at`` (three numbers
    brought to the driver); the last run takes everything left.
    """
    root = warehouse or scratch_path(spark, "incremental")
    raw = read_invoice_lines(spark, tables_dir)
    probs = [i / runs for i in range(1, runs)]
    micros = raw.select(F.unix_micros("loaded_at").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    for cut in [*[int(m) for m in micros], None]:
        incremental_load_run(spark, raw, root, up_to_us=cut)
    return committed_facts(spark, root)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Full reload of the retail star schema.")
    parser.add_argument("--tables", required=True, help="folder holding invoice_lines.parquet")
    parser.add_argument("--warehouse", required=True, help="folder receiving the star tables")
    parser.add_argument("--as-of", default=str(AS_OF), help="analysis date, YYYY-MM-DD")
    parser.add_argument("--no-augment", action="store_true", help="do not add the synthetic recent sample")
    parser.add_argument("--months", type=int, default=18, help="months covered by the synthetic sample")
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("tillroll-star-load")
    facts = star_load(
        spark,
        args.tables,
        args.warehouse,
        dt.date.fromisoformat(args.as_of),
        augment_on=not args.no_augment,
        months=args.months,
        seed=args.seed,
    )
    log.info("fact rows written: %d", facts.count())


if __name__ == "__main__":
    main()
