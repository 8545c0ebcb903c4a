"""Load jobs: full reload, audit, exports, registered views and the incremental load."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duckdb_twin import assert_same_rows, duck
from tillroll.operators import cleaning, star
from tillroll.plans import jobs
from tillroll.sources.tables import read_invoice_lines


def test_star_load_writes_every_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="tillroll-star-")
    facts = jobs.star_load(spark, small_dir, root, augment_on=False)
    assert_same_rows(facts, duck(small_dir), star.SALES_FACT_SQL)
    s = jobs.read_star(spark, root)
    assert s["dim_date"].count() == 3 * 365
    segments = {r.segment for r in s["dim_customer"].select("segment").distinct().collect()}
    assert "Unknown" in segments or len(segments) > 1
    augmented = jobs.star_load(spark, small_dir, root)
    assert augmented.where("file_line < 0").count() > 0


def test_audit_counts_only_real_violations(spark, small_dir):
    rules = {r.rule: r.violations for r in jobs.audit_star(spark, small_dir).collect()}
    assert len(rules) == 12
    # Unreadable quantities are kept as NULL, which the declared NOT NULL rule flags.
    null_quantities = cleaning.clean_lines(read_invoice_lines(spark, small_dir)).where("quantity IS NULL").count()
    assert rules.pop("fact_not_null") == null_quantities
    assert all(v == 0 for v in rules.values()), rules


def test_exports_have_bom_header_and_caps(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tillroll-exports-")
    counts = {r.export_name: r.row_count for r in jobs.export_reports(spark, small_dir, out).collect()}
    assert counts["kpis_summary"] == 1 and counts["top_products"] <= 50 and counts["ca_daily"] <= 365
    for name, rows in counts.items():
        with open(f"{out}/{name}.csv", encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert sum(line.count("\ufeff") for line in lines) == 1
        assert lines[0].startswith("﻿")
        assert len(lines) - 1 == rows


def test_views_are_queryable_by_name(spark, small_dir):
    counts = {r.view_name: r.row_count for r in jobs.register_views(spark, small_dir).collect()}
    assert len(counts) == 8
    assert spark.sql("SELECT count(*) AS n FROM v_kpis_summary").first().n == 1
    assert spark.sql("SELECT count(*) AS n FROM v_ca_daily").first().n == counts["v_ca_daily"]


def _one_to_one(df, column):
    pairs = df.select("stock_code", column).distinct()
    return pairs.count() == pairs.select("stock_code").distinct().count() == pairs.select(column).distinct().count()


def test_incremental_load_survives_a_stopped_run(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="tillroll-incremental-")
    raw = read_invoice_lines(spark, small_dir)
    cuts = [int(x) for x in raw.selectExpr("cast(unix_micros(loaded_at) as double) t").approxQuantile("t", [0.3, 0.6], 0.0)]
    assert jobs.incremental_load_run(spark, raw, root, cuts[0])

    real_commit = jobs.commit_mark

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(jobs, "commit_mark", stop)
    with pytest.raises(RuntimeError):
        jobs.incremental_load_run(spark, raw, root, cuts[1])
    monkeypatch.setattr(jobs, "commit_mark", real_commit)
    assert jobs.incremental_load_run(spark, raw, root, cuts[1])
    assert jobs.incremental_load_run(spark, raw, root, None)
    assert not jobs.incremental_load_run(spark, raw, root, None)

    facts = jobs.committed_facts(spark, root)
    cols = [c for c in star.FACT_COLUMNS if c != "product_id"]
    sql = f"SELECT {', '.join(cols)} FROM ({star.SALES_FACT_SQL}) f"
    assert_same_rows(facts.select(*cols), duck(small_dir), sql)
    with_codes = facts.join(spark.read.parquet(f"{root}/dim_product").select("product_id", "stock_code").distinct(), "product_id")
    assert with_codes.count() == facts.count()
    assert _one_to_one(with_codes, "product_id")


def _made_up_lines(spark, rows):
    """Raw lines from (file_line, invoice, code, quantity, date, price, load time); all values are made up."""
    columns = (
        "file_line long, InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "UnitPrice string, CustomerID string, Country string, batch_file string, loaded_at timestamp"
    )
    full = [
        (i, inv, code, f"ITEM {code} {i}", qty, day, price, "17850", "France", "f1", dt.datetime.fromisoformat(at))
        for i, inv, code, qty, day, price, at in rows
    ]
    return spark.createDataFrame(full, columns)


def test_reload_with_fewer_months_leaves_no_old_rows(spark, tmp_path):
    rows = [(i, f"5{i}", "10001", "1", f"2023-0{i}-10 09:00:00", "2.00", "2023-09-01") for i in range(1, 6)]
    for count in (5, 2):
        tables = str(tmp_path / f"in{count}")
        _made_up_lines(spark, rows[:count]).write.parquet(f"{tables}/invoice_lines.parquet")
        jobs.star_load(spark, tables, str(tmp_path / "star"), augment_on=False)
    assert jobs.read_star(spark, str(tmp_path / "star"))["fact_sales"].count() == 2


def test_reload_over_fewer_years_replaces_the_calendar(spark, tmp_path):
    rows = [(1, "51", "10001", "1", "2023-01-10 09:00:00", "2.00", "2023-09-01")]
    _made_up_lines(spark, rows).write.parquet(str(tmp_path / "in/invoice_lines.parquet"))
    for as_of, days in ((dt.date(2025, 6, 30), 365 + 366 + 365), (dt.date(2023, 12, 31), 365)):
        jobs.star_load(spark, str(tmp_path / "in"), str(tmp_path / "star"), as_of, augment_on=False)
        assert jobs.read_star(spark, str(tmp_path / "star"))["dim_date"].count() == days


def test_published_star_accounts_for_every_line(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    account = jobs.publish_star(spark, small_dir, root)
    assert_same_rows(account, duck(small_dir), jobs.PUBLISH_STAR_SQL)
    loaded = account.agg({"loaded": "sum"}).first()[0]
    assert jobs.read_star(spark, root)["fact_sales"].count() == loaded

    # a load that fails its audit, or stops before it is published, changes nothing for readers
    bad = spark.createDataFrame([("fact_not_null", 3)], "rule string, violations long")
    with monkeypatch.context() as failing:
        failing.setattr(jobs, "audit_tables", lambda tables: bad)
        with pytest.raises(ValueError, match="fact_not_null"):
            jobs.publish_star(spark, small_dir, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.versions, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.star_load(spark, small_dir, root)
    assert jobs.read_star(spark, root)["fact_sales"].count() == loaded


def test_first_incremental_loads_without_sales_or_customers(spark, tmp_path):
    root = str(tmp_path / "star")
    lines = _made_up_lines(
        spark,
        [
            (1, "51", "10001", "1", "not a date", "2.00", "2023-02-01"),
            (2, "52", "10002", "1", "2023-02-10 09:00:00", "5.00", "2023-03-01"),
            (3, "53", "10001", "1", "2023-03-10 09:00:00", "4.00", "2023-04-01"),
        ],
    ).withColumn("CustomerID", F.when(F.col("file_line") == 3, F.col("CustomerID")))
    assert not jobs.incremental_load_run(spark, lines.limit(0), root)
    assert jobs.committed_facts(spark, root).count() == 0
    for day in ("2023-02-01", "2023-03-01", "2023-04-01"):
        cut = int(dt.datetime.fromisoformat(f"{day}T12:00:00+00:00").timestamp() * 1e6)
        assert jobs.incremental_load_run(spark, lines, root, cut)
    facts = {r.file_line: (r.product_id, r.customer_id) for r in jobs.committed_facts(spark, root).collect()}
    assert facts == {2: (1, None), 3: (2, "17850")}


def test_stopped_run_redone_with_fewer_lines_counts_each_line_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    raw = _made_up_lines(
        spark,
        [
            (1, "51", "10001", "1", "2023-01-10 09:00:00", "2.00", "2023-02-01"),
            (4, "52", "10002", "1", "2023-02-10 09:00:00", "5.00", "2023-03-01"),
            (2, "53", "10001", "1", "2023-03-10 09:00:00", "4.00", "2023-04-01"),
            (3, "54", "10002", "1", "2023-04-10 09:00:00", "7.00", "2023-05-01"),
        ],
    )
    cut = lambda day: int(dt.datetime.fromisoformat(f"{day}T12:00:00+00:00").timestamp() * 1e6)
    assert jobs.incremental_load_run(spark, raw, root, cut("2023-02-01"))
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "commit_mark", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_load_run(spark, raw, root, cut("2023-05-01"))
    assert jobs.incremental_load_run(spark, raw, root, cut("2023-03-01"))
    assert jobs.incremental_load_run(spark, raw, root)
    assert sorted(r.file_line for r in jobs.committed_facts(spark, root).collect()) == [1, 2, 3, 4]
    last = spark.read.parquet(f"{root}/dim_product").orderBy("run_id", ascending=False).limit(2).collect()
    found = {r.stock_code: (float(r.unit_price), r.description) for r in last}
    assert found == {"10001": (3.0, "ITEM 10001 1"), "10002": (6.0, "ITEM 10002 3")}


def test_dashboard_refresh_replaces_its_files(spark, small_dir, tmp_path):
    warehouse, out = str(tmp_path / "star"), tmp_path / "reports"
    first = jobs.dashboard_refresh(spark, small_dir, warehouse, str(out)).collect()
    again = {r.file_name: r for r in jobs.dashboard_refresh(spark, small_dir, warehouse, str(out)).collect()}
    assert {r.file_name: r for r in first} == again
    assert sorted(p.name for p in out.iterdir() if p.suffix == ".csv") == sorted(again)
    assert again["kpis_summary.csv"].control_total == again["ca_monthly.csv"].control_total
    assert again["customer_type.csv"].control_total is None


def test_stopped_export_leaves_the_old_report(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "report.csv")
    # made-up texts that need quotes, in an order that must stay
    rows = [(9 - i, text) for i, text in enumerate(["a,b", 'say "so"', "two\nlines", " blank ", "É"])]
    report = spark.createDataFrame(rows, "n int, text string").repartition(3).orderBy(F.desc("n"))
    assert jobs.sinks.write_csv_report(report, path) == 5
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.sinks, "replace_file", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.sinks.write_csv_report(report.limit(1), path)
    with open(path, encoding="utf-8-sig", newline="") as file:
        assert list(csv.reader(file)) == [["n", "text"], *([str(n), text] for n, text in rows)]
    assert jobs.sinks.write_csv_report(report.limit(0), path) == 0
    with open(path, encoding="utf-8-sig") as file:
        assert file.read() == "n,text\n"


def test_an_increment_is_written_only_once_cleaned(spark, small_dir, tmp_path, monkeypatch):
    written, write = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, name: written.append(df.columns) or write(df, name))
    assert jobs.incremental_load_run(spark, read_invoice_lines(spark, small_dir), str(tmp_path / "star"))
    assert cleaning.CLEAN_COLUMNS in written and not any("InvoiceNo" in columns for columns in written)
