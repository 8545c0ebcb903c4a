"""Parsing and cleaning rules on hand-built lines, plus laws on the real tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd
from pyspark.sql import functions as F

from duckdb_twin import assert_same_rows, duck
from tillroll.functions.parsing import parse_sale_time
from tillroll.operators import cleaning
from tillroll.sources.tables import EXPORT_COLUMNS, INVOICE_LINES_SCHEMA, read_invoice_lines

LOADED = dt.datetime(2022, 1, 3, 2, 0, 0)


def _lines(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        values = dict(zip(EXPORT_COLUMNS, r[:8]))
        batch = r[8] if len(r) > 8 else "pos_20220103_00.csv"
        full.append((i, *[values[c] for c in EXPORT_COLUMNS], batch, LOADED))
    return spark.createDataFrame(full, INVOICE_LINES_SCHEMA)


# Made-up export lines covering every parsing rule and each rejection reason.
ODD_ROWS = [
    ("1001", "10001", "GLASS HEART", "2", "12/1/2021 8:26", "5.00", "101.0", "France"),
    ("1002", "10002", "jumbo bag set", " 3 ", "2021-12-15 09:00:00", "1.875", "102", "Spain "),
    ("C1003", "10003A", "CARDBOARD TRAY", "-1", "1/5/2022 11:00:07", "0.001", "0", "Italy"),
    ("1004", "85123a", None, "2.0", "2/28/2022 9:00", "12.50", "", None),
    ("1005", "POST", "Voucher, \"gift\" É", "1.5", "3/1/2022 10:00", "3", None, "France"),
    ("1006", "10004", "vintage clock", "twelve", "3/2/2022 10:00", "4.00", "abc", "France"),
    (None, "10001", "GLASS HEART", "1", "1/3/2022 9:00", "5.00", "101", "France"),
    ("1008", None, "GLASS HEART", "1", "1/3/2022 9:00", "5.00", "101", "France"),
    ("1009", "10001", "GLASS HEART", "1", "2022-02-30 09:00:00", "5.00", "101", "France"),
    ("1010", "10001", "GLASS HEART", "1", "not a date", "5.00", "101", "France"),
    ("1011", "10001", "GLASS HEART", "1", "1/3/2022 9:00", "0", "101", "France"),
    ("1012", "10001", "GLASS HEART", "1", "1/3/2022 9:00", "1,95", "101", "France"),
    ("1013", "10001", "GLASS HEART", "1", "1/3/2022 9:00", "NaN", "101", "France"),
    ("1014", "D1", "Discount", "1", "1/3/2022 9:00", "5.00", "101", "France"),
    ("1015", "gift_01", "Voucher", "1", "1/3/2022 9:00", "5.00", "101", "France"),
    ("1016", "10001", "GLASS HEART", "1", "", "5.00", "101", "France"),
]


def test_parsing_and_rejection_reasons(spark):
    raw = _lines(spark, ODD_ROWS)
    clean = {r.file_line: r for r in cleaning.clean_lines(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 6]
    assert clean[1].invoice_date == dt.datetime(2021, 12, 1, 8, 26)
    assert clean[1].customer_id == "101" and clean[1].category == "Home & Decoration"
    assert clean[2].quantity == 3 and clean[2].unit_price == decimal.Decimal("1.8750")
    assert clean[2].country == "Spain " and clean[2].category == "Sets & Bundles"  # SET outranks BAG
    assert clean[3].is_cancelled and clean[3].customer_id is None and clean[3].category == "Stationery"
    assert clean[3].invoice_date == dt.datetime(2022, 1, 5, 11, 0, 7)
    assert clean[4].quantity == 2 and clean[4].category == "Uncategorized" and clean[4].customer_id is None
    assert clean[5].quantity is None and clean[5].customer_id is None and clean[5].category == "Other"
    assert clean[6].quantity is None and clean[6].customer_id is None and clean[6].category == "Collectibles"
    reasons = {r.file_line: r.reason for r in cleaning.rejected_lines(raw).collect()}
    assert reasons == {
        7: "missing_invoice_no",
        8: "missing_stock_code",
        9: "bad_date",
        10: "bad_date",
        11: "bad_price",
        12: "bad_price",
        13: "bad_price",
        14: "bad_stock_code",
        15: "bad_stock_code",
        16: "bad_date",
    }
    counts = cleaning.cleaning_counts(raw).first()
    assert (counts.rows_read, counts.rows_removed, counts.rows_kept, counts.cancelled_lines) == (16, 10, 6, 1)


def test_every_line_is_kept_or_rejected_once(spark, small_dir):
    raw = read_invoice_lines(spark, small_dir)
    kept = cleaning.clean_lines(raw).select("file_line")
    rejected = cleaning.rejected_lines(raw).select("file_line")
    both = kept.unionByName(rejected)
    assert both.count() == raw.count() == both.distinct().count()


def test_clean_lines_match_equivalent_sql(spark, small_dir):
    assert_same_rows(cleaning.clean_lines(read_invoice_lines(spark, small_dir)), duck(small_dir), cleaning.CLEAN_LINES_SQL)


def _brute_force_redelivery(pdf: pd.DataFrame) -> set[int]:
    keep = set()
    for _, a in pdf.iterrows():
        dropped = False
        for _, b in pdf.iterrows():
            same = all((a[c] == b[c]) or (pd.isna(a[c]) and pd.isna(b[c])) for c in EXPORT_COLUMNS)
            if same and b.file_line < a.file_line and b.batch_file != a.batch_file:
                dropped = True
                break
        if not dropped:
            keep.add(int(a.file_line))
    return keep


def test_redelivered_lines_match_brute_force(spark):
    line = ("2001", "10001", "GLASS HEART", "2", "1/3/2022 9:00", "5.00", None, "France")
    other = ("2002", "10002", "BAG", "1", "1/3/2022 9:00", "2.00", "7", "France")
    rows = [
        (*line, "pos_a.csv"),
        (*line, "pos_a.csv"),  # genuine repeat in the same file: kept
        (*other, "pos_a.csv"),
        (*line, "resend_pos_a.csv"),  # re-sent copy: dropped
        (*other, "resend_pos_a.csv"),
        (*line, "pos_a.csv"),  # same file again, after a copy from another file: dropped
        (*other[:6], "7", "France ", "pos_b.csv"),  # trailing blank: a different line, kept
    ]
    raw = _lines(spark, rows)
    got = {r.file_line for r in cleaning.drop_redelivered(raw).collect()}
    assert got == _brute_force_redelivery(raw.toPandas()) == {1, 2, 3, 7}


def test_redelivered_lines_law(spark, small_dir):
    out = cleaning.drop_redelivered(read_invoice_lines(spark, small_dir))
    per_line = out.groupBy(*EXPORT_COLUMNS).agg(F.count_distinct("batch_file").alias("files"))
    assert per_line.where(F.col("files") > 1).count() == 0
    assert_same_rows(out, duck(small_dir), cleaning.REDELIVERY_FREE_LINES_SQL)


def test_sale_times_are_read_without_compiling_a_pattern_for_each_line(spark):
    # made-up texts, impossible dates and clock times among them
    texts = {
        "1/2/2022 8:05": "2022-01-02 08:05:00", "12/31/2022 23:59:59": "2022-12-31 23:59:59", "2022-02-28 09:00:00": "2022-02-28 09:00:00",
        "02/09/0004 7:00": "0004-02-09 07:00:00", "2/30/2022 9:00": None, "13/1/2022 9:00": None, "1/2/2022 24:00": None, "1/2/2022 9:60": None,
        "1/2/2022 9:00:60": None, "2022-02-30 09:00:00": None, "2022-02-28": None, "2022-02-28T09:00:00": None, "1/2/2022": None, "": None, "not a date": None,
    }
    read = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_sale_time(F.col("text")).cast("string").alias("time"))
    assert {r.text: r.time for r in read.collect()} == texts
    assert "split(" not in read._jdf.queryExecution().optimizedPlan().toString()
