"""Reading Latin-1 CSV exports: header spellings, quoting, file order."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tillroll.operators import cleaning
from tillroll.sources import csv_exports
from tillroll.sources.csv_exports import NULL_TOKENS, read_csv_records, read_export_csv

# Made-up export files: odd header spellings, accents, commas and doubled
# quotes inside quoted text, an 'NA' quantity and a float-formatted customer.
FIRST = (
    " invoice no ,StockCode,DESCRIPTION,Quantity,Invoice_Date,UnitPrice,CustomerID,Country\n"
    '536365,85123A,"WHITE HANGING HEART, ""T-LIGHT"" HOLDER",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n'
    "536365,71053,CRÈME METAL LANTERN,NA,12/1/2010 8:26,3.39,17850.0,France\n"
)
SECOND = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "C536379,D1,Discount,-1,12/1/2010 9:41,27.50,14527,United Kingdom\n"
    "536380,22086,PAPER CHAIN KIT 50'S CHRISTMAS,48,2010-12-01 09:41:00,2.55,,Norway \n"
)


def test_exports_read_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    for name, text in (("pos_20101201_00.csv", FIRST), ("pos_20101201_01.csv", SECOND)):
        with open(os.path.join(folder, name), "w", encoding="latin-1") as fh:
            fh.write(text)
    raw = read_export_csv(spark, folder)
    rows = raw.orderBy("file_line").collect()
    assert [r.file_line for r in rows] == [1, 2, 3, 4]
    assert [r.batch_file for r in rows] == ["pos_20101201_00.csv"] * 2 + ["pos_20101201_01.csv"] * 2
    assert rows[0].Description == 'WHITE HANGING HEART, "T-LIGHT" HOLDER'
    assert rows[1].Description == "CRÈME METAL LANTERN" and rows[1].Quantity == "NA"
    assert rows[3].Country == "Norway "
    clean = {r.file_line: r for r in cleaning.clean_lines(raw).collect()}
    assert sorted(clean) == [1, 2, 4]  # D1 fails the stock code rule
    assert clean[1].customer_id == "17850" and clean[1].category == "Gifts"
    assert clean[2].quantity is None and clean[2].category == "Home & Decoration"
    assert clean[4].customer_id is None and clean[4].category == "Seasonal"


def test_files_with_own_headers_line_breaks_and_null_tokens(spark):
    # made-up files: reversed columns, a line break and quotes inside a value, missing values
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    texts = {
        "a.csv": 'country,customerid,description,invoiceno\nNorway,NA,"TWO\nLINES, ""SO""",1\n,,"",2\n',
        "b.csv": "InvoiceNo,Shop,Description\n3,x,None\n",
        "c.csv": "InvoiceNo,Description\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as fh:
            fh.write(text)
    found = read_csv_records(spark, folder, null_tokens=NULL_TOKENS).orderBy("batch_file", "record_no").collect()
    assert [(r.batch_file, r.record_no, r.InvoiceNo, r.Description, r.CustomerID, r.Country) for r in found] == [
        ("a.csv", 1, "1", 'TWO\nLINES, "SO"', None, "Norway"),
        ("a.csv", 2, "2", None, None, None),
        ("b.csv", 1, "3", None, None, None),
    ]
    with pytest.raises(AnalysisException):
        read_csv_records(spark, os.path.join(folder, "missing"))


def test_one_file_read_by_many_tasks(spark, tmp_path):
    # made-up values with line breaks, quotes and blank lines, in more columns than an export needs
    rng = random.Random(4)
    names = [f"Extra {i}" for i in range(90)] + ["Description", "InvoiceNo"]
    value = lambda: "".join(rng.choice(['"', "\n", ",", "\r\n", "é", " ", "word", "\n\n"]) for _ in range(rng.randint(0, 9)))
    rows = [[*[""] * 88, value(), value(), value(), str(i)] for i in range(2000)]
    with open(tmp_path / "big.csv", "w", encoding="latin-1", newline="") as file:
        writer = csv.writer(file, lineterminator="\r\n")
        writer.writerow(names)
        for row in rows:
            writer.writerow(row)
            file.write(rng.choice(["", "", "\r\n", "\n"]))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = read_csv_records(spark, str(tmp_path)).orderBy("record_no").collect()
    finally:
        for key, setting in before.items():
            spark.conf.set(key, setting)
    assert [(r.record_no, r.InvoiceNo, r.Description or "") for r in found] == [(i + 1, row[-1], row[-2]) for i, row in enumerate(rows)]


def test_lines_are_counted_where_they_are_read(spark, tmp_path, monkeypatch):
    plans, write = {}, csv_exports.materialize

    def noting(df, name, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name, **options)

    monkeypatch.setattr(csv_exports, "materialize", noting)
    (tmp_path / "a.csv").write_text(SECOND, encoding="latin-1")
    assert read_csv_records(spark, str(tmp_path)).count() == 2
    assert "Exchange" not in plans["csv-lines"] and "csv-records" not in plans
