"""Attributes of products and customers, taken from their first lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import star

DAY = dt.datetime(2022, 5, 1, 12)


@pytest.fixture()
def lines(spark, tmp_path):
    # made-up lines, later ones first: (line, code, description, category, customer, country, days after DAY)
    rows = [
        (9, "10001", "MUG", "Home", "7", "France", 0),
        (4, "10001", None, "Other", "7", None, 3),
        (6, "10001", "MUG", "Home", None, "Spain", -9),
        (5, "10002", "BAG", "Bags", "8", "Spain", 1),
        (8, "10002", "RED BAG", "Bags", "8", "France", 0),
    ]
    columns = "file_line long, stock_code string, description string, category string, customer_id string, country string, invoice_date timestamp_ntz"
    table = spark.createDataFrame([(*r[:6], DAY + dt.timedelta(days=r[6])) for r in rows], columns)
    table.write.parquet(str(tmp_path / "lines"))
    return spark.read.parquet(str(tmp_path / "lines"))


def test_first_line_gives_the_attributes_even_without_text(lines):
    products = {tuple(r) for r in star.product_attributes(lines, with_price=False).collect()}
    assert products == {("10001", 4, None, "Other"), ("10002", 5, "BAG", "Bags")}
    customers = {tuple(r)[:3] for r in star.dim_customer(lines).collect()}
    assert customers == {("7", None, DAY.date()), ("8", "Spain", DAY.date())}


@pytest.mark.parametrize("build", [lambda t: star.product_attributes(t, with_price=False), star.dim_customer])
def test_lines_are_not_sorted_for_their_attributes(lines, build):
    plan = build(lines)._jdf.queryExecution().sparkPlan().toString().splitlines()
    nearest_to_the_lines = [step for step in plan if "Aggregate(" in step][-1]
    assert "HashAggregate(" in nearest_to_the_lines
