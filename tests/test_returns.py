"""Returns traced to sales, against a count of single units and on the invoice lines."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.returns import allocate_returns
from tillroll.plans import retail

LINES = "file_line long, customer_id string, stock_code string, quantity int, invoice_date timestamp, unit_price string, is_cancelled boolean"


def unit_by_unit(rows):
    """Every returned unit takes the top of a pile of single sold units."""
    piles, taken = collections.defaultdict(list), collections.Counter()
    for line, customer, code, quantity, time, _, cancelled in sorted(rows, key=lambda r: (r[4], r[0])):
        if customer is None:
            continue
        pile = piles[customer, code]
        if not cancelled and quantity > 0:
            pile += [(line, time)] * quantity
        elif cancelled:
            for _ in range(-quantity):
                sale, sold = pile.pop() if pile else (None, None)
                taken[line, sale, None if sale is None else (time.date() - sold.date()).days] += 1
    return taken


def test_returns_take_the_latest_open_sales(spark):
    rng = random.Random(5)
    rows = []
    for line in range(600):
        cancelled = rng.random() < 0.4
        quantity = rng.randint(-6, 0) if cancelled else rng.randint(-1, 6)
        time = dt.datetime(2023, 1, 1) + dt.timedelta(hours=9 * rng.randint(0, 60))
        rows.append((line, rng.choice(["1", "2", None]), rng.choice(["a", "A", "b"]), quantity, time, "1.25", cancelled))
    got = allocate_returns(spark.createDataFrame(rows, LINES)).collect()
    assert {(r.return_line, r.sale_line, r.days_to_return): r.units for r in got} == dict(unit_by_unit(rows))
    assert all(float(r.refund) == 1.25 * r.units for r in got)


def test_no_returns_give_no_rows(spark):
    assert allocate_returns(spark.createDataFrame([], LINES)).count() == 0


def test_units_add_up_on_the_invoice_lines(spark, small_dir):
    found = retail.return_allocation(spark, small_dir)
    lines = retail.clean_invoice_lines(spark, small_dir).select("file_line", "quantity")
    back = found.groupBy("return_line").agg(F.sum("units").alias("units")).join(lines, F.col("return_line") == F.col("file_line"))
    given = found.groupBy("sale_line").agg(F.sum("units").alias("units")).join(lines, F.col("sale_line") == F.col("file_line"))
    assert back.count() > 0 and back.where("units != -quantity").count() == 0
    assert given.where("units > quantity").count() == 0
