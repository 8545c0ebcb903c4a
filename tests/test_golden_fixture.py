"""End to end on twenty hand-written export lines with known results.

The lines are made up for this test: seven break one cleaning rule each, and
the rest exercise first-line attributes, the line-based new-customer count,
the latest-earlier-year comparison, both score directions, cohorts and the
dashboard's blank rules. Analysis date 2012-12-10, no augmentation.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, measures, rfm, star, views
from tillroll.sources.csv_exports import read_export_csv

AS_OF = dt.date(2012, 12, 10)

LINES = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,10001,GLASS HEART,2,12/1/2010 8:26,5.00,101.0,France
1001,10002,JUMBO BAG SET,1,12/1/2010 8:26,10.00,101.0,France
1001,10003A,CARDBOARD TRAY,4,12/1/2010 8:26,2.50,101.0,France
1002,10001,heart v2,1,12/15/2010 9:00,6.00,102,Spain
C1003,10002,JUMBO BAG SET,-1,12/20/2010 10:00,10.00,103,Italy
1004,10002,JUMBO BAG SET,3,1/5/2011 11:00,12.00,103,Italy
1005,10001,GLASS HEART,4,1/20/2011 12:00,5.00,101,Belgium
1006,POST,POSTAGE,1,1/20/2011 12:30,18.00,,France
1007,10004,,-2,3/2/2011 9:15,1.50,102,Spain
1008,10003A,CARDBOARD TRAY,10,3/10/2011 14:00,2.50,104,Norway
1009,10001,GLASS HEART,8,12/5/2012 10:00,7.00,105,Poland
1010,10002,JUMBO BAG SET,2,12/9/2012 16:00,9.00,101,France
1011,10004,VINTAGE CLOCK,2,12/9/2012 17:00,9.00,0,France
,10001,GLASS HEART,1,1/3/2011 9:00,5.00,101,France
1012,,GLASS HEART,1,1/3/2011 9:00,5.00,101,France
1013,10001,GLASS HEART,1,not a date,5.00,101,France
1014,10001,GLASS HEART,1,1/3/2011 9:00,0,101,France
1015,10001,GLASS HEART,1,1/3/2011 9:00,abc,101,France
1016,M,Manual,1,1/3/2011 9:00,5.00,101,France
1017,gift_01,Voucher,1,1/3/2011 9:00,5.00,101,France
"""


@pytest.fixture(scope="module")
def star_tables(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-golden-")
    with open(os.path.join(folder, "pos_golden.csv"), "w", encoding="latin-1") as fh:
        fh.write(LINES)
    raw = read_export_csv(spark, folder)
    lines = cleaning.clean_lines(raw)
    products = star.dim_product(lines)
    fact = star.fact_sales(lines, products)
    customers = star.dim_customer(lines)
    return raw, lines, products, fact, customers


def test_cleaning_keeps_thirteen(star_tables):
    raw, lines, *_ = star_tables
    counts = cleaning.cleaning_counts(raw).first()
    assert (counts.rows_read, counts.rows_removed, counts.rows_kept, counts.cancelled_lines) == (20, 7, 13, 1)


def test_products(star_tables):
    _, _, products, fact, _ = star_tables
    dims = {r.stock_code: r for r in products.collect()}
    assert {c: (d.product_id, d.category, d.unit_price) for c, d in dims.items()} == {
        "10001": (1, "Home & Decoration", Decimal("5.50000")),
        "10002": (2, "Sets & Bundles", Decimal("10.00000")),
        "10003A": (3, "Stationery", Decimal("2.50000")),
        "POST": (4, "Other", Decimal("18.00000")),
        "10004": (5, "Uncategorized", Decimal("5.25000")),
    }
    top = [(r.stock_code, float(r.revenue), r.units_sold, r.nb_orders, r.revenue_rank) for r in views.top_products(fact, products).collect()]
    assert top == [
        ("10001", 92.0, 15, 4, 1),
        ("10002", 64.0, 6, 3, 2),
        ("10003A", 35.0, 14, 2, 3),
        ("10004", 18.0, 2, 1, 4),
        ("POST", 18.0, 1, 1, 4),
    ]


def test_summary_and_months(star_tables):
    *_, fact, _ = star_tables
    k = views.kpi_summary(fact, AS_OF).first()
    assert (float(k.total_revenue), float(k.revenue_current_month), k.total_orders, k.total_customers) == (224, 92, 10, 5)
    assert (k.avg_basket, k.distinct_products, k.avg_revenue_per_customer) == (22.4, 5, 44.8)
    months = {(r.year, r.month_number): r for r in views.revenue_monthly(fact).collect()}
    assert float(months[(2012, 12)].ca_same_month_n1) == 36 and months[(2012, 12)].pct_vs_n1 == 155.56
    assert months[(2011, 1)].ca_same_month_n1 is None
    types = {(r.year, r.month_number): r for r in views.customer_type_monthly(fact).collect()}
    assert (types[(2010, 12)].new_customers, types[(2010, 12)].returning_customers) == (4, -2)
    assert types[(2010, 12)].new_customers_distinct == 2


def test_customers_and_scores(star_tables):
    *_, fact, customers = star_tables
    dims = {r.customer_code: (r.country, str(r.first_order_date)) for r in customers.collect()}
    assert dims["103"] == ("Italy", "2010-12-20") and dims["101"] == ("France", "2010-12-01")
    snap = {r.customer_code: r for r in rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(fact, AS_OF)), AS_OF).collect()}
    assert {c: (s.r_score, s.f_score, s.m_score, s.rfm_segment) for c, s in snap.items()} == {
        "101": (5, 5, 5, "Champions"),
        "102": (2, 4, 1, "At Risk"),
        "103": (1, 1, 3, "Needs Attention"),
        "104": (3, 2, 2, "Needs Attention"),
        "105": (4, 3, 4, "Loyal Customers"),
    }
    view = {r.customer_code: r for r in rfm.rfm_current(fact, customers, AS_OF).collect()}
    assert {c: (v.r_score, v.f_score, v.m_score, v.rfm_segment) for c, v in view.items()} == {
        "101": (1, 1, 1, "Hibernating"),
        "102": (4, 2, 5, "Recent Customers"),
        "103": (5, 3, 3, "Loyal Customers"),
        "104": (3, 4, 4, "Loyal Customers"),
        "105": (2, 5, 2, "At Risk"),
    }
    share = rfm.champion_share(rfm.rfm_snapshot(rfm.rfm_scores(rfm.rfm_base(fact, AS_OF)), AS_OF)).first()
    assert share.champion_share == 0.2


def test_cohorts(star_tables):
    *_, fact, _ = star_tables
    ret = {(str(r.cohort_month), r.month_number): r.retention_rate for r in views.cohort_retention(fact).collect()}
    assert ret[("2010-12-01", 0)] == 100.0
    assert [ret[("2010-12-01", m)] for m in (1, 3, 24)] == [50.0, 50.0, 50.0]
    ltv = {str(r.cohort_month): r for r in views.cohort_ltv(fact).collect()}
    first = ltv["2010-12-01"]
    assert (first.nb_customers, float(first.total_revenue), first.avg_ltv, first.avg_order_value) == (2, 71.0, 35.5, 10.14)
    assert (first.avg_orders_per_customer, first.orders_per_customer_exact) == (2, 2.5)


def test_monthly_measures_and_blanks(star_tables):
    *_, fact, _ = star_tables
    board = {str(r.month): r for r in measures.monthly_board(fact, AS_OF).collect()}
    assert len(board) == 36
    assert board["2011-01-01"].revenue_mom == pytest.approx(38 / 36)
    assert board["2011-02-01"].revenue_mom == -1.0
    assert board["2011-03-01"].revenue_mom is None and board["2011-03-01"].trend_icon == "▲"
    assert board["2011-12-01"].revenue_yoy == pytest.approx(60 / 36)
    assert board["2012-12-01"].revenue_yoy is None
    active = measures.active_customers(fact, AS_OF).first()
    assert (active.active_customers, active.identified_customers) == (3, 2)
    assert fact.where(F.col("is_cancelled")).count() == 1
