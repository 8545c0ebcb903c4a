"""Dashboard measures evaluated on a dense calendar grid.

Each measure of the dashboard is a column of one table with a row per
calendar month (or day): one grouped aggregate over the facts feeds every
measure, and period shifts (previous month, same month last year, running
year-to-date) are windows over the dense grid, which has one row per month
of the calendar and so stays a few hundred rows however large the facts are.
Months without sales keep their row, so shifts never skip a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import fraction
from tillroll.operators.star import DEFAULT_AS_OF
from tillroll.operators.views import MONEY, sales
from tillroll.session import materialize

TREND_UP = "#22C55E"
TREND_DOWN = "#EF4444"
ICON_UP = "▲"
ICON_DOWN = "▼"


def _year_bounds(periods: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    # One row: 1 January of the first period's year and the last year covering
    # both the periods and ``as_of`` (``as_of``'s year alone when there are none).
    b = periods.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    first = F.coalesce(F.year("lo"), F.lit(as_of.year))
    last = F.greatest(F.coalesce(F.year("hi"), F.lit(as_of.year)), F.lit(as_of.year))
    return b.select(F.make_date(first, F.lit(1), F.lit(1)).alias("lo"), last.alias("last_year"))


def covering_months(periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF, col: str = "month") -> DataFrame:
    """Every month of the whole years covering ``periods[col]`` and ``as_of``.

    Built from a small aggregate inside the plan: no value goes through the
    driver, and the aggregate's shuffle is reused by the join that follows.
    """
    b = _year_bounds(periods, col, as_of)
    hi = F.make_date(F.col("last_year"), F.lit(12), F.lit(1))
    return b.select(F.explode(F.sequence(F.col("lo"), hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def covering_days(periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF, col: str = "date_id") -> DataFrame:
    """Every day of the whole years covering ``periods[col]`` and ``as_of``."""
    b = _year_bounds(periods, col, as_of)
    hi = F.make_date(F.col("last_year"), F.lit(12), F.lit(31))
    return b.select(F.explode(F.sequence(F.col("lo"), hi, F.expr("INTERVAL 1 DAY"))).alias("date_id"))


def change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev with the dashboard's blank rules.

    NULL when ``prev`` is NULL or 0; -1 when only ``cur`` is NULL (a blank
    counts as 0).
    """
    c, p = cur.cast("double"), prev.cast("double")
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(
        (F.coalesce(c, F.lit(0.0)) - p) / p
    )


#: Base aggregates behind the measures that need more than revenue.
_NEEDS = {
    "revenue_all_lines": {"revenue_all_lines"},
    "orders": {"orders"},
    "avg_basket": {"revenue", "orders"},
    "avg_basket_prev_month": {"revenue", "orders"},
    "customers": {"customers"},
    "revenue_per_customer": {"revenue", "customers"},
    "products": {"products"},
    "non_cancelled_share": {"all_lines", "sale_lines"},
}


def monthly_aggregates(fact: DataFrame, product_col: str = "product_id", measures: list[str] | None = None) -> DataFrame:
    """Per month with facts: the base aggregates that ``measures`` use (all by default).

    Revenue over sales and over all lines, distinct orders, identified
    customers and positively sold products over sales, and line counts. Those
    not needed are NULL, so a plain sum never pays for a distinct count.
    """
    s = ~F.col("is_cancelled")
    base = {
        "revenue": F.sum(F.when(s, F.col("total_amount"))).cast(MONEY),
        "revenue_all_lines": F.sum("total_amount").cast(MONEY),
        "orders": F.count_distinct(F.when(s, F.col("invoice_no"))),
        "customers": F.count_distinct(F.when(s, F.col("customer_id"))),
        "products": F.count_distinct(F.when(s & (F.col("quantity") > 0), F.col(product_col))),
        "all_lines": F.count(F.lit(1)),
        "sale_lines": F.count_if(s),
    }
    needed = set(base) if measures is None else set().union(*(_NEEDS.get(m, {"revenue"}) for m in measures))
    agg = fact.groupBy(F.trunc("date_id", "month").alias("month")).agg(*(base[k].alias(k) for k in base if k in needed))
    blank = {k: F.lit(None).cast(MONEY if k.startswith("revenue") else "bigint") for k in base if k not in needed}
    return agg.withColumns(blank) if blank else agg


def monthly_board(
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    product_col: str = "product_id",
    measures: list[str] | None = None,
) -> DataFrame:
    """Monthly dashboard measures, one row per month of the calendar.

    The calendar covers whole years around the facts' months and ``as_of``.
    With ``measures``, only those columns are meaningful, and only what they
    need is computed.
    """
    # One row per month: written once, then read by the grid and the join.
    agg = materialize(monthly_aggregates(fact, product_col, measures), "monthly-aggregates")
    grid = covering_months(agg, as_of).join(F.broadcast(agg), on="month", how="left")
    by_month = Window.orderBy("month")
    ytd_w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    g = grid.select(
        "month",
        "revenue",
        "revenue_all_lines",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.col("all_lines"), F.lit(0)).cast("bigint").alias("all_lines"),
        F.coalesce(F.col("sale_lines"), F.lit(0)).cast("bigint").alias("sale_lines"),
    )
    g = g.withColumn("revenue_ytd", F.sum("revenue").over(ytd_w).cast(MONEY))
    g = g.withColumn("avg_basket", F.when(F.col("orders") > 0, fraction(F.col("revenue"), F.col("orders"))))
    g = g.withColumns(
        {
            "revenue_prev_month": F.lag("revenue", 1).over(by_month),
            "revenue_prev_year": F.lag("revenue", 12).over(by_month),
            "revenue_ytd_prev_year": F.lag("revenue_ytd", 12).over(by_month),
            "avg_basket_prev_month": F.lag("avg_basket", 1).over(by_month),
        }
    )
    g = g.withColumns(
        {
            "revenue_mom": change(F.col("revenue"), F.col("revenue_prev_month")),
            "revenue_yoy": change(F.col("revenue_ytd"), F.col("revenue_prev_year")),
            "yoy_like_for_like": change(F.col("revenue_ytd"), F.col("revenue_ytd_prev_year")),
            "revenue_per_customer": fraction(F.col("revenue"), F.col("customers")),
            "non_cancelled_share": fraction(F.col("sale_lines"), F.col("all_lines")),
        }
    )
    up = F.coalesce(F.col("revenue_mom"), F.lit(0.0)) >= 0
    return g.withColumns(
        {
            "trend_color": F.when(up, TREND_UP).otherwise(TREND_DOWN),
            "trend_icon": F.when(up, ICON_UP).otherwise(ICON_DOWN),
        }
    )


BOARD_COLUMNS = [
    "month",
    "revenue",
    "revenue_prev_month",
    "revenue_mom",
    "revenue_ytd",
    "revenue_prev_year",
    "revenue_yoy",
    "orders",
    "avg_basket",
    "customers",
    "revenue_per_customer",
    "products",
    "trend_color",
    "trend_icon",
]


def revenue_total(board: DataFrame, include_cancelled: bool = False) -> DataFrame:
    """Monthly revenue over sales, or over all lines when ``include_cancelled``."""
    col = "revenue_all_lines" if include_cancelled else "revenue"
    return board.select("month", F.col(col).alias("revenue"))


def revenue_mtd(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date revenue for every calendar day (NULL until the month's first sale).

    The calendar covers whole years around the days with any fact line.
    """
    daily = materialize(
        fact.groupBy("date_id").agg(F.sum(F.when(~F.col("is_cancelled"), F.col("total_amount"))).alias("amt")),
        "daily-revenue",
    )
    days = covering_days(daily, as_of).join(F.broadcast(daily), on="date_id", how="left")
    w = Window.partitionBy(F.trunc("date_id", "month")).orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date_id", F.sum("amt").over(w).cast(MONEY).alias("revenue_mtd")).orderBy("date_id")


def active_customers(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Customers with a sale on or after ``as_of - days``; anonymous counts as one."""
    # Conditional aggregation rather than a date filter: a filter would be pushed
    # below the parsing projections and parse the sale time a second time.
    recent = F.col("date_id") >= F.date_sub(F.lit(as_of), days)
    agg = sales(fact).agg(
        F.count_distinct(F.when(recent, F.col("customer_id"))).alias("identified_customers"),
        F.max(F.when(recent, F.col("customer_id").isNull().cast("int"))).alias("__anon"),
    )
    return agg.select(
        (F.col("identified_customers") + F.coalesce(F.col("__anon"), F.lit(0))).cast("bigint").alias("active_customers"),
        F.col("identified_customers").cast("bigint"),
    )


def country_board(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue, previous-month revenue, change, orders and customers per country.

    The grid is every calendar month for every country with sales. It comes
    from the per-(month, country) aggregate, whose size is bounded by the
    calendar times the countries: a window over it gives the calendar's year
    bounds, and each country with sales generates its months with
    ``sequence``, so no join of all pairs is needed.
    """
    s = ~F.col("is_cancelled")
    agg = fact.groupBy(F.trunc("date_id", "month").alias("month"), "country").agg(
        F.sum(F.when(s, F.col("total_amount"))).cast(MONEY).alias("revenue"),
        F.count_distinct(F.when(s, F.col("invoice_no"))).alias("orders"),
        F.count_distinct(F.when(s, F.col("customer_id"))).alias("customers"),
        F.count_if(s).alias("sale_lines"),
    )
    # Bounded by calendar months times countries: written once, read twice.
    agg = materialize(agg, "country-months")
    everything = Window.partitionBy()
    first_year = F.coalesce(F.year(F.min("month").over(everything)), F.lit(as_of.year))
    last_year = F.greatest(F.coalesce(F.year(F.max("month").over(everything)), F.lit(as_of.year)), F.lit(as_of.year))
    spans = agg.select("country", "sale_lines", first_year.alias("y0"), last_year.alias("y1"))
    countries = spans.groupBy("country").agg(
        F.sum("sale_lines").alias("sale_lines"), F.min("y0").alias("y0"), F.max("y1").alias("y1")
    ).where(F.col("sale_lines") > 0)
    grid = countries.select(
        "country",
        F.explode(
            F.sequence(
                F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("month"),
    )
    sold = agg.where(F.col("sale_lines") > 0).select(
        F.col("month").alias("__month"), F.col("country").alias("__country"), "revenue", "orders", "customers"
    )
    cond = (F.col("month") == F.col("__month")) & F.col("country").eqNullSafe(F.col("__country"))
    full = grid.join(sold, on=cond, how="left").select("month", "country", "revenue", "orders", "customers")
    prev = F.lag("revenue", 1).over(Window.partitionBy("country").orderBy("month"))
    return full.select(
        "month",
        "country",
        "revenue",
        prev.alias("revenue_prev_month"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    ).select(
        "month",
        "country",
        "revenue",
        "revenue_prev_month",
        change(F.col("revenue"), F.col("revenue_prev_month")).alias("revenue_mom"),
        "orders",
        "customers",
    )


def _board_sql() -> str:
    from tillroll.operators.star import SALES_FACT_SQL

    def chg(cur, prev):
        return (
            f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL "
            f"ELSE (COALESCE(CAST({cur} AS DOUBLE), 0) - CAST({prev} AS DOUBLE)) / CAST({prev} AS DOUBLE) END"
        )

    return f"""
WITH f AS ({SALES_FACT_SQL}),
b AS (SELECT make_date(CAST(min(year(date_id)) AS INTEGER), 1, 1) AS lo,
             make_date(CAST(greatest(max(year(date_id)), {DEFAULT_AS_OF.year}) AS INTEGER), 12, 1) AS hi FROM f),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
a AS (SELECT CAST(date_trunc('month', date_id) AS DATE) AS month,
        CAST(sum(total_amount) FILTER (WHERE NOT is_cancelled) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue_all_lines,
        count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancelled) AS orders,
        count(DISTINCT customer_id) FILTER (WHERE NOT is_cancelled) AS customers,
        count(DISTINCT product_id) FILTER (WHERE NOT is_cancelled AND quantity > 0) AS products,
        count(*) AS all_lines, count(*) FILTER (WHERE NOT is_cancelled) AS sale_lines
      FROM f GROUP BY 1),
m AS (SELECT g.month, a.revenue, a.revenue_all_lines, COALESCE(a.orders, 0) AS orders,
        COALESCE(a.customers, 0) AS customers, COALESCE(a.products, 0) AS products,
        COALESCE(a.all_lines, 0) AS all_lines, COALESCE(a.sale_lines, 0) AS sale_lines,
        CAST(sum(a.revenue) OVER (PARTITION BY year(g.month) ORDER BY g.month) AS DECIMAL(38,4)) AS revenue_ytd,
        CASE WHEN COALESCE(a.orders, 0) > 0 THEN CAST(a.revenue AS DOUBLE) / a.orders END AS avg_basket
      FROM g LEFT JOIN a USING (month)),
s AS (SELECT *, lag(revenue, 1) OVER (ORDER BY month) AS revenue_prev_month,
        lag(revenue, 12) OVER (ORDER BY month) AS revenue_prev_year,
        lag(revenue_ytd, 12) OVER (ORDER BY month) AS revenue_ytd_prev_year,
        lag(avg_basket, 1) OVER (ORDER BY month) AS avg_basket_prev_month FROM m),
t AS (SELECT *, {chg('revenue', 'revenue_prev_month')} AS revenue_mom,
        {chg('revenue_ytd', 'revenue_prev_year')} AS revenue_yoy,
        {chg('revenue_ytd', 'revenue_ytd_prev_year')} AS yoy_like_for_like,
        CASE WHEN customers > 0 THEN CAST(revenue AS DOUBLE) / customers END AS revenue_per_customer,
        CASE WHEN all_lines > 0 THEN CAST(sale_lines AS DOUBLE) / all_lines END AS non_cancelled_share FROM s)
SELECT *, CASE WHEN COALESCE(revenue_mom, 0) >= 0 THEN '{TREND_UP}' ELSE '{TREND_DOWN}' END AS trend_color,
  CASE WHEN COALESCE(revenue_mom, 0) >= 0 THEN '{ICON_UP}' ELSE '{ICON_DOWN}' END AS trend_icon
FROM t
"""


# Equivalent DuckDB SQL over ``invoice_lines``: the full monthly board, and
# each monthly measure as its columns of it.
MONTHLY_BOARD_SQL = _board_sql()
MONTHLY_KPI_BOARD_SQL = f"SELECT {', '.join(BOARD_COLUMNS)} FROM ({MONTHLY_BOARD_SQL}) b"


def measure_sql(*cols: str) -> str:
    """Equivalent DuckDB SQL of the monthly measures ``cols`` (with their month)."""
    return f"SELECT month, {', '.join(cols)} FROM ({MONTHLY_BOARD_SQL}) b"


REVENUE_TOTAL_SQL = measure_sql("revenue")
ORDER_COUNT_SQL = measure_sql("orders")
UNIQUE_CUSTOMERS_SQL = measure_sql("customers")
PRODUCTS_SOLD_SQL = measure_sql("products")
REVENUE_PREV_MONTH_SQL = measure_sql("revenue_prev_month")
REVENUE_MOM_SQL = measure_sql("revenue_mom")
REVENUE_YTD_SQL = measure_sql("revenue_ytd")
REVENUE_PREV_YEAR_SQL = measure_sql("revenue_prev_year")
REVENUE_YOY_SQL = measure_sql("revenue_yoy", "yoy_like_for_like")
AVG_BASKET_SQL = measure_sql("avg_basket")
AVG_BASKET_PREV_MONTH_SQL = measure_sql("avg_basket_prev_month")
REVENUE_PER_CUSTOMER_SQL = measure_sql("revenue_per_customer")
TREND_COLOR_SQL = measure_sql("trend_color")
TREND_ICON_SQL = measure_sql("trend_icon")
NON_CANCELLED_SHARE_SQL = measure_sql("non_cancelled_share")


def _mtd_sql() -> str:
    from tillroll.operators.star import SALES_FACT_SQL

    return f"""
WITH f AS ({SALES_FACT_SQL}),
b AS (SELECT make_date(CAST(min(year(date_id)) AS INTEGER), 1, 1) AS lo,
             make_date(CAST(greatest(max(year(date_id)), {DEFAULT_AS_OF.year}) AS INTEGER), 12, 31) AS hi FROM f),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b),
d AS (SELECT date_id, sum(total_amount) AS amt FROM f WHERE NOT is_cancelled GROUP BY 1)
SELECT g.date_id, CAST(sum(d.amt) OVER (PARTITION BY date_trunc('month', g.date_id) ORDER BY g.date_id)
  AS DECIMAL(38,4)) AS revenue_mtd
FROM g LEFT JOIN d USING (date_id)
"""


REVENUE_MTD_SQL = _mtd_sql()


def _active_sql() -> str:
    from tillroll.operators.star import SALES_FACT_SQL

    return f"""
SELECT count(DISTINCT customer_id) + COALESCE(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS active_customers,
  count(DISTINCT customer_id) AS identified_customers
FROM ({SALES_FACT_SQL}) f WHERE NOT is_cancelled AND date_id >= DATE '{DEFAULT_AS_OF}' - INTERVAL 90 DAY
"""


ACTIVE_CUSTOMERS_SQL = _active_sql()


def _country_sql() -> str:
    from tillroll.operators.star import SALES_FACT_SQL

    return f"""
WITH f AS ({SALES_FACT_SQL}),
b AS (SELECT make_date(CAST(min(year(date_id)) AS INTEGER), 1, 1) AS lo,
             make_date(CAST(greatest(max(year(date_id)), {DEFAULT_AS_OF.year}) AS INTEGER), 12, 1) AS hi FROM f),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
c AS (SELECT DISTINCT country FROM f WHERE NOT is_cancelled),
a AS (SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, country,
        CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue, count(DISTINCT invoice_no) AS orders,
        count(DISTINCT customer_id) AS customers FROM f WHERE NOT is_cancelled GROUP BY 1, 2),
x AS (SELECT g.month, c.country, a.revenue, COALESCE(a.orders, 0) AS orders, COALESCE(a.customers, 0) AS customers
      FROM g CROSS JOIN c LEFT JOIN a ON a.month = g.month AND a.country IS NOT DISTINCT FROM c.country),
y AS (SELECT *, lag(revenue) OVER (PARTITION BY country ORDER BY month) AS revenue_prev_month FROM x)
SELECT month, country, revenue, revenue_prev_month,
  CASE WHEN revenue_prev_month IS NULL OR revenue_prev_month = 0 THEN NULL
       ELSE (COALESCE(CAST(revenue AS DOUBLE), 0) - CAST(revenue_prev_month AS DOUBLE)) / CAST(revenue_prev_month AS DOUBLE) END AS revenue_mom,
  orders, customers
FROM y
"""


COUNTRY_KPI_BOARD_SQL = _country_sql()
