"""Dashboard measures by day, month, quarter and year, overall and by a slicer.

Sums are taken from one small table of daily amounts for each slice, so every
longer period and every running total comes from it and not from the facts.
Distinct counts do not add up over periods. For them each order, customer and
product counts on the first day of a period on which it occurs in a slice. The
day before on which it occurred tells in one pass for which of the day, month,
quarter and year that is so, and these counts do add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import fraction
from tillroll.operators.measures import ICON_DOWN, ICON_UP, TREND_DOWN, TREND_UP, change, covering_days
from tillroll.operators.star import CALENDAR_SQL, DEFAULT_AS_OF, PRODUCT_DIMENSION_SQL, SALES_FACT_SQL
from tillroll.operators.views import MONEY
from tillroll.session import materialize

GRAINS = ("day", "month", "quarter", "year")
SLICERS = ("country", "category")
COLUMNS = [
    "grain", "period_start", "slicer", "slice_value", "revenue", "revenue_mtd", "revenue_prev_month", "revenue_mom",
    "revenue_ytd", "revenue_prev_year", "revenue_yoy", "orders", "avg_basket", "customers", "revenue_per_customer", "products",
]


def _period(day: Column, grain: str) -> Column:
    return day if grain == "day" else F.trunc(day, grain)


def _slices(slicers: tuple[str, ...]) -> Column:
    """One (slicer, slice_value) for the whole and one for each slicer column."""
    whole = F.struct(F.lit("all").alias("slicer"), F.lit(None).cast("string").alias("slice_value"))
    return F.array(whole, *(F.struct(F.lit(s).alias("slicer"), F.col(s).alias("slice_value")) for s in slicers))


def _same_slice(a: str, b: str) -> Column:
    return (F.col(f"{a}.slicer") == F.col(f"{b}.slicer")) & F.col(f"{a}.slice_value").eqNullSafe(F.col(f"{b}.slice_value"))


def _every_day(daily: DataFrame, as_of: dt.date) -> Column:
    """A row for each day of the whole years covering ``daily`` and ``as_of``."""
    first, last = covering_days(daily, as_of).agg(F.min("date_id"), F.max("date_id")).first()
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date_id")


def _distinct_counts(fact: DataFrame, slicers: tuple[str, ...], grains: tuple[str, ...]) -> DataFrame:
    """Distinct orders, customers and products over sales, for each period and slice that has any."""
    things = F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("invoice_no").alias("value")),
        F.struct(F.lit("customers").alias("kind"), F.col("customer_id").alias("value")),
        F.struct(F.lit("products").alias("kind"), F.when(F.col("quantity") > 0, F.col("stock_code")).alias("value")),
    )
    # All days of a thing are brought together once. They stay there for every slice.
    seen = (
        fact.where(~F.col("is_cancelled"))
        .select("date_id", *slicers, F.inline(things))
        .where(F.col("value").isNotNull())
        .distinct()
        .repartition("kind", "value")
        .select("date_id", "kind", "value", F.inline(_slices(slicers)))
    )
    earlier = F.lag("date_id").over(Window.partitionBy("value", "kind", "slicer", "slice_value").orderBy("date_id"))
    first_of = lambda grain: F.col("earlier").isNull() | (_period(F.col("earlier"), grain) != _period(F.col("date_id"), grain))
    firsts = seen.withColumn("earlier", earlier).groupBy("date_id", "slicer", "slice_value", "kind").agg(
        *(F.count_if(first_of(g)).alias(g) for g in grains)
    )
    starts = F.array(
        *(
            F.struct(F.lit(g).alias("grain"), _period(F.col("date_id"), g).alias("period_start"), F.col(g).alias("things"))
            for g in grains
        )
    )
    return firsts.select("slicer", "slice_value", "kind", F.inline(starts)).groupBy("grain", "period_start", "slicer", "slice_value").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("things")).otherwise(0)).alias(k) for k in ("orders", "customers", "products"))
    )


def kpi_slices(
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    grains: tuple[str, ...] = GRAINS,
    slicers: tuple[str, ...] = SLICERS,
) -> DataFrame:
    """Every measure for each period of the calendar and each slice with sales.

    ``slicers`` are text columns of ``fact``; a NULL there is a slice of its own. The
    slicer ``all`` is always there. Month-to-date and year-to-date figures run
    through the period's last day. Previous figures are those of the whole
    calendar month before the period's first day, and of the same period one
    year earlier. Periods without sales have NULL sums and zero counts.
    """
    sale = ~F.col("is_cancelled")
    # one row for each day and combination of slicer values
    daily = materialize(
        fact.groupBy("date_id", *slicers).agg(
            F.sum(F.when(sale, F.col("total_amount"))).cast(MONEY).alias("amount"), F.count_if(sale).alias("lines")
        ),
        "daily-amounts",
    )
    sliced = daily.where("lines > 0").select("date_id", "amount", F.inline(_slices(slicers)))
    sums = sliced.groupBy("date_id", "slicer", "slice_value").agg(F.sum("amount").cast(MONEY).alias("amount"))
    grid = sums.select("slicer", "slice_value").distinct().select("slicer", "slice_value", _every_day(daily, as_of))
    dense = grid.alias("g").join(
        sums.alias("s"), (F.col("g.date_id") == F.col("s.date_id")) & _same_slice("g", "s"), "left"
    ).select("g.*", "s.amount")

    def so_far(unit: str) -> Column:
        return F.sum("amount").over(
            Window.partitionBy("slicer", "slice_value", F.trunc("date_id", unit)).orderBy("date_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        ).cast(MONEY)

    running = dense.withColumns({"mtd": so_far("month"), "ytd": so_far("year")})
    starts = F.array(
        *(F.struct(F.lit(g).alias("grain"), _period(F.col("date_id"), g).alias("period_start")) for g in dict.fromkeys((*grains, "month")))
    )
    sums_by_period = running.select("date_id", "slicer", "slice_value", "amount", "mtd", "ytd", F.inline(starts)).groupBy(
        "grain", "period_start", "slicer", "slice_value"
    ).agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.max_by("mtd", "date_id").alias("revenue_mtd"),
        F.max_by("ytd", "date_id").alias("revenue_ytd"),
    )
    periods = materialize(sums_by_period, "period-sums")
    return _with_earlier(periods, _distinct_counts(fact, slicers, grains)).where(F.col("grain").isin(*grains))


def _active_customers(fact: DataFrame, slicers: tuple[str, ...], days: int) -> DataFrame:
    """Customers who start and cease to be active, by slice and day.

    A sale makes its customer active for its day and the ``days`` after it, but
    not beyond their next sale, so that nobody counts twice on one day.
    """
    who = ["customer_id", "slicer", "slice_value"]  # sorts faster by what differs most
    seen = fact.where(~F.col("is_cancelled")).select("date_id", "customer_id", *slicers).distinct()
    bought = seen.select("date_id", "customer_id", F.inline(_slices(slicers))).distinct()
    bought = bought.withColumn("again", F.lead("date_id").over(Window.partitionBy(*who).orderBy("date_id")))
    end = F.least(F.date_add("date_id", days + 1), F.col("again"))
    steps = F.array(F.struct(F.col("date_id"), F.lit(1).alias("step")), F.struct(end.alias("date_id"), F.lit(-1).alias("step")))
    return bought.select("slicer", "slice_value", "customer_id", F.explode(steps).alias("s")).groupBy("slicer", "slice_value", "s.date_id").agg(
        F.sum("s.step").alias("active"), F.sum(F.when(F.col("customer_id").isNotNull(), F.col("s.step")).otherwise(0)).alias("identified")
    )


def kpi_cards(
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    grains: tuple[str, ...] = GRAINS,
    slicers: tuple[str, ...] = SLICERS,
    days: int = 90,
) -> DataFrame:
    """The dashboard's card measures for each period of the calendar and each slice with any lines.

    Active customers bought within ``days`` before the period's last day;
    anonymous ones count as one. The basket is that of the whole calendar month
    before the period's first day. Colour and arrow follow the month-over-month
    change of :func:`kpi_slices`.
    """
    measures = materialize(kpi_slices(fact, as_of, tuple(dict.fromkeys((*grains, "month"))), slicers), "slice-measures")
    lines = F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_cancelled")).alias("kept")
    daily = materialize(fact.groupBy("date_id", *slicers).agg(*lines), "daily-lines")
    sliced = daily.select("date_id", "lines", "kept", F.inline(_slices(slicers)))
    counts = sliced.groupBy("slicer", "slice_value", "date_id").agg(F.sum("lines").alias("lines"), F.sum("kept").alias("kept"))
    grid = counts.select("slicer", "slice_value").distinct().select("slicer", "slice_value", _every_day(daily, as_of))
    same_day = lambda other: (F.col("g.date_id") == F.col(f"{other}.date_id")) & _same_slice("g", other)
    steps = _active_customers(fact, slicers, days)
    dense = (
        grid.alias("g").join(counts.alias("c"), same_day("c"), "left").join(steps.alias("a"), same_day("a"), "left")
        .select("g.*", "c.lines", "c.kept", "a.active", "a.identified")
    )
    so_far = Window.partitionBy("slicer", "slice_value").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    running = dense.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("active", "identified")})
    starts = F.array(*(F.struct(F.lit(g).alias("grain"), _period(F.col("date_id"), g).alias("period_start")) for g in grains))
    periods = running.select("*", F.inline(starts)).groupBy("grain", "period_start", "slicer", "slice_value").agg(
        F.max_by("active", "date_id").alias("active_customers"),
        F.max_by("identified", "date_id").alias("identified_customers"),
        fraction(F.sum("kept"), F.sum("lines")).alias("non_cancelled_share"),
    )
    month_before = F.add_months(F.trunc(F.col("p.period_start"), "month"), -1)
    rising = F.coalesce(F.col("k.revenue_mom"), F.lit(0.0)) >= 0
    return (
        periods.alias("p")
        .join(
            measures.alias("k"),
            (F.col("k.grain") == F.col("p.grain")) & (F.col("k.period_start") == F.col("p.period_start")) & _same_slice("p", "k"), "left",
        )
        .join(
            measures.where("grain = 'month'").alias("m"), (F.col("m.period_start") == month_before) & _same_slice("p", "m"), "left",
        )
        .select(
            "p.grain", "p.period_start", "p.slicer", "p.slice_value", "p.active_customers", "p.identified_customers",
            F.col("m.avg_basket").alias("avg_basket_prev_month"),
            F.when(rising, TREND_UP).otherwise(TREND_DOWN).alias("trend_color"),
            F.when(rising, ICON_UP).otherwise(ICON_DOWN).alias("trend_icon"),
            "p.non_cancelled_share",
        )
    )


def _with_earlier(periods: DataFrame, counts: DataFrame) -> DataFrame:
    """Period sums beside the previous month's, the previous year's and the distinct counts."""
    month_before = F.add_months(F.trunc(F.col("p.period_start"), "month"), -1)
    year_before = F.add_months(F.col("p.period_start"), -12)
    joined = (
        periods.alias("p")
        .join(
            periods.where("grain = 'month'").alias("m"),
            (F.col("m.period_start") == month_before) & _same_slice("p", "m"), "left",
        )
        .join(
            periods.alias("y"),
            (F.col("y.grain") == F.col("p.grain")) & (F.col("y.period_start") == year_before) & _same_slice("p", "y"), "left",
        )
        .join(
            counts.alias("c"),
            (F.col("c.grain") == F.col("p.grain")) & (F.col("c.period_start") == F.col("p.period_start")) & _same_slice("p", "c"),
            "left",
        )
        .select(
            "p.*",
            F.col("m.revenue").alias("revenue_prev_month"),
            F.col("y.revenue").alias("revenue_prev_year"),
            *(F.coalesce(F.col(f"c.{k}"), F.lit(0)).alias(k) for k in ("orders", "customers", "products")),
        )
    )
    return joined.withColumns(
        {
            "revenue_mom": change(F.col("revenue_mtd"), F.col("revenue_prev_month")),
            "revenue_yoy": change(F.col("revenue_ytd"), F.col("revenue_prev_year")),
            "avg_basket": F.when(F.col("orders") > 0, fraction(F.col("revenue"), F.col("orders"))),
            "revenue_per_customer": fraction(F.col("revenue"), F.col("customers")),
        }
    ).select(*COLUMNS)


# Equivalent DuckDB SQL of the card measures, which joins every period with all lines that count for it.
KPI_CARDS_SQL = f"""
WITH f AS (SELECT f.*, p.category FROM ({SALES_FACT_SQL}) f JOIN ({PRODUCT_DIMENSION_SQL}) p USING (product_id)),
l AS (
  SELECT f.*, slicer, CASE slicer WHEN 'country' THEN country WHEN 'category' THEN category END AS slice_value
  FROM f, (VALUES ('all'), ('country'), ('category')) x(slicer)
),
s AS (SELECT * FROM l WHERE NOT is_cancelled),
periods AS (
  SELECT grain, CAST(date_trunc(grain, date_id) AS DATE) AS period_start, max(date_id) AS last_day
  FROM ({CALENDAR_SQL}) d, (VALUES ('day'), ('month'), ('quarter'), ('year')) g(grain) GROUP BY 1, 2
),
g AS (SELECT * FROM periods, (SELECT DISTINCT slicer, slice_value FROM l) v),
active AS (
  SELECT grain, period_start, g.slicer, g.slice_value, count(DISTINCT customer_id) AS identified,
    count(DISTINCT customer_id) + CAST(bool_or(customer_id IS NULL) AS INTEGER) AS active
  FROM g JOIN s ON s.slicer = g.slicer AND s.slice_value IS NOT DISTINCT FROM g.slice_value AND date_id BETWEEN last_day - 90 AND last_day
  GROUP BY ALL
),
share AS (
  SELECT grain, period_start, g.slicer, g.slice_value, (count(*) FILTER (NOT is_cancelled))::DOUBLE / count(*) AS share
  FROM g JOIN l ON l.slicer = g.slicer AND l.slice_value IS NOT DISTINCT FROM g.slice_value AND date_id BETWEEN period_start AND last_day
  GROUP BY ALL
),
mtd AS (
  SELECT grain, period_start, g.slicer, g.slice_value, sum(total_amount) AS amount
  FROM g JOIN s ON s.slicer = g.slicer AND s.slice_value IS NOT DISTINCT FROM g.slice_value
    AND date_id BETWEEN date_trunc('month', last_day) AND last_day
  GROUP BY ALL
),
months AS (
  SELECT slicer, slice_value, CAST(date_trunc('month', date_id) + INTERVAL 1 MONTH AS DATE) AS next_month,
    sum(total_amount) AS amount, sum(total_amount)::DOUBLE / count(DISTINCT invoice_no) AS basket
  FROM s GROUP BY ALL
),
r AS (
  SELECT g.grain, g.period_start, g.slicer, g.slice_value, coalesce(active, 0) AS active_customers, coalesce(identified, 0) AS identified_customers,
    basket AS avg_basket_prev_month, coalesce((coalesce(mtd.amount, 0) - months.amount)::DOUBLE / nullif(months.amount, 0)::DOUBLE, 0) >= 0 AS up, share AS non_cancelled_share
  FROM g
  LEFT JOIN active a ON (a.grain, a.period_start, a.slicer) = (g.grain, g.period_start, g.slicer) AND a.slice_value IS NOT DISTINCT FROM g.slice_value
  LEFT JOIN share h ON (h.grain, h.period_start, h.slicer) = (g.grain, g.period_start, g.slicer) AND h.slice_value IS NOT DISTINCT FROM g.slice_value
  LEFT JOIN mtd ON (mtd.grain, mtd.period_start, mtd.slicer) = (g.grain, g.period_start, g.slicer) AND mtd.slice_value IS NOT DISTINCT FROM g.slice_value
  LEFT JOIN months ON months.slicer = g.slicer AND months.slice_value IS NOT DISTINCT FROM g.slice_value
    AND next_month = date_trunc('month', g.period_start)
)
SELECT grain, period_start, slicer, slice_value, active_customers, identified_customers, avg_basket_prev_month,
  CASE WHEN up THEN '{TREND_UP}' ELSE '{TREND_DOWN}' END AS trend_color, CASE WHEN up THEN '{ICON_UP}' ELSE '{ICON_DOWN}' END AS trend_icon,
  non_cancelled_share
FROM r
"""
