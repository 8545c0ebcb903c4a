"""Recency, frequency and monetary scoring of customers.

Customer aggregates are built with one grouped aggregation over the sales
(partial aggregation on the map side absorbs heavy accounts). Scores need
the customers at the cuts between groups; they come from
:mod:`tillroll.functions.selection`, so customers are never sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import fraction, quintile_bucket
from tillroll.functions.ranking import row_positions
from tillroll.functions.rules import segment_of, segment_sql
from tillroll.functions.selection import SAMPLE, group_of, keys_at
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.measures import covering_months
from tillroll.operators.star import CUSTOMER_DIMENSION_SQL, DEFAULT_AS_OF, SALES_FACT_SQL
from tillroll.session import materialize

SCORE_COLUMNS = [
    "customer_code",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
]
SNAPSHOT_COLUMNS = [
    "customer_code",
    "analysis_date",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
]


def identified_sales(fact: DataFrame) -> DataFrame:
    """Non-cancelled fact rows of identified customers."""
    return fact.where(~F.col("is_cancelled") & F.col("customer_id").isNotNull())


def rfm_base(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, with_last_date: bool = False) -> DataFrame:
    """Per identified customer with a sale: recency in days, distinct invoices, spend."""
    agg = identified_sales(fact).groupBy(F.col("customer_id").alias("customer_code")).agg(
        F.max("date_id").alias("last_order_date"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").cast("decimal(38,4)").alias("monetary"),
    )
    cols = [
        "customer_code",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    ]
    if with_last_date:
        cols.append("last_order_date")
    return agg.select(*cols)


def _spend_order(df: DataFrame, nulls_first: bool = True, sign: int = 1) -> DataFrame:
    """Columns that order customers by spend, those without any at one end."""
    known = F.col("monetary").isNotNull() if nulls_first else F.col("monetary").isNull()
    amount = F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(38,4)")
    return df.withColumns({"__known": known, "__spend": (amount * F.lit(sign)).cast("decimal(38,4)")})


def rfm_scores(base: DataFrame, sample: int = SAMPLE, exact: bool = True) -> DataFrame:
    """Quintile scores 1..5 where 5 is best.

    Recency uses ``1 + customers with a smaller recency`` so ties share a
    score; frequency and monetary use the position in value order with the
    customer code breaking ties (monetary NULLs first). Only the customers at
    the four cuts are looked up; ``sample`` and ``exact`` are those of :func:`keys_at`.
    """
    base = _spend_order(materialize(base, "rfm-base"))
    n = base.count()
    orders = {
        "r": ["recency_days", "customer_code"],
        "f": ["frequency", "customer_code"],
        "m": ["__known", "__spend", "customer_code"],
    }
    # last position of each bucket but the fifth, see quintile_bucket
    cuts = keys_at(base, orders, [1 + b * (n - 1) // 5 for b in range(1, 5)] if n else [], sample, exact)
    return base.select(
        "customer_code",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - group_of(base, ["recency_days"], cuts["r"])).cast("int").alias("r_score"),
        group_of(base, orders["f"], cuts["f"]).alias("f_score"),
        group_of(base, orders["m"], cuts["m"]).alias("m_score"),
    )


def rfm_snapshot(scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scores stamped with the analysis date and their segment."""
    return scores.select(
        "customer_code",
        F.lit(as_of).alias("analysis_date"),
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_segment"),
    )


def segment_counts(snapshot: DataFrame) -> DataFrame:
    """Scored customers per segment, largest first."""
    return (
        snapshot.groupBy("rfm_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("rfm_segment"))
    )


def _score_view(base: DataFrame, best_is_high: bool, sample: int) -> DataFrame:
    # base: customer_code, country, last_order_date, recency_days, frequency, monetary (written once).
    n = base.count()
    sign = -1 if best_is_high else 1
    # Ascending spend puts NULL first; descending spend puts it last.
    df = _spend_order(base, nulls_first=best_is_high, sign=-sign).withColumns(
        {"__r": F.col("recency_days") * sign, "__f": F.col("frequency") * -sign}
    )
    orders = {"r": ["__r", "customer_code"], "f": ["__f", "customer_code"], "m": ["__known", "__spend", "customer_code"]}
    # the first n % 5 groups hold one customer more
    ends = [g * (n // 5) + min(g, n % 5) for g in range(1, 5)]
    cuts = keys_at(df, orders, ends if n else [], sample)
    r, f, m = (group_of(df, orders[k], cuts[k]) for k in ("r", "f", "m"))
    return df.select(
        "customer_code",
        "country",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        segment_of(r, f, m).alias("rfm_segment"),
    )


def rfm_current(
    fact: DataFrame,
    customers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    best_is_high: bool = False,
    sample: int = SAMPLE,
) -> DataFrame:
    """The dashboard's score view: five equal-count groups per measure.

    By default group 1 holds the lowest recency, highest frequency and highest
    spend, so 1 is best and the segment rules (written for 5 = best) label the
    best customers as weak ones; ``best_is_high`` reverses the three orders.
    Ties go by customer code. ``customers`` is the customer dimension (for the
    country).
    """
    base = rfm_base(fact, as_of, with_last_date=True).join(
        customers.select("customer_code", "country"), on="customer_code", how="left"
    )
    return _score_view(materialize(base, "rfm-current-base"), best_is_high, sample)


def customer_profile(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One pass over clean lines: every identified customer with the dimension's
    attributes (first line's country, first order date including cancellations)
    and the sales measures of :func:`rfm_base` (NULL recency and 0 frequency
    when the customer has no sale; ``has_sales`` tells them apart).
    """
    sale = ~F.col("is_cancelled")
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    agg = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_code"))
        .agg(
            F.min_by(F.struct("country"), F.col("file_line")).alias("__first"),
            F.to_date(F.min("invoice_date")).alias("first_order_date"),
            F.max(F.when(sale, F.to_date("invoice_date"))).alias("last_order_date"),
            F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("frequency"),
            F.sum(F.when(sale, amount)).cast("decimal(38,4)").alias("monetary"),
            F.count_if(sale).alias("__sales"),
        )
    )
    return agg.select(
        "customer_code",
        F.col("__first.country").alias("country"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        (F.col("__sales") > 0).alias("has_sales"),
    )


def segments_from_lines(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with current segments, from one scan of the clean lines.

    Equal to :func:`apply_segments` over the dimension and the snapshot; the
    customer-level profile is written once and feeds both.
    """
    profile = materialize(customer_profile(lines, as_of), "customer-profile")
    dim = profile.select(
        "customer_code", "country", "first_order_date", F.lit("Unknown").alias("segment"), F.lit(True).alias("is_active")
    )
    base = profile.where("has_sales").select("customer_code", "recency_days", "frequency", "monetary")
    return apply_segments(dim, rfm_snapshot(rfm_scores(base), as_of))


def customer_activity(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One pass over clean lines: per identified customer with a sale, the country of
    the first line (as the customer dimension keeps it) and the sales measures.

    Equal to :func:`rfm_base` joined to the dimension's country, without a
    second scan of the lines.
    """
    sale = ~F.col("is_cancelled")
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    agg = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_code"))
        .agg(
            F.min_by(F.struct("country"), F.col("file_line")).alias("__first"),
            F.max(F.when(sale, F.to_date("invoice_date"))).alias("last_order_date"),
            F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("frequency"),
            F.sum(F.when(sale, amount)).cast("decimal(38,4)").alias("monetary"),
            F.count_if(sale).alias("__sales"),
        )
    )
    return agg.where(F.col("__sales") > 0).select(
        "customer_code",
        F.col("__first.country").alias("country"),
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_current_from_lines(
    lines: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    best_is_high: bool = False,
    sample: int = SAMPLE,
) -> DataFrame:
    """:func:`rfm_current` computed straight from clean lines in a single scan."""
    base = materialize(customer_activity(lines, as_of), "rfm-current-base")
    return _score_view(base, best_is_high, sample)


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (customer, analysis date): the latest written, best scores on ties, then the first segment by name.

    A grouped ``min_by`` with partial aggregation; ``created_at`` is dropped.
    """
    payload = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in ("customer_code", "analysis_date")])
    falling = [(-c).alias(f"o{i}") for i, c in enumerate([F.unix_micros("created_at"), *map(F.col, ("r_score", "f_score", "m_score"))])]
    order = F.struct(*falling, F.col("rfm_segment").isNull().alias("unnamed"), "rfm_segment", "recency_days", "frequency", "monetary")
    kept = history.groupBy("customer_code", "analysis_date").agg(F.min_by(payload, order).alias("__row"))
    return kept.select("customer_code", "analysis_date", "__row.*").select(*SNAPSHOT_COLUMNS)


def rfm_history_merge(history: DataFrame, snapshot: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """History without repeated runs, today's date replaced by today's snapshot."""
    kept = dedupe_history(history).where(F.col("analysis_date") != F.lit(as_of))
    return kept.unionByName(snapshot.select(*SNAPSHOT_COLUMNS))


def scores_at_month_ends(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score rows of all customers at every month end, each from the sales made by then.

    Sales are first reduced to customers and months, so a month end costs one
    row for each customer who has bought by then, however many sales they have.
    Positions within a date come from one distributed order over all dates.
    """
    sales = identified_sales(fact)
    month = F.trunc("day", "month")
    # an invoice counts from its first day on
    invoices = (
        sales.groupBy(F.col("customer_id").alias("customer_code"), "invoice_no")
        .agg(F.min("date_id").alias("day"))
        .groupBy("customer_code", month.alias("month"))
        .agg(F.count("invoice_no").alias("invoices"))
    )
    amounts = sales.withColumn("day", F.col("date_id")).groupBy(F.col("customer_id").alias("customer_code"), month.alias("month")).agg(
        F.max("date_id").alias("last_day"), F.sum("total_amount").cast("decimal(38,4)").alias("amount")
    )
    by_month = amounts.join(invoices, on=["customer_code", "month"], how="left")
    months = covering_months(fact.select(F.trunc("date_id", "month").alias("month")).distinct(), as_of)
    end = F.lit(months.agg(F.max("month")).first()[0])
    following = Window.partitionBy("customer_code").orderBy("month")
    so_far = following.rowsBetween(Window.unboundedPreceding, 0)
    running = by_month.select(
        "customer_code",
        F.max("last_day").over(so_far).alias("last_day"),
        F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("amount").over(so_far).cast("decimal(38,4)").alias("monetary"),
        "month",
        F.coalesce(F.add_months(F.lead("month").over(following), -1), end).alias("until"),
    )
    # figures hold until the month before the customer's next purchase
    every = running.withColumn("start", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    base = materialize(
        every.select(
            "customer_code", F.last_day("start").alias("analysis_date"), F.datediff(F.last_day("start"), "last_day").cast("int").alias("recency_days"),
            F.col("frequency").cast("bigint").alias("frequency"), "monetary",
        ),
        "month-end-base",
    )
    days = base.groupBy("analysis_date", "recency_days").agg(F.count(F.lit(1)).alias("customers"))
    earlier = Window.partitionBy("analysis_date").orderBy("recency_days").rowsBetween(Window.unboundedPreceding, -1)
    ranks = days.select("analysis_date", "recency_days", (F.coalesce(F.sum("customers").over(earlier), F.lit(0)) + 1).alias("p_r"))
    # one row for each month end, with the customers at all earlier ones
    dates = days.groupBy("analysis_date").agg(F.sum("customers").alias("n"))
    before = Window.orderBy("analysis_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ordered = row_positions(_spend_order(base), ["analysis_date", "frequency", "customer_code"], "p_f")
    ordered = row_positions(ordered, ["analysis_date", "__known", "__spend", "customer_code"], "p_m")
    placed = ordered.join(F.broadcast(dates), on="analysis_date").join(ranks, on=["analysis_date", "recency_days"])
    scored = placed.withColumns(
        {
            "r_score": (F.lit(6) - quintile_bucket(F.col("p_r"), F.col("n"))).cast("int"),
            "f_score": quintile_bucket(F.col("p_f") - F.col("before"), F.col("n")),
            "m_score": quintile_bucket(F.col("p_m") - F.col("before"), F.col("n")),
        }
    )
    return scored.withColumn("rfm_segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))).select(*SNAPSHOT_COLUMNS)


def champions_by_country(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Champions and their share of scored customers, by analysis date and by the customer dimension's country."""
    champion = F.count_if(F.col("rfm_segment") == "Champions")
    return (
        history.join(customers.select("customer_code", "country"), on="customer_code", how="left")
        .groupBy("analysis_date", "country")
        .agg(F.count(F.lit(1)).alias("customers"), champion.alias("champions"))
        .withColumn("champion_share", fraction(F.col("champions"), F.col("customers")))
    )


def segment_migration(history: DataFrame, snapshot: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers per (last stored segment, current segment) pair.

    'New' when the customer has no stored row before ``as_of``; 'Unknown'
    when that row has no segment.
    """
    prior = (
        dedupe_history(history)
        .where(F.col("analysis_date") < F.lit(as_of))
        .groupBy("customer_code")
        .agg(F.max_by(F.struct("rfm_segment"), F.col("analysis_date")).alias("__last"))
    )
    joined = snapshot.select("customer_code", "rfm_segment").join(prior, on="customer_code", how="left")
    from_segment = F.when(F.col("__last").isNull(), "New").otherwise(
        F.coalesce(F.col("__last.rfm_segment"), F.lit("Unknown"))
    )
    return joined.groupBy(from_segment.alias("from_segment"), F.col("rfm_segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def rfm_segment_summary(snapshot: DataFrame) -> DataFrame:
    """Per segment: size, mean recency and frequency, spend and share of all spend.

    The share divides by a window over the grouped result, which has one row
    per segment (at most eight).
    """
    grouped = snapshot.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.sum("monetary").cast("decimal(38,4)").alias("total_monetary"),
    )
    total = F.sum("total_monetary").over(Window.partitionBy())
    return grouped.withColumn("monetary_share", fraction(F.col("total_monetary"), total))


def segment_trend(merged: DataFrame) -> DataFrame:
    """Customers and share per segment at every analysis date."""
    grouped = merged.groupBy(
        "analysis_date", F.coalesce(F.col("rfm_segment"), F.lit("Unknown")).alias("rfm_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("analysis_date"))
    return grouped.withColumn("share", fraction(F.col("customers"), total))


def revenue_by_segment_at_sale(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers by the segment that each customer held at the sale.

    That is the customer's last stored segment on or before the sale's day:
    'Unknown' if it is NULL, 'Unscored' if nothing was stored by then, and
    'Anonymous' without a customer. Later snapshots never change earlier months.
    Each stored row holds until the customer's next one, so a sale meets one
    row at most. Anonymous sales, often a large share, take no part in the join.
    """
    per = fact.where(~F.col("is_cancelled")).groupBy("date_id", "customer_id", "invoice_no").agg(
        F.sum("total_amount").cast("decimal(38,4)").alias("amount")
    )
    by_date = Window.partitionBy("customer_code").orderBy("analysis_date")
    held = dedupe_history(history).select(
        "customer_code",
        F.coalesce(F.col("rfm_segment"), F.lit("Unknown")).alias("held"),
        F.col("analysis_date").alias("since"),
        F.lead("analysis_date").over(by_date).alias("until"),
    )
    at_sale = (
        (F.col("customer_id") == F.col("customer_code"))
        & (F.col("date_id") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("date_id") < F.col("until")))
    )
    known = per.where(F.col("customer_id").isNotNull()).join(held, at_sale, "left").select(
        *per.columns, F.coalesce(F.col("held"), F.lit("Unscored")).alias("rfm_segment")
    )
    anonymous = per.where(F.col("customer_id").isNull()).withColumn("rfm_segment", F.lit("Anonymous"))
    return known.unionByName(anonymous).groupBy(F.trunc("date_id", "month").alias("month"), "rfm_segment").agg(
        F.sum("amount").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def apply_segments(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Customer dimension with each customer's current segment, 'Unknown' if unscored."""
    seg = snapshot.select("customer_code", F.col("rfm_segment").alias("__seg"))
    return customers.join(seg, on="customer_code", how="left").select(
        "customer_code",
        "country",
        "first_order_date",
        F.coalesce(F.col("__seg"), F.lit("Unknown")).alias("segment"),
        "is_active",
    )


def champion_count(snapshot: DataFrame) -> DataFrame:
    """Customers currently in the Champions segment."""
    return snapshot.agg(F.count_if(F.col("rfm_segment") == "Champions").cast("bigint").alias("champions"))


def champion_share(snapshot: DataFrame) -> DataFrame:
    """Share of scored customers in the Champions segment; NULL for no customers."""
    return snapshot.agg(
        fraction(F.count_if(F.col("rfm_segment") == "Champions"), F.count(F.lit(1))).alias("champion_share")
    )


def _base_sql(as_of: dt.date) -> str:
    return f"""
SELECT customer_id AS customer_code, max(date_id) AS last_order_date,
  CAST(DATE '{as_of}' - max(date_id) AS INTEGER) AS recency_days,
  count(DISTINCT invoice_no) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,4)) AS monetary
FROM ({SALES_FACT_SQL}) f WHERE NOT is_cancelled AND customer_id IS NOT NULL
GROUP BY customer_id"""


def _bucket_sql(p: str) -> str:
    return (
        f"CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({p} - 1) + n - 2) // (n - 1)) END AS INTEGER)"
    )


# Equivalent DuckDB SQL over ``invoice_lines``.
RFM_BASE_SQL = f"SELECT customer_code, recency_days, frequency, monetary FROM ({_base_sql(DEFAULT_AS_OF)}) b"

RFM_SCORES_SQL = f"""
WITH b AS ({RFM_BASE_SQL}),
p AS (SELECT *, count(*) OVER () AS n,
  rank() OVER (ORDER BY recency_days) AS pr,
  row_number() OVER (ORDER BY frequency, customer_code) AS pf,
  row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_code) AS pm FROM b)
SELECT customer_code, recency_days, frequency, monetary,
  CAST(6 - {_bucket_sql('pr')} AS INTEGER) AS r_score, {_bucket_sql('pf')} AS f_score, {_bucket_sql('pm')} AS m_score
FROM p
"""

RFM_SNAPSHOT_SQL = f"""
SELECT customer_code, DATE '{DEFAULT_AS_OF}' AS analysis_date, recency_days, frequency, monetary,
  r_score, f_score, m_score, {segment_sql('r_score', 'f_score', 'm_score')} AS rfm_segment
FROM ({RFM_SCORES_SQL}) s
"""

SEGMENT_COUNTS_SQL = f"""
SELECT rfm_segment, count(*) AS customers FROM ({RFM_SNAPSHOT_SQL}) s GROUP BY 1
"""


def _current_sql(best_is_high: bool) -> str:
    if best_is_high:
        orders = ("recency_days DESC", "frequency ASC", "monetary ASC NULLS FIRST")
    else:
        orders = ("recency_days ASC", "frequency DESC", "monetary DESC NULLS LAST")
    return f"""
WITH b AS ({_base_sql(DEFAULT_AS_OF)}),
c AS (SELECT customer_id AS customer_code, arg_min_null(country, file_line) AS country
      FROM ({CLEAN_LINES_SQL}) l
      WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT b.*,
  CAST(ntile(5) OVER (ORDER BY {orders[0]}, customer_code) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY {orders[1]}, customer_code) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY {orders[2]}, customer_code) AS INTEGER) AS m_score FROM b)
SELECT s.customer_code, c.country, s.last_order_date, s.recency_days, s.frequency, s.monetary,
  r_score, f_score, m_score, {segment_sql('r_score', 'f_score', 'm_score')} AS rfm_segment
FROM s LEFT JOIN c USING (customer_code)
"""


RFM_CURRENT_SQL = _current_sql(False)
RFM_CURRENT_BEST_HIGH_SQL = _current_sql(True)

_HISTORY_DEDUP_SQL = """
SELECT customer_code, analysis_date, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_segment
FROM (SELECT *, row_number() OVER (PARTITION BY customer_code, analysis_date
        ORDER BY created_at DESC, r_score DESC, f_score DESC, m_score DESC) AS rn FROM rfm_history) h
WHERE rn = 1
"""

RFM_HISTORY_MERGE_SQL = f"""
SELECT * FROM ({_HISTORY_DEDUP_SQL}) h WHERE analysis_date <> DATE '{DEFAULT_AS_OF}'
UNION ALL SELECT * FROM ({RFM_SNAPSHOT_SQL}) s
"""

SEGMENT_MIGRATION_SQL = f"""
WITH h AS ({_HISTORY_DEDUP_SQL}),
last AS (SELECT customer_code, arg_max(COALESCE(rfm_segment, 'Unknown'), analysis_date) AS seg
         FROM h WHERE analysis_date < DATE '{DEFAULT_AS_OF}' GROUP BY 1)
SELECT COALESCE(last.seg, 'New') AS from_segment, s.rfm_segment AS to_segment, count(*) AS customers
FROM ({RFM_SNAPSHOT_SQL}) s LEFT JOIN last USING (customer_code) GROUP BY 1, 2
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT rfm_segment, count(*) AS customers, avg(recency_days)::DOUBLE AS avg_recency_days,
  avg(frequency)::DOUBLE AS avg_frequency, CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary,
  CAST(sum(monetary) AS DOUBLE) / NULLIF(CAST(sum(sum(monetary)) OVER () AS DOUBLE), 0) AS monetary_share
FROM ({RFM_SNAPSHOT_SQL}) s GROUP BY 1
"""

SEGMENT_TREND_SQL = f"""
SELECT analysis_date, COALESCE(rfm_segment, 'Unknown') AS rfm_segment, count(*) AS customers,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY analysis_date) AS share
FROM ({RFM_HISTORY_MERGE_SQL}) m GROUP BY 1, 2
"""

CHAMPION_COUNT_SQL = f"SELECT count(*) FILTER (WHERE rfm_segment = 'Champions') AS champions FROM ({RFM_SNAPSHOT_SQL}) s"

CHAMPION_SHARE_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE rfm_segment = 'Champions'))::DOUBLE / count(*) END AS champion_share
FROM ({RFM_SNAPSHOT_SQL}) s
"""

APPLY_SEGMENTS_SQL = f"""
WITH c AS (SELECT customer_id AS customer_code, arg_min_null(country, file_line) AS country,
             CAST(min(invoice_date) AS DATE) AS first_order_date
           FROM ({CLEAN_LINES_SQL}) l
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_code, c.country, c.first_order_date, COALESCE(s.rfm_segment, 'Unknown') AS segment,
  true AS is_active
FROM c LEFT JOIN ({RFM_SNAPSHOT_SQL}) s USING (customer_code)
"""

CHAMPIONS_BY_COUNTRY_SQL = f"""
SELECT analysis_date, country, count(*) AS customers, count(*) FILTER (WHERE rfm_segment = 'Champions') AS champions,
  (count(*) FILTER (WHERE rfm_segment = 'Champions'))::DOUBLE / count(*) AS champion_share
FROM ({RFM_HISTORY_MERGE_SQL}) m LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) d USING (customer_code) GROUP BY 1, 2
"""

# Equivalent DuckDB SQL of the scores at month ends, which joins every sale with every later month end.
SCORES_AT_MONTH_ENDS_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_FACT_SQL}) f WHERE NOT is_cancelled AND customer_id IS NOT NULL),
years AS (
  SELECT min(date_id) AS first_day, greatest(max(date_id), DATE '{DEFAULT_AS_OF}') AS last_day FROM ({SALES_FACT_SQL}) f
),
ends AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS analysis_date
  FROM years, generate_series(date_trunc('year', first_day), date_trunc('year', last_day) + INTERVAL 11 MONTH, INTERVAL 1 MONTH) t(m)
),
base AS (
  SELECT customer_id AS customer_code, analysis_date, CAST(analysis_date - max(date_id) AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,4)) AS monetary
  FROM s JOIN ends ON date_id <= analysis_date GROUP BY 1, 2
),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY analysis_date) AS n,
    rank() OVER (PARTITION BY analysis_date ORDER BY recency_days) AS pr,
    row_number() OVER (PARTITION BY analysis_date ORDER BY frequency, customer_code) AS pf,
    row_number() OVER (PARTITION BY analysis_date ORDER BY monetary NULLS FIRST, customer_code) AS pm
  FROM base
),
scored AS (
  SELECT *, CAST(6 - greatest(1, (5 * (pr - 1) + n - 2) // greatest(n - 1, 1)) AS INTEGER) AS r_score,
    CAST(greatest(1, (5 * (pf - 1) + n - 2) // greatest(n - 1, 1)) AS INTEGER) AS f_score,
    CAST(greatest(1, (5 * (pm - 1) + n - 2) // greatest(n - 1, 1)) AS INTEGER) AS m_score
  FROM placed
)
SELECT customer_code, analysis_date, recency_days, frequency, monetary, r_score, f_score, m_score,
  {segment_sql("r_score", "f_score", "m_score")} AS rfm_segment
FROM scored
"""
