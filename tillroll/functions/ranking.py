"""Exact global positions without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
For ranks over customers or products that does not scale. Here Spark sorts the
rows, which deals them into ranges by its own sampling, and numbers them within
each range. The sorted rows are written once, one small aggregate gives each
range's total, and the totals of earlier ranges turn a number within a range
into a global position.

Ranks with ties ("1 + rows with a smaller value") go through a histogram of
the values first, so a value shared by a third of all rows is one histogram
row and never one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# Largest histogram joined back by broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = 2_000_000
# monotonically_increasing_id() holds the range in the bits above these and the row's number in it below.
_NUMBER_BITS = 33


def ordered_positions(
    df: DataFrame, keys: list[str], out: str, weight: Column | None = None, ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    ``keys`` are non-null columns whose ascending lexicographic order is total
    (no two rows share all keys). With the default weight of 1, ``out + 1`` is
    the row number. ``ranges`` sets the number of ranges, which Spark chooses
    by default.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    weighted = df.withColumn("__weight", w)
    if ranges is None:
        ordered = weighted.orderBy(*keys)
    else:
        ordered = weighted.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id()
    placed = materialize(
        ordered.withColumn("__at", at).withColumn("__range", F.shiftright("__at", _NUMBER_BITS)), "ordered-rows"
    )
    # one row for each range that Spark made
    totals = placed.groupBy("__range").agg(F.sum("__weight").alias("__total"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    if weight is None:
        inside = F.col("__at").bitwiseAND(F.lit((1 << _NUMBER_BITS) - 1))
    else:
        before = Window.partitionBy("__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum("__weight").over(before), F.lit(0))
    numbered = placed.withColumn("__inside", inside).join(F.broadcast(offsets), "__range")
    return numbered.withColumn(out, F.col("__offset") + F.col("__inside")).select(*df.columns, out)


def row_positions(df: DataFrame, keys: list[str], out: str, **kw) -> DataFrame:
    """1-based row number of each row in the total order of ``keys``."""
    return ordered_positions(df, keys, "__before", **kw).withColumn(out, F.col("__before") + 1).drop("__before")


def value_ranks(df: DataFrame, keys: list[str], out: str, **kw) -> DataFrame:
    """``out`` = 1 + number of rows whose ``keys`` sort strictly before (SQL ``RANK``).

    Rows sharing the keys share the rank; NULL keys sort first. The histogram
    of distinct keys is ranked with :func:`ordered_positions` and joined back;
    it is broadcast only when its row count is below ``BROADCAST_ROWS``.
    """
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__cnt"))
    placed = materialize(ordered_positions(hist, keys, "__before", weight=F.col("__cnt"), **kw), "value-ranks")
    ranked = placed.select(
        *[F.col(k).alias(f"__rk{i}") for i, k in enumerate(keys)], (F.col("__before") + 1).alias(out)
    )
    if placed.count() <= BROADCAST_ROWS:
        ranked = F.broadcast(ranked)
    # NULL keys form their own group (sorting first), as in SQL ranking.
    cond = [F.col(k).eqNullSafe(F.col(f"__rk{i}")) for i, k in enumerate(keys)]
    joined = df.join(ranked, on=cond, how="inner")
    return joined.drop(*[f"__rk{i}" for i in range(len(keys))])


def group_medians(df: DataFrame, group: str, value: str, out: str, count: Column | None = None, **kw) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    No group is ever held in one task: the (group, value) histogram is
    pre-aggregated, its running counts come from :func:`ordered_positions`
    over the composite key (so a hot group spans many ranges), each group's
    start and size come from one aggregate, and only the one or two histogram
    rows holding the middle positions are kept. NULL values are ignored. A row
    stands for ``count`` equal ones, by default for itself.
    """
    n = F.count(F.lit(1)) if count is None else F.sum(count)
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(n.alias("__cnt"))
    placed = ordered_positions(hist, [group, value], "__before", weight=F.col("__cnt"), **kw)
    sizes = placed.groupBy(group).agg(F.min("__before").alias("__start"), F.sum("__cnt").alias("__n"))
    lo = F.col("__start") + F.floor((F.col("__n") + 1) / 2)
    hi = F.col("__start") + F.ceil((F.col("__n") + 1) / 2)
    covers = placed.join(sizes, on=group, how="inner").withColumns({"__lo": lo, "__hi": hi})

    def holds(pos):
        return (F.col("__before") < pos) & (pos <= F.col("__before") + F.col("__cnt"))

    middle = covers.where(holds(F.col("__lo")) | holds(F.col("__hi")))
    picked = middle.groupBy(group).agg(
        F.max(F.when(holds(F.col("__lo")), F.col(value))).alias("__a"),
        F.max(F.when(holds(F.col("__hi")), F.col(value))).alias("__b"),
    )
    return picked.select(group, ((F.col("__a") + F.col("__b")) / F.lit(2)).alias(out))
