"""Mix text sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are), and the results are normalised to
weights. The exponent is found by bisection: the largest one whose weights
reach a target entropy. A limit on repetition can hold it higher, so that no
small source is repeated too often.

The weights are realised as blocks. A block is one pass through a source in an
order drawn by hash. A source gets as many whole blocks as its budget of
tokens allows, and a last block that ends where the budget does. Copies carry
a position between 0 and 1; in order of position, every stretch of the mix has
the target weights, so training can read the mix from the start and stop
anywhere.

Only sums for each source, and for each hash range of a source, are shuffled;
texts stay where they are. The running sum that cuts the last block is taken
inside one hash range, whose size does not depend on the size of its source.

Null sources form a source of their own. Null and empty texts count one
token. Rows with equal ids share one place in a block and are cut together;
rows without an id are ordered by their text. Extra columns are kept, and the
new ones replace none. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import materialize

#: Bisection steps taken in one pass over the source totals.
STEPS_PER_PASS = 5
#: Bits of a row's place in the order of a block, and of the hash ranges in which tokens are summed.
ORDER_BITS, RANGE_BITS = 62, 16
#: Sources up to which their plan is broadcast; beyond, it is joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


#: Scripts that put no blanks between words.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def word_count(text: Column) -> Column:
    """Number of words as a measure of tokens, each sign of scripts without blanks being one; 1 for null and empty texts."""
    words = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))
    return F.greatest(F.coalesce(words, F.lit(0)), F.lit(1)).cast("long")


def _bisect(passing: Callable[[list[float]], list[bool]], low: float = 0.0, high: float = 1.0, passes: int = 5) -> float:
    """Largest exponent in [low, high] that passes, if ``passing`` holds up to some exponent only.

    ``passing`` gets all inner points of several halvings at once and answers
    for each, so that one job does the work of ``STEPS_PER_PASS`` bisections.
    """
    if passing([high])[0]:
        return high
    for _ in range(passes):
        inner = 2**STEPS_PER_PASS
        points = [low + (high - low) * i / inner for i in range(1, inner)]
        good = sum(passing(points))
        low, high = (low if good == 0 else points[good - 1]), (high if good == len(points) else points[good])
    return low


def temperature(totals: DataFrame, min_entropy: float, max_repeats: float) -> float:
    """The exponent for sources with ``tokens`` each.

    ``min_entropy`` is a share of the greatest possible entropy. ``max_repeats``
    limits how often the most repeated source is read for one reading of the
    least repeated one, and takes precedence.
    """
    whole, smallest, largest, n = totals.agg(
        F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count(F.lit(1))
    ).first()
    if not n or n == 1:
        return 1.0
    share = F.col("tokens") / F.lit(float(whole))

    def reaches_entropy(points: list[float]) -> list[bool]:
        # the entropy of weights p^a / Z is ln Z - a * sum(p^a ln p) / Z
        sums = totals.agg(
            *(f for a in points for f in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.ln(share))))
        ).first()
        pairs = zip(points, sums[::2], sums[1::2], strict=True)
        return [math.log(z) - a * s / z >= min_entropy * math.log(n) - 1e-9 for a, z, s in pairs]

    spread = math.log(largest / smallest)
    floor = 0.0 if spread <= 0 else max(0.0, 1 - math.log(max_repeats) / spread)
    return max(floor, _bisect(reaches_entropy))


def _cut_orders(measure: DataFrame, plan: DataFrame, sums: DataFrame) -> DataFrame:
    """For each source with a last, partial block: the largest order value that still fits its budget."""
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sums.withColumn("ahead", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .withColumnRenamed("source", "_source")
        .join(plan.select("source", "rest"), F.col("_source").eqNullSafe(F.col("source")))
        .where((F.col("ahead") <= F.col("rest")) & (F.col("rest") < F.col("ahead") + F.col("tokens")))
        .select("_source", F.col("range").alias("_range"), (F.col("rest") - F.col("ahead")).alias("room"))
    )
    inside = measure.join(
        _small(cuts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))
    )
    running = Window.partitionBy("source").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    fitting = inside.withColumn("used", F.sum("tokens").over(running)).where("used <= room")
    exact = fitting.groupBy("source").agg(F.max("order").alias("cut"))
    whole = cuts.select(F.col("_source").alias("source"), (F.shiftleft("_range", ORDER_BITS - RANGE_BITS) - 1).alias("cut"))
    return whole.unionByName(exact).groupBy("source").agg(F.max("cut").alias("cut"))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source, unless there are too many sources."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    min_entropy: float = 0.9,
    max_repeats: float = 4.0,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rows of the mix: each input row once for every block that holds it.

    New columns: ``mix_weight`` (the weight of the row's source),
    ``mix_block`` (from 0) and ``mix_position``. ``budget`` is the number of
    tokens of the whole mix; without one, it is the least that holds every
    row at least once.
    """
    identity = F.coalesce(F.col(doc_id).cast("string"), F.col(text), F.lit(""))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 64 - ORDER_BITS)
    measure = docs.select(
        F.col(source).alias("source"),
        order.alias("order"),
        F.shiftright(order, ORDER_BITS - RANGE_BITS).alias("range"),
        word_count(F.col(text)).alias("tokens"),
    )
    sums = materialize(measure.groupBy("source", "range").agg(F.sum("tokens").alias("tokens")), "mix-sums")
    totals = materialize(sums.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-totals")
    exponent = temperature(totals, min_entropy, max_repeats)
    whole = float(totals.agg(F.sum("tokens")).first()[0] or 1)
    powered = totals.withColumn("power", F.pow(F.col("tokens") / F.lit(whole), F.lit(exponent)))
    norm, least = powered.agg(F.sum("power"), F.max(F.col("tokens") / F.col("power"))).first()
    per_power = (float(budget) if budget is not None else (least or 0.0) * (norm or 1.0)) / (norm or 1.0)
    plan = (
        powered.withColumn("weight", F.col("power") / F.lit(norm or 1.0))
        .withColumn("blocks", F.round(F.lit(per_power) * F.col("power") / F.col("tokens"), 9))
        .withColumn("rest", (F.col("blocks") - F.floor("blocks")) * F.col("tokens"))
    )
    cuts = materialize(_cut_orders(measure, plan, sums), "mix-cuts")
    plan = plan.join(cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    plan = plan.select(F.struct(F.col("source").alias("name"), "weight", "blocks", "cut").alias("_plan"))

    rows = docs.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), order.alias("_order"))
    copies = F.floor("_plan.blocks") + F.when(F.col("_order") <= F.col("_plan.cut"), 1).otherwise(0)
    # a row without copies gets none: sequence() would count down from 0 to -1
    numbers = F.when(copies > 0, F.sequence(F.lit(0), (copies - 1).cast("int")))
    return (
        rows.join(_small(plan), F.col("_source").eqNullSafe(F.col("_plan.name")))
        .select("_row", "_plan", "_order", F.explode(numbers).alias("_block"))
        .select(
            *(F.col(f"_row.`{c}`") for c in docs.columns),
            F.col("_plan.weight").alias("mix_weight"),
            F.col("_block").alias("mix_block"),
            ((F.col("_block") + F.col("_order") / F.lit(2.0**ORDER_BITS)) / F.col("_plan.blocks")).alias("mix_position"),
        )
    )
