"""Telling most rows whose key is not among some keys, without moving the rows.

The keys set bits of a bitmap of a few megabytes that every task gets. A row
whose bit isn't set has none of the keys for certain. The others, those with a
key and a few more, are left for an exact join, which then moves few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has this many bits for each key, up to 32 MB in all; beyond, more rows are left for the join.
_BITS_PER_KEY, _MOST_BITS = 32, 1 << 28
#: Spark's bitmap functions make pieces of 2^15 bits. They are cut to 2^9, as a row's piece is copied to look at it.
_MADE, _CUT = 15, 9


def with_possible_match(df: DataFrame, key: Column, keys: DataFrame, out: str) -> DataFrame:
    """Add ``out``: false only if the long ``key`` of a row is not among those in the first column of ``keys``.

    ``keys`` is read twice, so it should be a written table.
    """
    bits = 1 << _MADE
    while bits < min(_MOST_BITS, _BITS_PER_KEY * keys.count()):
        bits *= 2
    own, theirs = (k.bitwiseAND(F.lit(bits - 1)) for k in (key, F.col(keys.columns[0])))
    made = keys.groupBy(F.shiftright(theirs, _MADE).alias("__made")).agg(
        F.bitmap_construct_agg(theirs.bitwiseAND(F.lit((1 << _MADE) - 1))).alias("__bits")
    )
    size = (1 << _CUT) // 8
    cuts = made.select("__made", "__bits", F.explode(F.sequence(F.lit(0), F.lit((1 << (_MADE - _CUT)) - 1))).alias("__cut"))
    bitmap = cuts.select(
        (F.shiftleft("__made", _MADE - _CUT) + F.col("__cut")).alias("__piece"),
        F.substring("__bits", F.col("__cut") * size + 1, F.lit(size)).alias("__bits"),
    )
    place = own.bitwiseAND(F.lit((1 << _CUT) - 1)).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    joined = df.withColumn("__piece", F.shiftright(own, _CUT)).join(F.broadcast(bitmap), on="__piece", how="left")
    return joined.select(*df.columns, found.alias(out))
