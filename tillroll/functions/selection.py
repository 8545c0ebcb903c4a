"""Exact keys at given positions of an order, without sorting the rows.

Splitting customers into five groups takes the keys at four positions, not the
position of every customer. Each is found by narrowing: a sample of the rows
that may hold it tells between which two keys it lies almost surely, and
counting the rows up to both makes it certain. What lies between is a few per
cent of the rows, so a handful of passes is enough for any table, and no rows
are moved. Once few enough rows are left, the sample is all of them and holds
the key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys brought to the driver for one position in one pass, on average.
SAMPLE = 10_000
_DRAWS = 1 << 30


@dataclass
class _Stretch:
    """Rows of an order after the key ``low`` up to ``high``, and the positions wanted among them."""

    order: str
    wanted: list[int]
    before: int
    inside: int
    low: tuple | None = None
    high: tuple | None = None


def key_struct(df: DataFrame, columns: list[str], values: tuple | None = None) -> Column:
    """The key of each row, or the given one, as a struct that compares like the order."""
    types = dict(df.dtypes)
    parts = [F.col(c) for c in columns] if values is None else [F.lit(v).cast(types[c]) for c, v in zip(columns, values, strict=True)]
    return F.struct(*(p.alias(c) for p, c in zip(parts, columns, strict=True)))


def keys_at(
    df: DataFrame, orders: dict[str, list[str]], positions: list[int], sample: int = SAMPLE, exact: bool = True
) -> dict[str, list[tuple]]:
    """The keys at the 1-based ``positions`` of each order of the rows of ``df``.

    An order is a list of columns without nulls that tell any two rows apart.
    ``df`` is read several times, so it should be a written table. Without
    ``exact``, the keys are those at the same shares of the first sample.
    """
    if not positions:
        return {name: [] for name in orders}
    total, found = df.count(), {name: {} for name in orders}
    open_stretches = [_Stretch(name, sorted(set(positions)), 0, total) for name in orders]

    def upto(order: str, key: tuple) -> Column:
        return key_struct(df, orders[order]) <= key_struct(df, orders[order], key)

    passes = 0
    while open_stretches:
        passes += 1
        if passes > 100:
            raise ValueError("several rows have the same key")
        picks = []
        for s in open_stretches:
            drawn = F.pmod(F.xxhash64(F.lit(passes), *orders[s.order]), F.lit(_DRAWS)) < int(_DRAWS * min(1, sample / s.inside))
            inside = (upto(s.order, s.high) if s.high else F.lit(True)) & (~upto(s.order, s.low) if s.low else F.lit(True))
            picks.append(F.collect_list(F.when(inside & drawn, key_struct(df, orders[s.order]))))
        sampled = df.agg(*(p.alias(f"s{i}") for i, p in enumerate(picks))).first()
        narrower = []
        for s, rows in zip(open_stretches, sampled, strict=True):
            keys = sorted(map(tuple, rows))
            if s.inside <= sample:
                found[s.order].update({p: keys[p - s.before - 1] for p in s.wanted})
                continue
            if not exact and keys:
                found[s.order].update({p: keys[(p - 1) * len(keys) // total] for p in s.wanted})
                continue
            slack = min(3 * math.sqrt(len(keys)) + 1, len(keys) / 4)  # six standard deviations, but always narrower
            for p in s.wanted:
                about = (p - s.before) * len(keys) / s.inside
                low, high = math.floor(about - slack), math.ceil(about + slack)
                narrower.append((s, p, keys[low] if 0 <= low < len(keys) else s.low, keys[high] if high < len(keys) else s.high))
        if not narrower:
            break
        bounds = [(s, key) for s, _, low, high in narrower for key in (low, high)]
        counts = df.agg(*(F.count_if(upto(s.order, k) if k else F.lit(True)).alias(f"n{i}") for i, (s, k) in enumerate(bounds))).first()
        open_stretches = []
        for (s, p, low, high), below, reached in zip(narrower, counts[::2], counts[1::2], strict=True):
            below = below if low else 0
            if p <= below:  # an unlikely sample: the key is outside, where the counts still tell
                open_stretches.append(_Stretch(s.order, [p], s.before, below - s.before, s.low, low))
            elif p > reached:
                open_stretches.append(_Stretch(s.order, [p], reached, s.before + s.inside - reached, high, s.high))
            else:
                open_stretches.append(_Stretch(s.order, [p], below, reached - below, low, high))
    return {name: [found[name][p] for p in positions] for name in orders}


def group_of(df: DataFrame, columns: list[str], cuts: list[tuple]) -> Column:
    """1 for rows up to the first cut, one more for each cut passed; ``cuts`` may hold fewer columns than their order."""
    passed = [(key_struct(df, columns) > key_struct(df, columns, c[: len(columns)])).cast("int") for c in cuts]
    return sum(passed, F.lit(1)).cast("int")
