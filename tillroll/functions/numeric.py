"""Exact arithmetic helpers: rounded ratios, quantile buckets and seeded draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money carries four decimals everywhere; ratios scale both sides by this factor
# so that rounding happens on integers and never on a binary fraction.
_MONEY_FACTOR = 10_000


def _as_int(c: Column) -> Column:
    return (c.cast("decimal(38,4)") * F.lit(_MONEY_FACTOR)).cast("decimal(38,0)")


def ratio(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half away from zero to ``scale`` places, as a double.

    NULL when ``d`` is NULL or 0. Both sides are turned into integers first,
    so the result is the correctly rounded value of the exact fraction.
    """
    ni, di = _as_int(n), _as_int(d)
    p = 10**scale
    a = (F.lit(2 * p) * F.abs(ni) + F.abs(di)).cast("decimal(38,0)")
    b = (F.lit(2) * F.abs(di)).cast("decimal(38,0)")
    # floor(a / b) on integers: subtract the remainder so the division is exact.
    rounded = F.try_divide((a - F.try_mod(a, b)).cast("decimal(38,0)"), b).cast("decimal(38,0)")
    signed = F.when((ni < 0) != (di < 0), -rounded).otherwise(rounded)
    return F.when(di != 0, signed.cast("double") / F.lit(float(p)))


def fraction(n: Column, d: Column) -> Column:
    """Unrounded ``n / d`` as a double; NULL when ``d`` is NULL or 0."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def quintile_bucket(p: Column, n: Column) -> Column:
    """Quintile of 1-based position ``p`` among ``n``: max(1, ceil(5(p-1)/(n-1))).

    Right-closed bins on linearly interpolated quantiles; 1 when n = 1.
    Computed on integers.
    """
    num = F.lit(5) * (p - F.lit(1))
    den = n - F.lit(1)
    ceil = F.when(den > 0, F.floor((num + den - F.lit(1)) / den))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil)).cast("int")


def ntile_group(p: Column, n: Column, groups: int = 5) -> Column:
    """Group of 1-based position ``p`` when ``n`` rows split into ``groups`` ordered groups.

    The first ``n mod groups`` groups hold one row more than the others, as
    SQL ``NTILE`` does.
    """
    q = F.floor(n / F.lit(groups))
    r = n - q * F.lit(groups)
    big = r * (q + F.lit(1))
    first = F.floor((p - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((p - big - F.lit(1)) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(p <= big, first).otherwise(rest).cast("int")


def uniform_draw(seed: int, tag: str, key: Column) -> Column:
    """Repeatable uniform value in [0, 1) from ``md5('seed|tag|key')``.

    The first 8 hex digits of the digest, read as an unsigned integer and
    divided by 2^32. Independent of partitioning and execution order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), key.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
