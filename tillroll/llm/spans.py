"""Positions of regular-expression matches as column expressions.

Everything happens inside one row with built-in functions, so a scan for
patterns is a narrow projection: no shuffle, no join, no per-document key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,hit:string>"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed only once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def in_blocks(items: Column) -> Column:
    """An array cut into about as many arrays as each then has items; an empty one gives one empty array."""

    def cut(whole: Column) -> Column:
        width = F.ceil(F.sqrt(F.greatest(F.size(whole), F.lit(1)))).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), width)
        return F.transform(starts, lambda at: F.slice(whole, at, width))

    return once(items, cut)


def sweep(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], row: str) -> Column:
    """The rows that ``step`` gives for each item in turn, as one array.

    ``step(state, item)`` returns the next state and an array of rows of type
    ``row``. What an aggregation carries is copied at every step, so rows are
    gathered in blocks: each item copies one block's rows, not all so far.
    """

    def pack(state: Column, rows: Column) -> Column:
        return F.struct(state.alias("state"), rows.alias("rows"))

    def add(acc: Column, item: Column) -> Column:
        following, rows = step(acc["state"], item)
        return pack(following, F.concat(acc["rows"], rows))

    def add_block(acc: Column, block: Column) -> Column:
        swept = F.aggregate(block, pack(acc["state"], F.array().cast(f"array<{row}>")), add)
        return once(swept, lambda done: pack(done["state"], F.concat(acc["rows"], F.array(done["rows"]))))

    start = pack(state, F.array().cast(f"array<array<{row}>>"))
    return F.aggregate(in_blocks(items), start, add_block, lambda acc: F.flatten(acc["rows"]))


def match_spans(text: Column, pattern: Column, size: Callable[[Column], Column] = F.length) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, hit), in code points, end exclusive.

    The pattern must not match the empty string. Splitting a text at a
    pattern gives the gaps between its matches, and the running length of
    gaps and matches gives every position. Another ``size`` than the length
    counts positions in other units.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + pair["gap"]
        end = start + pair["size"]
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit")))

    pairs = F.zip_with(
        gaps, hits, lambda gap, hit: F.struct(size(gap).alias("gap"), size(hit).alias("size"), hit.alias("hit"))
    )
    # the gap after the last match has no match beside it
    return sweep(F.filter(pairs, lambda p: p["hit"].isNotNull()), F.lit(0), place, SPAN)


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(f"array<{SPAN}>")


def replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span (sorted by start; overlaps allowed) replaced by ``mask``.

    Overlapping and touching spans are replaced once, as one. There must be
    at least one span. Finding a place in a text means reading it from its
    start, so the text is first cut into one piece for each block of gaps.
    """
    gap = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def between(at: Column, span: Column) -> tuple[Column, Column]:
        gaps = F.when(span["start"] > at, F.array(gap(F.greatest(at, F.lit(0)), span["start"])))
        return F.greatest(at, span["end"]), F.coalesce(gaps, F.array().cast("array<struct<start:int,end:int>>"))

    def cut(gaps: Column) -> Column:
        first, last = F.element_at(gaps, 1)["start"], F.element_at(gaps, -1)["end"]
        return once(
            F.struct(F.substring(text, first + 1, last - first).alias("text"), first.alias("start")),
            lambda piece: F.transform(
                gaps, lambda g: F.substring(piece["text"], g["start"] - piece["start"] + 1, g["end"] - g["start"])
            ),
        )

    rest = gap(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
    # before the first span there is a gap even if it is empty
    gaps = F.concat(sweep(spans, F.lit(-1), between, "struct<start:int,end:int>"), F.array(rest))
    return F.array_join(F.flatten(F.transform(in_blocks(gaps), cut)), mask)
