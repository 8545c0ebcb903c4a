"""Quality rules for text, among them a limit on repetition within a text.

Repetition is measured with a suffix array over words. Suffixes of a text are
sorted, and the longest common prefix of neighbours in that order gives every
maximal repeated substring. The union of their spans is the part of the text
that is repeated. A text is rejected if that part or its longest repeat is too
large a share of the text, if it is very short, or if most of its three-word
windows are repeated. The filter also drops texts that are largely symbols or
capital letters.

A whole batch of texts is handled as one array of bytes and one of words, so
the work is done by numpy, and a text's size only matters for memory: about
100 bytes a word. Words and lines are compared by 64-bit hashes.

Null and empty texts have no words and are rejected as too short. Repeated rows
get equal results. Extra columns are ignored by the measures and kept by the
filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text measured at once; a longer text is measured alone.
BATCH_BYTES = 4_000_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_capitals long, covered_words long, longest_repeat long"
)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
#: Random values of bytes, and an odd factor with its inverse modulo 2^64, for hashes of any stretch of bytes.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


@dataclass(frozen=True)
class Limits:
    """Which texts are rejected; shares are of the text's words."""

    min_words: int = 50
    repeated_windows: float = 0.5
    covered: float = 0.4
    longest_repeat: float = 0.25
    symbols_per_word: float = 0.3
    capitals: float = 0.5
    min_repeat: int = 5


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:stop]`` for each pair, the same wherever a stretch stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_FACTOR, len(data)), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return hashes ^ (hashes >> np.uint64(29))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def longest_repeats(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest stretch from it that occurs elsewhere in its text.

    ``words`` are numbers that differ between texts, ``ends`` the end of each
    word's text. Lengths under ``least`` are given as 0.

    The suffix array is built by doubling: suffixes are ranked by their first
    1, 2, 4, ... words, and only those still tied are ranked again. The ranks
    of each step are kept, since equal ranks mean that many equal words, which
    gives the common prefix of neighbours in a few comparisons.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    steps, width = [rank.astype(np.int32)], 1
    while True:
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        further = tied + width
        inside = further < ends[tied]
        follow = np.where(inside, rank[np.minimum(further, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[tied]))
        head, tail, tied = rank[tied][order], follow[order], tied[order]
        at = np.arange(len(tied))
        new_head = np.concatenate(([True], head[1:] != head[:-1]))
        new_pair = new_head | np.concatenate(([True], tail[1:] != tail[:-1]))
        group = np.maximum.accumulate(np.where(new_head, at, 0))
        rank = rank.copy()
        rank[tied] = head + np.maximum.accumulate(np.where(new_pair, at, 0)) - group
        width *= 2
        steps.append(rank.astype(np.int32))

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # neighbours with at least the first words in common
    level = min(len(steps) - 1, max(0, least.bit_length() - 1))
    near = np.flatnonzero(steps[level][suffixes[1:]] == steps[level][suffixes[:-1]])
    a, b = suffixes[near].copy(), suffixes[near + 1].copy()
    common = np.zeros(len(near), np.int64)
    for k in range(len(steps) - 1, -1, -1):
        ok = (a < n) & (b < n)
        ok[ok] = steps[k][a[ok]] == steps[k][b[ok]]
        common += ok * (1 << k)
        a += ok * (1 << k)
        b += ok * (1 << k)
    common[common < least] = 0
    out = np.zeros(n, np.int64)
    np.maximum.at(out, suffixes[near], common)
    np.maximum.at(out, suffixes[near + 1], common)
    return out


def measure(data: np.ndarray, offsets: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """All measures of texts that stand in ``data`` as UTF-8, text i from ``offsets[i]`` to ``offsets[i + 1]``."""
    n = len(offsets) - 1
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate(([True], space[:-1])) | edge[:-1]))
    stops = np.flatnonzero(~space & (np.concatenate((space[1:], [True])) | edge[1:])) + 1
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    n_words = np.bincount(text_of, minlength=n)
    out = {
        "n_words": n_words,
        "word_chars": total(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_SYMBOL[data]),
        "n_capitals": total(_CAPITAL[data]),
    }
    # lines end at \n or with their text; those with a word count, and each after the first of its kind is a repeat
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_stops = np.concatenate((line_starts[1:], [len(data)])) if len(line_starts) else line_starts
    line_stops = line_stops - (data[line_stops - 1] == 0x0A)
    has_word = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_starts, line_stops = line_starts[has_word], line_stops[has_word]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    salt = np.random.default_rng(11).integers(1, 2**63, n, dtype=np.uint64)
    lines = _stretch_hashes(data, line_starts, line_stops) ^ salt[line_text]
    _, first = np.unique(lines, return_index=True)
    out["n_dup_lines"] = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

    words = _stretch_hashes(data, starts, stops) ^ salt[text_of]
    ends = np.cumsum(n_words)[text_of]
    window = np.flatnonzero(np.arange(len(words)) + 3 <= ends)
    mixed = words[window] * np.uint64(3) + words[window + 1] * np.uint64(_FACTOR) + words[window + 2] * np.uint64(_INVERSE)
    again = window[_repeated(mixed ^ salt[text_of[window]])]
    flags = np.zeros(len(words) + 3, bool)
    for k in range(3):
        flags[again + k] = True
    out["n_repeat_words"] = np.bincount(text_of, weights=flags[: len(words)], minlength=n).astype(np.int64)

    repeats = longest_repeats(words, ends, least) if len(words) else np.zeros(0, np.int64)
    reach = np.maximum.accumulate(np.where(repeats > 0, np.arange(len(words)) + repeats, 0)) if len(words) else repeats
    out["covered_words"] = np.bincount(text_of, weights=reach > np.arange(len(words)), minlength=n).astype(np.int64)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text_of, repeats)
    out["longest_repeat"] = longest
    return out


def _measured(least: int, kept: int):
    """Batches with the text as last column to the other ``kept`` columns and the measures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(kept)]
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= BATCH_BYTES:
                    size += len(texts[stop])
                    stop += 1
                offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts[start:stop]])))
                found = measure(np.frombuffer(b"".join(texts[start:stop]), np.uint8), offsets, least)
                names = [part.split()[0] for part in MEASURES.split(", ")]
                part = batch.slice(start, stop - start)
                yield pa.record_batch(
                    [*part.columns[:kept], *(pa.array(found[k].astype(np.int64)) for k in names)],
                    [*part.schema.names[:kept], *names],
                )
                start = stop

    return run


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """(doc_id, measures, ``failed_basics``, ``kept``) for every row."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    measured = rows.mapInArrow(_measured(limits.min_repeat, 1), f"doc_id long, {MEASURES}")
    return measured.withColumn("failed_basics", failed_basics(limits)).withColumn(
        "kept", ~F.col("failed_basics") & passes(limits)
    )


def failed_basics(limits: Limits = Limits()) -> Column:
    """Too short, or most words in repeated windows of three."""
    return (F.col("n_words") < limits.min_words) | (
        F.col("n_repeat_words") > F.lit(limits.repeated_windows) * F.col("n_words")
    )


def passes(limits: Limits = Limits()) -> Column:
    """Within the limits on repeats."""
    return (F.col("covered_words") <= limits.covered * F.col("n_words")) & (
        F.col("longest_repeat") <= limits.longest_repeat * F.col("n_words")
    )


def mostly_letters(limits: Limits = Limits()) -> Column:
    """Within the limits on symbols and capital letters."""
    return (F.col("n_symbols") <= limits.symbols_per_word * F.col("n_words")) & (
        F.col("n_capitals") <= limits.capitals * F.col("word_chars")
    )


def drop_low_quality(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Rows of ``docs`` whose text passes all rules.

    The text goes through Python once, beside the row it belongs to, so that
    no join back to the rows is needed.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    at = f"c{docs.columns.index(text)}"
    fields = ", ".join(f"{n} {t}" for n, t in plain.dtypes)
    measured = plain.withColumn("measured_text", F.col(at).cast("string")).mapInArrow(
        _measured(limits.min_repeat, len(names)), f"{fields}, {MEASURES}"
    )
    good = measured.where(~failed_basics(limits) & passes(limits) & mostly_letters(limits))
    return good.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)))
