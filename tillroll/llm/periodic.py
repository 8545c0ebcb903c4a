"""Periodic runs of words: stretches in which a passage is repeated over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that no neighbouring word extends. Those of at least
``min_words`` words and ``min_repeats`` periods are reported. They are found
with suffix trees:

1. Ukkonen's algorithm builds the tree of the words and that of their reversal.
2. The Euler tour of a tree visits the leaves in the order of the suffixes. The
   depth at which the tour turns back between two leaves is the length of what
   their suffixes share, so a table of minima over the tour gives the longest
   common extension of any two positions in constant time, to the right with
   one tree and to the left with the other.
3. Every run holds its smallest rotation, a Lyndon word, which reaches from its
   position to the next smaller or next greater suffix. These two candidates of
   each position are extended in both directions.

Every word of such a run is part of a window that occurs again in the text, so
trees are built for stretches of repeated windows only. A text without any is
done after one sort. Stretches of several texts share a tree, with marks between
them that occur once. Trees take about 1 KB a word of those stretches.

Null and empty texts have no runs. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of repeated stretches in one tree, unless a single stretch has more.
TREE_WORDS = 50_000
#: Bytes of text searched at once; a longer text is searched alone.
BATCH_BYTES = 4_000_000

RUN = "struct<start:long,length:long,period:long>"


def suffix_tree(words: list[int]) -> tuple[dict[int, int], list[int]]:
    """Ukkonen's suffix tree of words below ``len(words)``, the last of which occurs once.

    Returns what is below each inner node and first word, under the key
    ``node * len(words) + word``, and the depth of each inner node in words.
    Leaves are named by their suffix, inner nodes by negative numbers.
    """
    size = len(words)
    child: dict[int, int] = {}
    leaf_start: list[int] = []
    start, stop, link, depth = [0], [0], [0], [0]
    node = edge = length = 0
    for i, word in enumerate(words):
        fresh = 0  # an inner node of this step that still lacks its suffix link
        while len(leaf_start) <= i:
            if not length:
                edge = i
            key = node * size + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(leaf_start)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                if below < 0:
                    at = start[-below]
                    span = stop[-below] - at
                    if length >= span:
                        edge += span
                        length -= span
                        node = -below
                        continue
                else:
                    at = leaf_start[below]
                if words[at + length] == word:
                    if fresh:
                        link[fresh] = node
                    length += 1
                    break
                inner = len(start)
                start.append(at)
                at += length
                stop.append(at)
                link.append(0)
                depth.append(i - len(leaf_start))
                child[key] = -inner
                if below < 0:
                    start[-below] = at
                else:
                    leaf_start[below] = at
                child[inner * size + words[at]] = below
                child[inner * size + word] = len(leaf_start)
                if fresh:
                    link[fresh] = inner
                fresh = inner
            leaf_start.append(i)
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = len(leaf_start)
    return child, depth


def tour(words: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and how many words each shares with the next one, by an Euler tour of the tree."""
    child, depth = suffix_tree(words)
    keys, below = np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
    order = np.argsort(keys)[::-1]  # the smallest word last, as it is taken from the end of the stack
    above, below = keys[order] // len(words), below[order]
    parent = np.zeros(len(words) + len(depth), np.int64)  # inner nodes count from the end, as their names do
    parent[below] = above
    ends = np.searchsorted(-above, -np.arange(len(depth)), "right").tolist()
    begins = np.searchsorted(-above, -np.arange(len(depth))).tolist()
    children = below.tolist()
    visited, stack = [], children[begins[0] : ends[0]]
    while stack:
        node = stack.pop()
        visited.append(node)
        if node < 0:
            stack += children[begins[-node] : ends[-node]]
    seen = np.array(visited)
    leaves = np.flatnonzero(seen >= 0)
    # after a leaf, the tour turns back at the parent of the node it visits next
    return seen[leaves], np.array(depth)[parent[seen[leaves[:-1] + 1]]]


def common_extensions(suffixes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Rank of every position, and the number of equal words from any two different positions on."""
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    least = [shared.astype(np.int32)]
    while 2 ** len(least) <= len(shared):
        half = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    starts = np.cumsum([0, *(len(level) for level in least[:-1])])
    table = np.concatenate(least)

    def extension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(rank[a], rank[b]), np.maximum(rank[a], rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.minimum(table[starts[level] + low], table[starts[level] + high - 2**level])

    return rank, extension


def _next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or -1."""
    found, open_places = [-1] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def periodic_runs(words: list[int], min_words: int, min_repeats: int) -> np.ndarray:
    """Runs as rows of start, length and period; words are below ``len(words)``, and the last one occurs once."""
    size = len(words)
    rank, right = common_extensions(*tour(words))
    # the reversal ends in a word of its own, too
    _, left = common_extensions(*tour([*(w + 1 for w in reversed(words)), 0]))
    roots = []
    for order in (rank, -rank):
        following = np.array(_next_smaller(order.tolist()))
        place = np.flatnonzero(following >= 0)
        roots.append(np.stack([place, following[place]]))
    a, b = np.concatenate(roots, axis=1)
    end = b + right(a, b)
    # place p is at size - 1 - p in the reversal; what ends before a and b starts one further
    start = a - left(size - a, size - b)
    period = b - a
    length = end - start
    good = length >= np.maximum(min_words, min_repeats * period)
    return np.unique(np.stack([start, length, period], axis=1)[good], axis=0)


def repeated_stretches(words: np.ndarray, text: np.ndarray, window: int, least: int) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` words whose windows all occur again in the same stretch."""
    size = len(words) - window + 1
    if size <= 0:
        return []
    keys = np.zeros(size, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i : i + size].astype(np.uint64)
        keys ^= keys >> np.uint64(29)
    alive = text[:size] == text[window - 1 :]
    part = text[:size].astype(np.int64)
    for _ in range(3):  # each pass leaves out windows whose copies are in other stretches
        places = np.flatnonzero(alive)
        order = places[np.lexsort((places, keys[places], part[places]))]
        same = (keys[order[1:]] == keys[order[:-1]]) & (part[order[1:]] == part[order[:-1]])
        alive = np.zeros(size, bool)
        alive[order[1:][same]] = alive[order[:-1][same]] = True
        begins = alive & np.concatenate(([True], ~alive[:-1] | (text[1:size] != text[: size - 1])))
        part = np.cumsum(begins)
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(alive & np.concatenate((~alive[1:] | begins[1:], [True]))) + window
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def runs_of_texts(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as words, by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    # runs reach two periods and all but one word of a window, so each of their windows has a copy one period away
    period = min_words // min_repeats
    window = 1 + min(min_words - 2 * period, (min_repeats - 2) * (period + 1))
    stretches = repeated_stretches(words, text, window, min_words)
    while stretches:
        total, group = 0, []
        while stretches and (not group or total + stretches[-1][1] - stretches[-1][0] <= TREE_WORDS):
            group.append(stretches.pop())
            total += group[-1][1] - group[-1][0] + 1
        _, plain = np.unique(np.concatenate([words[a:b] for a, b in group]), return_inverse=True)
        joined, places, at = [], [], 0
        for mark, (a, b) in enumerate(group):
            joined += [*plain[at : at + b - a].tolist(), total - 1 - mark]
            places += [*range(a, b), -1]
            at += b - a
        for start, length, period in periodic_runs(joined, min_words, min_repeats).tolist():
            owner = int(text[places[start]])
            found[owner].append((places[start] - int(first[owner]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with one period left of each run."""
    kept, done = [], 0
    for start, end in sorted((s + p, s + n) for s, n, p in runs):
        if start > done:
            kept += words[done:start]
        done = max(done, end)
    return b" ".join(kept + words[done:])


def find_runs(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 24,
    min_repeats: int = 3,
    runs: str = "runs",
    collapsed: str = "collapsed_text",
) -> DataFrame:
    """``docs`` with the runs of each text, and the text with one period left of each run.

    Words lie between ASCII white space and count from 0. Runs are sorted by
    start, then period. Columns of ``docs`` with the names of the new ones are
    replaced. ``min_repeats`` is 2 or more.
    """
    kept = [c for c in docs.columns if c not in (runs, collapsed)]
    names = [f"c{i}" for i in range(len(kept))]
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)))
    fields = "".join(f"{n} {t}, " for n, t in plain.dtypes)
    at = names[kept.index(text)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.cumsum(np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in whole.column(at)], np.int64))
            begin = 0
            while begin < len(whole):
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
                batch = whole.slice(begin, end - begin)
                begin = end
                texts = [(t or "").encode().split() for t in batch.column(at).to_pylist()]
                found = runs_of_texts(texts, min_words, min_repeats)
                listed = pa.array(
                    [[dict(zip(("start", "length", "period"), r, strict=True)) for r in one] for one in found],
                    pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])),
                )
                short = pa.array([collapse(w, r).decode() for w, r in zip(texts, found, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, listed, short], [*names, "runs", "collapsed"])

    done = plain.mapInArrow(search, f"{fields}runs array<{RUN}>, collapsed string")
    return done.toDF(*kept, runs, collapsed)
