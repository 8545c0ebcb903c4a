"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

from tillroll.llm import periodic


def _all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            stretch = words[at : at + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and length >= max(min_words, min_repeats * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        letters, words = rng.choice(["a", "ab", "abc", "abcdefgh"]), []
        for _ in range(rng.randint(0, 6)):
            passage = [rng.choice(letters).encode() for _ in range(rng.randint(1, 9))]
            words += (passage * rng.randint(1, 14))[: rng.randint(1, 80)]
        yield words


def test_runs_equal_those_of_a_full_search(monkeypatch):
    texts = list(_texts(3, 300))
    for min_words, min_repeats in ((24, 3), (6, 2), (4, 3), (1, 2)):
        want = [_all_runs(t, min_words, min_repeats) for t in texts]
        assert sum(map(len, want)) > 50
        assert periodic.runs_of_texts(texts, min_words, min_repeats) == want
        monkeypatch.setattr(periodic, "TREE_WORDS", 100)


def test_odd_texts_and_clashing_columns(spark):
    again = "tick tock " * 20
    rows = [(None, "x", 1), ("", "x", 2), (" \n\t ", "x", 3), ("one\u00a0word", "x", 4), (f"start {again} end", "x", None), (again, "x", 6), (again, "x", 6)]
    docs = spark.createDataFrame(rows, "text string, runs string, `odd.name` long")
    result = periodic.find_runs(docs)
    assert result.columns == ["text", "odd.name", "runs", "collapsed_text"]
    found = result.collect()
    assert [[tuple(r) for r in row.runs] for row in found] == [[], [], [], [], [(1, 40, 2)], [(0, 40, 2)], [(0, 40, 2)]]
    assert [row.collapsed_text for row in found] == ["", "", "", "one\u00a0word", "start tick tock end", "tick tock", "tick tock"]
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_keep_one_period_each():
    words = list(b"aaaabababab")
    text = [bytes([w]) for w in words]
    (runs,) = periodic.runs_of_texts([text], 4, 3)
    assert runs == [(0, 4, 1), (3, 8, 2)]
    assert periodic.collapse(text, runs) == b"a b"
