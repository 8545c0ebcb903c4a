"""Helpers for tests of corpus preparation."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with ids from 1 and a column whose name clashes with those the operators add."""

    def make(texts, sources=None):
        rows = [(i + 1, t, (sources or ["a"] * len(texts))[i], "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")

    return make


@pytest.fixture
def prose():
    """Made-up text of n different words."""

    def write(n, seed=0):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abdeghilmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(n))

    return write
