"""Prepare a document corpus for training, from raw documents to packed sequences.

The stages run in order, each on all that the one before kept:

1. quality rules drop short, repetitive and garbled documents,
2. near copies go, one document of each group stays,
3. credentials in texts are masked,
4. sources are balanced by repeating the small ones,
5. documents are packed into training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table. All but the
last return the columns of ``documents``. ``run`` writes each result as Parquet
to the shared checkpoint folder and reads it again, so that a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import mixing, packing, repetition, secrets, simhash
from tillroll.llm.queries import read_table
from tillroll.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return repetition.drop_low_quality(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secrets.redact_secrets(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of 1024-token sequences; the tokenizer's folder is in TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate removal", keep_one_of_copies),
    ("secret masking", mask_secrets),
    ("source mixing", balance_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
