"""The operators with production settings, each over its whole table.

Every function takes the session and a folder of tables and returns the full
result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    chat,
    licenses,
    mixing,
    neighbours,
    packing,
    pages,
    periodic,
    pii,
    quality,
    repetition,
    secrets,
    simhash,
    whitening,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Python workers import this package from where the session found it, unless they are told otherwise
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads how often, and in which order, for balanced sources."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mix.drop("text")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by consistent surrogates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key="tillroll")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, with places of the common phrases."""
    scanned = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").cast("long").alias("first_word"),
        F.array_max("phrase_words").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, by kind and position."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(
        F.filter("strong_spans", lambda s: s["kind"] == secrets.KINDS.index(kind))
    ).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.listed(F.col("strong_spans")), 256).alias("base_sha256"),
        secrets.listed(F.col("secret_spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences; the tokenizer's folder is in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    found = repetition.text_measures(read_table(spark, tables_dir, "documents"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["covered_words", "longest_repeat", "n_capitals"]
    return found.select("doc_id", *base, F.col("failed_basics").alias("base_failed"), "kept", *more)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return pages.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    out = quality.held_out(F.col("doc_id"))
    model = quality.train(docs, labels.where(~out), "quality")
    scored = quality.score_documents(docs, model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector, with how well the fit did."""
    rows, fit = whitening.fixed_point_vectors(read_table(spark, tables_dir, "embeddings"))
    model = whitening.fit_whitening(fit, components=4)
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    exact = lambda value: F.lit(value).cast("decimal(20,0)")
    apart = F.zip_with("x", F.array(*map(exact, model.sums)), lambda x, s: x.cast("decimal(20,0)") * exact(model.n) - s)
    # null where the sum of squares exceeds a long
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (
        whitening.whiten(rows, model)
        .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode_outer("whitened").alias("place", "whitened"))
        .where(F.col("place").isNotNull())
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(whitening.identity_error(fit, model)).alias("identity_error"),
        )
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all runs and of the text without them."""
    more_periods = lambda a, b: F.coalesce(b["length"] * a["period"] > a["length"] * b["period"], F.lit(True))
    best = F.aggregate("runs", F.lit(None).cast(periodic.RUN), lambda a, b: F.when(more_periods(a, b), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    found = periodic.find_runs(docs.select("doc_id", "text")).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its training text."""
    whole = chat.format_conversations(turns).select(
        "conv_id", chat.whole_text(F.col("segments")).alias("formatted"), chat.learned_text(F.col("segments")).alias("learned")
    )
    back = whole.withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
