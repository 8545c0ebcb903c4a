"""Score documents for quality by attention over their passages.

A label belongs to a whole document, but what earns it may stand in one
passage. So every document is a bag of passages. Each passage is encoded by
counts of its characters and words, a gated attention layer gives it a weight,
and the weighted mean of the encodings is scored. Weights and scores are
learned together from document labels alone.

The model has a few thousand parameters and is trained in the driver on a
bounded sample: at most ``SAMPLE_DOCS`` labelled documents, drawn by hash, of at
most ``SAMPLE_CHARS`` characters each. Scoring reads every passage of every
document in one pass without a shuffle.

Null and empty texts are one empty passage and get a score too. Repeated rows
get equal scores. Only the text enters a score. If the sample holds no labels
or only one class, every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that training uses at most, and the longest text among them.
SAMPLE_DOCS, SAMPLE_CHARS = 12_000, 100_000
#: Bytes of a passage.
PASSAGE_BYTES = 600
#: Bytes of text encoded at once; a longer text is encoded alone.
BATCH_BYTES = 2_000_000

#: Kinds of bytes that are counted: one for each printable ASCII sign that is no letter or digit, and groups for the rest.
_KIND = np.zeros(256, np.int64)
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[0x80:0xC0] = 4
_KIND[0xC0:] = 5
_KIND[[0x20, 0x09]] = 6
_KIND[0x0A] = 7
_SIGNS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_KIND[_SIGNS] = np.arange(8, 8 + len(_SIGNS))
KINDS = 8 + len(_SIGNS)
FEATURES = KINDS + 5


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    n = int(counts.sum())
    text_of = np.repeat(np.arange(len(texts)), sizes)
    passage = first[text_of] + (np.arange(len(data)) - starts[text_of]) // PASSAGE_BYTES
    kinds = np.bincount(passage * KINDS + _KIND[data], minlength=n * KINDS).reshape(n, KINDS).astype(np.float32)
    length = np.maximum(kinds.sum(axis=1, keepdims=True), 1)

    # words by a short hash of their letters; a word equal to one of the two before it is a repeat
    blank = data <= 0x20
    apart = np.concatenate(([True], blank[:-1]))
    apart[starts[sizes > 0]] = True  # a text's first word does not go on from the text before
    begins = np.flatnonzero(~blank & apart)
    where = passage[begins]
    sums = np.concatenate(([0], np.cumsum((data.astype(np.int64) * 2654435761 + 97) % 1000003 * ~blank)))
    words = sums[np.append(begins[1:], len(data))[: len(begins)]] - sums[begins]
    near = np.zeros(len(words), bool)
    for back in (1, 2):
        near[back:] |= (words[back:] == words[:-back]) & (where[back:] == where[:-back])
    per = lambda flags: np.bincount(where, weights=flags, minlength=n)[:, None]
    total = np.maximum(per(np.ones(len(words))), 1)
    distinct = np.unique(where * (1 << 40) + words % (1 << 40)) >> 40
    variety = np.bincount(distinct, minlength=n)[:, None] / total
    more = [per(near) / total, variety, np.log1p(total) / 5, length / total / 10, np.log1p(np.repeat(sizes, counts))[:, None] / 10]
    # square roots keep rare signs visible beside letters
    return np.concatenate([np.sqrt(kinds / length), *more], axis=1).astype(np.float32), counts


class AttentionModel:
    """Gated attention over passages, and a logistic score of their weighted mean."""

    SHAPES = {"w": (FEATURES, 24), "b": (24,), "v": (24, 12), "u": (24, 12), "a": (12,), "c": (24,), "d": ()}

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in self.SHAPES.items()}
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.constant: float | None = None

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, np.concatenate(([0], np.cumsum(counts)))[:-1]
        h = np.tanh((x - self.mean) / self.scale @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        s = (t * g) @ p["a"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), counts))
        weight = e / np.repeat(np.add.reduceat(e, starts), counts)
        z = np.add.reduceat(weight[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "weight": weight, "z": z, "y": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Chance that each document is good, from 0 to 1."""
        return np.full(len(counts), self.constant) if self.constant is not None else self._forward(x, counts)["y"]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f, starts = self.p, self._forward(x, counts), np.concatenate(([0], np.cumsum(counts)))[:-1]
        dy = (f["y"] - label) / len(label)
        dz = np.repeat(dy[:, None] * p["c"], counts, axis=0)
        dw = (dz * f["h"]).sum(axis=1)
        ds = f["weight"] * (dw - np.repeat(np.add.reduceat(f["weight"] * dw, starts), counts))
        dt = ds[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["weight"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - f["h"] ** 2)
        return {
            "w": ((x - self.mean) / self.scale).T @ dh, "b": dh.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
            "a": (f["t"] * f["g"]).T @ ds, "c": f["z"].T @ dy, "d": dy.sum(),
        }

    def fit(self, x: np.ndarray, counts: np.ndarray, label: np.ndarray, epochs: int = 40, size: int = 128) -> AttentionModel:
        """Learn from documents' labels (0 or 1) by Adam on small batches."""
        if len(set(label.tolist())) < 2:
            self.constant = float(label.mean()) if len(label) else 0.5
            return self
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-2
        first, rng = np.concatenate(([0], np.cumsum(counts)))[:-1], np.random.default_rng(1)
        m, v, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for epoch in range(epochs):
            for batch in np.array_split(rng.permutation(len(counts)), -(-len(counts) // size)):
                rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in batch])
                step += 1
                for k, g in self._gradients(x[rows], counts[batch], label[batch]).items():
                    g = g + 1e-4 * self.p[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.p[k] = (self.p[k] - rate * m[k] / (np.sqrt(v[k]) + 1e-8)).astype(np.float32)
        return self


def _bytes(column: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in column]


def train(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> AttentionModel:
    """Fit a model on a sample of the rows of ``labels`` with a 0 or 1 in column ``label``."""
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(SAMPLE_DOCS)
    )
    # at most SAMPLE_DOCS rows of two numbers are broadcast
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sample = rows.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "id").select("id", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, counts = encode(_bytes(batch.column(2)))
                parts = np.split(x, np.cumsum(counts)[:-1])
                yield pa.record_batch([*batch.columns[:2], pa.array([p.tobytes() for p in parts], pa.binary())], ["id", "label", "x"])

    found = sample.mapInArrow(features, f"id {dict(sample.dtypes)['id']}, label int, x binary").toArrow().sort_by("id")
    bags = [np.frombuffer(b.as_py(), np.float32).reshape(-1, FEATURES) for b in found["x"]]
    x = np.concatenate(bags) if bags else np.zeros((0, FEATURES), np.float32)
    return AttentionModel().fit(x, np.array([len(b) for b in bags], np.int64), found["label"].to_numpy().astype(np.float32))


def score_documents(docs: DataFrame, model: AttentionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores, start = _bytes(batch.column(1)), [], 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= BATCH_BYTES:
                    size += len(texts[stop])
                    stop += 1
                scores.append(model.score(*encode(texts[start:stop])))
                start = stop
            if scores:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores).astype(np.float64))], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
