"""Nearest neighbours by a block matrix join in 8-bit integers.

Queries and candidates are dealt into blocks, and every pair of blocks is one
task that multiplies two small matrices. Vectors are first rounded to signed
8-bit numbers with one scale each. The product of rounded vectors misses the
true inner product by a known bound at most, so a pair whose best possible
value stays below the query's k-th nearest so far is out for certain. Only the
surviving pairs are computed again from the original vectors in double
precision, and each query keeps its nearest in a heap. The blocks' heaps are
then merged. The result is exact.

Each vector is sent to as many tasks as there are blocks on the other side, in
rows of its own, so no task holds more than two blocks.

Vectors that are null, all zero, or hold null or non-finite numbers take no
part. A query never finds itself. Only vectors of one length are compared. Of
several rows with one id, the one with the smallest vector counts. Ties go to
smaller ids. Extra columns are ignored.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors in a block, on average, and candidates multiplied at once within it.
BLOCK_ROWS, TILE_ROWS = 8192, 1024


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rounded vectors in units of their scales, the scales, and the lengths of rounded vectors and of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None])
    back = small * scale[:, None]
    return small.astype(np.int8), scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` to each query, as exact scores."""
    order = np.argsort(ids)  # equal scores then arrive with rising ids, and the first ones stay
    ids, vectors = ids[order], vectors[order]
    q_small, q_scale, q_length, q_lost = quantise(queries)
    c_small, c_scale, c_length, c_lost = quantise(vectors)
    # float products of 8-bit numbers are exact up to about 1,000 dimensions in single precision
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    q_small = q_small.astype(kind)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), TILE_ROWS):
        tile = slice(at, at + TILE_ROWS)
        near = (q_small @ c_small[tile].astype(kind).T) * q_scale[:, None] * c_scale[None, tile]
        # |q.c - q'.c'| <= |q'| |c - c'| + |q - q'| |c|, and a little for the arithmetic itself
        slack = q_length[:, None] * c_lost[None, tile] + q_lost[:, None] * (c_length + c_lost)[None, tile]
        slack = slack * (1 + 1e-5) + 1e-5 * q_length[:, None] * c_length[None, tile]
        near[query_ids[:, None] == ids[None, tile]] = -np.inf
        bound = floor
        if near.shape[1] > k:
            sure = np.partition(near - slack, -k, axis=1)[:, -k]
            bound = np.maximum(floor, sure)
        q, c = np.nonzero((near + slack >= bound[:, None]) & np.isfinite(near))
        exact = np.einsum("ij,ij->i", queries[q], vectors[tile][c])
        good = exact >= floor[q]
        for i, score, found in zip(q[good].tolist(), exact[good].tolist(), ids[tile][c[good]].tolist(), strict=True):
            heap = heaps[i]
            if len(heap) < k:
                heapq.heappush(heap, (score, -found))
            elif (score, -found) > heap[0]:
                heapq.heapreplace(heap, (score, -found))
        floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    rows = [(q, -found, score) for q, heap in zip(query_ids.tolist(), heaps, strict=True) for score, found in heap]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query with any other row."""
    rows = (
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
        .where(F.col("vec_id").isNotNull() & usable(F.col("v")))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"), F.max("q").alias("q"))
        .withColumn("size", F.size("v"))
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    block = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("size", block(blocks, 1).alias("block"), every(query_blocks).alias("query_block"), "vec_id", "v")
    queries = rows.where("q").select("size", every(blocks).alias("block"), block(query_blocks, 2).alias("query_block"), "vec_id", "v")
    key = ["size", "block", "query_block"]

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return search_block(q["vec_id"].to_numpy(), np.stack(q["v"]), c["vec_id"].to_numpy(), np.stack(c["v"]), k)

    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
