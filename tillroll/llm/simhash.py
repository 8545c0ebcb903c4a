"""Find near-duplicate texts by SimHash fingerprints and a self-join of binary tries.

A text's fingerprint has 64 bits. Each of its word shingles is hashed, and a
bit of the fingerprint is set if more than half of the hashes have it set, so
texts that share most shingles differ in few bits. Texts are linked if their
fingerprints differ in at most ``max_bits`` bits, and linked texts form groups.

The join walks pairs of trie nodes downwards from the root, adds up the bits
in which their paths differ, and drops a pair as soon as that exceeds
``max_bits``. To spread the work, fingerprints are cut into ``max_bits + 1``
blocks, of which two linked fingerprints share at least one. There is one trie
for each block, with that block as its first bits, so links lie below one node
at the depth of the block, and such nodes are independent tasks.

Equal fingerprints are merged before the join. A group of many near copies has
a number of links that grows with its square; a pair of nodes whose texts are
all known to be connected is not walked further, and only one link for each
text leaves a task.

A text with fewer words than a shingle is hashed whole; a text without words
(also a null one) has fingerprint zero and is linked like any other. Repeated
rows are copies. Rows without an id take part, but never name a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

SEED = 42
#: Hashes turned into bits at once, and node pairs walked at once.
HASHES, PAIRS = 50_000, 400_000
#: Fingerprints from which whole subtries are joined together.
JOINED = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-case (A-Z) words of ``text``, as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(line, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES):
        hashes = np.array(
            [digest(line[a:b], SEED) for a, b in zip(starts[i : i + HASHES], stops[i : i + HASHES], strict=True)], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint is kept as a signed number."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(prints, "doc_id long, fingerprint long")


class Groups:
    """Connected groups of the rows of a sorted array, as the smallest row of each."""

    def __init__(self, n: int):
        self.of = np.arange(n)
        self._number_runs()

    def _number_runs(self) -> None:
        self.run = np.cumsum(np.concatenate(([0], self.of[1:] != self.of[:-1])))

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        changed = False
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                break
            changed = True
            parent = np.arange(len(self.of))
            np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(up := parent[parent], parent):
                parent = up
            self.of = parent[self.of]
        if changed:
            self._number_runs()

    def one(self, a_lo: np.ndarray, a_hi: np.ndarray, b_lo: np.ndarray, b_hi: np.ndarray) -> np.ndarray:
        """Whether all rows of both ranges are in one group."""
        flat = (self.run[a_lo] == self.run[a_hi - 1]) & (self.run[b_lo] == self.run[b_hi - 1])
        return flat & (self.of[a_lo] == self.of[b_lo])


def join_tries(paths: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Connect rows whose paths share the first ``depth`` bits and differ in ``max_bits`` at most.

    ``paths`` are distinct, sorted unsigned 64-bit numbers: a trie whose nodes
    are ranges of rows. Returns the first row of each row's group.
    """
    groups = Groups(len(paths))
    near = np.flatnonzero(
        (np.bitwise_count(paths[1:] ^ paths[:-1]) <= max_bits) & (paths[1:] >> (64 - depth) == paths[:-1] >> (64 - depth))
    )
    groups.connect(near, near + 1)
    tops = np.flatnonzero(np.concatenate(([True], paths[1:] >> (64 - depth) != paths[:-1] >> (64 - depth))))
    ends = np.append(tops[1:], len(paths))
    # a pair of nodes: rows [a_lo, a_hi) and [b_lo, b_hi), and the bits in which their paths differ
    waiting = [(depth, np.stack([tops, ends, tops, ends, np.zeros_like(tops)]))]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting.append((level, pairs[:, PAIRS:]))
            pairs = pairs[:, :PAIRS]
        a_lo, a_hi, b_lo, b_hi, bits = pairs = pairs[:, ~groups.one(*pairs[:4])]
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        x, y = a_lo[single], b_lo[single]
        linked = np.bitwise_count(paths[x] ^ paths[y]) <= max_bits
        groups.connect(x[linked], y[linked])
        a_lo, a_hi, b_lo, b_hi, bits = pairs[:, ~single]
        if not len(a_lo) or level == 64:
            continue

        def split(lo: np.ndarray, shift: int = 63 - level) -> np.ndarray:
            """First row of a node's path with the next bit set."""
            return np.searchsorted(paths, (paths[lo] >> np.uint64(shift) | np.uint64(1)) << np.uint64(shift))

        a_mid, b_mid = np.minimum(split(a_lo), a_hi), np.minimum(split(b_lo), b_hi)
        same = a_lo == b_lo
        below = [
            np.stack([a_lo, a_mid, b_lo, b_mid, bits]),
            np.stack([a_mid, a_hi, b_mid, b_hi, bits]),
            np.stack([a_lo, a_mid, b_mid, b_hi, bits + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, bits + 1])[:, ~same],
        ]
        below = np.concatenate(below, axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        waiting.append((level + 1, below[:, alive]))
    return groups.of


def _links(depth: int, max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (trie, path, fingerprint) in order to links; whole subtries are joined together."""

    def joined(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        trie, prints = table["trie"].to_numpy(), table["fingerprint"].to_numpy()
        # paths were sorted as signed numbers; with the sign turned they sort the same as unsigned ones
        paths = table["path"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        for k in np.unique(trie):
            mine = np.flatnonzero(trie == k)
            first = join_tries(paths[mine], depth, max_bits)
            moved = np.flatnonzero(first != np.arange(len(first)))
            own = prints[mine]
            yield pa.record_batch([pa.array(own[moved]), pa.array(own[first[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if count >= JOINED:
                # the node at the depth of the block to which the last held row belongs may go on
                top = batch.column("path").to_numpy() >> (64 - depth)
                last = held[-1].column("path")[-1].as_py() >> (64 - depth)
                other = (top != last) | (batch.column("trie").to_numpy() != held[-1].column("trie")[-1].as_py())
                if other.any():
                    at = int(other.argmax())
                    yield from joined([*held, batch.slice(0, at)])
                    held, count, batch = [], 0, batch.slice(at)
            held.append(batch)
            count += len(batch)
        if held:
            yield from joined(held)

    return run


def group_near_copies(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id) for every distinct fingerprint.

    ``component_id`` is the smallest doc_id whose fingerprint can be reached
    over links.
    """
    width = 64 // (max_bits + 1)
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    turned = [
        F.col("fingerprint").bitwiseOR(F.lit(0)) if not k else
        F.shiftleft("fingerprint", k * width).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - k * width))
        for k in range(max_bits + 1)
    ]
    paths = nodes.select("fingerprint", F.posexplode(F.array(*turned)).alias("trie", "path"))
    spread = paths.repartition("trie", F.shiftright("path", 64 - width)).sortWithinPartitions("trie", "path")
    links = materialize(spread.mapInArrow(_links(width, max_bits), "a long, b long"), "near-links")
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(components, "fingerprint")
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = components.join(named, "component").select("fingerprint", "component_id")
    return nodes.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``."""
    prints = materialize(fingerprints(docs, shingle, doc_id, text), "simhash")
    return prints.join(group_near_copies(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id; rows without an id all stay."""
    found = near_duplicates(docs, shingle, max_bits, doc_id, text)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col(doc_id) == F.col("_first"), "left_semi").dropDuplicates([doc_id])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))
