"""Pack tokenised documents into training sequences of fixed capacity.

Every document becomes its token ids followed by one end mark. A document
longer than a sequence is cut so that only its first piece may be shorter than
a full sequence; shorter documents stay whole. Pieces are packed by best fit:
from the longest to the shortest, each goes where it leaves the least room.

Packing is hierarchical. Tasks pack their own pieces first and finish the bins
that are nearly full. Underfull bins are opened and their pieces join those of
other tasks for the next round, in groups of bounded size, until one group
holds all that is left or a round finishes too few bins to be worth another.
(After best fit no two underfull bins fit together whole, so merging unopened
bins would gain nothing.)

No task holds more than ``GROUP_PIECES`` pieces at once. Texts are read once and
never shuffled; rounds after the first move a few numbers for each piece that
is left. A null text counts as empty and has the end mark only. Repeated rows
are packed once each. Extra columns are ignored. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Pieces packed together in one task.
GROUP_PIECES = 400_000
#: Room, as a share of a sequence, up to which a bin counts as nearly full.
NEARLY_FULL = 0.01
#: A further round needs at least this share of pieces finished by the last one.
LEAST_PROGRESS = 0.05
#: Entries and characters up to which a worker remembers the ids of text between spaces.
KNOWN_CHUNKS, KNOWN_CHARS = 1_000_000, 40
#: Characters of punctuation up to which its ids are remembered.
KNOWN_TAIL = 3

#: Signs that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, finished boolean, light boolean"


class ChunkIds(dict):
    """Token ids of `` `` + chunk as little-endian 32-bit bytes, by chunk.

    Byte-level tokenizers of this family start a new word at every space
    between two visible characters, so the ids of a text are those of its
    chunks in a row.
    """

    CUT = re.compile(r"(?<=\S) (?=\S)")
    #: A space that has white space on both sides, or ends the text after white space.
    RUN = re.compile(r"\s (?=\s|\Z)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.tails: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _new(self, chunk: str) -> bytes:
        stem = chunk.rstrip(string.punctuation)
        if not stem.isalpha():
            return self.encode(" " + chunk)
        # letters and the punctuation after them are split before either is merged into tokens
        tail = chunk[len(stem) :]
        if tail and len(tail) <= KNOWN_TAIL:
            if tail not in self.tails:
                self.tails[tail] = self.encode(tail)
            return self[stem] + self.tails[tail]
        if tail:
            return self[stem] + self.encode(tail)
        merged = self.tokenizer.model.tokenize((" " + stem).encode().decode("latin-1").translate(BYTE_SIGNS))
        return array("I", [token.id for token in merged]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self._new(chunk)
        if len(chunk) <= KNOWN_CHARS:
            if len(self) >= KNOWN_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        first, *rest = self.CUT.split(text) if self.RUN.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


_known: dict[str, ChunkIds] = {}


def chunk_ids(path: str) -> ChunkIds:
    """This worker's ids for one tokenizer file."""
    if path not in _known:
        _known[path] = ChunkIds(path)
    return _known[path]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and the room left in each bin.

    Bins are kept by their room, and a bit mask tells which rooms exist, so
    the tightest fitting bin is found in constant time.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, room = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = mask >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            to = by_room[left].pop()
            if not by_room[left]:
                mask ^= 1 << left
        else:
            left, to = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = to, capacity - left
        room[to] = left = left - size
        if left:
            by_room[left].append(to)
            mask |= 1 << left
    return bins, offsets, np.array(room, np.int64)


def _pieces(path: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        known, end = chunk_ids(path), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = known.of_text(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, n if n <= capacity else n % capacity or capacity, 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})

    return cut


def _packer(capacity: int, round_number: int) -> Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]]:
    def pack(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        # numbers of sequences: 7 bits for the round, 24 for the task, 32 within the task
        first = (round_number << 56) | (TaskContext.get().partitionId() << 32)
        waiting, count = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, waiting, count
            pieces = pa.concat_tables(waiting)
            bins, offsets, room = best_fit(pieces["length"].to_numpy(), capacity)
            packed = (
                pieces.append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets))
                .append_column("finished", pa.array(room[bins] <= capacity * NEARLY_FULL))
                .append_column("light", pa.array(2 * room[bins] >= capacity))
            )
            first, waiting, count = first + len(room), [], 0
            yield from packed.combine_chunks().to_batches(max_chunksize=50_000)

        for table in tables:
            waiting.append(table)
            count += len(table)
            if count >= GROUP_PIECES:
                yield from flush()
        if count:
            yield from flush()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece, with its ``sequence_id`` and its ``offset`` there.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.
    ``tokenizer_path`` must exist on every node.
    """
    cut, pack = _pieces(tokenizer_path, capacity, end_id), _packer(capacity, 0)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    packed = materialize(texts.mapInArrow(lambda batches: pack(cut(batches)), PACKED), "pack-0")
    done, before, number, groups = [], None, 0, 0
    while True:
        left = packed.where("NOT finished").count()
        if not left or groups == 1:  # the last round saw all that was left
            done.append(packed)
            break
        groups, again = -(-left // GROUP_PIECES), "NOT finished"
        if groups > 1 and before is not None and left > (1 - LEAST_PROGRESS) * before:
            # fuller sequences find no partner any more; best fit leaves one a group that is half empty, and these are merged
            groups, again = 1, "light"
        done.append(packed.where(f"NOT ({again})"))
        before, number = left, number + 1
        pack = _packer(capacity, number)
        opened = packed.where(again).drop("sequence_id", "offset", "finished", "light").repartition(groups)
        packed = materialize(
            opened.mapInArrow(lambda batches, pack=pack: pack(map(lambda b: pa.table(b), batches)), PACKED),
            f"pack-{number}",
        )
    return reduce(DataFrame.unionByName, done).drop("finished", "light")
