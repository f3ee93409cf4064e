"""Sum-of-squares packing of documents into training sequences.

Each document is cut into full windows and a rest. A rest goes to the fill
level that leaves the smallest sum of squared counts of partially filled
windows; an array counts the windows at each level. That keeps levels varied,
so a fitting gap nearly always turns up and few windows stay open.

Every task packs the documents it reads, so nothing is shuffled and a lost
task is simply run again. Open windows are few; when there are more than
``open_limit``, and at the end of a task, the emptiest are cut up to fill the
fullest. What remains of a task's last window is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from firmpulse.llm.byte_encoding import load_encoding
from firmpulse.llm.text import texts_of
from firmpulse.llm.vocabulary import PieceCache

Piece = tuple[int, int, np.ndarray]  # document's row, start in the document, ids
OPEN_LIMIT = 1024
_FLUSH_BYTES = 1 << 22


class WindowPacker:
    """Packs pieces into windows of ``size`` ids; full windows come out of ``done``."""

    def __init__(self, size: int, open_limit: int = OPEN_LIMIT):
        self.size, self.open_limit = size, open_limit
        self.levels = np.zeros(size + 1)  # levels[h]: open windows filled to h
        self.windows: dict[int, list[list[Piece]]] = {}
        self.n_open = 0
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Place one piece: its full windows as they are, the rest by the sum of squares."""
        row, start, ids = piece
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self.done.append([(row, start + at, ids[at : at + self.size])])
        if whole < len(ids):
            self._place((row, start + whole, ids[whole:]))
        if self.n_open > self.open_limit:
            self.merge()

    def _place(self, piece: Piece) -> None:
        n = len(piece[2])
        here, there = self.levels[: self.size - n + 1], self.levels[n:]
        change = 2 * (there - here) + 2  # a window leaves one level and joins another
        change[here == 0] = np.inf
        change[0] = 2 * there[0] + 1  # a new window only joins
        if np.isfinite(change[-1]) and len(change) > 1:
            change[-1] -= 1  # a filled window only leaves
        level = int(change.argmin())
        window = self.windows[level].pop() if level else []
        self.levels[level] -= level > 0
        self.n_open -= level > 0
        window.append(piece)
        self._put(window, level + n)

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        else:
            self.windows.setdefault(level, []).append(window)
            self.levels[level] += 1
            self.n_open += 1

    def merge(self) -> None:
        """Fill the fullest open windows with pieces cut from the emptiest; at most one stays open."""
        opened = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        self.windows, self.n_open = {}, 0
        self.levels[:] = 0
        spare: list[Piece] = []
        while opened:
            level, window = opened.pop()
            while level < self.size and (spare or opened):
                if not spare:
                    spare = opened.pop(0)[1]
                row, start, ids = spare.pop()
                take = min(self.size - level, len(ids))
                window.append((row, start, ids[:take]))
                level += take
                if take < len(ids):
                    spare.append((row, start + take, ids[take:]))
            self._put(window, level)
        if spare:
            self._put(spare, sum(len(ids) for _, _, ids in spare))

    def finish(self) -> None:
        """Close everything: the last open window becomes sequences of power-of-two lengths."""
        self.merge()
        for level, windows in self.windows.items():
            pieces = [p for w in windows for p in w]
            for bit in reversed(range(level.bit_length())):
                if level >> bit & 1:
                    sequence, missing = [], 1 << bit
                    while missing:
                        row, start, ids = pieces.pop(0)
                        sequence.append((row, start, ids[:missing]))
                        if missing < len(ids):
                            pieces.insert(0, (row, start + missing, ids[missing:]))
                        missing -= len(sequence[-1][2])
                    self.done.append(sequence)
        self.windows, self.n_open = {}, 0
        self.levels[:] = 0


@functools.lru_cache(maxsize=4)
def _cache(rank_file: str) -> PieceCache:
    encoding = load_encoding(rank_file)
    return PieceCache(lambda pieces: [encoding.encode_ordinary(p) for p in pieces])


def pack_documents(
    docs: DataFrame, rank_file: str, size: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack the ids of all texts, each followed by ``end_id``, into sequences of at most ``size`` ids.

    Returns one row per piece: ``id_column``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset``
    in that sequence. Sequences are full or have a power-of-two length. Null
    and empty texts are packed as ``end_id`` alone, repeated rows each for
    itself; other columns of ``docs`` are not read.
    """
    docs = docs.select(id_column, text_column)
    long = T.LongType()
    schema = T.StructType(
        [
            docs.schema[0],
            T.StructField("start", long, False),
            T.StructField("length", long, False),
            T.StructField("ids", T.BinaryType(), False),
            T.StructField("doc_tokens", long, False),
            T.StructField("sequence_id", long, False),
            T.StructField("offset", long, False),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, packer = _cache(rank_file), WindowPacker(size)
        keys: dict[int, tuple[object, int]] = {}  # row -> id and number of tokens, while pieces of it are open
        left: dict[int, int] = {}
        next_sequence = TaskContext.get().partitionId() << 33
        row, end = 0, np.array([end_id], dtype=np.uint32)

        def written() -> pa.RecordBatch:
            nonlocal next_sequence
            out: list[list] = [[] for _ in schema]
            for sequence in packer.done:
                offset = 0
                for at, start, ids in sequence:
                    key, n = keys[at]
                    for column, value in zip(out, (key, start, len(ids), ids.tobytes(), n, next_sequence, offset)):
                        column.append(value)
                    offset += len(ids)
                    left[at] -= len(ids)
                    if not left[at]:
                        del left[at], keys[at]
                next_sequence += 1
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(out[0], key_type), *map(pa.array, out[1:])], names=schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for texts in texts_of(batch.column(1), _FLUSH_BYTES):
                ids, at = cache.encode_texts(texts)
                for i, key in enumerate(batch.column(0).slice(texts.first, len(texts)).to_pylist()):
                    own = np.concatenate([ids[at[i] : at[i + 1]], end])
                    keys[row], left[row] = (key, len(own)), len(own)
                    packer.add((row, 0, own))
                    row += 1
                if packer.done:
                    yield written()
        packer.finish()
        if packer.done:
            yield written()

    return docs.mapInArrow(run, schema)
