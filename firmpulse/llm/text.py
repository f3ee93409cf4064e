"""Array views of text columns: words, spans and their hashes, without a Python loop per word.

Tasks receive documents as Arrow batches. The helpers here look at the UTF-8
bytes of a whole run of documents at once, so splitting and hashing cost a few
array passes per byte. Memory follows ``CHUNK_BYTES``, not the batch: batches
are cut between documents, and a longer document is a run of its own.

Words are maximal runs of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``); as those separators are single ASCII bytes, splitting
bytes and splitting characters agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """A run of documents as one byte buffer; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of a run of documents, in order: document index, byte span and 64-bit hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first[i]: index of document i's first word; one entry more than documents


def texts_of(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Runs of documents of at most ``chunk_bytes`` (or one longer document); null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def eights(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes`` (at most 8) bytes from each place ``at`` as one number, first byte highest, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    every = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))
    shift = (8 * (8 - np.clip(sizes, 0, 8))).astype(np.uint64)
    value = every[at].astype(np.uint64)
    return np.where(shift == 64, np.uint64(0), (value >> np.minimum(shift, np.uint64(63))) << np.minimum(shift, np.uint64(63)))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans have equal hashes wherever they stand.

    Eight bytes at a time are mixed with their place in the span before they
    are added up, so no pattern of bytes makes two texts collide.
    """
    lengths = ends - starts
    out = mix(lengths)
    if not len(data):
        return mix(out)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    every = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    active, turn = np.flatnonzero(lengths > 0), 0
    while len(active) > 64:  # all spans' first eight bytes, then the next of those that have more
        left = lengths[active] - 8 * turn
        shift = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        value = (every[starts[active] + 8 * turn] << shift) >> shift
        out[active] += mix(value ^ mix(np.array([turn])))
        active, turn = active[left > 8], turn + 1
    for k in active:  # a few long ones, each at once
        n = int(lengths[k]) - 8 * turn
        value = every[starts[k] + 8 * turn : ends[k] : 8].copy()
        if n % 8:
            shift = np.uint64(8 * (8 - n % 8))
            value[-1] = (value[-1] << shift) >> shift
        out[k : k + 1] += mix(value ^ mix(np.arange(turn, turn + len(value)))).sum(dtype=np.uint64)
    return mix(out)


def words_of(texts: Texts, hashes: bool = True) -> Words:
    """All words of a run of documents."""
    data, offsets = texts.data, texts.offsets
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        edge = offsets[:-1][offsets[:-1] < offsets[1:]]  # first byte of each document that has one
        breaks = ~inside
        before = np.empty(len(data), dtype=bool)
        before[0], before[1:] = True, breaks[:-1]
        before[edge] = True
        begins &= before
        after = np.empty(len(data), dtype=bool)
        after[-1], after[:-1] = True, breaks[1:]
        after[edge[edge > 0] - 1] = True
        stops &= after
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(doc, start, end, span_hashes(data, start, end) if hashes else np.zeros(0, np.uint64), first)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within a document, and each one's first word."""
    n = len(words.doc) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words.hash[at + k]
    return mix(value), at


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of per-word ``values`` over each document (``first`` as in ``Words``)."""
    sums = np.zeros(len(values) + 1, dtype=np.result_type(values.dtype, np.int64) if values.dtype != float else float)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i]:starts[i] + lengths[i]]`` for all ``i``."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all first bytes, all second ones and so on, as the higher ones hardly vary."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    packer = zlib.compressobj(1, zlib.DEFLATED, strategy=zlib.Z_RLE)
    return packer.compress(planes.tobytes()) + packer.flush()


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that ``packed`` compressed."""
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def batches_of(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``schema`` from dictionaries of columns."""
    for columns in rows:
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)
