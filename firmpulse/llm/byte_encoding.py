"""Byte-level BPE encoding and decoding with the tiktoken library.

``encode`` adds the ids of each text by a local rank file, ``decode`` gives
back the raw bytes. Long texts are cut where the split pattern always cuts, so
the library never holds or backtracks over a whole huge text.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from firmpulse.llm.text import gather

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A letter before a non-letter: every match that holds a letter ends with one,
# and no part of the pattern looks back, so a match always ends here.
_SAFE_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})")
LONG_TEXT = 1 << 16
_BATCH_IDS = 1 << 20


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str):
    """The encoding of a rank file, without special tokens (once per Python worker)."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=4)
def _token_bytes(rank_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with each id's start and length."""
    tokens = [b""] * (load_encoding(rank_file).max_token_value + 1)
    for token in load_encoding(rank_file).token_byte_values():
        tokens[load_encoding(rank_file).encode_single_token(token)] = token
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def split_long(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters whose ids, put together, are the text's ids."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(encoding, text: str) -> list[int]:
    """Ids of one text of any length; strings of special tokens are ordinary text."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    return [i for part in split_long(text) for i in encoding.encode_ordinary(part)]


def encode(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id_column`` and ``ids`` (array of int) for every row.

    Null and empty texts have no ids. Repeated rows are encoded each for
    itself; other columns of ``docs`` are not read.
    """
    docs = docs.select(id_column, text_column)
    schema = T.StructType([docs.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            keys, first, lengths, flat = batch.column(0), 0, [], []
            held = 0
            for row in range(batch.num_rows):
                ids = encode_text(encoding, batch.column(1)[row].as_py() or "")
                lengths.append(len(ids))
                flat.append(np.array(ids, dtype=np.int32))
                held += len(ids)
                if held >= _BATCH_IDS or row == batch.num_rows - 1:
                    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(flat)))
                    yield pa.RecordBatch.from_arrays([keys.slice(first, len(lengths)), lists], names=[id_column, "ids"])
                    first, lengths, flat, held = row + 1, [], [], 0

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``: the raw bytes of each row's ids (null for null ids).

    Bytes, not text: ids cut out of the middle of a text may begin or end
    within a character.
    """
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = _token_bytes(rank_file)
        for batch in batches:
            lists = batch.column(ids_column)
            rows = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ids, at = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(rows)])
            first = 0
            while first < len(rows):  # a few million ids at a time
                to = max(first + 1, int(np.searchsorted(at, at[first] + _BATCH_IDS, side="right")) - 1)
                part = ids[at[first] : at[to]]
                ends = np.concatenate([[0], np.cumsum(lengths[part])])[at[first : to + 1] - at[first]]
                raw = gather(data, starts[part], lengths[part])
                mask = lists.slice(first, to - first).is_valid()
                texts = [raw[s:e].tobytes() if ok else None for s, e, ok in zip(ends[:-1], ends[1:], mask.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, to - first).columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"]
                )
                first = to

    return encoded.mapInArrow(run, schema)
