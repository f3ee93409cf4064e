"""Encoding and decoding with a sentencepiece model, each distinct marked word segmented once.

The models meant here put a marker before every word and have no piece in which
a marker follows another character (pieces of markers alone aside), so nothing
crosses the place where a run of markers begins. Each task keeps a table of the
distinct marked words it has met; the library segments those, and a text's ids
are joined from the table by the positions of its words. A model with other
pieces, or one that normalises text, is turned down.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from firmpulse.llm.text import Texts, gather, texts_of
from firmpulse.llm.vocabulary import PieceCache

MARKER = "▁"
_RUN_BYTES = 1 << 21
_BATCH_IDS = 1 << 20


@functools.lru_cache(maxsize=4)
def load_model(path: str):
    """The model of a file, once per Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if MARKER in piece[1:] and piece.strip(MARKER):
            raise ValueError(f"piece {piece!r} crosses a word's beginning")
    probe = " a  éﬁ "
    if model.decode(model.encode(probe)) != probe:
        raise ValueError("the model changes white space or characters")
    return model


def marked_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the marked words of every text, each without its first marker, and each text's first word.

    A space and the marker character are the same to the model. A text's first
    word keeps all it begins with, as the model itself puts a marker before it.
    """
    data, offsets = texts.data, texts.offsets
    wide = np.zeros(len(data), dtype=bool)  # first bytes of marker characters
    wide[:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    marker = (data == 0x20) | wide
    inside = marker.copy()
    inside[1:] |= wide[:-1]
    inside[2:] |= wide[:-2]
    cut = marker.copy()
    cut[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    cut[begins] = True
    at = np.flatnonzero(cut)
    first = np.searchsorted(at, offsets)
    skip = np.where(wide[at], 3, 1)
    skip[np.searchsorted(at, begins)] = 0
    return at + skip, np.append(at[1:], len(data)), first


@functools.lru_cache(maxsize=4)
def word_table(path: str) -> PieceCache:
    """Ids of the marked words met so far."""
    model = load_model(path)
    alone = [model.piece_to_id(MARKER)]

    def encode(words: list[str]) -> list[list[int]]:
        return [ids if word else alone for word, ids in zip(words, model.encode(words, num_threads=1))]

    return PieceCache(encode)


def encode_texts(texts: Texts, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and where each text's ids start (one entry more than texts)."""
    table = word_table(path)
    starts, ends, first = marked_words(texts)
    at, lengths = table.lookup(texts.data, starts, ends)
    return gather(table.ids, at, lengths), np.concatenate([[0], np.cumsum(lengths)])[first]


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id_column`` and ``ids`` (array of int) for every row, without begin or end ids.

    Null and empty texts have no ids. Repeated rows are encoded each for
    itself; other columns of ``docs`` are not read.
    """
    docs = docs.select(id_column, text_column)
    schema = T.StructType([docs.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1), _RUN_BYTES):
                ids, first = encode_texts(texts, model_path)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of each row's ids as the library gives it (null for null ids)."""
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            held, first, texts = 0, 0, []
            for row, ids in enumerate(batch.column(ids_column)):
                texts.append(model.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" if ids.is_valid else None)
                held += len(ids) if ids.is_valid else 0
                if held >= _BATCH_IDS or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, pa.array(texts, pa.string())], names=schema.names)
                    first, texts, held = row + 1, [], 0

    return encoded.mapInArrow(run, schema)
