"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A tokenizer's encoding of one huge text needs many times its size in memory.
Such a text is encoded in chunks that overlap. Both encodings of an overlap
carry character offsets, and they are spliced where both start a token right
after ASCII white space or where punctuation follows a letter: there the
tokenizer's own pre-splitting cuts, whatever came before, so from that place on
both agree. An overlap without such a place is widened. If the whole chunk has
none, it is encoded anew at several times its length, so that even a text without any
cut costs a few times its own encoding.

Ordinary documents are counted word by word with a memory of words seen, as
the same cut makes a text's count the sum of its words' counts.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from firmpulse.llm.text import per_document, texts_of, words_of
from firmpulse.llm.vocabulary import PieceCache, load_tokenizer

HUGE_BYTES = 1 << 16
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 256
_CUT_AFTER = " \t\n\r"
_RUN_BYTES = 1 << 22


def splice_point(text: str, low: int, high: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last sure cut in ``(low, high)`` where both encodings start a token."""
    both = np.intersect1d(left[(left > low) & (left < high)], right[(right > low) & (right < high)])
    for at in both[::-1].tolist():
        before = text[at - 1]
        if before in _CUT_AFTER or (before.isalpha() and unicodedata.category(text[at])[0] == "P"):
            return at
    return None


def count_huge(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks of about ``chunk`` characters."""

    def encode(low: int, high: int) -> np.ndarray:
        offsets = tokenizer.encode(text[low:high], add_special_tokens=False).offsets
        return np.array([s for s, _ in offsets], dtype=np.int64) + low

    total, keep_from, low = 0, 0, 0
    high = min(len(text), chunk)
    left = encode(low, high)
    while high < len(text):
        wide, splice = overlap, None
        while splice is None:
            start = max(low, high - wide)
            end = min(len(text), high + chunk)
            right = encode(start, end)
            splice = splice_point(text, max(start, keep_from), high, left, right)
            if splice is None and start == low:  # the chunks share no cut at all: take them as one, and longer
                end = min(len(text), high + max(chunk, 3 * (high - low)))
                splice, right = keep_from, encode(low, end)
            wide *= 64
        total += int(((left >= keep_from) & (left < splice)).sum())
        keep_from, low, high, left = splice, start, end, right
    return total + int((left >= keep_from).sum())


@functools.lru_cache(maxsize=4)
def _counter(path: str) -> tuple[object, PieceCache]:
    tokenizer = load_tokenizer(path)
    # Texts without special tokens need no offsets; the "ids" remembered of a word are its number of tokens.
    return tokenizer, PieceCache(lambda words: [(len(e),) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``id_column, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts are those of the library for the whole text, without added special
    tokens; null and empty texts have none. Repeated rows are counted each for
    itself; other columns of ``docs`` are not read.
    """
    docs = docs.select(id_column, text_column)
    schema = T.StructType(
        [
            docs.schema[0],
            T.StructField("n_bytes", T.LongType(), False),
            T.StructField("n_tokens", T.LongType(), False),
            T.StructField("over_limit", T.BooleanType(), False),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = _counter(tokenizer_path)
        for batch in batches:
            for texts in texts_of(batch.column(1), _RUN_BYTES):
                n_bytes = np.diff(texts.offsets)
                if len(texts) == 1 and n_bytes[0] > HUGE_BYTES:
                    n_tokens = np.array([count_huge(tokenizer, texts.data.tobytes().decode())])
                else:
                    words = words_of(texts, hashes=False)
                    at, _ = cache.lookup(texts.data, words.start, words.end)
                    n_tokens = per_document(cache.ids[at].astype(np.int64), words.first)
                    for i in np.flatnonzero(n_bytes > HUGE_BYTES):
                        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
                        n_tokens[i] = count_huge(tokenizer, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                    names=schema.names,
                )

    return docs.mapInArrow(run, schema)
