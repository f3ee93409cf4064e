"""Quality rules with thresholds that follow each language and source.

``text_measures`` counts words, symbols and repetition in every text.
``adaptive_bounds`` sketches how those measures are distributed per language
and source with mergeable quantile sketches and sets each group's bounds from
its own quartiles; groups too small for that take the bounds of their
language, then of the whole table, from merged sketches. ``apply_rules`` joins
both and decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, mix, per_document, span_hashes, texts_of, window_hashes, words_of

SYMBOLS = "#*$%&|<>"
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS.encode())] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios that get bounds: numerator, denominator, and the least distance from a group's median that is unusual.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words", 0.15),
    "dup_lines_per_word": ("n_dup_lines", "n_words", 0.05),
    "chars_per_word": ("word_chars", "n_words", 1.8),
}
SPREAD = 6.0  # quartile ranges from the median that are unusual
SMALL_GROUP = 200
_SKETCH_K = 400


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    words = words_of(texts)
    data, offsets, n_docs = texts.data, texts.offsets, len(texts)

    def in_texts(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts_char = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char, dtype=np.int64)])

    newline = np.flatnonzero(data == 0x0A)
    line_start = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data)) if len(line_start) else line_start
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 0x0A)) if len(line_end) else line_end
    first_word = np.searchsorted(words.start, line_start)
    has_word = first_word < np.searchsorted(words.start, line_end)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    own = mix(line_doc) ^ span_hashes(data, line_start, line_end)
    _, at = np.unique(own, return_index=True)
    lines = np.bincount(line_doc, minlength=n_docs) - np.bincount(line_doc[at], minlength=n_docs)

    value, begin = window_hashes(words, 3)
    _, back, count = np.unique(value ^ mix(words.doc[begin]), return_inverse=True, return_counts=True)
    begin = begin[count[back] > 1]
    cover = np.zeros(len(words.doc) + 1, dtype=np.int64)
    cover[begin] += 1
    cover[begin + 3] -= 1
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_document(chars[words.end] - chars[words.start], words.first),
        "n_symbols": in_texts(_SYMBOL[data]),
        "n_dup_lines": lines,
        "n_repeat_words": per_document((np.cumsum(cover)[:-1] > 0).astype(np.int64), words.first),
    }


def text_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source"), text_column: str = "text") -> DataFrame:
    """Columns ``keep`` and the counts of ``MEASURES`` for every row; null and empty texts count nothing."""
    docs = docs.select(*keep, text_column)
    schema = T.StructType([*docs.schema[:-1], *[T.StructField(m, T.LongType(), False) for m in MEASURES]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(len(keep))):
                kept = [c.slice(texts.first, len(texts)) for c in batch.columns[:-1]]
                found = _measure(texts)
                yield pa.RecordBatch.from_arrays([*kept, *[pa.array(found[m], pa.int64()) for m in MEASURES]], names=schema.names)

    return docs.mapInArrow(run, schema)


def _with_base(measures: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ratios = {name: F.try_divide(F.col(top).cast("double"), F.col(under)) for name, (top, under, _) in RATIOS.items()}
    return measures.withColumns({"base_failed": failed, **ratios})


def adaptive_bounds(measures: DataFrame, small_group: int = SMALL_GROUP) -> DataFrame:
    """Lower and upper bound of each ratio per ``lang`` and ``source``.

    Only texts that pass the base rules count. Each group's sketches are
    merged into its language's, and those into the whole table's. A group of
    fewer than ``small_group`` texts takes the language's bounds, and where
    the language is as small as that, the whole table's, so every group has
    bounds. Null is a language and a source of its own.
    """
    passed = _with_base(measures).where(~F.col("base_failed"))
    groups = passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r, F.lit(_SKETCH_K)).alias(r) for r in RATIOS]
    )
    langs = groups.groupBy(F.col("lang").alias("its_lang")).agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS]
    )
    whole = langs.agg(*[F.kll_merge_agg_double(f"lang_{r}").alias(f"all_{r}") for r in RATIOS])
    both = groups.join(langs, F.col("lang").eqNullSafe(F.col("its_lang"))).crossJoin(F.broadcast(whole))  # one row
    bounds = []
    for r, (_, _, least) in RATIOS.items():
        sketch = F.when(F.col("n") >= small_group, F.col(r)).when(F.col("lang_n") >= small_group, F.col(f"lang_{r}"))
        sketch = sketch.otherwise(F.col(f"all_{r}"))
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        slack = F.greatest(SPREAD * (high - low), F.lit(least))
        bounds += [(mid - slack).alias(f"{r}_low"), (mid + slack).alias(f"{r}_high")]
    return both.select(F.col("lang").alias("its_lang"), F.col("source").alias("its_source"), *bounds)


def apply_rules(measures: DataFrame, bounds: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``: base rules first, then the group's own bounds."""
    own = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    usual = F.lit(True)
    for r in RATIOS:
        usual = usual & F.coalesce(F.col(r).between(F.col(f"{r}_low"), F.col(f"{r}_high")), F.lit(True))
    joined = _with_base(measures).join(bounds, own, "left")
    return joined.select(*measures.columns, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def filter_by_rules(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, all measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    The measures are taken once and checkpointed, as bounds and verdicts both
    read them. Null and empty texts have no words and fail the base rules.
    """
    use_checkpoints(docs.sparkSession)
    measures = text_measures(docs).checkpoint()
    return apply_rules(measures, adaptive_bounds(measures))
