"""How differently the sources of a language use its terms.

Terms are counted without a table of words. A task looks at the text buffer of
many documents at once, keeps a pointer to every word's first byte and sorts the
pointers by what they point at, eight bytes at a time: words that still agree
are sorted by their next eight. Equal words then stand in one run, in document
order, and the runs yield occurrences and documents per term and source. Only
these counts leave the task.

Each language keeps the terms of enough documents. Sources are compared by
their shares of these terms, in whole billionths, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, eights, gather, texts_of

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
_RUN_BYTES = 1 << 23
_SLICES = 16  # after so many rounds of eight bytes, what is left is compared whole
_BLOCK_CELLS = 1 << 20
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = _LETTER[0x80:] = True


def word_pointers(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and document of every run of letters (A-Z, a-z and all beyond ASCII)."""
    letter = _LETTER[texts.data]
    breaks = np.zeros(len(letter) + 1, dtype=bool)  # where a document begins
    breaks[texts.offsets] = True
    before = np.concatenate([[False], letter])
    starts = np.flatnonzero(letter & (~before[:-1] | breaks[:-1]))
    ends = np.flatnonzero(letter & (~np.append(letter[1:], False) | breaks[1:])) + 1
    return starts, ends - starts, np.searchsorted(texts.offsets, starts, side="right") - 1


def sorted_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their words, ties as given, and where a new word begins in that order."""
    order = np.argsort(eights(data, starts, lengths), kind="stable")
    key = eights(data, starts[order], lengths[order])
    new = np.ones(len(order), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    for turn in range(1, _SLICES + 1):
        run = np.cumsum(new)
        longer = np.bincount(run, lengths[order] > 8 * turn) > 0
        active = np.flatnonzero(longer[run])
        if not len(active):
            return order, new
        pointer = order[active]
        left = lengths[pointer] - 8 * turn
        if turn < _SLICES:
            key = eights(data, np.minimum(starts[pointer] + 8 * turn, len(data)), np.maximum(left, 0))
        else:
            rest = [data[s : s + n].tobytes() for s, n in zip((starts[pointer] + 8 * turn).tolist(), np.maximum(left, 0).tolist())]
            place = {word: k for k, word in enumerate(sorted(set(rest)))}
            key = np.array([place[word] for word in rest], dtype=np.uint64)
        within = np.lexsort((key, run[active]))
        order[active], key, of_run = pointer[within], key[within], run[active][within]
        new[active] = np.concatenate([[True], (key[1:] != key[:-1]) | (of_run[1:] != of_run[:-1])])
    return order, new


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents, several rows for one term where tasks or runs share it."""
    schema = T.StructType.fromDDL("lang string, source string, term string, n long, n_docs long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(2), _RUN_BYTES):
                texts = texts.lower()
                starts, lengths, doc = word_pointers(texts)
                if not len(starts):
                    continue
                keys = pa.StructArray.from_arrays([c.slice(texts.first, len(texts)) for c in batch.columns[:2]], names=["lang", "source"])
                names, group = np.unique(np.array([f"{k['lang']}\0{k['source']}" for k in keys.to_pylist()], dtype=object), return_inverse=True)
                order, new = sorted_runs(texts.data, starts, lengths)
                term, own = np.cumsum(new) - 1, doc[order]
                fresh = new.copy()
                fresh[1:] |= own[1:] != own[:-1]
                cell = term * len(names) + group[own]
                distinct, back = np.unique(cell, return_inverse=True)
                n, n_docs = np.bincount(back), np.bincount(back, fresh).astype(np.int64)
                word = order[new][distinct // len(names)]
                flat = gather(texts.data, starts[word], lengths[word])
                offsets = np.concatenate([[0], np.cumsum(lengths[word])]).astype(np.int32)
                terms = pa.Array.from_buffers(pa.string(), len(word), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
                which = distinct % len(names)
                lang, source = (pa.array([name.split("\0", 1)[k] for name in names], pa.string()).take(pa.array(which)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([lang, source, terms, pa.array(n), pa.array(n_docs)], names=schema.names)

    return docs.mapInArrow(run, schema)


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` in whole numbers, without overflow."""
    high, rest = np.divmod(count * 31_250, total)
    return 1 + high * 32_000 + rest * 32_000 // total


def compare_sources(terms: DataFrame, sources: dict[str, tuple[list[str], list[int]]]) -> DataFrame:
    """``lang, source, item, value``: summed differences of shares between any two sources of a language, in parts.

    ``terms`` has ``lang`` and ``found``, an array of source and count;
    ``sources`` each language's sources with their smoothed totals.
    """
    schema = T.StructType.fromDDL("lang string, source string, item string, value long")
    places = {lang: {name: k for k, name in enumerate(names)} for lang, (names, _) in sources.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(found)
            for lang, rows in by_lang.items():
                total = np.array(sources[lang][1], dtype=np.int64)
                size, step = len(total), max(1, _BLOCK_CELLS // len(total))
                out = sums.setdefault(lang, np.zeros((size, size), dtype=np.int64))
                for at in range(0, len(rows), step):
                    part = rows[at : at + step]
                    count = np.zeros((size, len(part)), dtype=np.int64)
                    for k, found in enumerate(part):
                        for cell in found:
                            count[places[lang][cell["source"]], k] = cell["n"]
                    share = shares(count + SMOOTHING, total[:, None])
                    for one in range(size):
                        out[one] += np.abs(share - share[one]).sum(1)
        for lang, out in sums.items():
            names = sources[lang][0]
            for one, row in enumerate(out):
                others = [k for k in range(len(names)) if k != one]
                columns = [[lang] * len(others), [names[one]] * len(others), [names[k] for k in others], row[others]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.string()] * 3, pa.int64()))], names=schema.names)

    return terms.select("lang", "found").mapInArrow(run, schema)


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Rank, for every source of every language, the other sources and the terms it stands out by.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in
    lower case; a language keeps those in at least ``LEAST_DOCUMENTS`` of its
    documents. Returns ``lang, source, part, item, value, rank``. Part
    ``pair``: each other source, by the summed difference of both sources'
    shares of the kept terms. Part ``term``: up to ``TOP_TERMS`` terms that the
    source uses more than the language does, by that difference. Ties rank by
    the item's bytes.

    Null texts, languages and sources are empty strings; repeated rows count as
    often as they occur. A language without kept terms has pairs of value 0, one
    with a single source no pairs. Only the sources' totals come to the driver;
    the result itself has a row for every two of them.
    """
    use_checkpoints(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counts = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    kept = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = kept.where(F.col("n_docs") >= LEAST_DOCUMENTS).select("lang", "term", "found").checkpoint()

    cells = kept.select("lang", "term", F.explode("found").alias("cell")).select("lang", "term", "cell.source", "cell.n")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = docs.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    totals = totals.join(sizes, "lang", "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), (F.coalesce("n_terms", F.lit(0)) * SMOOTHING).alias("smooth"))
    sources: dict[str, tuple[list[str], list[int]]] = {}
    for row in totals.orderBy("lang", "source").collect():
        names, total = sources.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        total.append(row["n"] + row["smooth"])

    # A language's total: its sources' occurrences, smoothed once.
    n_terms = {row["lang"]: row["n_terms"] for row in sizes.collect()}
    rows = []
    for lang, (names, of_sources) in sources.items():
        smooth = n_terms.get(lang, 0) * SMOOTHING
        rows += [(lang, name, total, sum(of_sources) - (len(names) - 1) * smooth) for name, total in zip(names, of_sources)]
    groups = F.broadcast(docs.sparkSession.createDataFrame(rows, "lang string, source string, total long, lang_total long"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(F.col("source") != F.col("item"))
    differences = compare_sources(kept, sources).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(differences, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    def share(count: str, total: str) -> F.Column:
        return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * 1000000000) div {total}")

    standing = kept.select("lang", "term", F.aggregate("found", F.lit(0).cast("long"), lambda s, c: s + c["n"]).alias("lang_n"), F.explode("found").alias("cell"))
    standing = standing.select("lang", "term", "lang_n", "cell.source", "cell.n").join(groups, ["lang", "source"])
    standing = standing.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (share("n", "total") - share("lang_n", "lang_total")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = standing.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
