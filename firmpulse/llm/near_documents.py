"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its five-word shingles. Its sketch has one value per
coordinate, filled in rounds: every round throws each shingle into one random
coordinate, the smallest value of the first round that reaches a coordinate
stays, and later rounds sweep the coordinates one by one, so each is sure to
fill. Most documents fill theirs in two or three rounds instead of hashing
every shingle for every coordinate, and the share of equal coordinates stays
as close to the sets' similarity as with independent minima.

Documents of equal sets are merged first. Others that agree on all coordinates
of some band are candidates: each bucket's members are checked against its
smallest member, then, where a bucket still holds several groups, members of
different groups against each other, so no link hides behind a common passage.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.components import components
from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, gather, mix, texts_of, window_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
# Pairs whose sketches agree less than this are far below the threshold (five standard deviations).
LEAST_AGREEMENT = 0.56
BLOCK_ROWS = 256
_RUN_BYTES = 1 << 21
_EMPTY = np.uint64(2**64 - 1)


def shingles_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document (document index, hash); short texts are one shingle."""
    words = words_of(texts.lower())
    value, at = window_hashes(words, SHINGLE_WORDS)
    n = np.diff(words.first)
    doc = words.doc[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == size)
        own = np.zeros(len(short), dtype=np.uint64)
        for k in range(size):
            own = mix(own + words.hash[words.first[short] + k])
        value, doc = np.concatenate([value, own + np.uint64(size)]), np.concatenate([doc, short])
    _, first = np.unique(value ^ mix(doc), return_index=True)
    return doc[first], value[first]


def sketch(doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
    """Sketches of ``COORDINATES`` values per document; documents without shingles stay empty."""
    t = COORDINATES
    out = np.full(n_docs * t, _EMPTY)
    for turn in range(2 * t):
        if not len(doc):
            break
        thrown = mix(value ^ np.uint64(turn * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        place = (thrown % np.uint64(t)).astype(np.int64) if turn < t else np.full(len(doc), turn - t)
        at = doc * t + place
        free = out[at] == _EMPTY
        np.minimum.at(out, at[free], thrown[free] >> np.uint64(1))
        full = (out.reshape(n_docs, t) != _EMPTY).all(1)
        if full.any():
            left = ~full[doc]
            doc, value = doc[left], value[left]
    return out.reshape(n_docs, t)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id``, size and two checksums of the shingle set, band keys and the sketch at one byte per coordinate."""
    schema = T.StructType(
        [
            docs.schema[0],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_a", T.LongType()),
            T.StructField("set_b", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType(), False)),
            T.StructField("sketch", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = COORDINATES // BAND_ROWS
        for batch in batches:
            for texts in texts_of(batch.column(1), _RUN_BYTES):
                doc, value = shingles_of(texts)
                order = np.argsort(doc, kind="stable")
                doc, value = doc[order], value[order]
                n = np.bincount(doc, minlength=len(texts))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)]) for v in (mix(value), mix(value ^ _EMPTY))]
                edge = np.concatenate([[0], np.cumsum(n)])
                a, b = ((s[edge[1:]] - s[edge[:-1]]).view(np.int64) for s in sums)
                filled = sketch(doc, value, len(texts))
                keys = np.zeros((len(texts), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys + filled[:, k::BAND_ROWS])
                keys[n == 0] = 0
                small = mix(filled.ravel()).astype(np.uint8).reshape(filled.shape)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(n), pa.array(a), pa.array(b), lists, pa.array([r.tobytes() for r in small])],
                    names=schema.names,
                )

    return docs.mapInArrow(run, schema)


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)


def confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``one``, ``two``) whose full shingle sets are similar enough."""
    id_type = pairs.schema["one"].dataType
    two_ids = T.StructType([T.StructField("one", id_type), T.StructField("two", id_type)])
    small = sketches.select("id", "sketch")
    both = (
        pairs.join(small.select(F.col("id").alias("one"), F.col("sketch").alias("sketch_one")), "one")
        .join(small.select(F.col("id").alias("two"), F.col("sketch").alias("sketch_two")), "two")
        .select("one", "two", "sketch_one", "sketch_two")
    )

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_bytes(batch.column(2)) == _bytes(batch.column(3))).mean(1) >= LEAST_AGREEMENT
            yield batch.select([0, 1]).filter(pa.array(same))

    chosen = both.mapInArrow(likely, two_ids).checkpoint()
    wanted = chosen.select(F.col("one").alias("wanted")).unionAll(chosen.select("two")).distinct()
    texts = docs.join(wanted, F.col("id") == F.col("wanted"), "left_semi").checkpoint()
    with_texts = (
        chosen.join(texts.select(F.col("id").alias("one"), F.col("text").alias("text_one")), "one")
        .join(texts.select(F.col("id").alias("two"), F.col("text").alias("text_two")), "two")
        .select("one", "two", "text_one", "text_two")
    )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left in texts_of(batch.column(2), _RUN_BYTES):
                rows = slice(left.first, left.first + len(left))
                (doc, value), n = shingles_of(left), len(left)
                own = np.unique(value ^ mix(doc))
                first = np.bincount(doc, minlength=n)
                second, shared = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for right in texts_of(batch.column(3).slice(left.first, n), _RUN_BYTES):
                    doc, value = shingles_of(right)
                    doc = doc + right.first
                    second += np.bincount(doc, minlength=n)
                    at = np.searchsorted(own, value ^ mix(doc))
                    hit = own[np.minimum(at, len(own) - 1)] == value ^ mix(doc)
                    shared += np.bincount(doc[hit], minlength=n)
                enough = 100 * shared >= SIMILARITY_PERCENT * (first + second - shared)
                yield batch.select([0, 1]).slice(rows.start, n).filter(pa.array(enough))

    return with_texts.mapInArrow(similar, two_ids)


class Bucket:
    """Members of one bucket, or of two of its blocks, with their full shingle sets."""

    def __init__(self, table: pa.Table):
        self.key = table["key"][0].as_py()
        self.ids = table["id"].combine_chunks()
        self.side = table["side"].to_numpy()
        _, self.group = np.unique(table["component"].to_numpy(zero_copy_only=False), return_inverse=True)
        self.sketch = _bytes(table["sketch"].combine_chunks())
        self.bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        docs, values = [], []
        for texts in texts_of(table["text"], _RUN_BYTES):
            doc, value = shingles_of(texts)
            docs.append(doc + texts.first)
            values.append(value)
        doc = np.concatenate(docs)
        order = np.argsort(doc, kind="stable")
        distinct, code = np.unique(np.concatenate(values)[order], return_inverse=True)
        self.code, self.flag = code, np.zeros(len(distinct), dtype=bool)
        self.n = np.bincount(doc, minlength=len(self.ids))
        self.start = np.cumsum(self.n) - self.n

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Sizes of the sets that ``one`` has in common with each of ``others``."""
        own = self.code[self.start[one] : self.start[one] + self.n[one]]
        self.flag[own] = True
        found = self.flag[gather(self.code, self.start[others], self.n[others])]
        self.flag[own] = False
        return np.add.reduceat(found.astype(np.int64), np.cumsum(self.n[others]) - self.n[others])

    def links(self) -> tuple[list[int], list[int]]:
        """One confirmed link for each two groups that have any here.

        A pair that meets in several buckets is looked at in the first of
        its common bands only.
        """
        one, two = [], []
        right = np.flatnonzero(self.side != 1)
        for i in np.flatnonzero(self.side < 2):
            rest = right[right > i] if self.side[i] == 0 else right
            rest = rest[self.group[rest] != self.group[i]]
            rest = rest[(self.sketch[rest] == self.sketch[i]).mean(1) >= LEAST_AGREEMENT]
            rest = rest[self.bands[i][(self.bands[rest] == self.bands[i]).argmax(1)] == self.key]
            if not len(rest):
                continue
            shared = self.shared(i, rest)
            for j in rest[100 * shared >= SIMILARITY_PERCENT * (self.n[i] + self.n[rest] - shared)]:
                if self.group[j] != self.group[i]:
                    one.append(i)
                    two.append(j)
                    self.group[self.group == self.group[j]] = self.group[i]
        return one, two


def cross_links(members: DataFrame, id_type: T.DataType) -> DataFrame:
    """Confirmed links between members of one bucket that belong to different groups.

    ``members`` has ``key, id, component, sketch, bands, text`` and ``n``, the
    number of members in the bucket. Large buckets are compared block by
    block, so no task holds a whole one, and pairs never leave a task.
    """
    dealt = (
        members.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
            *("key", "id", "component", "sketch", "bands", "text"),
        )
    )
    two_ids = T.StructType([T.StructField("one", id_type), T.StructField("two", id_type)])

    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        bucket = Bucket(pa.Table.from_batches(held))
        one, two = bucket.links()
        return pa.RecordBatch.from_arrays([bucket.ids.take(pa.array(x, pa.int64())) for x in (one, two)], names=["one", "two"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            for start, end in zip(edges[:-1], edges[1:]):
                if held and held[0].column(0)[0].as_py() != task[start]:
                    yield compare(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(held)

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, two_ids)


def near_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``SIMILARITY_PERCENT`` or more.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (true for that document) for every row.
    Null and empty texts have no shingles and are linked with nothing, as are
    rows without an id. Rows that repeat an id with equal text are all kept or
    all dropped. Other columns of ``docs`` are not read.
    """
    use_checkpoints(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType
    sketches = sketch_documents(docs).checkpoint()
    usable = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    sets = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"))
    firsts = usable.join(sets.select("first_id"), F.col("id") == F.col("first_id"), "left_semi")

    banded = firsts.select("id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    buckets = buckets.where(F.col("pivot") < F.col("last"))
    members = banded.join(buckets, "key").where(F.col("id") != F.col("pivot")).select("key", "id", "pivot", "n").checkpoint()
    pairs = members.select(F.col("pivot").alias("one"), F.col("id").alias("two")).distinct()
    links = confirm(pairs, usable, docs).checkpoint()

    # Buckets whose other members are still in several groups: compare those across groups.
    groups = components(links)
    known = members.where(F.col("n") > 2).join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    split = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    still_open = known.join(split, "key", "left_semi")
    wanted = still_open.select(F.col("id").alias("wanted")).distinct()
    texts = docs.join(wanted, F.col("id") == F.col("wanted"), "left_semi").join(usable.select("id", "sketch", "bands"), "id")
    more = cross_links(still_open.join(texts, "id"), id_type)
    groups = components(links.unionAll(more))

    merged = sets.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("component", "first_id").alias("component_id")
    )
    own = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    found = sketches.select("id", "n_shingles", "set_a", "set_b").join(merged, own, "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
