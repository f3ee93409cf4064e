"""Language of web pages by Bayesian fusion of text, markup, address and host.

Four kinds of evidence are combined per page: how likely its visible text is in
each language (character trigrams), the language its markup declares, the
suffix of its address, and what other pages of the same host look like. The
last three are learned from the pages themselves by grouped sums of the text's
probabilities. Host priors are smoothed by their domain's, and those by all
pages', so a host with few pages says little and a large one much.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, mix, texts_of

BUCKETS = 1 << 15
_COUNT_BYTES = 1 << 20
TEXT_WEIGHT = 1 / 3  # neighbouring trigrams share two characters
MAX_TEXT_EVIDENCE = 25.0  # most that the text may say for one language over another, in nats
SMOOTHING = 1.0
PRIOR_PAGES = 20.0  # pages that a host or domain needs to outweigh what stands above it
_MARKUP = re.compile(rb"(?i)<(script|style)\b|<!--|<|&#?\w+;")
_CLOSING = {b"script": re.compile(rb"(?i)</script\s*>"), b"style": re.compile(rb"(?i)</style\s*>"), b"<!--": re.compile(rb"-->"), b"<": re.compile(rb">")}


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    data = texts.lower().data.astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    at = np.flatnonzero(doc[:-2] == doc[2:])
    return doc[at], (mix(value[at]) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class TextModel:
    """Log-probabilities of hashed trigrams for each language."""

    languages: list[str]
    table: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Probability of each language given the text alone; even for a text without trigrams."""
        doc, bucket = _trigrams(texts)
        sums = np.stack([np.bincount(doc, row[bucket], minlength=len(texts)) for row in self.table], axis=1) * TEXT_WEIGHT
        sums = np.maximum(sums - sums.max(axis=1, keepdims=True), -MAX_TEXT_EVIDENCE)
        sums = np.exp(sums)
        return sums / sums.sum(axis=1, keepdims=True)


def fit_text_model(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> TextModel:
    """Trigram tables of every language that labels a document, counted over all its documents."""
    docs = docs.select(F.lower(language_column).alias("language"), F.col(text_column).alias("text")).where("language is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).dictionary_encode()
            label_of = labels.indices.to_numpy()
            for texts in texts_of(batch.column(1), _COUNT_BYTES):
                own = label_of[texts.first : texts.first + len(texts)].astype(np.int64)
                doc, bucket = _trigrams(texts)
                key, n = np.unique(own[doc] * BUCKETS + bucket, return_counts=True)
                # A language whose texts are all too short for trigrams is one nevertheless.
                key, n = np.append(key, np.unique(own) * BUCKETS), np.append(n, np.zeros(len(np.unique(own)), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [labels.dictionary.take(pa.array(key // BUCKETS)), pa.array((key % BUCKETS).astype(np.int32)), pa.array(n)],
                    names=["language", "bucket", "n"],
                )

    counts = docs.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels = counts["language"].combine_chunks().dictionary_encode()
    languages = sorted(labels.dictionary.to_pylist())
    table = np.full((len(languages), BUCKETS), 0.1)
    place = np.array([languages.index(x) for x in labels.dictionary.to_pylist()], dtype=np.int64)
    table[place[labels.indices.to_numpy()], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def visible_text(html: bytes) -> bytes:
    """The page without scripts, styles, comments, tags and entities.

    One pass: an end that is missing once is missing for the rest of the page,
    so a page full of tags that never close isn't searched again for each. What
    never closes is a mere tag, and without any ``>`` ordinary text.
    """
    parts, kept, at, missing = [], 0, 0, set()
    while found := _MARKUP.search(html, at):
        at = found.end()
        kind = (found[1] or found[0]).lower()
        if not kind.startswith(b"&"):
            for name, start in ((kind, found.end()), (b"<", found.start() + 1)):
                end = None if name in missing else _CLOSING[name].search(html, start)
                if end:
                    at = end.end()
                    break
                missing.add(name)
            else:
                continue
        parts.append(html[kept : found.start()])
        kept = at
    return b" ".join([*parts, html[kept:]])


def text_evidence(pages: DataFrame, model: TextModel, id_column: str, html_column: str, url_column: str) -> DataFrame:
    """Per page: ``id``, ``url``, declared language and the text's probabilities ``p`` (array)."""
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    pages = pages.select("id", "url", declared.alias("declared"), "html")
    schema = T.StructType([*pages.schema[:3], T.StructField("p", T.ArrayType(T.DoubleType(), False), False)])
    width = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                plain = pa.array([visible_text((h or "").encode()) for h in rows.column(3).to_pylist()], pa.binary())
                p = np.concatenate([model.probabilities(t) for t in texts_of(plain)])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * width), pa.array(p.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], lists], names=schema.names)

    return pages.mapInArrow(run, schema)


def _sums(width: int) -> Column:
    return F.array(*[F.sum(F.col("p")[k]) for k in range(width)])


def _normal(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return F.transform(values, lambda x: x / total)


def identify_languages(
    pages: DataFrame, model: TextModel, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``id_column, language, probability, text_language`` for every page.

    Missing evidence (null or empty markup, address or text) says nothing for
    or against a language. Repeated rows each get a result; other columns of
    ``pages`` are not read. Groups of hosts may be of any size: they are
    summed before they are shuffled, and joined back on keys Spark can split.
    """
    use_checkpoints(pages.sparkSession)
    width = len(model.languages)
    names = F.array(*[F.lit(x) for x in model.languages])
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    found = text_evidence(pages, model, id_column, html_column, url_column).withColumn("host", F.coalesce(host, F.lit("")))
    found = found.select(
        "id",
        "p",
        F.when(F.array_contains(names, F.col("declared")), F.col("declared")).otherwise("").alias("declared"),
        "host",
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"),
    ).checkpoint()

    everywhere = found.agg(F.count(F.lit(1)).alias("n"), _sums(width).alias("s")).first()
    total = np.array(everywhere["s"] if everywhere["n"] else [1.0] * width, dtype=float) + SMOOTHING
    overall = F.array(*[F.lit(float(x)) for x in total / total.sum()])

    def likelihood(column: str) -> DataFrame:
        """For each value of ``column``, its share among the pages of each language; nothing for a missing value."""
        sums = found.where(F.col(column) != "").groupBy(F.col(column).alias(f"{column}_key")).agg(_sums(width).alias("s"))
        share = F.zip_with("s", F.array(*[F.lit(float(x)) for x in total]), lambda s, t: (s + SMOOTHING) / (t + SMOOTHING))
        return sums.select(f"{column}_key", share.alias(f"{column}_p"))

    domains = found.groupBy("domain").agg(_sums(width).alias("s"), F.count(F.lit(1)).alias("n"))
    domains = domains.select(
        F.col("domain").alias("above"),
        F.zip_with("s", overall, lambda s, p: s + PRIOR_PAGES * p).alias("s"),
    ).select("above", _normal(F.col("s")).alias("above_p"))
    hosts = found.groupBy("host", "domain").agg(_sums(width).alias("s")).join(domains, F.col("domain") == F.col("above"))
    hosts = hosts.select(F.col("host").alias("host_key"), F.zip_with("s", "above_p", lambda s, p: s + PRIOR_PAGES * p).alias("host_s"))

    joined = (
        found.join(hosts, F.col("host") == F.col("host_key"), "left")
        .join(likelihood("declared"), F.col("declared") == F.col("declared_key"), "left")
        .join(likelihood("suffix"), F.col("suffix") == F.col("suffix_key"), "left")
    )
    # A page is no evidence about itself: its own part leaves the host's sums.
    prior = F.when(F.col("host") == "", overall).otherwise(F.zip_with("host_s", "p", lambda s, p: F.greatest(s - p, F.lit(1e-6))))
    fused = F.zip_with("p", prior, lambda p, q: p * q)
    for column in ("declared", "suffix"):
        fused = F.zip_with(fused, F.coalesce(f"{column}_p", F.array_repeat(F.lit(1.0), width)), lambda a, b: a * b)
    result = joined.select("id", "p", _normal(fused).alias("posterior"))
    best = F.array_max("posterior")
    return result.select(
        F.col("id").alias(id_column),
        F.element_at(names, F.array_position("posterior", best).cast("int")).alias("language"),
        best.alias("probability"),
        F.element_at(names, F.array_position("p", F.array_max("p")).cast("int")).alias("text_language"),
    )
