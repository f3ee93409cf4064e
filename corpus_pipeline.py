"""From raw documents to packed training sequences.

``STAGES`` run in order; each takes what its predecessor kept, written to
storage in between. Toxic documents go, then documents of poor quality, then
all but one of each group of near-duplicates; what remains is packed.

Null and empty texts are neither toxic nor copies; the quality model gives them
all one score, so they stay or go together. Rows that repeat an id and its text
are kept or dropped together. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.llm.near_documents import near_documents
from firmpulse.llm.packing import pack_documents
from firmpulse.llm.quality_model import fit_quality, score_quality
from firmpulse.llm.removal import drop_rows
from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.toxicity import fit_toxicity, score_toxicity
from firmpulse.llm.vocabulary import tokenizer_file

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst passage isn't toxic."""
    scored = score_toxicity(docs, fit_toxicity(docs, _labels(spark, sf_dir)), keep=docs.columns)
    return scored.where(F.col("score") < TOXIC_FROM).select("document.*")


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    scored = score_quality(docs, fit_quality(docs, _labels(spark, sf_dir)), keep=docs.columns)
    return scored.where(F.col("score") >= GOOD_FROM).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, and every document that has none."""
    return drop_rows(docs, near_documents(docs).where(~F.col("kept")).select("doc_id").checkpoint())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences of at most 2048 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; intermediate tables go to a new folder in the shared storage."""
    folder = f"{use_checkpoints(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
