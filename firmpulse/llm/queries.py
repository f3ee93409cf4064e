"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and a location and covers every row of its
table. Results are small columns that identify the operators' output (ids,
counts, checksums); call the operators themselves for the texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.llm import byte_encoding, language_id, language_model, near_documents, near_vectors, packing, piece_encoding, quality_model, quality_rules
from firmpulse.llm import source_divergence, token_alignment, token_counts, toxicity
from firmpulse.llm.labels import held_out
from firmpulse.llm.vocabulary import tokenizer_file


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from 0.3 on."""
    docs = _table(spark, location, "documents")
    scores = quality_model.score_quality(docs, quality_model.fit_quality(docs, _table(spark, location, "labels")))
    return scores.select("document.doc_id", "score").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(_table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"))


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    found = quality_rules.filter_by_rules(_table(spark, location, "documents"))
    return found.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def linked_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_vectors.near_vectors(_table(spark, location, "embeddings"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from 0.5 on."""
    docs = _table(spark, location, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, location, "labels")))
    return scores.select("document.doc_id", "score").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _checksums(decoded: DataFrame) -> DataFrame:
    """Number and checksum of each row's ids, and the checksum of what they decode to."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Checksums of every document's byte-level ids and of the bytes decoded from them."""
    rank_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return _checksums(byte_encoding.decode(byte_encoding.encode(_table(spark, location, "documents"), rank_file), rank_file))


def piece_encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Checksums of every document's sentencepiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    return _checksums(piece_encoding.decode(piece_encoding.encode(_table(spark, location, "documents"), model), model))


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """For every source of every language, how far the others are from it and which terms it stands out by."""
    return source_divergence.source_divergence(_table(spark, location, "documents"))


def aligned_tokenizers(spark: SparkSession, location: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document line up."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokenizers(_table(spark, location, "documents"), *files)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate group of every document; one of each group is kept."""
    return near_documents.near_documents(_table(spark, location, "documents"))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every web page, with its probability."""
    return language_id.identify_languages(_table(spark, location, "pages"), language_id.fit_text_model(_table(spark, location, "documents")))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log-probability of every document by word counts alone and by the whole language model."""
    docs, rank_file = _table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")
    return language_model.score_documents(docs, language_model.fit_attention(docs, rank_file), rank_file)
