"""The stages from raw documents to packed sequences, and the helpers they share, on small made-up rows."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from firmpulse.llm.labels import fit_in_task, held_out, labelled_sample
from firmpulse.llm.removal import drop_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_on_odd_rows(spark, scratch):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]
    good = [" ".join(rng.choice(words, 40)) for _ in range(120)]
    toxic = [" ".join([*rng.choice(words, 30), *["zzgrr"] * 5]) for _ in range(60)]
    poor = [" ".join(["#*$%"] * 20 + list(rng.choice(words, 10))) for _ in range(60)]
    texts = good + toxic + poor
    odd = [None, "", good[0], good[0] + " more", "word " * 30_000]
    rows = [(i, t, "en", None, 1, 0.5) for i, t in enumerate(texts + odd)]
    labels = [(i, int(i < 180), int(120 <= i < 180)) for i in range(len(texts))]
    write(spark, scratch, [*rows, rows[5]], labels)
    kept = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch).cache()
        assert kept.columns == before.columns and kept.exceptAll(before).count() == 0, name
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(120, 240)) and len(ids & set(range(120))) >= 115
    assert 0 in ids and not ids & {242, 243}
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in pieces.collect()} == ids


def test_stages_on_empty_tables(spark, scratch):
    write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("n_gone", [0, 1, 5000])
def test_rows_are_dropped_by_id(spark, n_gone):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("gone_id_"), F.lit(1).alias("slot"))
    rows = rows.unionAll(spark.sql("select cast(null as long), 'y', 2"))
    gone = spark.range(n_gone).select((F.col("id") * 3).alias("doc_id"))
    left = drop_rows(rows, gone)
    assert left.count() == 20_001 - n_gone
    assert left.join(gone, "doc_id").count() == 0


def test_sample_moves_only_chosen_texts(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), F.when(F.col("id") % 2 == 0, 5000).otherwise(5)).alias("text"))
    labels = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    sample = labelled_sample(docs, labels, "toxic", 200, 800)
    assert "BroadcastHashJoin" in sample._jdf.queryExecution().simpleString()
    rows = sample.collect()
    assert {r["label"] for r in rows} == {0, 1} and 190 <= len(rows) <= 200
    assert max(len(r["text"]) for r in rows) <= 808 and any(len(r["text"]) > 700 for r in rows)
    assert sample.where(held_out("key")).count() == 0
    assert fit_in_task(sample, lambda table: table.num_rows) == len(rows)
    assert fit_in_task(sample.where("false"), lambda table: table.num_rows) == 0
