"""Learned views: segments are whole and ordered; churn scores beat chance
on held-out months."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from firmpulse.jobs.marts import engagement_panel
from firmpulse.operators import models


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return engagement_panel(spark, os.path.join(data_root, "sf0.01")).cache()


def test_clustering_covers_every_user_month_in_ordered_segments(panel):
    seg = models.usage_tier_clustering(panel, k=4)
    assert seg.count() == panel.count()
    assert seg.select("user_id", "month").distinct().count() == panel.count()
    assert seg.where((F.col("segment") == 0) != (F.col("cnt_total_queries") == 0)).count() == 0
    means = [r["q"] for r in seg.where("segment > 0").groupBy("segment").agg(F.avg("cnt_total_queries").alias("q")).orderBy("segment").collect()]
    assert len(means) == 4
    assert means == sorted(means)


def _held_out_auc(rows, key, features):
    months = sorted(r["month"] for r in rows.where(F.col("label").isNotNull()).select("month").distinct().collect())
    holdout = months[-1]
    scored = models._fit_and_score(rows, key, features, F.lit(holdout), 0.01)
    labelled = scored.join(rows.select(key, "month", "label"), [key, "month"])
    return BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(labelled)


def test_user_churn_scores_beat_chance_on_held_out_month(panel):
    rows = models.user_churn_features(panel)
    features = ["log_queries", "active_days", "log_docs", "log_queries_prev1", "log_queries_prev2", "ever_active"]
    assert _held_out_auc(rows, "user_id", features) > 0.6


def test_firm_churn_scores_in_unit_interval(panel):
    scores = models.firm_churn_prediction(panel, "2024-06-20")
    assert scores.count() == scores.select("firm_id").distinct().count() > 0
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_clustering_assigns_each_point_to_its_nearest_centroid(panel):
    import numpy as np

    seg = models.usage_tier_clustering(panel, k=4).where("segment > 0").toPandas()
    x = np.column_stack([np.log1p(seg["cnt_active_days_in_month"]), np.log1p(seg["cnt_total_queries"])])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = seg["segment"].to_numpy()
    centres = np.stack([x[labels == s].mean(axis=0) for s in range(1, 5)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1) + 1
    assert (nearest == labels).mean() > 0.99
