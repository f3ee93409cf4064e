"""Learned views of engagement with Spark ML: usage segments and churn scores.

Plan shape. Features are built with DataFrame expressions and windows over
each user's (or firm's) months, which the panel already groups by user, and
written once with a reliable ``checkpoint()`` into the shared checkpoint
folder, so fitting, scoring and picking the scoring month all read that
table instead of rebuilding the panel, and a lost executor does not force a
rebuild. Spark ML estimators then train with distributed passes over the
partitions (k-means|| and L-BFGS tree aggregation); only model coefficients
and cluster centres, whose size is fixed by the feature count, reach the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import month_start
from firmpulse.operators.firms import firm_month_rollup, snapshot_cutoff
from firmpulse.sources.tables import work_root


def usage_tier_clustering(ue: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Usage segments learned by k-means on log active days and log queries.

    Active user-months get segments 1..k, numbered from the lightest to the
    heaviest centre; idle user-months get segment 0.
    """
    work_root(ue.sparkSession)
    base = ue.select("user_id", "month", "cnt_active_days_in_month", "cnt_total_queries").checkpoint()
    active = base.where(F.col("cnt_total_queries") > 0).select(
        "user_id",
        "month",
        "cnt_active_days_in_month",
        "cnt_total_queries",
        F.log1p("cnt_active_days_in_month").alias("f_days"),
        F.log1p("cnt_total_queries").alias("f_queries"),
    )
    assembled = VectorAssembler(inputCols=["f_days", "f_queries"], outputCol="raw").transform(active)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    train = scaler.transform(assembled).persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(train)
    train.unpersist()
    order = sorted(range(len(model.clusterCenters())), key=lambda i: float(sum(model.clusterCenters()[i])))
    rank = F.create_map(*[x for i, r in zip(order, range(1, k + 1)) for x in (F.lit(i), F.lit(r))])
    scored = model.transform(scaler.transform(assembled)).select(
        "user_id", "month", "cnt_active_days_in_month", "cnt_total_queries", rank[F.col("cluster")].alias("segment")
    )
    idle = base.where(F.col("cnt_total_queries") == 0).select(
        "user_id", "month", "cnt_active_days_in_month", "cnt_total_queries", F.lit(0).alias("segment")
    )
    return scored.unionByName(idle).withColumn("segment", F.col("segment").cast("int"))


def _fit_and_score(
    rows: DataFrame, key: str, features: list[str], score_month: Column | dt.date, reg: float
) -> DataFrame:
    """Train a logistic regression on labelled months before ``score_month``; score that month."""
    score_month = F.lit(score_month) if isinstance(score_month, dt.date) else score_month
    assembled = VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep").transform(rows)
    labelled = assembled.where(F.col("label").isNotNull() & (F.col("month") < score_month))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(labelled)
    train = scaler.transform(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50).fit(train)
    train.unpersist()
    target = scaler.transform(assembled.where(F.col("month") == score_month))
    return model.transform(target).select(
        key, "month", vector_to_array("probability").getItem(1).alias("churn_probability")
    )


def firm_churn_features(ue: DataFrame) -> DataFrame:
    """Per firm and month: recent usage features and whether next month had no active user."""
    return firm_churn_features_from_rollup(firm_month_rollup(ue))


def firm_churn_features_from_rollup(rollup: DataFrame) -> DataFrame:
    """``firm_churn_features`` from a (firm, month) rollup."""
    r = rollup.where(F.col("firm_id").isNotNull())
    w = Window.partitionBy("firm_id").orderBy("month")
    active_next = F.lead("n_active_users").over(w)
    return r.select(
        "firm_id",
        "month",
        F.col("n_users").cast("double").alias("n_users"),
        F.col("n_active_users").cast("double").alias("n_active_users"),
        F.coalesce(F.try_divide(F.col("n_active_users").cast("double"), F.col("n_users")), F.lit(0.0)).alias("active_share"),
        F.log1p("cnt_total_queries").alias("log_queries"),
        F.coalesce(F.lag("n_active_users").over(w), F.lit(0)).cast("double").alias("prev_active_users"),
        F.coalesce(F.lag("cnt_total_queries").over(w), F.lit(0)).cast("double").alias("prev_queries"),
        F.when(active_next.isNull(), F.lit(None)).otherwise((active_next == 0).cast("double")).alias("label"),
    )


def firm_churn_prediction(ue: DataFrame, as_of: dt.date | str, reg: float = 0.01) -> DataFrame:
    """Chance that each firm has no active user next month, scored at the latest complete month."""
    return firm_churn_from_rollup(firm_month_rollup(ue), as_of, reg)


def firm_churn_from_rollup(rollup: DataFrame, as_of: dt.date | str, reg: float = 0.01) -> DataFrame:
    """``firm_churn_prediction`` from a (firm, month) rollup."""
    work_root(rollup.sparkSession)
    complete = firm_churn_features_from_rollup(rollup).where(F.col("month") < snapshot_cutoff(as_of)).checkpoint()
    score_month = complete.agg(F.max("month")).first()[0]
    features = ["n_users", "n_active_users", "active_share", "log_queries", "prev_active_users", "prev_queries"]
    if score_month is None:
        return complete.select("firm_id", "month", F.lit(None).cast("double").alias("churn_probability")).limit(0)
    return _fit_and_score(complete, "firm_id", features, score_month, reg)


def user_churn_features(ue: DataFrame) -> DataFrame:
    """Per user and month: engagement history features and whether the next observed month was idle."""
    w = Window.partitionBy("user_id").orderBy("month")
    q = F.col("cnt_total_queries")
    ever = F.max((q > 0).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead(q).over(w)
    return ue.select(
        "user_id",
        "month",
        F.log1p(q).alias("log_queries"),
        F.col("cnt_active_days_in_month").cast("double").alias("active_days"),
        F.log1p("sum_docs").alias("log_docs"),
        F.log1p(F.coalesce(F.lag(q, 1).over(w), F.lit(0))).alias("log_queries_prev1"),
        F.log1p(F.coalesce(F.lag(q, 2).over(w), F.lit(0))).alias("log_queries_prev2"),
        ever.cast("double").alias("ever_active"),
        F.when(nxt.isNull(), F.lit(None)).otherwise((nxt == 0).cast("double")).alias("label"),
    )


def label_from_creation(rows: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Clear the labels of months before a user's account existed: they are idle for another reason than churn."""
    began = stg_users.groupBy("user_id").agg(month_start(F.min("created_date")).alias("began"))
    existed = F.col("began").isNull() | (F.col("month") >= F.col("began"))
    return rows.join(began, "user_id", "left").withColumn("label", F.when(existed, F.col("label"))).drop("began")


def user_churn_prediction(ue: DataFrame, stg_users: DataFrame, as_of: dt.date | str, reg: float = 0.01) -> DataFrame:
    """Chance that each user is inactive next month, scored at the latest complete month.

    Trained on each user's months from the creation of the account on.
    """
    work_root(ue.sparkSession)
    rows = label_from_creation(user_churn_features(ue), stg_users)
    complete = rows.where(F.col("month") < snapshot_cutoff(as_of)).checkpoint()
    score_month = complete.agg(F.max("month")).first()[0]
    features = ["log_queries", "active_days", "log_docs", "log_queries_prev1", "log_queries_prev2", "ever_active"]
    if score_month is None:
        return complete.select("user_id", "month", F.lit(None).cast("double").alias("churn_probability")).limit(0)
    return _fit_and_score(complete, "user_id", features, score_month, reg)
