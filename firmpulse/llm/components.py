"""Connected components of links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpulse.llm.storage import use_checkpoints


def _stars(pairs: DataFrame, every: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest one: the larger neighbours, or the smaller and itself."""
    if every:
        pairs = pairs.unionAll(pairs.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    joined = pairs.join(least, F.col("high") == F.col("node"))
    if every:
        return joined.where(F.col("low") > F.col("high")).select("least", F.col("low").alias("high")).select(F.col("least").alias("low"), "high")
    own = least.select(F.col("least").alias("low"), F.col("node").alias("high"))
    return joined.where(F.col("low") != F.col("least")).select(F.col("least").alias("low"), F.col("low").alias("high")).unionAll(own)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every id in ``links``.

    ``links`` has two columns of ids of one type; order and repeats don't
    matter. Only joins and grouped minima are used, which Spark can split or
    combine early, so a group may hold any share of the ids. Each round is
    checkpointed, and only a count and a checksum reach the driver.
    """
    use_checkpoints(links.sparkSession)
    one, two = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.where(one != two).select(F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).distinct().checkpoint()
    before = None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(pairs.select("low", "low").distinct())
        before = seen
        pairs = _stars(_stars(pairs, True).distinct(), False).distinct().checkpoint()
