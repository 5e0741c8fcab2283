"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import saved


def _least(links: DataFrame, of: str, other: str) -> DataFrame:
    """For each node in column `of`, the smallest node among itself and its partners."""
    return links.groupBy(F.col(of).alias("key")).agg(F.least(F.min(other), F.min(of)).alias("least"))


def connected(links: DataFrame) -> DataFrame:
    """Columns node and root: each linked node with the smallest node of its component.

    links has two columns of longs. Every round points each node's larger partners,
    then its smaller ones, at the smallest node in its neighbourhood, until nothing
    changes. Components become stars in a number of rounds that grows with the
    logarithm of their size. An empty table gives an empty result.
    """
    a, b = links.columns
    pairs = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "partner")
        stars = (both.join(_least(both, "node", "partner"), F.col("node") == F.col("key"))
                 .where("partner > node").select(F.col("partner").alias("high"), F.col("least").alias("low")).distinct())
        least = _least(stars, "high", "low")
        joined = stars.join(least, F.col("high") == F.col("key"))
        moved = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        after = saved(moved.union(least.select("key", "least")).distinct(), "links")
        marks = [t.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first() for t in (pairs, after)]
        pairs = after
        if marks[0] == marks[1]:
            break
    roots = pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
