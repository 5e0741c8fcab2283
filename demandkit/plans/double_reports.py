"""Trips that two providers may both have reported.

Rows are first counted per source, place and pickup minute. Reports of the same place
meet in time slots as long as the allowed distance: a report looks into its own slot and
the two beside it, so a busy place never pairs all its reports with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .unify import unify_trip_feeds


def close_reports(trips: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Pairs of reports by different sources for the same place, at most ``max_minutes`` apart.

    ``trips`` has the unified columns. A report is all rows with one source, place and
    pickup minute. Places are compared without regard to case.
    """
    named = trips.where("pickup_ts IS NOT NULL AND place_name != ''")
    minute = F.datediff("pickup_ts", F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour("pickup_ts") * 60 + F.minute("pickup_ts")
    reports = materialize(
        named.groupBy("source", F.upper("place_name").alias("place"), "pickup_ts").agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("minute", minute))
    slot = F.floor(F.col("minute") / (max_minutes + 1))
    side = lambda n, slots: reports.select("place", slots.alias("slot"), F.col("source").alias(f"source_{n}"), F.col(
        "pickup_ts").alias(f"pickup_ts_{n}"), F.col("trips").alias(f"trips_{n}"), F.col("minute").alias(f"minute_{n}"))
    pairs = side(1, slot).join(side(2, F.explode(F.array(slot - 1, slot, slot + 1))), ["place", "slot"])
    apart = F.col("minute_2") - F.col("minute_1")
    return pairs.where((F.col("source_1") < F.col("source_2")) & (F.abs(apart) <= max_minutes)).select(
        "place", "source_1", "pickup_ts_1", "trips_1", "source_2", "pickup_ts_2", "trips_2", apart.alias("minutes_apart"))


def trips_reported_twice(spark: SparkSession, data_dir: str, max_minutes: int = 5) -> DataFrame:
    """Reports of the same place by two providers, pickup times at most five minutes apart."""
    return close_reports(unify_trip_feeds(spark, data_dir), max_minutes)
