"""Distinct pickup points of any range of days, from one stored summary per day.

A day's summary is its trip count and a HyperLogLog sketch of its points. Sketches of
several days merge into that of the whole range without counting a point twice, so a
question about any dates reads a few kilobytes for each day and no trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from ..session import new_scratch_path
from .coord_reports import coord_trips

#: Sketches of 2**14 cells err by 0.7 % on average, so five per cent is never reached in practice.
SKETCH_BITS = 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """(pickup_date, trip_count, points) of coordinate trips; points is a sketch.

    Trips without a valid date or a point are left out.
    """
    located = trips.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        tm.date_part("date_time").alias("date_text"), tx.point_key("lat", "lon").alias("point"))
    by_text = located.groupBy("date_text").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("point", SKETCH_BITS).alias("points"))
    dated = by_text.select(F.when(F.col("n") > 0, tm.parse_date("date_text", tm.MDY)).alias("pickup_date"), "n", "points")
    return dated.where("pickup_date IS NOT NULL").groupBy("pickup_date").agg(
        F.sum("n").alias("trip_count"), F.hll_union_agg("points").alias("points"))


def points_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row: trip_count and the estimated distinct_points of the days from first to last, both included."""
    return summaries.where(F.col("pickup_date").between(first, last)).agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trip_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("points")), F.lit(0)).alias("distinct_points"))


def points_by_range(summaries: DataFrame, days: int = 7) -> DataFrame:
    """(last_date, trip_count, distinct_points) of the ``days`` days up to each date that has trips."""
    reaches = summaries.withColumn("last_date", F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1))))
    ranges = reaches.groupBy("last_date").agg(
        F.sum("trip_count").alias("trip_count"), F.hll_sketch_estimate(F.hll_union_agg("points")).alias("distinct_points"),
        F.max(F.col("last_date") == F.col("pickup_date")).alias("has_trips"))
    return ranges.where("has_trips").drop("has_trips")


def distinct_points_by_week(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one summary per day to out_path, a new scratch folder by default, and estimate every seven-day range from them."""
    out_path = out_path or new_scratch_path(spark, "daily-points")
    daily_summaries(coord_trips(spark, data_dir)).write.mode("errorifexists").parquet(out_path)
    return points_by_range(spark.read.parquet(out_path))
