"""Periods of unbroken service, found by the gaps between trips.

Trips are counted per pickup time first. Periods are then found within each day and
joined across midnight afterwards, so no task sorts more than one day of one key, and
the second step only sees a few periods for each day. The number of partitions follows the
number of trips, so that what a task holds doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from .zone_reports import ZONE_PARSED_SQL, zone_trips

#: Trips of one partition, on average.
TRIPS_PER_PARTITION = 500_000


def _joined(periods: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Join periods of the same keys that start less than the gap after the one before ends."""
    order = Window.partitionBy(*keys).orderBy("period_start")
    # no period of these keys reaches past the one after it, so the one before ends last
    opens = F.col("period_start") >= F.lag("period_end").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (periods.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int"))
            .withColumn("_period", F.sum("_opens").over(order))
            .groupBy(*keys, "_period").agg(F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
                                           F.sum("trip_count").alias("trip_count")).drop("_period"))


def periods_by_gap(counts: DataFrame, keys: Sequence[str], gap_minutes: int = 60,
                   partitions: int | None = None) -> DataFrame:
    """Periods of rows (``keys``, pickup_ts, n) that lie less than ``gap_minutes`` apart.

    Rows with a null time or key must be left out before. Times may repeat. ``partitions``
    is how many the rows are spread over; by default Spark decides.
    """
    spread = lambda df, *by: df.repartition(partitions, *by) if partitions else df
    times = spread(counts, *keys, "pickup_ts").groupBy(*keys, F.col("pickup_ts").alias("period_start")).agg(F.sum("n").alias("trip_count"))
    times = spread(times.withColumns({"period_end": F.col("period_start"), "_day": F.to_date("period_start")}), *keys, "_day")
    return _joined(_joined(times, [*keys, "_day"], gap_minutes).drop("_day"), keys, gap_minutes)


def base_zone_periods(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """When each dispatching base served each pickup zone without a break of an hour."""
    trips = zone_trips(spark, data_dir)
    partitions = max(spark.sparkContext.defaultParallelism, 1 + trips.count() // TRIPS_PER_PARTITION)
    texts = ["dispatching_base_num", "location_id", "pickup_date"]
    # spread before counting: a file split may hold any number of different texts
    counts = trips.select(*texts).repartition(partitions, *texts).groupBy(*texts).agg(F.count(F.lit(1)).alias("n"))
    # referring to the row count keeps the time from being parsed once for each trip
    parsed = counts.select(tx.normalize_base("dispatching_base_num").alias("base"), "location_id",
                           F.when(F.col("n") > 0, tm.zone_pickup("pickup_date")["ts"]).alias("pickup_ts"), "n")
    return periods_by_gap(parsed.where("pickup_ts IS NOT NULL AND location_id IS NOT NULL"), ["base", "location_id"], gap_minutes, partitions)


BASE_ZONE_PERIODS_SQL = ZONE_PARSED_SQL + r"""
, t AS (SELECT upper(trim(dispatching_base_num)) AS base, location_id, pickup_ts FROM z
        WHERE pickup_ts IS NOT NULL AND location_id IS NOT NULL),
o AS (SELECT *, coalesce(pickup_ts - lag(pickup_ts) OVER w >= INTERVAL 60 MINUTE, TRUE)::INT AS opens
      FROM t WINDOW w AS (PARTITION BY base, location_id ORDER BY pickup_ts)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY base, location_id ORDER BY pickup_ts) AS period FROM o)
SELECT base, location_id, min(pickup_ts) AS period_start, max(pickup_ts) AS period_end, count(*) AS trip_count
FROM p GROUP BY base, location_id, period
"""
