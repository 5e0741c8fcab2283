"""Place-based cleaning of the trip feeds and the reports built on it.

The address and dispatch feeds carry street addresses; the coordinate feed
carries points, resolved to places through the address cache of earlier
geocoding results. Place and state come from ``extract_place_state`` in every
case, run once per distinct address and joined back to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from ..operators.joins import lookup_join
from ..operators.places import attach_place_state, extract_place_state
from ..session import materialize
from ..sources.tables import read_table
from .feed_checks import repaired_dispatch_address


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_vocabulary")


def address_places(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Address-feed rows, or the given ones, with the place and state found in their address."""
    trips = read_table(spark, data_dir, "trip_address") if trips is None else trips
    return attach_place_state(trips, "pick_up_address", vocabulary(spark, data_dir))


def extract_address_place_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and state of each distinct pickup address of the address feed."""
    return extract_place_state(read_table(spark, data_dir, "trip_address"), "pick_up_address",
                               vocabulary(spark, data_dir))


def unplaced_address_rows(spark: SparkSession, data_dir: str, placed: DataFrame | None = None) -> DataFrame:
    """Address-feed rows whose address yields no place: the rows cleaning drops."""
    return ((placed if placed is not None else address_places(spark, data_dir)).where(F.col("place_name") == "")
            .select("date", "time", "pick_up_address", "source_file"))


def clean_address_feed(spark: SparkSession, data_dir: str, placed: DataFrame | None = None) -> DataFrame:
    """Address-feed trips that resolve to a place, with 24-hour HH:mm times."""
    return ((placed if placed is not None else address_places(spark, data_dir)).where(F.col("place_name") != "")
            .select("date", tm.clock12_hhmm("time").alias("time"), "place_name",
                    "state_name", "source_file"))


def dispatch_places(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Dispatch rows, or the given ones, with the repaired address and the place and state found in it."""
    trips = read_table(spark, data_dir, "trip_dispatch") if trips is None else trips
    return attach_place_state(trips.withColumn("pickup_address", repaired_dispatch_address()), "pickup_address", vocabulary(spark, data_dir))


def clean_dispatch_feed(spark: SparkSession, data_dir: str, placed: DataFrame | None = None) -> DataFrame:
    """Dispatch trips that resolve to a place: unpadded M/d/yyyy dates, HH:mm times."""
    return ((placed if placed is not None else dispatch_places(spark, data_dir)).where(F.col("place_name") != "")
            .select(tm.unpadded_mdy("date").alias("date"), tm.clock12_hhmm("time").alias("time"),
                    "status", "place_name", "state_name", "source_file"))


def unplaced_dispatch_rows(spark: SparkSession, data_dir: str, placed: DataFrame | None = None) -> DataFrame:
    """Dispatch rows whose repaired address yields no place: the rows cleaning drops."""
    return ((placed if placed is not None else dispatch_places(spark, data_dir)).where(F.col("place_name") == "")
            .drop("place_name", "state_name"))


def parsed_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address-cache rows whose lat_lon reads as two decimals, with lat and lon."""
    cache = read_table(spark, data_dir, "address_cache")
    lat, lon = tx.parse_point_key("lat_lon")
    return (cache.select("lat_lon", lat.alias("lat"), lon.alias("lon"), "address")
            .where(F.col("lat").isNotNull()))


def clean_address_cache_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache rows that read as a point and whose address resolves to a place."""
    found = attach_place_state(parsed_cache(spark, data_dir), "address", vocabulary(spark, data_dir))
    return (found.where(F.col("place_name") != "")
            .select("lat_lon", "lat", "lon", "address", "place_name", "state_name"))


def point_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (point, place, state) rows of the cleaned cache, keyed by its point."""
    cleaned = clean_address_cache_places(spark, data_dir)
    return cleaned.select(F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
                          "place_name", "state_name").distinct()


def coord_trips_with_places(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Every coordinate trip, or each of the given ones, with the cached place and state of its pickup point.

    A point cached with several places gives one row per distinct place and
    state; trips without a cached place, or without a point, keep one row
    with nulls.
    """
    trips = (read_table(spark, data_dir, "trip_coord") if trips is None else trips).withColumns(
        {"_plat": tx.round_coord("lat"), "_plon": tx.round_coord("lon")})
    joined = lookup_join(trips, materialize(point_places(spark, data_dir)), ["_plat", "_plon"], "left")
    return joined.select("date_time", "lat", "lon", "base", "source_file",
                         "place_name", "state_name")


def clean_coord_feed(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Coordinate trips with places, the date text and a minute-precision HH:mm time."""
    df = coord_trips_with_places(spark, data_dir, trips)
    return df.select(tm.date_part("date_time").alias("date"),
                     tm.clock24_hhmm(tm.time_part("date_time")).alias("time"),
                     "lat", "lon", "base", "source_file", "place_name", "state_name")


def point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate trips (``n``) per rounded pickup point (``_plat``, ``_plon``) and raw date text."""
    return read_table(spark, data_dir, "trip_coord").groupBy(
        tx.round_coord("lat").alias("_plat"), tx.round_coord("lon").alias("_plon"),
        tm.date_part("date_time").alias("date")).agg(F.count(F.lit(1)).alias("n"))


def trips_by_place_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate trips per place, state and pickup month.

    Trips are counted per point and month first, and places join those counts.
    """
    month = F.month(tm.parse_date("date", tm.MDY))
    counts = (point_counts(spark, data_dir).groupBy("_plat", "_plon", month.alias("month"))
              .agg(F.sum("n").alias("n")).where(F.col("month").isNotNull()))
    placed = lookup_join(counts, materialize(point_places(spark, data_dir)), ["_plat", "_plon"], "left")
    return placed.groupBy("place_name", "state_name", "month").agg(F.sum("n").alias("trip_count"))


def distinct_trip_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct place name of the cleaned coordinate trips, with its row count."""
    counts = point_counts(spark, data_dir).groupBy("_plat", "_plon").agg(F.sum("n").alias("n"))
    placed = lookup_join(counts, materialize(point_places(spark, data_dir)), ["_plat", "_plon"], "left")
    return placed.groupBy("place_name").agg(F.sum("n").alias("trip_count"))


def cache_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points the address cache holds with two or more different addresses."""
    df = parsed_cache(spark, data_dir)
    return (df.groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("cache_rows"),
                 F.countDistinct("address").alias("distinct_addresses"))
            .where(F.col("distinct_addresses") >= 2))


CACHE_CONFLICTS_SQL = r"""
WITH p AS (
  SELECT trim(lat_lon) AS k, address FROM address_cache
  WHERE regexp_full_match(trim(lat_lon), '-?\d+(\.\d+)?:-?\d+(\.\d+)?'))
SELECT split_part(k, ':', 1)::DOUBLE AS lat, split_part(k, ':', 2)::DOUBLE AS lon,
       count(*) AS cache_rows, count(DISTINCT address) AS distinct_addresses
FROM p GROUP BY 1, 2 HAVING count(DISTINCT address) >= 2
"""
