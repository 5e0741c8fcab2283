"""Geocoding jobs: points to places, place names to points, and the address cache.

The address cache holds earlier reverse-geocoding results keyed by a
``lat:lon`` text. Refreshing it geocodes only the points it lacks (an
anti-join against the cache) and appends them, so a rerun, or a restart after
a stop, adds exactly the points still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators.geo import forward_geocode, reverse_geocode
from ..operators.joins import lookup_join
from ..sources.tables import read_table
from .places import extract_address_place_state

MAX_KM = 3.0


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null pickup points of the coordinate feed, rounded to 4 decimals."""
    trips = read_table(spark, data_dir, "trip_coord")
    return (trips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(tx.round_coord("lat").alias("lat"), tx.round_coord("lon").alias("lon"))
            .distinct())


def reverse_geocode_points(spark: SparkSession, data_dir: str, max_km: float = MAX_KM) -> DataFrame:
    """Nearest gazetteer place within ``max_km`` for every distinct pickup point."""
    return reverse_geocode(trip_points(spark, data_dir), read_table(spark, data_dir, "gazetteer"),
                           max_km)


REVERSE_GEOCODE_POINTS_SQL = """
WITH p AS (SELECT DISTINCT round(lat, 4) AS lat, round(lon, 4) AS lon FROM trip_coord
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (
  SELECT p.lat, p.lon, g.place_id, g.name, g.admin1, concat_ws(', ', g.name, g.admin2, g.admin1, g.cc) AS address,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))) AS d
  FROM p CROSS JOIN gazetteer g),
r AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY round(d, 6), place_id) AS rn
      FROM c WHERE d <= 3.0)
SELECT p.lat, p.lon, r.place_id, r.name, r.admin1, r.address, r.d AS distance_km
FROM p LEFT JOIN r ON p.lat = r.lat AND p.lon = r.lon AND r.rn = 1
"""


def forward_geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer coordinates for each place named in the address feed."""
    found = extract_address_place_state(spark, data_dir)
    return forward_geocode(found, "place_name", read_table(spark, data_dir, "gazetteer"))


def cached_points(cache: DataFrame) -> DataFrame:
    """Distinct points the cache holds (rows whose key reads as two decimals)."""
    lat, lon = tx.parse_point_key("lat_lon")
    return cache.select(lat.alias("lat"), lon.alias("lon")).where(F.col("lat").isNotNull()).distinct()


def cache_rows_to_add(points: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                      max_km: float = MAX_KM) -> DataFrame:
    """Cache rows (address, lat_lon) for the points the cache lacks."""
    known = cached_points(cache).withColumn("_cached", F.lit(True))
    missing = (lookup_join(points, known, ["lat", "lon"], "left")
               .where(F.col("_cached").isNull()).drop("_cached"))
    found = reverse_geocode(missing, gazetteer, max_km)
    key = F.concat(tx.shortest_decimal_text("lat"), F.lit(":"), tx.shortest_decimal_text("lon"))
    return found.select("address", key.alias("lat_lon"))


def refresh_address_cache(spark: SparkSession, data_dir: str, max_km: float = MAX_KM) -> DataFrame:
    """The rows to append to the address cache: one per pickup point it lacks."""
    return cache_rows_to_add(trip_points(spark, data_dir), read_table(spark, data_dir, "address_cache"),
                             read_table(spark, data_dir, "gazetteer"), max_km)


REFRESH_ADDRESS_CACHE_SQL = r"""
WITH p AS (SELECT DISTINCT round(lat, 4) AS lat, round(lon, 4) AS lon FROM trip_coord
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
k AS (SELECT DISTINCT split_part(trim(lat_lon), ':', 1)::DOUBLE AS lat,
                      split_part(trim(lat_lon), ':', 2)::DOUBLE AS lon
      FROM address_cache WHERE regexp_full_match(trim(lat_lon), '-?\d+(\.\d+)?:-?\d+(\.\d+)?')),
m AS (SELECT p.* FROM p LEFT JOIN k ON p.lat = k.lat AND p.lon = k.lon WHERE k.lat IS NULL),
c AS (
  SELECT m.lat, m.lon, g.place_id, concat_ws(', ', g.name, g.admin2, g.admin1, g.cc) AS address,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(g.lat - m.lat) / 2), 2)
      + cos(radians(m.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - m.lon) / 2), 2))) AS d
  FROM m CROSS JOIN gazetteer g),
r AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY round(d, 6), place_id) AS rn
      FROM c WHERE d <= 3.0)
SELECT r.address,
  rtrim(rtrim(printf('%.4f', m.lat), '0'), '.') || ':' || rtrim(rtrim(printf('%.4f', m.lon), '0'), '.') AS lat_lon
FROM m LEFT JOIN r ON m.lat = r.lat AND m.lon = r.lon AND r.rn = 1
"""


def append_to_cache(rows: DataFrame, cache_path: str) -> None:
    """Append new cache rows to a Parquet cache folder.

    Each task's file joins the cache when it is complete. What a stopped run
    finished is therefore part of the cache, so the next run adds only the
    rest, and what it left unfinished is never taken up.
    """
    (rows.select("address", "lat_lon").write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(cache_path))


def coord_trips_gazetteer_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate trips with the names of gazetteer places at exactly their point."""
    trips = read_table(spark, data_dir, "trip_coord").withColumns(
        {"_plat": tx.round_coord("lat"), "_plon": tx.round_coord("lon")})
    places = read_table(spark, data_dir, "gazetteer").select(
        tx.round_coord("lat").alias("_plat"), tx.round_coord("lon").alias("_plon"),
        "name", "admin1", "admin2")
    out = lookup_join(trips, places, ["_plat", "_plon"], "left")
    return out.select("date_time", "lat", "lon", "base", "source_file", "name", "admin1", "admin2")


COORD_TRIPS_GAZETTEER_EXACT_SQL = """
SELECT t.date_time, t.lat, t.lon, t.base, t.source_file, g.name, g.admin1, g.admin2
FROM trip_coord t LEFT JOIN gazetteer g
  ON round(t.lat, 4) = round(g.lat, 4) AND round(t.lon, 4) = round(g.lon, 4)
"""

