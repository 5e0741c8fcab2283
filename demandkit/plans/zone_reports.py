"""Zone-feed jobs: typed load, zone enrichment and demand by zone, borough and hour.

The zone lookup has one row per zone id. Reports aggregate trips by zone id
first and attach the lookup to the aggregated rows, so the join touches a few
thousand rows instead of every trip and a hot zone never meets a shuffle.
Per-row enrichment goes through ``lookup_join``, which broadcasts the lookup
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from ..operators.joins import lookup_join
from ..sources.tables import read_table


def zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_zone")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def load_zone_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone trips with the parsed pickup time and a validity flag; no row dropped."""
    df = zone_trips(spark, data_dir)
    p = tm.zone_pickup("pickup_date")
    return df.select("dispatching_base_num", "pickup_date", "affiliated_base_num",
                     "location_id", "source_file", p["ts"].alias("pickup_ts")) \
        .withColumn("is_valid", F.col("pickup_ts").isNotNull() & F.col("location_id").isNotNull())


ZONE_PARSED_SQL = r"""
WITH z AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(pickup_date, '%Y-%m-%d %H:%M:%S') END AS pickup_ts
  FROM trip_zone
)
"""

LOAD_ZONE_FEED_SQL = ZONE_PARSED_SQL + """
SELECT dispatching_base_num, pickup_date, affiliated_base_num, location_id, source_file, pickup_ts,
       pickup_ts IS NOT NULL AND location_id IS NOT NULL AS is_valid
FROM z
"""


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone id, pickup date and hour, for rows whose pickup parses.

    Rows are first counted per zone id and raw date and hour texts (text
    operations and one pattern check per row); the date is parsed on that
    small table. The parse refers to the row count so that no filter on it is
    pushed below the aggregation.
    """
    t = tm.time_part("pickup_date")
    counts = zone_trips(spark, data_dir).groupBy(
        "location_id", tm.date_part("pickup_date").alias("date_text"),
        F.substring_index(t, ":", 1).alias("hour_text"),
        F.coalesce(t.rlike(tm.CLOCK24_PADDED[0]), F.lit(False)).alias("time_ok"),
    ).agg(F.count(F.lit(1)).alias("n"))
    parsed = counts.select(
        "location_id", "n",
        F.when((F.col("n") > 0) & F.col("time_ok"),
               tm.parse_date("date_text", tm.ISO_DATE)).alias("pickup_date"),
        F.col("hour_text").cast("int").alias("hour"))
    return (parsed.where(F.col("pickup_date").isNotNull())
            .groupBy("location_id", "pickup_date", "hour").agg(F.sum("n").alias("n")))


def attach_zones(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add borough, zone and service_zone by location id; unknown ids get nulls."""
    return lookup_join(trips, zone_lookup.select("location_id", "borough", "zone", "service_zone"),
                       "location_id", "left")


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone-feed trip with its zone's borough, name and service zone."""
    return attach_zones(zone_trips(spark, data_dir), zones(spark, data_dir))


TRIPS_WITH_ZONES_SQL = """
SELECT t.*, z.borough, z.zone, z.service_zone
FROM trip_zone t LEFT JOIN zone_lookup z ON t.location_id = z.location_id
"""


def clean_zone_feed(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Zone trips with zone names, pickup date and time split, zone id dropped."""
    df = attach_zones(zone_trips(spark, data_dir) if trips is None else trips, zones(spark, data_dir))
    return df.select("dispatching_base_num", "affiliated_base_num", "source_file",
                     "borough", "zone", "service_zone",
                     tm.date_part("pickup_date").alias("date"),
                     tm.time_part("pickup_date").alias("time"))


CLEAN_ZONE_FEED_SQL = """
SELECT t.dispatching_base_num, t.affiliated_base_num, t.source_file, z.borough, z.zone, z.service_zone,
       split_part(t.pickup_date, ' ', 1) AS date,
       CASE WHEN strpos(t.pickup_date, ' ') > 0
            THEN substr(t.pickup_date, strpos(t.pickup_date, ' ') + 1) END AS time
FROM trip_zone t LEFT JOIN zone_lookup z ON t.location_id = z.location_id
"""


def busiest_zones_by_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` listed zones with most trips in each month, ranked by count then id."""
    counts = (zone_counts(spark, data_dir).where(F.col("location_id").isNotNull())
              .groupBy(F.month("pickup_date").alias("month"), "location_id")
              .agg(F.sum("n").alias("trip_count")))
    listed = lookup_join(counts, zones(spark, data_dir).select("location_id", "borough", "zone"),
                         "location_id", "inner")
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.desc("trip_count"), "location_id"))
    return (listed.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("month", "rank", "location_id", "borough", "zone", "trip_count"))


BUSIEST_ZONES_BY_MONTH_SQL = ZONE_PARSED_SQL + """
, g AS (SELECT month(pickup_ts)::INT AS month, z.location_id, l.borough, l.zone, count(*) AS trip_count
        FROM z JOIN zone_lookup l ON z.location_id = l.location_id
        WHERE pickup_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, location_id) AS rank FROM g)
SELECT month, rank, location_id, borough, zone, trip_count FROM r WHERE rank <= 5
"""


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids of the feed that the lookup lacks (and null), with counts and share.

    Trips are reduced to one row per distinct id before the anti-join; the
    share's denominator is the sum over that small table.
    """
    counts = zone_trips(spark, data_dir).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("trip_count"))
    with_total = counts.withColumn("total", F.sum("trip_count").over(Window.partitionBy()))
    known = zones(spark, data_dir).select("location_id", F.lit(True).alias("_listed"))
    unmatched = (lookup_join(with_total, known, "location_id", "left")
                 .where(F.col("_listed").isNull()))
    return unmatched.select("location_id", "trip_count",
                            (F.col("trip_count") / F.col("total")).alias("share"))


UNMATCHED_ZONE_IDS_SQL = """
SELECT location_id, count(*) AS trip_count, count(*) / (SELECT count(*) FROM trip_zone) AS share
FROM trip_zone
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM zone_lookup)
GROUP BY location_id
"""


def trips_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone trips per borough and pickup hour; unknown ids form a null borough."""
    per_zone = (zone_counts(spark, data_dir).groupBy("location_id", "hour")
                .agg(F.sum("n").alias("n")))
    named = lookup_join(per_zone, zones(spark, data_dir).select("location_id", "borough"),
                        "location_id", "left")
    return named.groupBy("borough", "hour").agg(F.sum("n").alias("trip_count"))


TRIPS_BY_BOROUGH_HOUR_SQL = ZONE_PARSED_SQL + """
SELECT l.borough, hour(pickup_ts)::INT AS hour, count(*) AS trip_count
FROM z LEFT JOIN zone_lookup l ON z.location_id = l.location_id
WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def trips_by_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone trips per zone id and pickup date, with the zone's borough and name."""
    counts = (zone_counts(spark, data_dir).groupBy("location_id", "pickup_date")
              .agg(F.sum("n").alias("trip_count")))
    named = lookup_join(counts, zones(spark, data_dir).select("location_id", "borough", "zone"),
                        "location_id", "left")
    return named.select("location_id", "pickup_date", "borough", "zone", "trip_count")


TRIPS_BY_ZONE_DAY_SQL = ZONE_PARSED_SQL + """
SELECT z.location_id, pickup_ts::DATE AS pickup_date, l.borough, l.zone, count(*) AS trip_count
FROM z LEFT JOIN zone_lookup l ON z.location_id = l.location_id
WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean zone-feed trips per hour for each borough and weekday, over the dates with trips.

    Trips are reduced to (zone, hour slot) counts before the lookup join; the
    number of dates per weekday counts the dates with any zone-feed trip.
    """
    slots = zone_counts(spark, data_dir)
    named = lookup_join(slots, zones(spark, data_dir).select("location_id", "borough"),
                        "location_id", "left")
    named = named.withColumns({"day_of_week": tm.weekday_name(F.col("pickup_date")),
                               "d": F.col("pickup_date")})
    days = named.groupBy("day_of_week").agg(F.countDistinct("d").alias("days"))
    counts = named.groupBy("borough", "day_of_week", "hour").agg(F.sum("n").alias("trip_count"))
    # ``days`` has one row per weekday, at most seven.
    return (counts.join(F.broadcast(days), "day_of_week")
            .select("borough", "day_of_week", "hour", "days", "trip_count",
                    (F.col("trip_count") / F.col("days")).alias("avg_trips")))


ZONE_HOURLY_PROFILE_SQL = ZONE_PARSED_SQL + """
, k AS (SELECT l.borough, pickup_ts::DATE AS d, hour(pickup_ts)::INT AS hour
        FROM z LEFT JOIN zone_lookup l ON z.location_id = l.location_id WHERE pickup_ts IS NOT NULL),
days AS (SELECT dayname(d) AS day_of_week, count(DISTINCT d) AS days FROM k GROUP BY 1)
SELECT borough, dayname(d) AS day_of_week, hour, days.days, count(*) AS trip_count,
       count(*) / days.days AS avg_trips
FROM k JOIN days ON dayname(k.d) = days.day_of_week GROUP BY borough, dayname(d), hour, days.days
"""


def base_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each dispatching base per pickup zone, with the base's share of the zone.

    Bases are compared without outer white space and in upper case. Trips
    without a zone id form a group of their own.
    """
    base = tx.normalize_base("dispatching_base_num").alias("base")
    counts = zone_trips(spark, data_dir).groupBy("location_id", base).agg(F.count(F.lit(1)).alias("trip_count"))
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("location_id"))
    return attach_zones(counts.withColumn("share", share), zones(spark, data_dir)).select(
        "location_id", "borough", "zone", "base", "trip_count", "share")


BASE_SHARE_BY_ZONE_SQL = """
WITH c AS (SELECT location_id, upper(trim(dispatching_base_num)) AS base, count(*) AS trip_count
           FROM trip_zone GROUP BY ALL)
SELECT c.location_id, z.borough, z.zone, c.base, c.trip_count,
       c.trip_count / sum(c.trip_count) OVER (PARTITION BY c.location_id) AS share
FROM c LEFT JOIN zone_lookup z ON c.location_id = z.location_id
"""
