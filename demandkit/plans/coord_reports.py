"""Demand reports over the coordinate trip feed.

Each query takes the Spark session and a data folder, scans ``trip_coord``
with only the columns it needs, parses ``date_time`` with native column
expressions and aggregates with partial (map-side) aggregation, so a hot
pickup point or date costs one small record per map task. Only aggregated
rows are shuffled. Calendar reports first count rows per raw date and hour
text (cheap text operations per row) and parse the few distinct texts
afterwards, so no date formatter runs once per trip. ``*_SQL`` constants state the same results in DuckDB SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from ..sources.tables import read_table


def coord_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_coord")


def with_pickup(df: DataFrame) -> DataFrame:
    """Add pickup_date, pickup_ts, hour and has_time to coordinate rows."""
    p = tm.coord_pickup("date_time")
    return df.withColumns({
        "pickup_date": p["date"],
        "pickup_ts": p["ts"],
        "hour": F.hour(p["ts"]),
        "has_time": p["has_time"],
    })


# DuckDB reading of the coordinate feed used by the oracle statements below.
COORD_PARSED_SQL = r"""
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(date_time, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(split_part(date_time, ' ', 1), '%m/%d/%Y')::DATE END AS pickup_date,
    CASE WHEN regexp_full_match(date_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
         THEN try_strptime(date_time, '%m/%d/%Y %H:%M:%S') END AS pickup_ts,
    strpos(date_time, ' ') > 0 AS has_time
  FROM trip_coord
)
"""


def text_counts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Row counts per raw date text, hour text and time validity (plus ``extra`` columns).

    Only cheap text operations and one pattern check run per row; the texts
    repeat heavily (a few hundred dates, 24 hours), so the aggregated table is
    small and all date parsing happens on it.
    """
    df = coord_trips(spark, data_dir).select("date_time", *extra)
    t = tm.time_part("date_time")
    return df.groupBy(*extra, tm.date_part("date_time").alias("date_text"),
                      F.substring_index(t, ":", 1).alias("hour_text"),
                      F.coalesce(t.rlike(tm.CLOCK24[0]), F.lit(False)).alias("time_ok"),
                      t.isNotNull().alias("has_time")).agg(F.count(F.lit(1)).alias("n"))


def _per_group(expr):
    """An expression evaluated on aggregated rows only.

    Referring to the row count keeps Catalyst from pushing a filter on it
    below the aggregation, where it would run once per input row.
    """
    return F.when(F.col("n") > 0, expr)


def parsed_counts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """``text_counts`` with pickup_date and hour parsed on the aggregated rows."""
    counts = text_counts(spark, data_dir, *extra)
    return counts.select(*extra, "has_time", "time_ok", "n",
                         _per_group(tm.parse_date("date_text", tm.MDY)).alias("pickup_date"),
                         _per_group(F.when(F.col("time_ok"), F.col("hour_text").cast("int")))
                         .alias("hour"))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and hour, for rows with a valid date and time."""
    p = parsed_counts(spark, data_dir)
    return (p.where(F.col("pickup_date").isNotNull() & F.col("hour").isNotNull())
            .groupBy("pickup_date", "hour").agg(F.sum("n").alias("n")))


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: rows with a time part (``n``)."""
    p = parsed_counts(spark, data_dir)
    return (p.where(F.col("pickup_date").isNotNull())
            .groupBy("pickup_date")
            .agg(F.sum(F.when(F.col("has_time"), F.col("n")).otherwise(0)).alias("n")))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date; rows without a time part are not counted.

    A date whose rows all lack a time still appears, with 0.
    """
    return daily_rows(spark, data_dir).withColumnRenamed("n", "trip_count")


TRIPS_PER_DAY_SQL = COORD_PARSED_SQL + """
SELECT pickup_date, count(*) FILTER (WHERE has_time) AS trip_count
FROM c WHERE pickup_date IS NOT NULL GROUP BY pickup_date
"""


def daily_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean daily trip count over the dates that occur."""
    daily = trips_per_day(spark, data_dir)
    return daily.agg(F.max("trip_count").alias("highest_trips"),
                     F.min("trip_count").alias("minimum_trips"),
                     F.avg("trip_count").alias("average_trips"))


DAILY_TRIP_STATS_SQL = COORD_PARSED_SQL + """
, d AS (SELECT pickup_date, count(*) FILTER (WHERE has_time) AS n
        FROM c WHERE pickup_date IS NOT NULL GROUP BY pickup_date)
SELECT max(n) AS highest_trips, min(n) AS minimum_trips, avg(n) AS average_trips FROM d
"""


def trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and hour of day."""
    return hourly_counts(spark, data_dir).withColumnRenamed("n", "trip_count")


TRIPS_BY_DATE_HOUR_SQL = COORD_PARSED_SQL + """
SELECT pickup_ts::DATE AS pickup_date, hour(pickup_ts)::INT AS hour, count(*) AS trip_count
FROM c WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def trips_by_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month and hour, ordered by hour then month numerically."""
    return (hourly_counts(spark, data_dir)
            .groupBy(F.month("pickup_date").alias("month"), "hour")
            .agg(F.sum("n").alias("trip_count"))
            .orderBy("hour", "month"))


TRIPS_BY_MONTH_HOUR_SQL = COORD_PARSED_SQL + """
SELECT month(pickup_ts)::INT AS month, hour(pickup_ts)::INT AS hour, count(*) AS trip_count
FROM c WHERE pickup_ts IS NOT NULL GROUP BY ALL ORDER BY hour, month
"""


def trips_by_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month and weekday name; rows without a time are not counted."""
    return (daily_rows(spark, data_dir)
            .groupBy(F.month("pickup_date").alias("month"),
                     tm.weekday_name(F.col("pickup_date")).alias("day_of_week"))
            .agg(F.sum("n").alias("trip_count")))


TRIPS_BY_MONTH_WEEKDAY_SQL = COORD_PARSED_SQL + """
SELECT month(pickup_date)::INT AS month, dayname(pickup_date) AS day_of_week,
       count(*) FILTER (WHERE has_time) AS trip_count
FROM c WHERE pickup_date IS NOT NULL GROUP BY ALL
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per hour for each weekday, over the dates with trips.

    Rows are first reduced to (date, hour) counts, a table bounded by the
    calendar, from which both the trip counts and the number of dates per
    weekday are derived.
    """
    per_date_hour = hourly_counts(spark, data_dir).select(
        F.col("pickup_date").alias("d"), "hour", "n",
        tm.weekday_name(F.col("pickup_date")).alias("day_of_week"))
    days = per_date_hour.groupBy("day_of_week").agg(F.countDistinct("d").alias("days"))
    counts = per_date_hour.groupBy("day_of_week", "hour").agg(F.sum("n").alias("trip_count"))
    # ``days`` has one row per weekday, at most seven.
    return (counts.join(F.broadcast(days), "day_of_week")
            .select("day_of_week", "hour", "days", "trip_count",
                    (F.col("trip_count") / F.col("days")).alias("avg_trips")))


HOURLY_DEMAND_PROFILE_SQL = COORD_PARSED_SQL + """
, k AS (SELECT pickup_ts::DATE AS d, hour(pickup_ts)::INT AS hour FROM c WHERE pickup_ts IS NOT NULL),
days AS (SELECT dayname(d) AS day_of_week, count(DISTINCT d) AS days FROM k GROUP BY 1)
SELECT dayname(d) AS day_of_week, hour, days.days, count(*) AS trip_count,
       count(*) / days.days AS avg_trips
FROM k JOIN days ON dayname(k.d) = days.day_of_week GROUP BY dayname(d), hour, days.days
"""


def base_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per normalised dispatching base and pickup month, with the month share."""
    p = parsed_counts(spark, data_dir, "base")
    counts = (p.where(F.col("pickup_date").isNotNull())
              .groupBy(tx.normalize_base("base").alias("base"),
                       F.month("pickup_date").alias("month"))
              .agg(F.sum("n").alias("trip_count")))
    month_total = F.sum("trip_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("trip_count") / month_total)


BASE_TRIPS_BY_MONTH_SQL = COORD_PARSED_SQL + """
, g AS (SELECT upper(trim(base)) AS base, month(pickup_date)::INT AS month, count(*) AS trip_count
        FROM c WHERE pickup_date IS NOT NULL GROUP BY ALL)
SELECT base, month, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY month) AS share FROM g
"""


def _points(df: DataFrame) -> DataFrame:
    return (df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(tx.round_coord("lat").alias("lat"), tx.round_coord("lon").alias("lon")))


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup points (4 decimals) with their 'lat:lon' key and trip count."""
    pts = _points(coord_trips(spark, data_dir).select("lat", "lon"))
    return (pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("trip_count"))
            .select(tx.point_key("lat", "lon").alias("lat_lon"), "lat", "lon", "trip_count"))


DISTINCT_COORDINATES_SQL = """
SELECT printf('%.4f', round(lat, 4)) || ':' || printf('%.4f', round(lon, 4)) AS lat_lon,
       round(lat, 4) AS lat, round(lon, 4) AS lon, count(*) AS trip_count
FROM trip_coord WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""


def pickup_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup points with their share of all located rows.

    The ranking is a distributed top-k (``orderBy(...).limit(k)`` plans as a
    take-ordered), so no single task sorts all points.
    """
    pts = _points(coord_trips(spark, data_dir).select("lat", "lon"))
    counts = pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("trip_count"))
    total = pts.count()
    top = counts.orderBy(F.desc("trip_count"), "lat", "lon").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("trip_count"), "lat", "lon"))
    return top.select(rank.alias("rank"), "lat", "lon", "trip_count",
                      (F.col("trip_count") / F.lit(total)).alias("share"))


PICKUP_HOTSPOTS_SQL = """
WITH p AS (SELECT round(lat, 4) AS lat, round(lon, 4) AS lon FROM trip_coord
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
g AS (SELECT lat, lon, count(*) AS trip_count FROM p GROUP BY ALL)
SELECT row_number() OVER (ORDER BY trip_count DESC, lat, lon) AS rank, lat, lon, trip_count,
       trip_count / (SELECT count(*) FROM p) AS share
FROM g ORDER BY trip_count DESC, lat, lon LIMIT 20
"""


def approx_distinct_coordinates(spark: SparkSession, data_dir: str,
                                relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct pickup points.

    ``relative_sd`` 0.01 keeps the estimate well inside a 5% error while the
    sketch stays a few kilobytes per partition.
    """
    pts = _points(coord_trips(spark, data_dir).select("lat", "lon"))
    return pts.agg(F.approx_count_distinct(F.struct("lat", "lon"), relative_sd).alias("distinct_points"),
                   F.count(F.lit(1)).alias("rows_counted"))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows dated before, after, or outside the month it covers."""
    p = parsed_counts(spark, data_dir, "source_file")
    ym = r"(\d{4}-\d{2})\.csv$"
    first = F.try_to_date(F.concat(F.regexp_extract("source_file", ym, 1), F.lit("-01")),
                          "yyyy-MM-dd")
    x = p.select("source_file", "n", F.col("pickup_date").alias("d"), first.alias("first"))
    n = F.col("n")
    return x.groupBy("source_file").agg(
        F.sum(n).alias("total_rows"),
        F.sum(F.when(F.col("d") < F.col("first"), n).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("d") > F.last_day("first"), n).otherwise(0)).alias("early_rows"),
        F.sum(F.when(F.col("d").isNull(), n).otherwise(0)).alias("unparsed_rows"))


LATE_ROWS_BY_FILE_SQL = COORD_PARSED_SQL + r"""
, f AS (SELECT source_file, pickup_date AS d,
          make_date(regexp_extract(source_file, '(\d{4})-(\d{2})\.csv$', 1)::INT,
                    regexp_extract(source_file, '(\d{4})-(\d{2})\.csv$', 2)::INT, 1) AS first
        FROM c)
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE d < first) AS late_rows,
       count(*) FILTER (WHERE d > last_day(first)) AS early_rows,
       count(*) FILTER (WHERE d IS NULL) AS unparsed_rows
FROM f GROUP BY source_file
"""


def first_trips_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest coordinate trips, ranked 1 to ``n``."""
    df = with_pickup(coord_trips(spark, data_dir))
    order = [F.asc_nulls_last(c) for c in ("pickup_ts", "lat", "lon", "base", "source_file")]
    # Rows without a pickup sort last, so dropping them after the limit keeps
    # the parse to one evaluation per row.
    top = df.orderBy(*order).limit(n).where(F.col("pickup_ts").isNotNull())
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "pickup_ts", "date_time", "lat", "lon", "base", "source_file")


FIRST_TRIPS_PREVIEW_SQL = COORD_PARSED_SQL + """
SELECT row_number() OVER (ORDER BY pickup_ts, lat NULLS LAST, lon NULLS LAST, base NULLS LAST,
                          source_file NULLS LAST) AS rank,
       pickup_ts, date_time, lat, lon, base, source_file
FROM c WHERE pickup_ts IS NOT NULL
ORDER BY pickup_ts, lat NULLS LAST, lon NULLS LAST, base NULLS LAST, source_file NULLS LAST LIMIT 5
"""


def truncate_coord_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clock text of the feed as zero-padded HH:mm, seconds dropped."""
    t = (coord_trips(spark, data_dir)
         .select(tm.time_part("date_time").alias("time_text"))
         .where(F.col("time_text").isNotNull()).distinct())
    return t.select("time_text", tm.clock24_hhmm("time_text").alias("time_hhmm"))


TRUNCATE_COORD_TIMES_SQL = r"""
WITH t AS (SELECT DISTINCT substr(date_time, strpos(date_time, ' ') + 1) AS time_text
           FROM trip_coord WHERE strpos(date_time, ' ') > 0)
SELECT time_text,
  CASE WHEN regexp_full_match(time_text, '\d{1,2}:\d{2}:\d{2}')
        AND split_part(time_text, ':', 1)::INT <= 23 AND split_part(time_text, ':', 2)::INT <= 59
        AND split_part(time_text, ':', 3)::INT <= 59
       THEN lpad(split_part(time_text, ':', 1), 2, '0') || ':' || split_part(time_text, ':', 2)
  END AS time_hhmm
FROM t
"""
