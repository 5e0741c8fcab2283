"""Data-quality and text-normalisation jobs over the four trip feeds.

Feeds arrive with their own date and clock layouts and with dirt: repeated
rows, missing times, blank addresses. These jobs measure that dirt per feed
file and map each distinct raw text to its normalised value, so the cleaning
jobs can be checked against them. Distinct texts are few compared with rows,
so every mapping job deduplicates first and works on the distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import temporal as tm
from ..functions import text as tx
from ..operators.joins import lookup_join
from ..operators.sets import union_all
from ..sources.tables import TRIP_FEEDS, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)


def parse_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text of each feed mapped to a date by that feed's layout."""
    specs = [
        ("trip_coord", tm.date_part("date_time"), tm.MDY),
        ("trip_zone", tm.date_part("pickup_date"), tm.ISO_DATE),
        ("trip_address", F.col("date"), tm.MDY),
        ("trip_dispatch", F.col("date"), tm.MDY_PADDED),
    ]
    frames = []
    for feed, text, layout in specs:
        texts = read_table(spark, data_dir, feed).select(text.alias("date_text")).distinct()
        frames.append(texts.select(F.lit(feed).alias("feed"), "date_text",
                                   tm.parse_date("date_text", layout).alias("pickup_date")))
    return _union(frames)


PARSE_TRIP_DATES_SQL = r"""
WITH t AS (
  SELECT DISTINCT 'trip_coord' AS feed, split_part(date_time, ' ', 1) AS date_text, 'mdy' AS layout FROM trip_coord
  UNION ALL SELECT DISTINCT 'trip_zone', split_part(pickup_date, ' ', 1), 'iso' FROM trip_zone
  UNION ALL SELECT DISTINCT 'trip_address', date, 'mdy' FROM trip_address
  UNION ALL SELECT DISTINCT 'trip_dispatch', date, 'mdy2' FROM trip_dispatch
)
SELECT feed, date_text,
  CASE WHEN layout = 'mdy' AND regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(date_text, '%m/%d/%Y')::DATE
       WHEN layout = 'mdy2' AND regexp_full_match(date_text, '\d{2}/\d{2}/\d{4}')
         THEN try_strptime(date_text, '%m/%d/%Y')::DATE
       WHEN layout = 'iso' AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS pickup_date
FROM t
"""


def normalize_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct 12-hour clock text of the address and dispatch feeds as HH:mm."""
    frames = []
    for feed in ("trip_address", "trip_dispatch"):
        texts = read_table(spark, data_dir, feed).select(F.col("time").alias("time_text")).distinct()
        frames.append(texts.select(F.lit(feed).alias("feed"), "time_text",
                                   tm.clock12_hhmm("time_text").alias("time_24")))
    return _union(frames)


# DuckDB statement of the 12-hour clock rule applied to a column named time_text.
CLOCK12_SQL_EXPR = r"""
  CASE WHEN regexp_full_match(trim(time_text), '(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? (AM|PM)')
       THEN lpad(((split_part(trim(time_text), ':', 1)::INT % 12)
                  + CASE WHEN trim(time_text) LIKE '%PM' THEN 12 ELSE 0 END)::VARCHAR, 2, '0')
            || ':' || substr(split_part(trim(time_text), ':', 2), 1, 2) END"""

NORMALIZE_CLOCK_TIMES_SQL = """
WITH t AS (SELECT DISTINCT 'trip_address' AS feed, time AS time_text FROM trip_address
           UNION ALL SELECT DISTINCT 'trip_dispatch', time FROM trip_dispatch)
SELECT feed, time_text, """ + CLOCK12_SQL_EXPR + """ AS time_24 FROM t
"""


def dispatch_dates_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct MM/dd/yyyy dispatch date rewritten as M/d/yyyy."""
    texts = read_table(spark, data_dir, "trip_dispatch").select(
        F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", tm.unpadded_mdy("date_text").alias("date_unpadded"))


DISPATCH_DATES_UNPADDED_SQL = r"""
WITH t AS (SELECT DISTINCT date AS date_text FROM trip_dispatch),
p AS (SELECT date_text, CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4}')
                             THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS d FROM t)
SELECT date_text, CASE WHEN d IS NOT NULL
  THEN month(d)::VARCHAR || '/' || day(d)::VARCHAR || '/' || split_part(date_text, '/', 3) END AS date_unpadded
FROM p
"""


def repaired_dispatch_address(pu_address_1: str = "pu_address_1", pu_address: str = "pu_address"):
    """The cleaner address when it is not blank, else the row's own raw address,
    cut at the first ';'; null when the chosen text is null."""
    chosen = F.when(tx.is_blank(pu_address_1), F.col(pu_address)).otherwise(F.col(pu_address_1))
    return tx.first_segment(chosen, ";")


def dispatch_address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dispatch row with its repaired pickup address."""
    df = read_table(spark, data_dir, "trip_dispatch")
    return df.select("date", "time", "status", "source_file", "pu_address", "pu_address_1",
                     repaired_dispatch_address().alias("pickup_address"))


DISPATCH_ADDRESS_REPAIR_SQL = """
SELECT date, time, status, source_file, pu_address, pu_address_1,
  split_part(CASE WHEN pu_address_1 IS NULL OR trim(pu_address_1) = '' THEN pu_address
                  ELSE pu_address_1 END, ';', 1) AS pickup_address
FROM trip_dispatch
"""


def dispatch_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch trips per month and status, with the status's share of the month."""
    df = read_table(spark, data_dir, "trip_dispatch").select("date", "status")
    d = tm.parse_date("date", tm.MDY_PADDED)
    counts = (df.where(d.isNotNull())
              .groupBy(F.month(d).alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    return counts.withColumn(
        "share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("month")))


DISPATCH_STATUS_BY_MONTH_SQL = r"""
WITH g AS (
  SELECT month(try_strptime(date, '%m/%d/%Y'))::INT AS month, status, count(*) AS trip_count
  FROM trip_dispatch
  WHERE regexp_full_match(date, '\d{2}/\d{2}/\d{4}') AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
  GROUP BY ALL)
SELECT month, status, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY month) AS share FROM g
"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per feed and file: totals, distinct rows and largest copy count.

    Rows are first grouped on all their columns (map-side combined, so even a
    group of copies holding a third of the data is a handful of shuffled
    records), then the copy counts are summarised per file.
    """
    frames = []
    for feed in TRIP_FEEDS:
        df = read_table(spark, data_dir, feed)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(copies.groupBy("source_file").agg(
            F.sum("copies").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").alias("max_copies")).select(
            F.lit(feed).alias("feed"), "source_file", "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies"))
    return _union(frames)


DUPLICATE_TRIP_ROWS_SQL = """
WITH c AS (
  SELECT 'trip_coord' AS feed, source_file, count(*) AS copies FROM trip_coord
    GROUP BY date_time, lat, lon, base, source_file
  UNION ALL SELECT 'trip_zone', source_file, count(*) FROM trip_zone
    GROUP BY dispatching_base_num, pickup_date, affiliated_base_num, location_id, source_file
  UNION ALL SELECT 'trip_address', source_file, count(*) FROM trip_address
    GROUP BY date, time, pick_up_address, source_file
  UNION ALL SELECT 'trip_dispatch', source_file, count(*) FROM trip_dispatch
    GROUP BY date, time, pu_address, pu_address_1, status, source_file
)
SELECT feed, source_file, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows, max(copies) AS max_copies
FROM c GROUP BY feed, source_file
"""


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: rows, rows without a usable pickup time, rows without a location.

    Each feed is first counted per file, raw date text, clock validity and
    location flag (text checks only); dates are parsed on those few rows.
    """
    def summary(feed: str, df: DataFrame, date_text, layout, time_ok, bad_location) -> DataFrame:
        counts = df.groupBy("source_file", date_text.alias("_d"),
                            F.coalesce(time_ok, F.lit(False)).alias("_t"),
                            bad_location.alias("_l")).agg(F.count(F.lit(1)).alias("n"))
        usable = tm.parse_date("_d", layout).isNotNull() & F.col("_t")
        n = F.col("n")
        return counts.groupBy("source_file").agg(
            F.sum(n).alias("total_rows"),
            F.sum(F.when(usable, 0).otherwise(n)).alias("bad_time"),
            F.sum(F.when(F.col("_l"), n).otherwise(0)).alias("bad_location")).select(
            F.lit(feed).alias("feed"), "source_file", "total_rows", "bad_time", "bad_location")

    coord = read_table(spark, data_dir, "trip_coord")
    frames = [summary("trip_coord", coord, tm.date_part("date_time"), tm.MDY,
                      tm.time_part("date_time").rlike(tm.CLOCK24[0]),
                      F.col("lat").isNull() | F.col("lon").isNull())]

    zone = read_table(spark, data_dir, "trip_zone")
    listed = read_table(spark, data_dir, "zone_lookup").select(
        "location_id", F.lit(True).alias("_listed"))
    per_id = (zone.groupBy("source_file", "location_id",
                           tm.date_part("pickup_date").alias("_d"),
                           F.coalesce(tm.time_part("pickup_date").rlike(tm.CLOCK24_PADDED[0]),
                                      F.lit(False)).alias("_t"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_id = lookup_join(per_id, listed, "location_id", "left")
    usable = tm.parse_date("_d", tm.ISO_DATE).isNotNull() & F.col("_t")
    frames.append(per_id.groupBy("source_file").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(usable, 0).otherwise(F.col("n"))).alias("bad_time"),
        F.sum(F.when(F.col("_listed").isNull(), F.col("n")).otherwise(0)).alias("bad_location"))
        .select(F.lit("trip_zone").alias("feed"), "source_file", "total_rows", "bad_time",
                "bad_location"))

    address = read_table(spark, data_dir, "trip_address")
    frames.append(summary("trip_address", address, F.col("date"), tm.MDY,
                          F.col("time").rlike(tm.CLOCK12_HMS), tx.is_blank("pick_up_address")))

    dispatch = read_table(spark, data_dir, "trip_dispatch")
    frames.append(summary("trip_dispatch", dispatch, F.col("date"), tm.MDY_PADDED,
                          F.col("time").rlike(tm.CLOCK12_HM),
                          tx.is_blank("pu_address_1") & tx.is_blank("pu_address")))
    return _union(frames)


FEED_FILE_QUALITY_SQL = r"""
SELECT 'trip_coord' AS feed, source_file, count(*) AS total_rows,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date_time,
      '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND try_strptime(split_part(date_time, ' ', 1), '%m/%d/%Y') IS NOT NULL, false)) AS bad_time,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS bad_location
FROM trip_coord GROUP BY source_file
UNION ALL
SELECT 'trip_zone', source_file, count(*),
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(pickup_date,
      '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND try_strptime(split_part(pickup_date, ' ', 1), '%Y-%m-%d') IS NOT NULL, false)),
  count(*) FILTER (WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM zone_lookup))
FROM trip_zone GROUP BY source_file
UNION ALL
SELECT 'trip_address', source_file, count(*),
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
      AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
      AND regexp_full_match(time, '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)'), false)),
  count(*) FILTER (WHERE pick_up_address IS NULL OR trim(pick_up_address) = '')
FROM trip_address GROUP BY source_file
UNION ALL
SELECT 'trip_dispatch', source_file, count(*),
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '\d{2}/\d{2}/\d{4}')
      AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
      AND regexp_full_match(time, '(0?[1-9]|1[0-2]):[0-5]\d (AM|PM)'), false)),
  count(*) FILTER (WHERE (pu_address_1 IS NULL OR trim(pu_address_1) = '')
      AND (pu_address IS NULL OR trim(pu_address) = ''))
FROM trip_dispatch GROUP BY source_file
"""
