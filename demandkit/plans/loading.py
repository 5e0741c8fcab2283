"""Typed loads of the trip feeds, with parsed pickup times and validity flags.

``load_coord_rows`` and ``load_zone_rows`` shape a feed table; the
``*_files`` variants first load a folder of delivered CSV files through
``load_feed_folder``, which declares the schema, matches columns by header
name, keeps each row's file name and loads every file exactly once across
reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import temporal as tm
from ..sources.feed_files import load_feed_folder, read_feed_folder_report
from ..sources.tables import SCHEMAS, TRIP_COORD, TRIP_FEEDS, TRIP_ZONE, read_table
from . import zone_reports


def load_coord_rows(df: DataFrame, excluded_files: tuple[str, ...] = ()) -> DataFrame:
    """Coordinate rows with pickup_ts, pickup_date and is_valid; nothing dropped or fixed."""
    if excluded_files:
        df = df.where(~F.col("source_file").isin(list(excluded_files)))
    p = tm.coord_pickup("date_time")
    out = df.select("source_file", "date_time", "lat", "lon", "base",
                    p["ts"].alias("pickup_ts"), p["date"].alias("pickup_date"))
    return out.withColumn("is_valid", F.col("pickup_ts").isNotNull() & F.col("lat").isNotNull()
                          & F.col("lon").isNotNull())


def load_coord_feed(spark: SparkSession, data_dir: str,
                    excluded_files: tuple[str, ...] = ()) -> DataFrame:
    """The coordinate feed as a typed table with parsed pickup times."""
    return load_coord_rows(read_table(spark, data_dir, "trip_coord"), excluded_files)


LOAD_COORD_FEED_SQL = r"""
SELECT source_file, date_time, lat, lon, base,
  CASE WHEN regexp_full_match(date_time, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
       THEN try_strptime(date_time, '%m/%d/%Y %H:%M:%S') END AS pickup_ts,
  CASE WHEN regexp_full_match(split_part(date_time, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}')
       THEN try_strptime(split_part(date_time, ' ', 1), '%m/%d/%Y')::DATE END AS pickup_date,
  coalesce(regexp_full_match(date_time, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
       AND try_strptime(date_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL, false)
       AND lat IS NOT NULL AND lon IS NOT NULL AS is_valid
FROM trip_coord
"""


def load_coord_files(spark: SparkSession, folder: str, target: str, checkpoint: str,
                     excluded_files: tuple[str, ...] = ()) -> DataFrame:
    """Load a folder of monthly coordinate CSV files (once each) and type it."""
    schema = T.StructType([f for f in TRIP_COORD.fields if f.name != "source_file"])
    loaded = load_feed_folder(spark, folder, schema, target, checkpoint, exclude=excluded_files)
    return load_coord_rows(loaded)


def load_zone_files(spark: SparkSession, folder: str, target: str, checkpoint: str) -> DataFrame:
    """Load a folder of zone-feed CSV files (once each) and type it."""
    schema = T.StructType([f for f in TRIP_ZONE.fields if f.name != "source_file"])
    loaded = load_feed_folder(spark, folder, schema, target, checkpoint)
    p = tm.zone_pickup("pickup_date")
    return loaded.withColumn("pickup_ts", p["ts"]).withColumn(
        "is_valid", F.col("pickup_ts").isNotNull() & F.col("location_id").isNotNull())


load_zone_feed = zone_reports.load_zone_feed


def mixed_feed_schema(further: tuple[str, ...] = ("vendor",)) -> T.StructType:
    """The columns of all trip feeds, after source_file and further text columns."""
    columns = {name: T.StringType() for name in ("source_file", *further)}
    columns |= {f.name: f.dataType for feed in TRIP_FEEDS for f in SCHEMAS[feed].fields}
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


def load_mixed_files(spark: SparkSession, folder: str, report_path: str,
                     further: tuple[str, ...] = ("vendor",)) -> DataFrame:
    """Every row of a folder of trip files of any layout, with columns matched by header name.

    Empty texts become null; all other values stay as delivered. Files that hold no
    header or no lines give no rows; the report written to report_path names them
    with the reason, and counts the rows of all others.
    """
    schema = mixed_feed_schema(further)
    rows, report = read_feed_folder_report(spark, folder, schema, file_col="delivered_file")
    report.write.mode("errorifexists").parquet(report_path)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else c for c in schema.names])
