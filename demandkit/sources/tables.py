"""Declared schemas of the input tables and a reader for a folder of them.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Schemas are declared, never inferred, so a file with a drifted layout
fails at the scan instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASE_TRAIN = _schema(
    ("user_id", L), ("product_id", S), ("gender", S), ("age", S),
    ("occupation", I), ("city_category", S), ("stay_in_current_city_years", S),
    ("marital_status", I), ("product_category_1", I), ("product_category_2", I),
    ("product_category_3", I), ("purchase", L))

PURCHASE_TEST = T.StructType(PURCHASE_TRAIN.fields[:-1])

TRIP_COORD = _schema(("date_time", S), ("lat", D), ("lon", D), ("base", S),
                     ("source_file", S))

TRIP_ZONE = _schema(("dispatching_base_num", S), ("pickup_date", S),
                    ("affiliated_base_num", S), ("location_id", L),
                    ("source_file", S))

TRIP_ADDRESS = _schema(("date", S), ("time", S), ("pick_up_address", S),
                       ("source_file", S))

TRIP_DISPATCH = _schema(("date", S), ("time", S), ("pu_address", S),
                        ("pu_address_1", S), ("status", S), ("source_file", S))

ADDRESS_CACHE = _schema(("address", S), ("lat_lon", S))

ZONE_LOOKUP = _schema(("location_id", L), ("borough", S), ("zone", S),
                      ("service_zone", S))

GAZETTEER = _schema(("place_id", L), ("lat", D), ("lon", D), ("name", S),
                    ("admin1", S), ("admin2", S), ("cc", S))

PLACE_VOCABULARY = _schema(("phrase", S), ("kind", S))

SCHEMAS: dict[str, T.StructType] = {
    "purchase_train": PURCHASE_TRAIN,
    "purchase_test": PURCHASE_TEST,
    "trip_coord": TRIP_COORD,
    "trip_zone": TRIP_ZONE,
    "trip_address": TRIP_ADDRESS,
    "trip_dispatch": TRIP_DISPATCH,
    "address_cache": ADDRESS_CACHE,
    "zone_lookup": ZONE_LOOKUP,
    "gazetteer": GAZETTEER,
    "place_vocabulary": PLACE_VOCABULARY,
}

#: The four trip feeds, by table name.
TRIP_FEEDS = ("trip_coord", "trip_zone", "trip_address", "trip_dispatch")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes when the files of a table are replaced."""
    files = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first())
