"""Each different trip stored once, while feed files stream in.

A copy may arrive at any distance from the first, so the rows seen are kept as state for
good, by a digest of all columns. The state lives in RocksDB: it grows with the number of
different trips but not in an executor's memory, and is dealt over the shuffle partitions.
The checkpoint holds the file log and the state, and the file sink records which batches
are complete, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import new_scratch_path
from ..sources.tables import TRIP_ZONE

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_copies(rows: DataFrame) -> DataFrame:
    """The rows without repeats, null equal to null and text compared exactly."""
    # each value with its length in front, so that no two different rows read the same
    texts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in (F.col(c).cast("string") for c in rows.columns)]
    return rows.withColumn("_row", F.sha2(F.concat(*texts).cast("binary"), 256)).dropDuplicates(["_row"]).drop("_row")


def start_distinct_rows(spark: SparkSession, source: str, schema: T.StructType, out_dir: str, checkpoint: str,
                        max_files_per_batch: int | None = None) -> StreamingQuery:
    """Write each different row of the files in ``source`` to ``out_dir``, and stop when all are read.

    Start again with the same folders to go on with files that have come since.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the settings it starts with
    try:
        return (first_copies(reader.parquet(source)).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir))
    finally:
        spark.conf.set(_STATE_STORE, before)


def stream_trips_without_repeats(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Stream the zone feed's files and store each different trip once."""
    out_dir = out_dir or new_scratch_path(spark, "distinct-trips")
    start_distinct_rows(spark, f"{data_dir.rstrip('/')}/trip_zone.parquet*", TRIP_ZONE, out_dir,
                        checkpoint or f"{out_dir}-checkpoint").awaitTermination()
    return spark.read.schema(TRIP_ZONE).parquet(out_dir)
