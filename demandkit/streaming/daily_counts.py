"""Running trip counts per pickup date over a stream of arriving feed files.

Files may arrive in any order and hold late rows for dates already counted,
so the counts are a stateful streaming aggregation in update mode with no
watermark: the state keeps one small row per calendar date, and every
micro-batch emits the new totals of the dates it touched. The sink writes each
micro-batch under its batch number (overwrite), and the current table is, per
date, the total from the latest batch that touched it. The checkpoint (in the
shared scratch folder unless given) holds the file log and the state, so a
restart after a stop neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import temporal as tm
from ..plans.coord_reports import TRIPS_PER_DAY_SQL
from ..session import new_scratch_path
from ..sources.tables import TRIP_COORD


def daily_count_updates(stream: DataFrame) -> DataFrame:
    """Streaming (date_text, trip_count) aggregate of coordinate rows.

    The state is keyed by the raw date text (a few hundred values), so no
    date is parsed per row; ``current_counts`` parses the texts. Rows without
    a time part are not counted, so a date seen only without times has 0.
    """
    return (stream.select(tm.date_part("date_time").alias("date_text"),
                          tm.time_part("date_time").isNotNull().alias("has_time"))
            .groupBy("date_text")
            .agg(F.count_if("has_time").alias("trip_count")))


def start_daily_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       source_format: str = "parquet", available_now: bool = True,
                       max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start the streaming count over files arriving in ``source``.

    ``source`` is a folder or a glob pattern of files; files that appear
    later under it are picked up by the next micro-batch. A batch takes all
    waiting files unless ``max_files_per_batch`` limits it.
    """
    reader = spark.readStream.format(source_format).schema(TRIP_COORD)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.load(source)
    updates = daily_count_updates(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only this query writes batch folders; a batch replayed after a stop
        # replaces the partial output of its own earlier attempt.
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per date, the total written by the latest batch that touched it.

    Date texts that do not parse (for example 'NA') are left out; texts
    naming the same day are added up.
    """
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("date_text").agg(F.max_by("trip_count", "batch").alias("n"))
    dated = latest.select(F.when(F.col("n") >= 0, tm.parse_date("date_text", tm.MDY))
                          .alias("pickup_date"), "n")
    return (dated.where(F.col("pickup_date").isNotNull())
            .groupBy("pickup_date").agg(F.sum("n").alias("trip_count")))


def streaming_trips_per_day(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the coordinate feed's files through the running daily count.

    Consumes every file available now, then returns the current counts.
    """
    out_dir = out_dir or new_scratch_path(spark, "trips-per-day")
    checkpoint = checkpoint or f"{out_dir}-checkpoint"
    source = f"{data_dir.rstrip('/')}/trip_coord.parquet*"
    query = start_daily_counts(spark, source, out_dir, checkpoint)
    query.awaitTermination()
    return current_counts(spark, out_dir)


# Once every file is consumed the running counts equal the batch count per date.
STREAMING_TRIPS_PER_DAY_SQL = TRIPS_PER_DAY_SQL
