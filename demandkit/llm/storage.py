"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from demandkit.session import new_scratch_path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder that spark.checkpoint.dir names; an error if it names none."""
    return new_scratch_path(spark, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet and read it back, so that later steps neither repeat it nor depend on an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As saved, but the files are removed at the end of the block. Save what is made from them before."""
    spark, path, schema = df.sparkSession, scratch_path(df.sparkSession, name), df.schema
    try:
        df.write.parquet(path)
        del df  # or free_shuffles would keep its shuffles during the block
        yield spark.read.schema(schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of steps that no table refers to any more.

    It does so when the driver collects garbage, by itself every half hour. Call this after
    a step that shuffled much was saved. Python must let go of the step's tables first.
    """
    gc.collect()
    time.sleep(1.5)  # Py4J tells the driver every second which of its objects Python has dropped
    spark.sparkContext._jvm.System.gc()
