"""Reproducible shuffles, splits and per-file samples of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import sample_exact, short_groups, shuffle_rows, split_rows
from ..sources.tables import read_table

DEFAULT_SEED = 42

#: Rows drawn per file of each feed.
SAMPLE_SIZES = {"trip_coord": 1000, "trip_zone": 6000, "trip_address": 276,
                "trip_dispatch": 276}


def shuffle_purchase_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The labelled purchases numbered 0..N-1 in a seeded random order."""
    return shuffle_rows(read_table(spark, data_dir, "purchase_train"), seed)


def slice_purchase_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, slices: int = 5) -> DataFrame:
    """The shuffled labelled purchases in slices of like size, each to be held out once.

    Slice s holds the positions from floor((s - 1) * N / slices) up to, not including, floor(s * N / slices).
    """
    rows = read_table(spark, data_dir, "purchase_train")
    n = F.lit(rows.count())
    # the smallest s whose end lies past the position
    number = F.expr(f"((row_idx + 1) * {slices} + _n - 1) div _n").cast("int")
    shuffled = shuffle_rows(rows, seed).withColumn("_n", n)
    return shuffled.select(number.alias("slice"), "row_idx", *rows.columns)


def split_purchases_holdout(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            fraction: float = 0.8) -> DataFrame:
    """The labelled purchases split into exactly floor(0.8 N) training rows and the rest.

    The order ignores the label, so the split is the one the spend models use.
    """
    df = read_table(spark, data_dir, "purchase_train")
    return split_rows(df, seed, fraction, hash_cols=[c for c in df.columns if c != "purchase"])


def sample_feed_files(spark: SparkSession, data_dir: str, feed: str, n: int | None = None,
                      seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(sample, short files): ``n`` rows per source file, and the files too short to sample."""
    df = read_table(spark, data_dir, feed)
    size = SAMPLE_SIZES[feed] if n is None else n
    return sample_exact(df, size, seed, "source_file"), short_groups(df, size, "source_file")


def sample_trip_files(spark: SparkSession, data_dir: str, n: int = 1000,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """A fixed-size seeded sample of every monthly coordinate file."""
    sample, _ = sample_feed_files(spark, data_dir, "trip_coord", n, seed)
    return sample
