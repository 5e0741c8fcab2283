"""Seeded shuffles, splits and samples are exact, complete and partition-independent."""

from pyspark.sql import functions as F

from demandkit.operators.ordering import (expand_copies, sample_exact, short_groups,
                                          shuffle_rows, split_rows)
from demandkit.plans import sampling


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_shuffle_numbers_every_row_once(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/purchase_train.parquet")
    out = sampling.shuffle_purchase_rows(spark, odd_dir)
    idx = sorted(r.row_idx for r in out.select("row_idx").collect())
    assert idx == list(range(src.count()))
    assert _rows(out.drop("row_idx")) == _rows(src)


def test_shuffle_does_not_depend_on_partitioning(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/purchase_train.parquet")
    a = _rows(shuffle_rows(src, 7))
    b = _rows(shuffle_rows(src.repartition(5), 7))
    c = _rows(shuffle_rows(src, 8))
    assert a == b and a != c


def test_split_sizes_are_exact(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/purchase_train.parquet")
    n = src.count()
    out = sampling.split_purchases_holdout(spark, odd_dir)
    counts = dict(out.groupBy("part").count().collect())
    assert counts["train"] == int(0.8 * n) and counts["holdout"] == n - int(0.8 * n)
    assert _rows(out.drop("part")) == _rows(src)


def test_split_of_many_copies(spark):
    # Ten identical rows and one other: copies may land in both parts.
    df = spark.createDataFrame([(1, "a")] * 10 + [(2, "b")], "k int, v string")
    out = split_rows(df, 3, 0.5)
    counts = dict(out.groupBy("part").count().collect())
    assert counts == {"train": 5, "holdout": 6}


def test_sample_is_exact_per_file_and_skips_short_files(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trip_coord.parquet")
    out = sample_exact(trips, 1000, 11, "source_file")
    per_file = dict(out.groupBy("source_file").count().collect())
    assert set(per_file.values()) == {1000}
    assert out.exceptAll(trips).count() == 0
    assert _rows(out) == _rows(sample_exact(trips.repartition(3), 1000, 11, "source_file"))
    sizes = dict(trips.groupBy("source_file").count().collect())
    big = max(sizes.values())
    assert sample_exact(trips, big + 1, 11, "source_file").count() == 0
    assert short_groups(trips, big + 1, "source_file").count() == len(sizes)


def test_expand_spreads_large_copy_counts(spark):
    df = spark.createDataFrame([(1, 250_001), (2, 3), (3, 0)], "k int, c long")
    out = expand_copies(df, "c", chunk=100_000)
    stats = {r.k: (r.n, r.lo, r.hi, r.d) for r in out.groupBy("k").agg(
        F.count("*").alias("n"), F.min("_k").alias("lo"), F.max("_k").alias("hi"),
        F.countDistinct("_k").alias("d")).collect()}
    assert stats == {1: (250_001, 0, 250_000, 250_001), 2: (3, 0, 2, 3)}
