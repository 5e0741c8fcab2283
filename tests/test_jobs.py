"""Batch jobs write their tables apart from the input and can be rerun."""

import pytest

from demandkit import jobs


def test_clean_feeds_writes_every_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    jobs.write_cleaned_feeds(spark, sf0001, out)
    unified = spark.read.parquet(f"{out}/unified_trips")
    parts = sum(spark.read.parquet(f"{out}/{n}").count() for n in
                ["clean_coord_feed", "clean_zone_feed", "clean_address_feed", "clean_dispatch_feed"])
    assert unified.count() == parts
    address = spark.read.parquet(f"{sf0001}/trip_address.parquet").count()
    kept = spark.read.parquet(f"{out}/clean_address_feed").count()
    assert kept + spark.read.parquet(f"{out}/unplaced_address_rows").count() == address


def test_samples_and_short_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "samples")
    jobs.write_feed_samples(spark, sf0001, out)
    coord = spark.read.parquet(f"{out}/trip_coord_sampled")
    short = {r.source_file for r in spark.read.parquet(f"{out}/trip_coord_short_files").collect()}
    sizes = dict(spark.read.parquet(f"{sf0001}/trip_coord.parquet").groupBy("source_file")
                 .count().collect())
    assert short == {f for f, n in sizes.items() if n < 1000}
    got = dict(coord.groupBy("source_file").count().collect())
    assert got == {f: 1000 for f, n in sizes.items() if n >= 1000}


def test_cache_refresh_is_idempotent(spark, sf0001, tmp_path):
    cache = str(tmp_path / "cache")
    first = jobs.refresh_cache(spark, sf0001, cache)
    assert first > 0
    assert jobs.refresh_cache(spark, sf0001, cache) == 0


def test_cache_refresh_resumes_after_a_stopped_run(spark, sf0001, tmp_path):
    # made up: what a run leaves behind that was stopped before it committed
    left = tmp_path / "cache" / "_temporary" / "0" / "task_1"
    left.mkdir(parents=True)
    (left / "part-00000.parquet").write_bytes(b"half a file")
    cache = str(tmp_path / "cache")
    first = jobs.refresh_cache(spark, sf0001, cache)
    assert first > 0
    assert jobs.refresh_cache(spark, sf0001, cache) == 0
    rows = spark.read.parquet(cache)
    assert rows.count() == rows.select("lat_lon").distinct().count() == first


def test_outputs_must_not_land_in_the_input(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.write_cleaned_feeds(spark, sf0001, f"{sf0001}/out")
