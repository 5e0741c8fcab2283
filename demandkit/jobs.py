"""Batch jobs that write their results, and a command line to run them.

    python -m demandkit.jobs clean-feeds   DATA_DIR OUT_DIR
    python -m demandkit.jobs deliver-trips DATA_DIR TABLE_DIR
    python -m demandkit.jobs sample-feeds  DATA_DIR OUT_DIR [--seed N]
    python -m demandkit.jobs refresh-cache DATA_DIR CACHE_DIR
    python -m demandkit.jobs validate      DATA_DIR OUT_DIR [--seed N]
    python -m demandkit.jobs score         DATA_DIR OUT_DIR [--seed N]

Outputs are Parquet folders below OUT_DIR, never inside the data folder read
as input. Existing outputs are never replaced: a job stops if a folder it
would write already exists, so use a new OUT_DIR for each run. Only deliver-trips
and refresh-cache add to what earlier runs have written. The session
must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from .plans import geocoding, places, sampling, spend_models, trip_table, unify, zone_reports
from .session import build_session, materialize
from .sources.tables import TRIP_FEEDS, read_table


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _check_apart(data_dir: str, out_dir: str) -> None:
    a, b = data_dir.rstrip("/") + "/", out_dir.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError("write outputs apart from the folder read as input")


def write_cleaned_feeds(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the four cleaned feeds, the rows cleaning drops, and the unified table."""
    _check_apart(data_dir, out_dir)
    # kept and dropped rows come from one place extraction for each feed
    by_address = materialize(places.address_places(spark, data_dir))
    by_dispatch = materialize(places.dispatch_places(spark, data_dir))
    tables = {
        "clean_coord_feed": places.clean_coord_feed(spark, data_dir),
        "clean_zone_feed": zone_reports.clean_zone_feed(spark, data_dir),
        "clean_address_feed": places.clean_address_feed(spark, data_dir, by_address),
        "clean_dispatch_feed": places.clean_dispatch_feed(spark, data_dir, by_dispatch),
        "unplaced_address_rows": places.unplaced_address_rows(spark, data_dir, by_address),
        "unplaced_dispatch_rows": places.unplaced_dispatch_rows(spark, data_dir, by_dispatch),
        "clean_address_cache": places.clean_address_cache_places(spark, data_dir),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(_out(out_dir, name))
    cleaned = {n: spark.read.parquet(_out(out_dir, n)) for n in tables}
    unify.unify_feeds(cleaned["clean_coord_feed"], cleaned["clean_zone_feed"],
                      cleaned["clean_address_feed"], cleaned["clean_dispatch_feed"]) \
        .write.mode("errorifexists").parquet(_out(out_dir, "unified_trips"))


def write_feed_samples(spark: SparkSession, data_dir: str, out_dir: str,
                       seed: int = sampling.DEFAULT_SEED) -> None:
    """Write a fixed-size sample of every file of every feed, one folder per file,
    and the list of files too short to sample."""
    _check_apart(data_dir, out_dir)
    for feed in TRIP_FEEDS:
        sample, short = sampling.sample_feed_files(spark, data_dir, feed, seed=seed)
        sample.write.mode("errorifexists").partitionBy("source_file").parquet(
            _out(out_dir, f"{feed}_sampled"))
        short.write.mode("errorifexists").parquet(_out(out_dir, f"{feed}_short_files"))


def refresh_cache(spark: SparkSession, data_dir: str, cache_dir: str) -> int:
    """Geocode the pickup points that the address cache lacks and append them to cache_dir.

    The cache is the data folder's ``address_cache`` table together with what
    earlier runs appended to cache_dir. A run after one that stopped halfway
    adds only what is still missing. Returns the number
    of rows appended; a rerun appends 0.
    """
    _check_apart(data_dir, cache_dir)
    cache = read_table(spark, data_dir, "address_cache").select("address", "lat_lon")
    try:
        cache = cache.union(spark.read.schema(cache.schema).parquet(cache_dir))
    except AnalysisException:
        pass  # nothing was appended yet
    rows = geocoding.cache_rows_to_add(geocoding.trip_points(spark, data_dir), cache,
                                       read_table(spark, data_dir, "gazetteer"))
    rows = materialize(rows)
    geocoding.append_to_cache(rows, cache_dir)
    return rows.count()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandkit.jobs")
    parser.add_argument("job", choices=["clean-feeds", "deliver-trips", "sample-feeds", "refresh-cache",
                                        "validate", "score"])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--seed", type=int, default=sampling.DEFAULT_SEED)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "clean-feeds":
        write_cleaned_feeds(spark, args.data_dir, args.out_dir)
    elif args.job == "deliver-trips":
        _check_apart(args.data_dir, args.out_dir)
        trip_table.deliver_trips(spark, args.data_dir, args.out_dir)
    elif args.job == "sample-feeds":
        write_feed_samples(spark, args.data_dir, args.out_dir, args.seed)
    elif args.job == "refresh-cache":
        print(refresh_cache(spark, args.data_dir, args.out_dir))
    elif args.job == "validate":
        _check_apart(args.data_dir, args.out_dir)
        spend_models.run_validation(spark, args.data_dir, args.out_dir, args.seed).show()
    else:
        _check_apart(args.data_dir, args.out_dir)
        spend_models.write_submission(spark, args.data_dir, _out(args.out_dir, "submission"),
                                      args.seed)


if __name__ == "__main__":
    main()
