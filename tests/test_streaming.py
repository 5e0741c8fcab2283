"""The streaming daily count equals the batch count, across restarts and late files."""

from demandkit.plans.coord_reports import trips_per_day
from demandkit.streaming.daily_counts import current_counts, start_daily_counts


def test_stream_matches_batch_with_late_files_and_restart(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trip_coord.parquet")
    src = tmp_path / "incoming"
    files = [r[0] for r in trips.select("source_file").distinct().collect()]
    # Deliver the last months first; late rows then update dates already counted.
    files.sort(reverse=True)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, name in enumerate(files):
        trips.where(trips.source_file == name).write.parquet(str(src / f"part{i}"))
        # A fresh query each time stands for a restart from the same checkpoint.
        start_daily_counts(spark, str(src / "*"), out, ckpt).awaitTermination()
    got = sorted(map(tuple, current_counts(spark, out).collect()))
    want = sorted(map(tuple, trips_per_day(spark, sf001).collect()))
    assert got == want
