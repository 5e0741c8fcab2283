"""Demand forecasts cover every slot, learn from earlier weeks only, and beat repeating last week."""

import math
import os

import pytest
from pyspark.sql import functions as F

from demandkit.plans.forecasts import forecast_zone_demand


def _copy(spark, source, target, trips):
    spark.read.parquet(f"{source}/zone_lookup.parquet").write.parquet(os.path.join(target, "zone_lookup.parquet"))
    trips.write.parquet(os.path.join(target, "trip_zone.parquet"))
    return target


def test_forecast_beats_last_week_and_covers_all_slots(spark, sf001):
    rows = forecast_zone_demand(spark, sf001).collect()
    assert len(rows) == len({r[:3] for r in rows}) == 265 * 7 * 24
    trips = (spark.read.parquet(f"{sf001}/trip_zone.parquet").where("location_id <= 265")
             .groupBy("location_id", F.to_date("pickup_date").alias("day"), F.hour(F.to_timestamp("pickup_date")).alias("hour")).count())
    seen = {(r[0], r[1], r[2]): r[3] for r in trips.collect()}
    before = lambda r: seen.get((r.location_id, r.pickup_date.fromordinal(r.pickup_date.toordinal() - 7), r.hour), 0)
    error = lambda guess: math.sqrt(sum((guess(r) - r.trips) ** 2 for r in rows) / len(rows))
    assert all(r.trips == seen.get((r.location_id, r.pickup_date, r.hour), 0) for r in rows)
    assert error(lambda r: r.forecast) < error(before)
    assert min(r.forecast for r in rows) >= 0
    assert sum(r.forecast for r in rows) == pytest.approx(sum(map(before, rows)))


def test_forecast_ignores_the_target_week_and_takes_empty_feeds(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/trip_zone.parquet")
    last = trips.agg(F.max("pickup_date")).first()[0][:10]
    thinned = trips.where(F.col("pickup_date").startswith(last) | (F.to_date("pickup_date") < F.date_sub(F.lit(last), 6)))
    other = _copy(spark, sf0001, str(tmp_path / "thinned"), thinned)
    guesses = lambda folder: {r[:3]: pytest.approx(r.forecast) for r in forecast_zone_demand(spark, folder).collect()}
    full, less = guesses(sf0001), forecast_zone_demand(spark, other).collect()
    assert len(less) == len(full) and all(full[r[:3]] == r.forecast for r in less)
    assert forecast_zone_demand(spark, _copy(spark, sf0001, str(tmp_path / "empty"), trips.limit(0))).count() == 0
