"""Jobs that depend on when trips lie next to each other: service periods, double reports, daily summaries, streams."""

import os
from datetime import date, datetime, timedelta

import pytest
from conftest import assert_same_rows, rows_of, sql_rows

from demandkit.plans import service_periods
from demandkit.plans.double_reports import close_reports
from demandkit.plans.point_summaries import daily_summaries, distinct_points_by_week, points_between
from demandkit.plans.service_periods import BASE_ZONE_PERIODS_SQL, base_zone_periods, periods_by_gap
from demandkit.sources.tables import TRIP_ZONE, read_table
from demandkit.streaming.distinct_trips import start_distinct_rows, stream_trips_without_repeats


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_service_periods(spark, data_root, name):
    assert_same_rows(base_zone_periods(spark, f"{data_root}/{name}"), f"{data_root}/{name}", BASE_ZONE_PERIODS_SQL)


def test_partitions_of_periods_follow_the_number_of_trips(spark, sf0001, monkeypatch):
    monkeypatch.setattr(service_periods, "TRIPS_PER_PARTITION", 100)
    trips = read_table(spark, sf0001, "trip_zone").count()
    got = base_zone_periods(spark, sf0001)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert trips > 3000 and plan.count(f", {1 + trips // 100}\n") == 3
    assert rows_of(got) == sql_rows(sf0001, BASE_ZONE_PERIODS_SQL)


def test_periods_run_past_midnight_and_end_at_the_gap(spark):
    at = lambda text: datetime.fromisoformat(f"2015-01-{text}")
    times = ["01 22:30", "01 23:29", "02 00:28", "02 01:28", "02 02:27", "03 02:27"]
    rows = spark.createDataFrame([("B", 1, at(t), 2) for t in times], "base string, zone long, pickup_ts timestamp_ntz, n long")
    got = sorted((r["period_start"], r["period_end"], r["trip_count"]) for r in periods_by_gap(rows, ["base", "zone"]).collect())
    assert got == [(at("01 22:30"), at("02 00:28"), 6), (at("02 01:28"), at("02 02:27"), 4), (at("03 02:27"), at("03 02:27"), 2)]


def test_close_reports_equal_all_pairs(spark):
    start = datetime(2014, 7, 31, 23, 50)
    rows = [(s, p, start + timedelta(minutes=m)) for s, p, minutes in (
        ("a", "Dunmore", (0, 0, 7, 30)), ("b", "DUNMORE", (5, 6, 13, 36)), ("c", "dunmore", (2, 12, 24)), ("b", "Élan", (0,)), ("a", "élan", (5,)),
        ("a", "", (0,)), ("b", "", (0,))) for m in minutes] + [("a", None, start), ("b", "Dunmore", None)]
    counts = {}
    for s, p, t in rows:
        if p and t:
            counts[s, p.upper(), t] = counts.get((s, p.upper(), t), 0) + 1
    want = sorted((p, s, t, n, s2, t2, n2, (t2 - t) // timedelta(minutes=1)) for (s, p, t), n in counts.items()
                  for (s2, p2, t2), n2 in counts.items() if p == p2 and s < s2 and abs(t2 - t) <= timedelta(minutes=5))
    trips = spark.createDataFrame(rows, "source string, place_name string, pickup_ts timestamp_ntz")
    assert sorted(map(tuple, close_reports(trips).collect())) == want and len(want) > 5


def test_distinct_points_stay_near_the_exact_number(spark, sf001):
    exact = {d: (n, p) for d, n, p in sql_rows(sf001, r"""
        WITH t AS (SELECT try_strptime(split_part(date_time, ' ', 1), '%m/%d/%Y')::DATE AS day, round(lat, 4) AS lat, round(lon, 4) AS lon
                   FROM trip_coord WHERE lat IS NOT NULL AND lon IS NOT NULL),
        d AS (SELECT DISTINCT day FROM t WHERE day IS NOT NULL)
        SELECT d.day, count(*), count(DISTINCT (lat, lon)) FROM d JOIN t ON t.day BETWEEN d.day - 6 AND d.day GROUP BY 1""")}
    got = distinct_points_by_week(spark, sf001).collect()
    assert {r["last_date"]: r["trip_count"] for r in got} == {d: n for d, (n, _) in exact.items()}
    assert all(abs(r["distinct_points"] - exact[r["last_date"]][1]) <= 0.05 * exact[r["last_date"]][1] for r in got)
    summaries = daily_summaries(read_table(spark, sf001, "trip_coord"))
    [month] = points_between(summaries, date(2014, 6, 1), date(2014, 6, 30)).collect()
    [(n, p)] = sql_rows(sf001, """SELECT count(*), count(DISTINCT (round(lat, 4), round(lon, 4))) FROM trip_coord
                                  WHERE date_time LIKE '6/%/2014%' AND lat IS NOT NULL AND lon IS NOT NULL""")
    assert month["trip_count"] == n and abs(month["distinct_points"] - p) <= 0.05 * p
    assert tuple(points_between(summaries, date(1999, 1, 1), date(1999, 1, 2)).first()) == (0, 0)


def test_streamed_trips_are_stored_once(spark, data_root):
    got = rows_of(stream_trips_without_repeats(spark, f"{data_root}/odd"))
    assert got == sql_rows(f"{data_root}/odd", "SELECT DISTINCT * FROM trip_zone")


def test_copies_in_later_files_add_nothing(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    # made-up trips: null and 'null', case and spaces, and neighbouring values that read alike when joined
    first = [("b1", "x", None, 1, "f"), ("b1", "x", "null", 1, "f"), ("B1", "x", None, 1, "f"), ("b1 ", "x", None, 1, "f"), ("b", "1x", None, 1, "f")]
    later = [("b1", "x", None, 1, "f"), ("b1", "x", None, None, "f"), ("b1", "x", None, 1, "g")]
    for rows in (first + first[:2], later, first):
        spark.createDataFrame(rows, TRIP_ZONE).write.mode("append").parquet(source)
        start_distinct_rows(spark, source, TRIP_ZONE, out, checkpoint, max_files_per_batch=1).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == sorted({*first, *later}, key=repr)
    assert os.path.isdir(checkpoint)
