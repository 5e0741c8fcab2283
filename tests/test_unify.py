"""The unified trip table keeps every cleaned row; its reports add up."""

import pytest
from pyspark.sql import functions as F

from demandkit.functions import temporal as tm
from demandkit.plans import places


def test_reports_by_place_count_every_trip_with_its_place(spark, odd_dir):
    trips = places.clean_coord_feed(spark, odd_dir)
    by_place = {r[0]: r[1] for r in trips.groupBy("place_name").count().collect()}
    assert {r[0]: r[1] for r in places.distinct_trip_places(spark, odd_dir).collect()} == by_place
    months = trips.withColumn("month", F.month(tm.parse_date("date", tm.MDY))).where("month IS NOT NULL")
    want = sorted(map(tuple, months.groupBy("place_name", "state_name", "month").count().collect()), key=repr)
    assert sorted(map(tuple, places.trips_by_place_month(spark, odd_dir).collect()), key=repr) == want
