"""Date and clock parsing on hand-built texts, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from demandkit.functions import temporal as tm
from demandkit.functions import text as tx


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock12_examples(spark):
    values = ["12:05:00 AM", "7:15 PM", "07:15 AM", "12:30 PM", "07:15 PM", "7:15:30 AM",
              " 7:15 PM ", "13:00 PM", "0:30 AM", "19:15", "7:15 pm", "7:5 PM", None]
    got = _one(spark, values, tm.clock12_hhmm)
    assert got == ["00:05", "19:15", "07:15", "12:30", "19:15", "07:15",
                   "19:15", None, None, None, None, None, None]


def test_every_minute_round_trips_through_12_hour_text(spark):
    texts, want = [], []
    for minute in range(24 * 60):
        h, m = divmod(minute, 60)
        h12 = h % 12 or 12
        texts.append(f"{h12}:{m:02d}:00 {'AM' if h < 12 else 'PM'}")
        want.append(f"{h:02d}:{m:02d}")
    assert _one(spark, texts, tm.clock12_hhmm) == want


def test_coordinate_date_time(spark):
    values = ["4/1/2014 0:11:00", "12/31/2014 23:59:59", "4/1/2014", "NA", "2/30/2014 1:00:00",
              "4/1/2014 24:00:00", "4/1/2014 7:5:00"]
    df = spark.createDataFrame([(v,) for v in values], "date_time string")
    p = tm.coord_pickup("date_time")
    rows = df.select(p["date"], p["ts"], p["has_time"]).collect()
    assert rows[0] == (dt.date(2014, 4, 1), dt.datetime(2014, 4, 1, 0, 11), True)
    assert rows[1] == (dt.date(2014, 12, 31), dt.datetime(2014, 12, 31, 23, 59, 59), True)
    assert rows[2] == (dt.date(2014, 4, 1), None, False)
    assert rows[3] == (None, None, False)
    assert rows[4] == (None, None, True)
    assert rows[5][1] is None and rows[6][1] is None


def test_timestamps_do_not_move_with_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["3/9/2014 2:30:00"], lambda c: tm.coord_pickup(c)["ts"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2014, 3, 9, 2, 30)]


def test_unpadded_dates_keep_the_year(spark):
    got = _one(spark, ["07/01/2014", "07/01/2020", "12/31/1999", "7/1/2014", "02/30/2014"],
               tm.unpadded_mdy)
    assert got == ["7/1/2014", "7/1/2020", "12/31/1999", None, None]


def test_24_hour_clock_to_minutes(spark):
    got = _one(spark, ["0:11:00", "17:05:59", "9:00:00", "24:00:00", "7:60:00", "7:5:00"],
               tm.clock24_hhmm)
    assert got == ["00:11", "17:05", "09:00", None, None, None]


def test_white_space_around_texts(spark):
    clocks = {"7:15 PM\n": "19:15", "\t12:05 AM ": "00:05", " 7:15:30 AM\r\n": "07:15", "7:15\nPM": None, "7:15 PM x": None}
    df = spark.createDataFrame([(c,) for c in clocks], "t string")
    assert dict(df.select("t", tm.clock12_hhmm("t")).collect()) == clocks
    # a line break after a complete text makes it another text
    times = spark.createDataFrame([("4/1/2014 0:11:00\n", "2015-01-01 00:11:00\n", "0:11:00\n", "4/1/2014\n")], "c string, z string, t string, d string")
    row = times.select(tm.coord_pickup("c")["ts"], tm.zone_pickup("z")["ts"], tm.clock24_hhmm("t"), tm.parse_date("d")).first()
    assert tuple(row) == (None,) * 4


def test_all_white_space_counts_as_blank(spark):
    df = spark.createDataFrame([("\t\n",), ("  \r",), ("",), (None,), (" x\n",)], "t string")
    assert [r[0] for r in df.select(tx.is_blank("t")).collect()] == [True] * 4 + [False]
    assert [r[0] for r in df.select(tx.normalize_base("t")).collect()][-1] == "X"
