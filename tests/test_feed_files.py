"""CSV feed folders are read by header name and loaded once per file."""

import csv
import os

import pytest
from pyspark.sql import types as T

from demandkit.plans.loading import load_coord_files
from demandkit.sources.feed_files import load_feed_folder, read_feed_folder, write_feed_csv
from demandkit.sources.tables import TRIP_COORD

SCHEMA = T.StructType([f for f in TRIP_COORD.fields if f.name != "source_file"])


def _write(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def _folder(tmp_path):
    d = tmp_path / "feed"
    d.mkdir()
    _write(d / "coord-raw-2014-04.csv", ["date_time", "lat", "lon", "base"],
           [["4/1/2014 0:11:00", "40.7", "-74.0", "B1"], ["4/1/2014", "", "", " b02"],
            ["4/1/2014 0:11:00", "40.7", "-74.0", "B1"]])
    # Columns in another order, a repeated header line and a bad number.
    _write(d / "coord-raw-2014-05.csv", ["base", "lon", "lat", "date_time"],
           [["B3", "-73.9", "40.8", "5/2/2014 13:00:00"], ["base", "lon", "lat", "date_time"],
            ["B4", "x", "40.9", "NA"]])
    _write(d / "skip-me.csv", ["date_time", "lat", "lon", "base"], [["1/1/2014 0:00:00", "1", "2", "Z"]])
    return str(d)


def test_columns_align_by_name(spark, tmp_path):
    folder = _folder(tmp_path)
    df = read_feed_folder(spark, folder, SCHEMA, exclude=("skip-me.csv",), file_col="source_file")
    got = sorted(map(tuple, df.collect()), key=repr)
    assert got == sorted([
        ("4/1/2014 0:11:00", 40.7, -74.0, "B1", "coord-raw-2014-04.csv"),
        ("4/1/2014", None, None, " b02", "coord-raw-2014-04.csv"),
        ("4/1/2014 0:11:00", 40.7, -74.0, "B1", "coord-raw-2014-04.csv"),
        ("5/2/2014 13:00:00", 40.8, -73.9, "B3", "coord-raw-2014-05.csv"),
        ("NA", 40.9, None, "B4", "coord-raw-2014-05.csv")], key=repr)


def test_files_load_once_across_reruns(spark, tmp_path):
    folder = _folder(tmp_path)
    target, ckpt = str(tmp_path / "loaded"), str(tmp_path / "ckpt")
    first = load_coord_files(spark, folder, target, ckpt, ("skip-me.csv",)).count()
    assert first == 5
    assert load_coord_files(spark, folder, target, ckpt, ("skip-me.csv",)).count() == 5
    _write(os.path.join(folder, "coord-raw-2014-06.csv"), ["date_time", "lat", "lon", "base"],
           [["6/1/2014 1:00:00", "40.1", "-73.1", "B9"]])
    df = load_coord_files(spark, folder, target, ckpt, ("skip-me.csv",))
    assert df.count() == 6
    assert df.where("is_valid").count() == 4


def test_unreadable_file_is_reported_not_fatal(spark, tmp_path):
    folder = _folder(tmp_path)
    # A file whose first line is data, not a header, cannot be aligned.
    _write(os.path.join(folder, "coord-raw-2014-07.csv"), ["7/1/2014 0:00:00", "40.1", "-73.1", "B1"],
           [["7/1/2014 1:00:00", "40.2", "-73.2", "B2"]])
    from demandkit.sources.feed_files import read_feed_folder_report
    rows, report = read_feed_folder_report(spark, folder, SCHEMA, exclude=("skip-me.csv",))
    by_file = {r.source_file: (r.lines, r.rows_loaded, r.has_header) for r in report.collect()}
    assert by_file["coord-raw-2014-07.csv"] == (2, 0, False)
    assert by_file["coord-raw-2014-05.csv"] == (2, 2, True)
    assert rows.count() == 5


def test_csv_round_trip_keeps_spaces_and_empty_text(spark, tmp_path):
    from demandkit.sources.feed_files import write_feed_csv
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    # Leading and trailing spaces, an empty text and a null must all survive.
    rows = [(" b03144", 1), ("", 2), (None, 3), ("x, y", None)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    write_feed_csv(df.coalesce(1), out)
    back = read_feed_folder(spark, out, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_zone_files_load_once(spark, tmp_path):
    from demandkit.plans.loading import load_zone_files
    d = tmp_path / "zone"
    d.mkdir()
    _write(d / "zone-raw-2015-q1.csv", ["dispatching_base_num", "pickup_date", "affiliated_base_num",
                                        "location_id"],
           [["B1", "2015-01-01 00:24:51", "B1", "83"], ["B2", "2015-01-01 25:00:00", "", "300"]])
    _write(d / "zone-raw-2015-q2.csv", ["location_id", "pickup_date", "dispatching_base_num",
                                        "affiliated_base_num"],
           [["", "2015-04-01 10:00:00", "B3", "B3"]])
    target, ckpt = str(tmp_path / "loaded"), str(tmp_path / "ckpt")
    df = load_zone_files(spark, str(d), target, ckpt)
    rows = {r.dispatching_base_num: (r.location_id, r.is_valid, r.source_file) for r in df.collect()}
    assert rows == {"B1": (83, True, "zone-raw-2015-q1.csv"), "B2": (300, False, "zone-raw-2015-q1.csv"),
                    "B3": (None, False, "zone-raw-2015-q2.csv")}
    assert load_zone_files(spark, str(d), target, ckpt).count() == 3


def test_further_columns_lose_no_rows(spark, tmp_path):
    folder = _folder(tmp_path)
    further = [f"more{i}" for i in range(10)]
    _write(os.path.join(folder, "coord-raw-2014-06.csv"), ["vendor", "date_time", "lat", "lon", "base"],
           [["V", "6/1/2014 1:00:00", "1.5", "2.5", "B6"]])
    _write(os.path.join(folder, "coord-raw-2014-07.csv"), [*further, "base", "date_time"],
           [[*further[1:], "x", "B7", "7/1/2014 1:00:00"]] * 2)
    rows = read_feed_folder(spark, folder, SCHEMA, exclude=("skip-me.csv",), file_col="source_file")
    got = sorted((tuple(r) for r in rows.collect() if r.base in ("B6", "B7")), key=repr)
    assert got == [("6/1/2014 1:00:00", 1.5, 2.5, "B6", "coord-raw-2014-06.csv")] + [
        ("7/1/2014 1:00:00", None, None, "B7", "coord-raw-2014-07.csv")] * 2
    assert rows.count() == 8
    loaded = load_coord_files(spark, folder, str(tmp_path / "t"), str(tmp_path / "c"), ("skip-me.csv",))
    assert loaded.count() == 8


def test_a_file_without_a_header_stops_the_load(spark, tmp_path):
    folder = _folder(tmp_path)
    _write(os.path.join(folder, "bare.csv"), ["8/1/2014 1:00:00", "1", "2", "B8"], [["8/1/2014 2:00:00", "1", "2", "B8"]])
    with pytest.raises(ValueError, match="bare.csv"):
        read_feed_folder(spark, folder, SCHEMA)


def test_mixed_layouts_load_into_one_table(spark, tmp_path):
    from demandkit.plans.loading import load_mixed_files
    d = tmp_path / "mixed"
    d.mkdir()
    _write(d / "a.csv", ["vendor", "base", "lat", "source_file"], [["V", " b1", "1.5", "a"], ["V", " b1", "1.5", "a"]])
    _write(d / "b.csv", ["location_id", "source_file", "pickup_date"], [["7", "b", "NA"], ["", "b", ""]])
    _write(d / "bare.csv", ["1", "2"], [["3", "4"]])
    (d / "empty.csv").write_text("")
    rows = load_mixed_files(spark, str(d), str(tmp_path / "report"))
    got = [(r.source_file, r.vendor, r.base, r.lat, r.location_id, r.pickup_date, r.status) for r in rows.collect()]
    assert sorted(got, key=repr) == sorted([("a", "V", " b1", 1.5, None, None, None)] * 2 + [
        ("b", None, None, None, 7, "NA", None), ("b", None, None, None, None, None, None)], key=repr)
    report = {r.delivered_file: (r.rows_loaded, r.reason) for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report == {"a.csv": (2, None), "b.csv": (2, None), "bare.csv": (0, "no header line"), "empty.csv": (0, "no lines")}


def test_values_with_line_breaks_quotes_and_backslashes_come_back(spark, tmp_path):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "note")])
    # made-up notes of the kinds that break a reader that goes line by line
    rows = [("a", "two\nlines"), ("b", "crlf\r\nline"), ("c", 'say "hi", then go'), ("d", "ends with \\"), ("e", '\\"'), ("f", "name,note"),
            ("g", "\n"), ("h", " spaced "), ("i", 'x\n"y"\n'), ("j", "plain")]
    by_hand, written = tmp_path / "by_hand", str(tmp_path / "written")
    by_hand.mkdir()
    _write(by_hand / "a.csv", ["note", "name"], [(note, name) for name, note in rows])
    assert sorted(map(tuple, read_feed_folder(spark, str(by_hand), schema).collect())) == rows
    write_feed_csv(spark.createDataFrame(rows, schema), written)
    assert sorted(map(tuple, read_feed_folder(spark, written, schema).collect())) == rows
    loaded = load_feed_folder(spark, str(by_hand), schema, str(tmp_path / "loaded"), str(tmp_path / "checkpoint"))
    assert sorted((r["name"], r["note"]) for r in loaded.collect()) == rows


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_split_unless_a_value_holds_a_line_break(spark, tmp_path, end):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "note")])
    rows = [(str(i), ['a "quoted", word', " spaced ", "plain", ""][i % 4]) for i in range(2000)]

    def read(folder, more):
        (tmp_path / folder).mkdir()
        with open(tmp_path / folder / "a.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=end).writerows([("name", "note"), *rows, *more])
        found = read_feed_folder(spark, str(tmp_path / folder), schema)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(((n, t or None) for n, t in [*rows, *more]), key=repr)
        return found.rdd.getNumPartitions()

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert read("lines", []) > 1
        assert read("breaks", [("x", "two\nlines")]) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
