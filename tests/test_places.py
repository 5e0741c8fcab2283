"""Place and state extraction against a direct implementation of the rule."""

import os
import re

import duckdb
import pytest

from demandkit.operators.places import attach_place_state, extract_place_state
from demandkit.plans import places as pl


def rule(address, vocabulary):
    """The extraction rule written plainly, one address at a time."""
    if address is None:
        return "", ""
    tokens = [t for t in re.split(r"[\s,]+", address) if t]
    kinds = {}
    for phrase, kind in vocabulary:
        kinds.setdefault(phrase.upper(), set()).add(kind)
    suffixes = {p for p, k in kinds.items() if "suffix" in k}
    matches = []
    for s in range(len(tokens)):
        for n in range(1, min(4, len(tokens) - s) + 1):
            nxt = tokens[s + n].upper() if s + n < len(tokens) else None
            if nxt in suffixes:
                continue
            for kind in kinds.get(" ".join(tokens[s:s + n]).upper(), ()):
                if kind in ("place", "state"):
                    matches.append((s + n - 1, n, s, kind, " ".join(tokens[s:s + n])))
    state = max((m for m in matches if m[3] == "state"), default=None)
    places = [m for m in matches if m[3] == "place"]
    if state and len(places) == 1 and places[0][2] == state[2] and places[0][1] == state[1]:
        return state[4], ""
    place = max((m for m in places if state is None or m[0] < state[2]), default=None)
    return (place[4] if place else ""), (state[4] if state else "")


VOCAB = [("BROOKLYN", "place"), ("BRONX", "place"), ("NEWARK", "place"),
         ("LONG ISLAND", "place"), ("LONG ISLAND CITY", "place"), ("JERSEY CITY", "place"),
         ("NEW YORK", "place"), ("NEW YORK", "state"), ("NY", "state"), ("NJ", "state"),
         ("ST", "suffix"), ("AVE", "suffix")]


def test_hand_examples(spark):
    rows = ["1 Main St Long Island City, NY", "2 Brooklyn Ave Newark, NJ", "3 Brooklyn Ave",
            "4 Main St New York", "5 Main St Bronx, New York", None, "", "  ,  ",
            "6  brooklyn,,ny"]
    df = spark.createDataFrame([(a,) for a in rows], "address string")
    vocab = spark.createDataFrame(VOCAB, "phrase string, kind string")
    got = {r[0]: (r[1], r[2]) for r in extract_place_state(df, "address", vocab).collect()}
    assert got["1 Main St Long Island City, NY"] == ("Long Island City", "NY")
    assert got["2 Brooklyn Ave Newark, NJ"] == ("Newark", "NJ")
    assert got["3 Brooklyn Ave"] == ("", "")
    assert got["4 Main St New York"] == ("New York", "")
    assert got["5 Main St Bronx, New York"] == ("Bronx", "New York")
    assert got[None] == ("", "") and got[""] == ("", "") and got["  ,  "] == ("", "")
    assert got["6  brooklyn,,ny"] == ("brooklyn", "ny")
    for a, want in got.items():
        assert rule(a, VOCAB) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_addresses_follow_the_rule(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    vocab = duckdb.sql(f"SELECT phrase, kind FROM '{d}/place_vocabulary.parquet'").fetchall()
    got = pl.extract_address_place_state(spark, d).collect()
    assert len(got) == len({r[0] for r in got})
    for r in got:
        assert (r.place_name, r.state_name) == rule(r.pick_up_address, vocab), r.pick_up_address


def test_kept_and_dropped_rows_cover_the_feed(spark, sf001):
    kept = pl.clean_address_feed(spark, sf001).count()
    dropped = pl.unplaced_address_rows(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/trip_address.parquet").count()
    assert kept + dropped == total


def test_coordinate_trips_are_never_dropped(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/trip_coord.parquet")
    out = pl.coord_trips_with_places(spark, odd_dir)
    base = trips.columns
    assert out.select(*base).distinct().exceptAll(trips.distinct()).count() == 0
    assert trips.exceptAll(out.select(*base)).count() == 0


def test_hot_address_split_path_matches_broadcast(spark):
    rows = [("9 Oak St, Newark, NJ",)] * 50 + [("1 Main St Bronx, NY",), (None,)]
    df = spark.createDataFrame(rows, "address string")
    vocab = spark.createDataFrame(VOCAB, "phrase string, kind string")
    a = sorted(attach_place_state(df, "address", vocab).collect(), key=repr)
    from demandkit.operators import joins
    old = joins.MAX_BROADCAST_ROWS
    joins.MAX_BROADCAST_ROWS = 0
    try:
        b = sorted(attach_place_state(df, "address", vocab).collect(), key=repr)
    finally:
        joins.MAX_BROADCAST_ROWS = old
    assert a == b and len(a) == 52


def test_forward_geocode_by_hand(spark):
    from demandkit.operators.geo import forward_geocode

    gazetteer = spark.createDataFrame([(7, "Dunmore", 1.0, 2.0, "NY", "US"), (3, "DUNMORE", 3.0, 4.0, "PA", "US"),
                                       (1, "Dunmore", 5.0, 6.0, "X", "GB")],
                                      "place_id long, name string, lat double, lon double, admin1 string, cc string")
    places = spark.createDataFrame([("dunmore ",), ("Nowhere",), (None,), ("",)], "place string")
    found = sorted(tuple(r) for r in forward_geocode(places, "place", gazetteer).collect())
    assert found == [("DUNMORE", 3, 3.0, 4.0, "PA"), ("NOWHERE", None, None, None, None)]
