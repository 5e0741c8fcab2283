"""Busy areas and the balanced map, against plain versions over the same trips."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from demandkit.operators.graph import component_roots
from demandkit.plans.areas import balanced_areas, busy_areas
from demandkit.sources.tables import read_table

SCHEMA = "lat double, lon double"
#: Points on borders and corners of the map and of cells, two off the map, and repeated ones.
EDGES = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (0.0, 0.0), (40.6457, -73.7792), (-0.00005, 0.00004), (40.002, -73.998),
         (40.0, -74.0), (90.1, 0.0), (0.0, -180.2), (None, 1.0), (1.0, None), (float("nan"), 1.0)] + [(40.0021, -73.9981)] * 40


def _units(rows):
    out = []
    for lat, lon in rows:
        if lat is None or lon is None or lat != lat or lon != lon:
            continue
        a, b = (int((Decimal(repr(x)) * 10_000).quantize(Decimal(1), ROUND_HALF_UP)) for x in (lat, lon))
        if abs(a) <= 900_000 and abs(b) <= 1_800_000:
            out.append((a, b))
    return out


def _busy(rows):
    cells = Counter((a // 20, b // 20) for a, b in _units(rows))
    busy = {c for c, n in cells.items() if n * len(cells) >= 2 * sum(cells.values())}
    areas, left = [], set(busy)
    while left:
        area, todo = set(), [left.pop()]
        while todo:
            c = todo.pop()
            area.add(c)
            near = {(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            todo += near
        areas.append(area)
    areas.sort(key=lambda area: (-sum(cells[c] for c in area), min(area)))
    return sorted((*c, cells[c], k + 1, sum(cells[x] for x in area)) for k, area in enumerate(areas) for c in area)


def _balanced(rows, parts):
    points, out = _units(rows), []

    def split(level, row, col, inside):
        if not inside:
            return
        if len(inside) * parts <= len(points) or level == 20:
            out.append((level, row, col, len(inside)))
            return
        halves = {}
        for a, b in inside:
            side = 2 ** (level + 1)
            key = min((a + 900_000) * side // 1_800_000, side - 1), min((b + 1_800_000) * side // 3_600_000, side - 1)
            halves.setdefault(key, []).append((a, b))
        for (r, c), some in halves.items():
            split(level + 1, r, c, some)

    split(0, 0, 0, points)
    return sorted(out)


def _trips(spark, folder):
    return EDGES if folder is None else [tuple(r) for r in read_table(spark, folder, "trip_coord").select("lat", "lon").collect()]


@pytest.mark.parametrize("name", [None, "odd", "sf0.001"])
def test_areas_equal_plain_versions(spark, data_root, name):
    rows = _trips(spark, name and f"{data_root}/{name}")
    trips = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, busy_areas(trips).collect())) == _busy(rows)
    got = balanced_areas(trips, 10).collect()
    assert sorted((r["level"], r["row_no"], r["col_no"], r["trip_count"]) for r in got) == _balanced(rows, 10)
    for r in got:
        assert r["north"] - r["south"] == 180 / 2 ** r["level"] and r["east"] - r["west"] == 360 / 2 ** r["level"]


def test_no_trips_no_areas(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert busy_areas(none).count() == balanced_areas(none).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    ring = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    got = dict(map(tuple, component_roots(spark.createDataFrame(chain + ring + [(200, 200), (300, 299)], "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(7)} | {299: 299, 300: 299}
