"""Grid-join reverse geocoding equals brute force; the cache refresh is idempotent."""

import math

from demandkit.operators.geo import EARTH_RADIUS_KM, reverse_geocode
from demandkit.plans import geocoding as geo


def brute_nearest(points, places, max_km):
    out = {}
    for lat, lon in points:
        best = None
        for pid, glat, glon in places:
            a = (math.sin(math.radians(glat - lat) / 2) ** 2 + math.cos(math.radians(lat))
                 * math.cos(math.radians(glat)) * math.sin(math.radians(glon - lon) / 2) ** 2)
            d = 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(a))
            if d <= max_km and (best is None or (round(d, 6), pid) < (round(best[1], 6), best[0])):
                best = (pid, d)
        out[(lat, lon)] = best[0] if best else None
    return out


def test_grid_matches_brute_force_everywhere(spark):
    # Points near the poles, the antimeridian and the equator, with places around them.
    points = [(89.99, 10.0), (89.99, -170.0), (-89.995, 0.0), (0.0, 179.99), (0.0, -179.99),
              (45.0, 0.0), (45.0, 0.05), (10.0, 10.0), (60.0, 179.995)]
    places = [(1, 89.995, 170.0), (2, -89.99, 90.0), (3, 0.0, -179.995), (4, 0.0, 179.98),
              (5, 45.0, 0.03), (6, 45.0, 0.03), (7, 10.02, 10.0), (8, 60.0, -179.998)]
    p = spark.createDataFrame(points, "lat double, lon double")
    g = spark.createDataFrame([(i, a, o, f"p{i}", "s", None, "X") for i, a, o in places],
                              "place_id long, lat double, lon double, name string, admin1 string, "
                              "admin2 string, cc string")
    got = {(r.lat, r.lon): r.place_id for r in reverse_geocode(p, g, 3.0).collect()}
    assert got == brute_nearest(points, [(i, a, o) for i, a, o in places], 3.0)


def test_refresh_twice_adds_nothing(spark, sf0001, tmp_path):
    cache = str(tmp_path / "cache")
    spark.read.parquet(f"{sf0001}/address_cache.parquet").write.parquet(cache)
    gaz = spark.read.parquet(f"{sf0001}/gazetteer.parquet")
    points = geo.trip_points(spark, sf0001)
    first = geo.cache_rows_to_add(points, spark.read.parquet(cache), gaz)
    n = first.count()
    assert n > 0
    geo.append_to_cache(first, cache)
    again = geo.cache_rows_to_add(points, spark.read.parquet(cache), gaz)
    assert again.count() == 0


def test_shortest_key_text(spark):
    from demandkit.functions import text as tx
    df = spark.createDataFrame([(40.75, -74.0), (40.6836, -73.9871), (0.0001, 0.0)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(
        tx.shortest_decimal_text("lat"), ).collect()]
    keys = [r[0] for r in df.select(tx.point_key("lat", "lon")).collect()]
    assert got == ["40.75", "40.6836", "0.0001"]
    assert keys == ["40.7500:-74.0000", "40.6836:-73.9871", "0.0001:0.0000"]
