"""Reverse and forward geocoding against a gazetteer of places.

Reverse geocoding finds, for each distinct pickup point, the nearest
gazetteer place within ``max_km`` by great-circle (haversine) distance. It is
a grid join, not a cross product: latitude is cut into bands of height
``max_km`` and each band into longitude cells wide enough that any place
within ``max_km`` of a point lies in the point's cell or a neighbour (cells
widen towards the poles and wrap at the antimeridian). Every gazetteer place
is copied into the 3 x 3 neighbourhood of cells around it, and points are
equi-joined to those copies on (band, cell), so each point only meets the
places near it. The bound is exact: from the haversine formula, a distance
of at most D needs hav(dlon) <= hav(D/R) / (cos lat1 cos lat2), and the
cell width uses the smallest cosine over the three bands concerned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from .joins import lookup_join

#: Mean earth radius, in km, of the spherical distance.
EARTH_RADIUS_KM = 6371.0
#: Distances equal after rounding to this many decimals (in km) are ties.
TIE_DECIMALS = 6


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius ``EARTH_RADIUS_KM``."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


class Grid:
    """Latitude bands and longitude cells sized for a search radius."""

    def __init__(self, max_km: float):
        self.max_km = max_km
        self.band_deg = math.degrees(max_km / EARTH_RADIUS_KM)
        self.sin_half = math.sin(max_km / (2 * EARTH_RADIUS_KM))

    def band(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.band_deg)).cast("long")

    def cells_in_band(self, band: Column) -> Column:
        lo = F.lit(-90.0) + (band - 1) * F.lit(self.band_deg)
        hi = F.lit(-90.0) + (band + 2) * F.lit(self.band_deg)
        worst = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
        c_min = F.cos(F.radians(worst))
        ratio = F.when(c_min > 0, F.lit(self.sin_half) / c_min).otherwise(F.lit(2.0))
        need = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0))))
        return F.when(ratio >= 1, F.lit(1)).otherwise(
            F.greatest(F.lit(1), F.floor(F.lit(360.0) / need))).cast("long")

    def cell(self, lon: Column, band: Column) -> Column:
        n = self.cells_in_band(band)
        width = F.lit(360.0) / n
        return F.pmod(F.floor((lon + F.lit(180.0)) / width).cast("long"), n)

    def neighbourhood(self, places: DataFrame, lat: str, lon: str) -> DataFrame:
        """Copy each place into the (band, cell) keys of the 3 x 3 cells around it."""
        steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
        out = places.withColumn("_step", F.explode(steps))
        out = out.withColumn("_band", self.band(F.col(lat)) + F.col("_step")).drop("_step")
        out = out.withColumn("_n", self.cells_in_band(F.col("_band")))
        out = out.withColumn("_c", self.cell(F.col(lon), F.col("_band")))
        out = out.withColumn("_cell", F.explode(F.array_distinct(F.array(
            *[F.pmod(F.col("_c") + d, F.col("_n")) for d in (-1, 0, 1)]))))
        return out.drop("_n", "_c")


def reverse_geocode(points: DataFrame, gazetteer: DataFrame, max_km: float = 3.0) -> DataFrame:
    """Nearest gazetteer place within ``max_km`` of each distinct (lat, lon) point.

    Output: lat, lon, place_id, name, admin1, address, distance_km; the place
    columns are null when no place is close enough. ``address`` joins name,
    admin2, admin1 and cc with ', ', skipping nulls.

    The distinct points are left-joined to the broadcast cell copies of the
    places, which keeps the points' hash partitioning, so picking the nearest
    place per point needs no further shuffle. Candidates are ranked by their
    distance in millionths of a km, then by place id.
    """
    grid = Grid(max_km)
    pts = points.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    keyed = pts.withColumns({"_band": grid.band(F.col("lat"))}).withColumn(
        "_cell", grid.cell(F.col("lon"), F.col("_band")))
    cells = grid.neighbourhood(gazetteer.select(
        "place_id", F.col("lat").alias("_glat"), F.col("lon").alias("_glon")), "_glat", "_glon")
    cand = lookup_join(keyed, cells, ["_band", "_cell"], "left")
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("_glat"), F.col("_glon"))
    cand = cand.select("lat", "lon", "place_id", dist.alias("_d"))
    rank = F.when(F.col("_d") <= F.lit(max_km), F.struct(F.round("_d", TIE_DECIMALS), "place_id"))
    nearest = cand.groupBy("lat", "lon").agg(F.min_by("place_id", rank).alias("place_id"),
                                              F.min_by("_d", rank).alias("distance_km"))
    names = gazetteer.select("place_id", "name", "admin1",
                             F.concat_ws(", ", "name", "admin2", "admin1", "cc").alias("address"))
    out = lookup_join(nearest, names, "place_id", "left")
    return out.select("lat", "lon", "place_id", "name", "admin1", "address", "distance_km")


def forward_geocode(places: DataFrame, col: str, gazetteer: DataFrame,
                    country: str | None = "US") -> DataFrame:
    """Coordinates of the gazetteer place named like each distinct value of ``col``.

    Names are compared upper-cased with white space collapsed; among several
    gazetteer places of one name the smallest place_id wins. Output:
    place_key, place_id, lat, lon, admin1 (nulls when nothing matches).
    """
    keys = (places.where(F.col(col).isNotNull() & (F.col(col) != ""))
            .select(tx.normalize_name(col).alias("place_key")).distinct())
    g = gazetteer if country is None else gazetteer.where(F.col("cc") == country)
    by_name = (g.groupBy(tx.normalize_name("name").alias("place_key"))
               .agg(F.min_by(F.struct("place_id", "lat", "lon", "admin1"), F.col("place_id"))
                    .alias("_g")))
    matched = lookup_join(keys, by_name, "place_key", "left")
    return matched.select("place_key", "_g.place_id", "_g.lat", "_g.lon", "_g.admin1")
