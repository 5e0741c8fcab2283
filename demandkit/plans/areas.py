"""Where pickups are dense: connected busy areas, and a map divided by trips.

Both jobs count trips per small cell first, so that one pickup point with a tenth
of all trips costs one record for each task that reads it, and work on the cells
from then on. Cells are found in whole ten-thousandths of a degree, where no
rounding can move a point across a border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators.graph import component_roots
from ..operators.joins import lookup_join
from ..operators.ordering import number_rows
from ..session import materialize
from .coord_reports import coord_trips

#: Side of a cell of busy_pickup_areas in ten-thousandths of a degree.
CELL = 20
#: Smallest areas of balanced_pickup_areas: the map halved so many times.
DEEPEST = 20


def _units(col: str) -> Column:
    """A coordinate rounded to four decimals, in ten-thousandths of a degree."""
    return (F.round(col, tx.POINT_DECIMALS).cast("decimal(18,4)") * 10_000).cast("long")


def located_trips(trips: DataFrame) -> DataFrame:
    """lat and lon, in ten-thousandths of a degree, of the trips with a point on the map."""
    return (trips.select(_units("lat").alias("lat"), _units("lon").alias("lon"))
            .where("lat BETWEEN -900000 AND 900000 AND lon BETWEEN -1800000 AND 1800000"))


def busy_areas(trips: DataFrame, times_mean: int = 2) -> DataFrame:
    """Cells with at least ``times_mean`` times the trips of the mean cell, joined to areas.

    Busy cells that touch at a side or corner share an area. Areas are numbered by
    their trips, the largest first.
    """
    cell = lambda c: F.expr(f"({c} - pmod({c}, {CELL})) div {CELL}").alias(f"{c}_cell")
    cells = materialize(located_trips(trips).groupBy(cell("lat"), cell("lon")).agg(F.count(F.lit(1)).alias("trip_count")))
    n, total = cells.agg(F.count(F.lit(1)), F.sum("trip_count")).first()
    # one number for each cell that sorts by lat_cell, then lon_cell
    name = lambda lat, lon: (lat + 100_000) * 1_000_000 + lon + 200_000
    busy = materialize(cells.where(F.col("trip_count") * n >= times_mean * (total or 0))
                       .withColumn("cell", name(F.col("lat_cell"), F.col("lon_cell"))))
    # the other four neighbours see the cell as one of theirs
    around = F.array(*[name(F.col("lat_cell") + a, F.col("lon_cell") + b) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    links = busy.select("cell", F.explode(around).alias("other")).join(busy.select(F.col("cell").alias("other")), "other")
    roots = component_roots(links.select("cell", "other")).withColumnRenamed("node", "cell")
    placed = materialize(busy.join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell")))
    areas = placed.groupBy("root").agg(F.sum("trip_count").alias("area_trips"))
    numbered = number_rows(areas, F.desc("area_trips"), "root", index_col="area")
    return lookup_join(placed, numbered, "root", "inner").select("lat_cell", "lon_cell", "trip_count", "area", "area_trips")


def busy_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas where coordinate trips start at least twice as densely as in the mean cell."""
    return busy_areas(coord_trips(spark, data_dir))


def balanced_areas(trips: DataFrame, parts: int = 100) -> DataFrame:
    """Quarter the map until no area holds more than one of ``parts`` shares of the trips.

    Areas at level ``DEEPEST`` stay whole, however many trips they hold. Areas without
    trips are left out.
    """
    fine = lambda c, half: F.least(F.expr(f"(({c} + {half}) * {1 << DEEPEST}L) div {2 * half}"), F.lit((1 << DEEPEST) - 1))
    cells = materialize(located_trips(trips).groupBy(fine("lat", 900_000).alias("row"), fine("lon", 1_800_000).alias("col"))
                        .agg(F.count(F.lit(1)).alias("n")))
    total = cells.agg(F.sum("n")).first()[0] or 0
    levels = cells.select("row", "col", "n", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level"))
    at = lambda c, up=0: F.expr(f"shiftright({c}, {DEEPEST} - level + {up})")
    crowded = F.col("trip_count") * parts > total
    # fewer than `parts` areas of a level can be crowded, so this table stays small for any input
    split = materialize(levels.where(F.col("level") < DEEPEST).groupBy("level", at("row").alias("row_no"), at("col").alias("col_no"))
                        .agg(F.sum("n").alias("trip_count")).where(crowded))
    parents = split.select((F.col("level") + 1).alias("level"), F.col("row_no").alias("up_row"), F.col("col_no").alias("up_col"))
    whole_map = trips.sparkSession.range(1).selectExpr("0 AS level", "0L AS up_row", "0L AS up_col")
    inside = levels.withColumns({"up_row": at("row", 1), "up_col": at("col", 1)}).join(
        F.broadcast(parents.union(whole_map)), ["level", "up_row", "up_col"], "left_semi")
    areas = (inside.groupBy("level", at("row").alias("row_no"), at("col").alias("col_no")).agg(F.sum("n").alias("trip_count"))
             .where(~crowded | (F.col("level") == DEEPEST)))
    border = lambda c, more, whole: ((F.col(c) + more) * float(whole) / F.pow(F.lit(2.0), "level") - whole / 2)
    return areas.select("level", "row_no", "col_no", border("row_no", 0, 180).alias("south"), border("row_no", 1, 180).alias("north"),
                        border("col_no", 0, 360).alias("west"), border("col_no", 1, 360).alias("east"), "trip_count")


def balanced_pickup_areas(spark: SparkSession, data_dir: str, parts: int = 100) -> DataFrame:
    """The map in rectangles that each hold at most a hundredth of the coordinate trips."""
    return balanced_areas(coord_trips(spark, data_dir), parts)
