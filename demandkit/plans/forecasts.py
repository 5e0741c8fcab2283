"""Forecasts of zone-feed demand, checked against a week held back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from .zone_reports import zone_counts, zones

#: Weeks before the target week that the forecast learns from.
HISTORY_WEEKS = 8


def forecast_zone_demand(spark: SparkSession, data_dir: str, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Actual and forecast trips per zone, date and hour of the last seven days of the zone feed.

    The forecast shares out as many trips as the week before had. A zone's share of a
    weekday and hour is half its own share over the last ``weeks`` weeks and half what
    its size and the general weekly rhythm suggest, which steadies rarely used zones.
    Trips without a listed zone or a valid time are left out; without trips there is
    no target week and no row.
    """
    listed = zones(spark, data_dir).select("location_id")
    counts = materialize(lookup_join(zone_counts(spark, data_dir), listed, "location_id", "inner"))
    last = counts.agg(F.max("pickup_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "location_id long, pickup_date date, hour int, trips long, forecast double")
    start = last - timedelta(days=6)
    slots = listed.withColumn("pickup_date", F.explode(F.sequence(F.lit(start), F.lit(last)))) \
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))

    # each earlier day is moved to the target date of the same weekday
    ago = F.datediff(F.lit(last), "pickup_date")
    learned = (counts.where((F.col("pickup_date") < F.lit(start)) & (ago < 7 * (weeks + 1)))
               .groupBy("location_id", F.date_sub(F.lit(last), (ago % 7).cast("int")).alias("pickup_date"), "hour")
               .agg(F.sum("n").alias("seen"), F.sum(F.when(ago < 14, F.col("n")).otherwise(0)).alias("recent")))
    keys = ["location_id", "pickup_date", "hour"]
    table = slots.join(learned, keys, "left").join(counts.withColumnRenamed("n", "trips"), keys, "left").fillna(0)
    # one row for each zone and hour of a week, whatever the number of trips
    total = lambda column, *by: F.sum(column).over(Window.partitionBy(*by))
    pooled = total("seen", "location_id") * total("seen", "pickup_date", "hour") / F.col("all")
    sized = table.withColumns({"all": total("seen"), "week": total("recent")})
    forecast = F.when(F.col("all") > 0, (F.col("seen") + pooled) / 2 * F.col("week") / F.col("all")).otherwise(0.0)
    return sized.select(*keys, "trips", forecast.alias("forecast"))
