"""Table profiles: summary statistics, column inventory, frequencies, histograms.

All statistics are computed in one or two passes of partial aggregation.
Exact quartiles first find, from a sketch, a narrow range of values that must
hold each wanted rank; only the values in that range are then ordered, and the
values below it are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, columns: list[str], as_type: str) -> DataFrame:
    """(column, value) rows for the non-null values of ``columns``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(c).cast(as_type).alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column", "p.value")
            .where(F.col("value").isNotNull()))


#: Share of the ranks on either side of a quantile that its range spans, well above the sketch's error.
RANGE_SHARE, SKETCH_ACCURACY = 0.001, 10_000


def summaries(df: DataFrame, columns: list[str], probabilities: tuple[float, ...] = QUARTILES) -> Row:
    """One row with n, mean, std, min and max of each column, numbered by place, and near: values close to each quantile."""
    near = [min(1.0, max(0.0, p + d)) for p in probabilities for d in (-RANGE_SHARE, RANGE_SHARE)]
    return df.agg(*[x for i, v in enumerate(F.col(c).cast("double") for c in columns) for x in (
        F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
        F.max(v).alias(f"max{i}"), F.percentile_approx(v, near, SKETCH_ACCURACY).alias(f"near{i}"))]).first()


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: tuple[float, ...] = QUARTILES,
                    found: Row | None = None) -> DataFrame:
    """Linearly interpolated quantiles per column: position p*(n-1) of the
    ascending non-null values, between its two neighbours. Columns without a
    value have no row. ``found`` may pass what ``summaries`` returned."""
    value = {c: F.col(c).cast("double") for c in columns}
    found = found or summaries(df, columns, probabilities)
    ranges = []
    for i, c in enumerate(columns):
        n = found[f"n{i}"]
        for k, p in enumerate(probabilities if n else ()):
            low, high = found[f"near{i}"][2 * k:2 * k + 2]
            if n * RANGE_SHARE < 10:  # so few values that the neighbours could lie outside
                low, high = found[f"min{i}"], found[f"max{i}"]
            ranges.append((c, k, low, high, p * (n - 1)))
    spark = df.sparkSession
    if not ranges:
        return spark.createDataFrame([], "column string, " + ", ".join(f"q{i} double" for i in range(len(probabilities))))
    # values below a range are counted as null, which stands before all others
    inside = F.filter(F.array(*[F.when(value[c] <= high, F.struct(F.lit(i).alias("range"), F.when(value[c] >= low, value[c]).alias("value")))
                                for i, (c, _, low, high, _) in enumerate(ranges)]), lambda x: x.isNotNull())
    counts = df.select(F.inline(inside)).groupBy("range", "value").agg(F.count(F.lit(1)).alias("k"))
    # one row for each column and probability
    wanted = F.broadcast(spark.createDataFrame(
        [(i, c, k, position) for i, (c, k, _, _, position) in enumerate(ranges)],
        "range int, column string, nth int, position double"))
    running = (Window.partitionBy("range").orderBy(F.asc_nulls_first("value"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("upto", F.sum("k").over(running)).join(wanted, "range")
    at = lambda rank: F.max(F.when((F.col("upto") - F.col("k") <= rank) & (rank < F.col("upto")), F.col("value")))
    low, high = F.floor("position"), F.ceil("position")
    picked = ranked.groupBy("column", "nth", "position").agg(at(low).alias("low"), at(high).alias("high")).select(
        "column", "nth", (F.col("low") + (F.col("high") - F.col("low")) * (F.col("position") - low)).alias("q"))
    return picked.groupBy("column").agg(*[F.max(F.when(F.col("nth") == i, F.col("q"))).alias(f"q{i}")
                                          for i in range(len(probabilities))])


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column; an all-null column counts 0."""
    found = summaries(df, columns)
    rows = df.sparkSession.createDataFrame(
        [(c, *(found[f"{name}{i}"] for name in ("n", "mean", "std", "min", "max"))) for i, c in enumerate(columns)],
        "column string, count long, mean double, std double, min double, max double")
    q = exact_quantiles(df, columns, found=found)
    # ``q`` has one row per profiled column.
    return (rows.join(F.broadcast(q), "column", "left")
            .select("column", "count", "mean", "std", "min", F.col("q0").alias("q25"),
                    F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, SQL type name, present and missing counts of every column.

    One aggregation pass counts every column at once; the one-row result is
    turned into one row per column by a projection.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("non_null"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every non-null value of each column, ranked within the column."""
    freq = (_long_values(df, columns, "string").groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("frequency")))
    rank = F.row_number().over(Window.partitionBy("column")
                               .orderBy(F.desc("frequency"), F.asc("value")))
    return freq.withColumn("rank", rank.cast("int"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts over ``bins`` equal-width bins between the column's extremes.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the
    maximum; empty bins appear with 0. When every value is equal, bin 1
    holds all rows. The extremes are two scalars computed first.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    lo_all, hi_all = df.agg(F.min(v), F.max(v)).first()
    if lo_all is None:
        lo_all = hi_all = 0.0
    width = (hi_all - lo_all) / bins
    b = F.least(F.floor((v - F.lit(lo_all)) / F.lit(width)) + 1, F.lit(bins)) if width > 0 else F.lit(1)

    def edge(i):
        return F.lit(lo_all) + (i - 1) * F.lit(width)

    # Nudge values that rounding put one bin off back to the edges' definition.
    b = (F.when(F.lit(width > 0) & (v < edge(b)), b - 1)
         .when(F.lit(width > 0) & (b < bins) & (v >= edge(b + 1)), b + 1)
         .otherwise(b))
    counts = (df.where(F.col(col).isNotNull()).select(b.cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(lo_all) + (F.col("bin") - 1) * F.lit(width)
    hi = F.lit(lo_all) + F.col("bin") * F.lit(width)
    if width == 0:
        lo = hi = F.lit(float(lo_all))
    # ``counts`` has at most ``bins`` rows.
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", lo.cast("double").alias("lo"), hi.cast("double").alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def approx_quantiles(df: DataFrame, col: str, by: str,
                     probabilities: tuple[float, ...] = QUARTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per ``by`` group (rank error 1/accuracy).

    Each value returned occurs in its group. The sketch is a fixed-size
    summary merged across partitions, so a dominant group costs no more
    memory than a small one.
    """
    q = F.percentile_approx(col, list(probabilities), accuracy)
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
