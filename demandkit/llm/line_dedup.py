"""Boilerplate lines that many sites share.

For every distinct line a HyperLogLog sketch of its sites is built where the line is read
and merged by aggregation, so a line on a billion pages costs no more than its sketch.
Sketches settle most lines. Where the estimate lies near the threshold, the sites are
counted exactly. Lines on enough sites are then removed wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

MIN_SITES = 5
#: Estimates within this share of the threshold are counted exactly; sketches of 2**SKETCH_BITS cells err by far less.
NEAR = 0.3
SKETCH_BITS = 10


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """One row for each line with something on it, by its hash."""
    line = F.explode(F.split("text", "\n")).alias("line")
    return docs.select(*columns, line).where("trim(BOTH ' \t\r' FROM line) != ''").select(*columns, F.xxhash64("line").alias("line"))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (column line) of the lines found on min_sites or more different sites."""
    lines = _lines(docs.select("text", F.coalesce("site", F.lit("")).alias("site")), "site")
    sites = saved(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
                  .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    sure = sites.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = sites.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return sure.union(exact)


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """doc_id, text without the lines that min_sites or more sites share, and removed_lines, for each row of docs.

    docs has doc_id, site and text. Blank lines stay; a null site is a site of its own,
    and a null text stays null with nothing removed. Lines are equal if they have the
    same characters.
    """
    shared = saved(shared_lines(docs, min_sites), "shared-lines")
    hits = (_lines(docs.select("doc_id", "text"), "doc_id").join(shared, "line").groupBy("doc_id")
            .agg(F.collect_set("line").alias("hits")).withColumnRenamed("doc_id", "hit_id"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("hits", F.xxhash64(line)))
    return (docs.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.when(F.col("hits").isNull() | F.col("text").isNull(), 0)
                    .otherwise(F.size(lines) - F.size(kept)).cast("long").alias("removed_lines")))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_shared_lines(docs.select("doc_id", F.col("source").alias("site"), "text"))
