"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps,
with the columns of the documents table; the last one returns the packed pieces. Every
stage's result is written and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import exact_dedup, language_id, packing, quality_trees, simhash
from demandkit.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the quality trees."""
    model = quality_trees.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_trees.judge(F.col("text"), model)["kept"])


def keep_clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; all of them if none is labelled with its language."""
    dictionaries = language_id.build_dictionaries(docs)
    if not dictionaries:
        return docs
    return docs.where(language_id.identify(F.col("text"), dictionaries)["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; one without a doc_id only if none has one."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    numbered = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    # ids may repeat or be missing, so the row number tells documents apart
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(numbered.select(order.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id._row") == F.col("component_id._row")).select("doc_id._row")
    return numbered.join(first, "_row", "left_semi").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of the documents with its place in the packed sequences."""
    return packing.packed_documents(spark, data_dir, docs=docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_clear_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "stage")
    return docs
