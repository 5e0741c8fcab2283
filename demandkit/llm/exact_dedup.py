"""Exact duplicates by deterministic block naming.

Each normalised text is cut into blocks of fixed size. Sorting the distinct blocks gives
each an integer name. Then adjacent names are paired, the distinct pairs are named in the
same way, and so on until every document has a single name. Two documents get the same
name only if their texts are equal, however long they are: names stand for contents, and
no hash decides.

Blocks travel once, combined where they are read, so copies cost nothing further on. They
are sorted by a 128-bit key, and each key is checked to stand for a single content; if it
ever did not, the blocks would be sorted again by other keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

BLOCK_BYTES = 8192


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and other letters as they are; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _blocks(text: Column, size: int) -> Column:
    """The text's bytes in blocks of `size`; an empty text has one empty block."""
    raw = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(raw) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")),
                       lambda k: F.substring(raw, (k * size + 1).cast("int"), F.lit(size)))


def _key(block: Column, seed: int, bits: int) -> Column:
    """Two longs that sort blocks. bits below 64 shorten them."""
    return F.struct(*(F.shiftrightunsigned(F.xxhash64(F.lit(seed + i), block), 64 - bits).alias(n)
                      for i, n in enumerate("xy")))


def _named(distinct: DataFrame, level: int, *by: str) -> DataFrame:
    """Give each row an integer that no other row has on this or another level: its place in the order of the columns `by`."""
    # the upper bits of `at` number the sorted partitions, the lower 33 the rows within each
    ordered = saved(distinct.orderBy(*by).withColumn("at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("at", 33)
    counts = ordered.groupBy(part.alias("part")).count()
    earlier = counts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("earlier"))
    place = F.col("earlier") + F.col("at").bitwiseAND((1 << 33) - 1)
    return (ordered.join(F.broadcast(earlier), part == F.col("part"))
            .select(*distinct.columns, (F.shiftleft(place, 6) + level).alias("name")))


def name_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """Columns row, id, text_sha256 and name, one row for each row of docs; equal texts share a name.

    `row` tells apart rows that repeat an id. Null texts count as empty. Other columns
    are not read.
    """
    text = normalised(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    seed = 0
    while True:
        blocks = texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
        contents = (blocks.groupBy(_key(F.col("block"), seed, key_bits).alias("key"))
                    .agg(F.min("block").alias("least"), F.max("block").alias("most")))
        keys = saved(contents.select("key", (F.col("least") != F.col("most")).alias("mixed")), "keys")
        if keys.where("mixed").isEmpty():
            break
        seed, key_bits = seed + 2, 64
    names = _named(keys.select("key"), 0, "key")
    rows = saved(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes), lambda b: _key(b, seed, key_bits)).alias("keys")), "rows")
    parts = rows.select("row", F.posexplode("keys").alias("place", "key"), F.size("keys").alias("left"))
    parts = saved(parts.join(names, "key").select("row", "place", "left", "name"), "parts")
    done = parts.where("left = 1").select("row", "name")
    level = 1
    while not (parts := parts.where("left > 1")).isEmpty():
        side = lambda k: F.max(F.when(F.col("place") % 2 == k, F.col("name")))
        pairs = parts.groupBy("row", F.expr("place div 2").alias("place"), F.ceil(F.col("left") / 2).alias("left")).agg(
            side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b"))
        pairs = saved(pairs, "pairs")
        names = _named(saved(pairs.select("a", "b").distinct(), "distinct-pairs"), level, "a", "b")
        parts = saved(pairs.join(names, ["a", "b"]).select("row", "place", "left", "name"), "parts")
        done = done.union(parts.where("left = 1").select("row", "name"))
        level += 1
    return rows.select("row", "id", "text_sha256").join(done, "row")


def exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row for each row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    Of the rows with equal texts the one with the largest doc_id stays; of rows that
    also share the doc_id, one stays. Options are those of name_texts.
    """
    named = saved(name_texts(docs, **options), "named")
    groups = named.groupBy("name").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, "name").select(
        F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that exact_duplicates keeps, with all their columns."""
    verdicts = saved(exact_duplicates(docs), "verdicts")
    kept = verdicts.groupBy("doc_id", "text_sha256").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    digest = F.sha2(normalised(docs["text"]).cast("binary"), 256)
    chosen = lambda some: docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]) & (digest == some["text_sha256"]), "left_semi")
    once = chosen(kept.where("kept AND rows = 1"))
    repeated = kept.where("kept AND rows > 1")
    if repeated.isEmpty():
        return once
    several = chosen(repeated)
    columns = several.columns
    one = several.groupBy(F.col("doc_id").alias("_id"), F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("_text")).agg(
        F.first(F.struct(*(F.col(f"`{c}`") for c in columns))).alias("_row"))
    return once.union(one.select("_row.*"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
