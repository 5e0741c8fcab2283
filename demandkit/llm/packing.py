"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Each document's ids are cut into full sequences and one remainder. The remainders are
counted by length class. A linear program chooses how often to use each pattern of
classes that fits a sequence: its columns are generated one at a time by a knapsack
over the current prices. The patterns are rounded down, what is left over is packed
first-fit, and the documents of each class, ranked, take the places that the patterns
offer. The program works on the histogram, so its size is the same for any corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.llm.storage import saved
from demandkit.llm.tokenizing import WordEncoder, process_wide, slices

SEQUENCE_LENGTH = 2048
#: Lengths are counted in classes of this many tokens, rounded up.
UNIT = 8
END_ID = 1

PIECES = T.StructType([
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("pieces", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])))])


def cut_tokens(text: Column, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH) -> Column:
    """A struct of the text's number of tokens, end id included, and its pieces of at most `length` tokens.

    Each piece has its start, its length and the crc32 of its ids (little-endian,
    unsigned, 32 bits). Null and empty texts consist of the end id alone.
    """

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = process_wide(WordEncoder, tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for some in slices(batch):
                for ids in encoder.encode(some):
                    ids += end
                    cuts = [(a, ids[4 * a:4 * (a + length)]) for a in range(0, len(ids) // 4, length)]
                    rows.append({"doc_tokens": len(ids) // 4, "pieces": [
                        {"start": a, "length": len(b) // 4, "ids_crc32": zlib.crc32(b)} for a, b in cuts]})
            yield pa.array(rows, pa.struct([("doc_tokens", pa.int64()), ("pieces", pa.list_(pa.struct(
                [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))]))

    return cut(text)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many of each class the most valuable filling of `room` holds (unbounded knapsack)."""
    price = np.full(room + 1, -1.0)
    price[sizes] = prices
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes[0]), room + 1):
        value = best[r - 1::-1] + price[1:r + 1]
        k = value.argmax()
        best[r], last[r] = (value[k], k + 1) if value[k] > best[r - 1] + 1e-12 else (best[r - 1], -1)
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[np.searchsorted(sizes, last[r])] += 1
            r -= last[r]
    return pattern


def solve_patterns(demand: dict[int, int], room: int, slack: float = 0.01) -> list[tuple[dict[int, int], int]]:
    """Patterns (class size -> pieces) and how often to use each, so that all pieces of `demand` are placed.

    demand counts pieces by size, at most `room` each. The program starts from
    patterns of one class and ends when no filling is worth more than 1 + slack
    sequences, which is when it uses at most that share more than the least possible.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], float)
    patterns = np.diag((room // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(patterns)), need / np.diag(patterns)
    while True:
        prices = inverse.sum(0)
        column = _best_pattern(prices, sizes, room)
        if prices @ column <= 1 + slack:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = ratio[out]
        used = np.maximum(used - amount * step, 0)
        used[out] = amount
        patterns[:, out] = column
        pivot = inverse[out] / step[out]
        inverse = inverse - np.outer(step, pivot)
        inverse[out] = pivot
    found, left = [], need.copy()
    for pattern, times in zip(patterns.T, used):
        fit = [left[i] // pattern[i] for i in np.flatnonzero(pattern)]
        if times := int(min([np.floor(times + 1e-6), *fit])):
            left -= times * pattern
            found.append((pattern, times))
    bins: list[tuple[int, Counter]] = []
    for i in np.argsort(-sizes):
        for _ in range(int(left[i])):
            size = int(sizes[i])
            k = next((k for k, (free, _) in enumerate(bins) if free >= size), len(bins))
            if k == len(bins):
                bins.append((room, Counter()))
            bins[k][1][size] += 1
            bins[k] = (bins[k][0] - size, bins[k][1])
    whole = [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, times) for p, times in found]
    return whole + [(dict(held), 1) for _, held in bins]


def _places(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """For each class of each pattern: (size, first rank, end rank, first sequence, pieces in each, first slot)."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in patterns:
        slot = 0
        for size, count in pattern.items():
            rows.append((size, taken[size], taken[size] + count * times, sequence, count, slot))
            taken[size] += count * times
            slot += count
        sequence += times
    return rows


def pack(pieces: DataFrame, room: int = SEQUENCE_LENGTH, unit: int = UNIT) -> DataFrame:
    """Give every row of pieces a sequence_id and its offset there, gapless from 0.

    pieces has a long column `length`, from 1 to room, which unit must divide; its
    other columns are kept. Rows may repeat; each is placed on its own. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    held = saved(pieces.select(
        F.struct("*").alias("row"), F.ceil(F.col("length") / unit).cast("long").alias("size"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "pieces")
    by_part = held.groupBy("size", "part").count()
    demand = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(solve_patterns(demand, room // unit)),
        "size long, first long, end long, sequence long, each long, slot long")
    before = by_part.select("size", "part", (F.sum("count").over(
        Window.partitionBy("size").orderBy("part")) - F.col("count")).alias("before"))
    ranked = (held.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("place")) - 1)
              .join(before, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    # places has a few rows for each length class, whatever the size of the corpus
    placed = ranked.join(F.broadcast(places), (ranked["size"] == places["size"])
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    nth = F.col("rank") - F.col("first")
    order = Window.partitionBy("sequence_id").orderBy("slot")
    return (placed.select("row", (F.col("sequence") + F.expr("(rank - first) div each")).alias("sequence_id"),
                          (F.col("slot") + nth % F.col("each")).alias("slot"))
            .withColumn("offset", F.sum("row.length").over(order) - F.col("row.length"))
            .select("row.*", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                     docs: DataFrame | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.

    docs, if given, takes the place of the documents table; tokenizer defaults to
    word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = docs.select("doc_id", cut_tokens(F.col("text"), tokenizer).alias("cut"))
    pieces = cut.select("doc_id", F.col("cut.doc_tokens"), F.inline("cut.pieces"))
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
