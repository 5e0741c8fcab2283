"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Every fingerprint is compared with every other that can lie within the radius, by
numpy exclusive-or and bit counts on tiles of a few thousand fingerprints. Two facts
keep most tiles apart without losing a link. Fingerprints within the radius have
population counts that differ by no more than the radius. And of radius + 1 bands of
their bits, at least one is equal. So only fingerprints that share a band, and lie in
the same or neighbouring ranges of population counts, meet in a tile pair. Where very
many meet, they are dealt into parts, and each pair of parts is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.components import connected
from demandkit.llm.storage import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TILE = 2048
#: Fingerprints that meet in one comparison, about; more are split into parts that meet two at a time.
PART = 1 << 16


def _fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without a word."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(tokens)) - 1
    spans = zip(starts[:len(tokens) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The text's SimHash as a signed long.

    Words are split at ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; null and wordless texts give 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([_fingerprint(t.as_py(), words) for t in batch], np.uint64)
            yield pa.array(found.view(np.int64))

    return simhash(text)


def _tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in a and b of fingerprints within the radius. Both are sorted by population count."""
    ones_a, ones_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            low, high = ones_a[i], ones_a[min(i + TILE, len(a)) - 1]
            if ones_b[j] > high + radius or ones_b[min(j + TILE, len(b)) - 1] < low - radius:
                continue
            near = np.bitwise_count(a[i:i + TILE, None] ^ b[None, j:j + TILE]) <= radius
            x, y = np.nonzero(near)
            yield x + i, y + j


def _forest(inner: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all links within inner and between inner and guests."""
    by_ones = lambda fps: fps[np.argsort(np.bitwise_count(fps), kind="stable")]
    fps, outer = np.concatenate([by_ones(inner), by_ones(guests)]), len(inner)
    lead = np.arange(len(fps))

    def root(i: int) -> int:
        while lead[i] != i:
            lead[i] = lead[lead[i]]
            i = lead[i]
        return i

    left, right = [], []
    tiles = ((x, y + shift) for other, shift in ((fps[:outer], 0), (fps[outer:], outer))
             for x, y in _tile_links(fps[:outer], other, radius))
    for x, y in tiles:
        while (fresh := lead[x] != lead[y]).any():
            x, y = x[fresh], y[fresh]
            # one link for each y joins most of what the tile links, so few go through the loop
            chosen = np.full(len(fps), -1)
            chosen[y] = np.arange(len(y))
            chosen = chosen[chosen >= 0]
            for i, j in zip(x[chosen].tolist(), y[chosen].tolist()):
                a, b = root(i), root(j)
                if a != b:
                    lead[max(a, b)] = min(a, b)
                    left.append(i)
                    right.append(j)
            while (lead[lead] != lead).any():
                lead[:] = lead[lead]
    return fps[left], fps[right]


def near_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, part: int = PART) -> DataFrame:
    """Links (left, right) that connect all distinct longs `fp` within radius bits of each other.

    Links that follow from others of the same band are left out, so a large group of
    near copies gives about as many links as it has fingerprints. No task holds more
    than about twice `part` fingerprints at a time, whatever the size of such a group.
    """
    if not radius:  # distinct fingerprints differ somewhere
        return fingerprints.select(F.col("fp").alias("left"), F.col("fp").alias("right")).where("false")
    bands, width = radius + 1, -(-64 // (radius + 1))
    ones = F.bit_count("fp")
    cell = F.floor(ones / (radius + 1)).cast("int")

    @F.arrow_udf("array<struct<left: long, right: long>>")
    def compare(inner: pa.Array, guests: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(inner, guests):
            left, right = _forest(*(x.values.to_numpy().view(np.uint64) for x in (a, b)), radius)
            found.append([{"left": x, "right": y} for x, y in zip(left.view(np.int64).tolist(), right.view(np.int64).tolist())])
        return pa.array(found, pa.list_(pa.struct([("left", pa.int64()), ("right", pa.int64())])))

    banded = fingerprints.select("fp", cell.alias("cell"), F.posexplode(F.array(*[
        F.shiftrightunsigned("fp", k * width).bitwiseAND((1 << width) - 1) for k in range(bands)])).alias("band", "bits"))
    # a fingerprint is at home in its own range of population counts and a guest in the one below
    met = banded.select("fp", "band", "bits", F.explode(F.array(
        F.struct(F.col("cell"), F.lit(True).alias("home")),
        F.struct((F.col("cell") - 1).alias("cell"), F.lit(False).alias("home")))).alias("at")).select(
        "fp", "band", "bits", "at.*")
    key = ["band", "bits", "cell"]
    large = saved(met.groupBy(*key).count().where(F.col("count") > part)
                  .select(*key, F.ceil(F.col("count") / part).alias("parts")), "large-groups")
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1)))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1),
                        lambda k: F.struct(F.least(own, k).alias("a"), F.greatest(own, k).alias("b")))
    # the struct makes Spark spread the pairs of a large group over all tasks
    groups = (met.join(large, key, "left").select("fp", "home", *key, F.explode(pairs).alias("pair"))
              .groupBy(F.struct(*key, "pair").alias("meeting")).agg(
        F.collect_list(F.when(F.col("home"), F.col("fp"))).alias("inner"),
        F.collect_list(F.when(~F.col("home"), F.col("fp"))).alias("guests")))
    shared = groups.where((F.size("inner") > 0) & (F.size("inner") + F.size("guests") > 1))
    return shared.select(F.inline(compare("inner", "guests")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fp and component_id of every row of docs (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at most
    radius bits. Equal fingerprints are always linked, also those of texts without
    words. A row without a doc_id keeps its links but lends no id to its component.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected(near_links(distinct, radius))
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.select("fp", "root").join(smallest, "root"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
