"""Skew-aware equi-joins of a large table to a lookup table.

Every enrichment in the library is a left join of a fact table (trips,
purchases) to a table with few rows per key (zones, places, mean spend). The
fact side is heavily skewed: one pickup point, zone or customer may hold a
large share of all rows. ``lookup_join`` therefore

1. broadcasts the lookup side when its measured rows and bytes prove it
   small, so the fact side is never shuffled;
2. otherwise joins both sides in one shuffle, in which keys that hold at least
   ``hot_share`` of the fact rows (there are at most ``1 / hot_share`` of them)
   are dealt over ``HOT_PARTS`` partitions, with their lookup rows repeated in each;
3. deals fact rows with a null key, which match nothing, over partitions too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

#: Largest lookup table, in rows and in bytes, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: A key with at least this share of the fact rows is handled as hot.
HOT_SHARE = 0.005
#: Partitions over which the rows of one hot key are dealt.
HOT_PARTS = 64
#: Groups of keys that are counted first, to count only keys of large groups one by one.
KEY_GROUPS = 4096


def _null_key(on: Sequence[str]):
    cond = F.lit(False)
    for k in on:
        cond = cond | F.col(k).isNull()
    return cond


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a table, in one aggregation pass.

    Text and binary columns count their actual length; other columns their
    fixed width; each row adds a small header.
    """
    fixed, texts = 16, []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            texts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            fixed += 64
        else:
            fixed += 8
    text_bytes = F.sum(reduce(lambda a, b: a + b, texts)) if texts else F.lit(0)
    rows, text = df.agg(F.count(F.lit(1)), text_bytes).first()
    return int(rows), int(rows) * fixed + int(text or 0)


def hot_keys(fact: DataFrame, on: Sequence[str], hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys that hold at least ``hot_share`` of the fact rows.

    Rows are first counted by groups of keys. A hot key makes its group as large, so only
    the keys of such groups are counted one by one, and few rows are shuffled however many
    keys there are. The result has at most ``1 / hot_share`` rows.
    """
    keys = fact.select(*on)
    group = F.when(~_null_key(on), F.pmod(F.xxhash64(*on), F.lit(KEY_GROUPS)))
    sizes = keys.groupBy(group.alias("group")).count().collect()
    fewest = max(1.0, hot_share * sum(r["count"] for r in sizes))
    large = [r["group"] for r in sizes if r["group"] is not None and r["count"] >= fewest]
    counts = keys.where(group.isin(large)).groupBy(*on).count()
    return counts.where(F.col("count") >= F.lit(fewest)).select(*on)


def _dealt(df: DataFrame):
    """A number below HOT_PARTS for each row, the same when a task runs again.

    It comes from the row's values and its partition, not from its place there, which may
    change. Fractional numbers are left out, as their last digits may change too.
    """
    steady = [c for c, kind in df.dtypes if not any(k in kind for k in ("double", "float", "map", "variant"))]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *steady), F.lit(HOT_PARTS)).cast("int")


def lookup_join(fact: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                how: str = "left", *, max_broadcast_rows: int | None = None,
                hot_share: float | None = None, lookup_rows: int | None = None,
                lookup_bytes: int = 0) -> DataFrame:
    """Join ``fact`` to ``lookup`` on equal keys without a skewed shuffle.

    ``how`` is ``"left"`` (every fact row kept) or ``"inner"``. Null keys
    match nothing. A key repeated in ``lookup`` multiplies its fact rows, as
    in any equi-join. ``lookup_rows`` and ``lookup_bytes`` may pass proven
    bounds (for example those of the table a lookup was filtered from) to
    skip measuring. The output has the fact columns followed by the lookup's other
    columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    max_broadcast_rows = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    hot_share = HOT_SHARE if hot_share is None else hot_share
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    order = fact.columns + [c for c in lookup.columns if c not in keys]
    if lookup_rows is None:
        n, size = measure(lookup)
    else:
        n, size = lookup_rows, lookup_bytes
    if n <= max_broadcast_rows and size <= MAX_BROADCAST_BYTES:
        return fact.join(F.broadcast(lookup), keys, how).select(*order)

    hot = F.broadcast(materialize(hot_keys(fact, keys, hot_share)).withColumn("_hot", F.lit(True)))
    left = (fact.join(hot, keys, "left")
            .withColumn("_part", F.when(F.col("_hot") | _null_key(keys), _dealt(fact)).otherwise(0)).drop("_hot"))
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    right = lookup.join(hot, keys, "left").withColumn("_part", F.explode(every)).drop("_hot")
    return left.join(right, [*keys, "_part"], how).select(*order)
