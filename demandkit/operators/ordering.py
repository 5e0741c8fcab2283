"""Seeded row order: exact shuffles, exact splits and exact per-group samples.

Spark's ``sample`` and ``randomSplit`` give approximate sizes and depend on
partitioning, and a global ``row_number`` sends every row through one task.
Here a row's place in the order comes from its content only, so results are
the same for the same seed and input on any cluster:

1. each row gets ``h = xxhash64(seed, row)``; the top bits of ``h`` form an
   ordered bucket, and a running sum over the small bucket-count table gives
   every bucket its offset. Counting needs no shuffle of the rows;
2. identical rows are collapsed into one distinct row with a copy count
   (map-side combined, so a group of copies holding a third of the table
   costs a few records per map task). A sample first drops the buckets that
   it can't reach, so only rows near the chosen ones are shuffled;
3. a window inside each bucket (buckets are spread evenly by the hash)
   gives every distinct row the number of rows ordered before it;
4. copies are expanded again into positions ``start .. start + copies - 1``;
   a distinct row with very many copies is expanded in chunks spread over
   tasks.

Identical rows are interchangeable, so which copy gets which position does
not change the output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .joins import lookup_join

#: Copies expanded by one generator call before the work is spread out.
EXPAND_CHUNK = 100_000
#: Buckets per shuffle partition used to spread the in-bucket window.
BUCKETS_PER_PARTITION = 8


def _bucket_bits(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(30, math.ceil(math.log2(max(2, parts * BUCKETS_PER_PARTITION)))))


def seeded_positions(df: DataFrame, seed: int, by: Sequence[str] = (),
                     keep_start_below: int | None = None,
                     hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies``, ``_start`` and ``_group_rows``.

    ``_start`` is the number of rows (copies included) that precede the row
    within its ``by`` group in the seeded order; ``_group_rows`` is the
    group's row count. ``keep_start_below`` drops, before any row is
    shuffled, every bucket whose rows all start at or after that value.
    ``hash_cols`` limits the columns that decide the order (ties are broken
    by the full row), so that, say, changing a label never moves its row.
    """
    cols = df.columns
    hashed = list(hash_cols) if hash_cols is not None else cols
    by = list(by)
    bits = _bucket_bits(df)
    rows = (df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in hashed]))
            .withColumn("_b", F.shiftright("_h", 64 - bits)))
    buckets = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*by, "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff"),
                             F.sum("_bn").over(group).alias("_group_rows"))
    if keep_start_below is not None:
        buckets = buckets.where(F.col("_boff") < keep_start_below)
    # The bucket table is small (groups x buckets); writing it once lets the
    # join measure it without counting again.
    buckets = materialize(buckets)
    placed = (lookup_join(rows, buckets, [*by, "_b"], "inner")
              .groupBy(*cols, "_h", "_b", "_boff", "_group_rows").agg(F.count(F.lit(1)).alias("_copies")))
    inside = (Window.partitionBy(*by, "_b").orderBy("_h", *cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn(
        "_start", F.col("_boff") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    ).drop("_boff", "_b")


def expand_copies(df: DataFrame, count_col: str, index_col: str = "_k",
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per unit of ``count_col``, numbered 0.. in ``index_col``.

    Rows with at most ``chunk`` copies expand in place; larger ones are cut
    into chunks that are redistributed across tasks before expanding, so no
    task produces more than ``chunk`` rows from one input row.
    """
    n = F.col(count_col).cast("long")
    zero = F.lit(0).cast("long")
    small = df.where((n > 0) & (n <= chunk)).withColumn(
        index_col, F.explode(F.sequence(zero, n - 1)))
    big = df.where(n > chunk).withColumn("_chunk", F.explode(
        F.sequence(zero, F.floor((n - 1) / chunk).cast("long"))))
    big = big.repartition(*[F.col(c) for c in df.columns], F.col("_chunk"))
    big = big.withColumn(index_col, F.explode(F.sequence(
        F.col("_chunk") * chunk, F.least(n, (F.col("_chunk") + 1) * chunk) - 1))).drop("_chunk")
    return small.unionByName(big)


def shuffle_rows(df: DataFrame, seed: int, index_col: str = "row_idx") -> DataFrame:
    """Number the rows 0..N-1 in a seeded random order; repeated rows stay separate."""
    cols = df.columns
    pos = seeded_positions(df, seed)
    out = expand_copies(pos, "_copies")
    return out.select((F.col("_start") + F.col("_k")).cast("long").alias(index_col), *cols)


def slice_rows(df: DataFrame, start: int, stop: int, index_col: str = "row_idx") -> DataFrame:
    """Rows whose position (from ``shuffle_rows``) lies in [start, stop)."""
    return df.where((F.col(index_col) >= start) & (F.col(index_col) < stop))


def split_rows(df: DataFrame, seed: int, fraction: float = 0.8,
               part_col: str = "part", names: tuple[str, str] = ("train", "holdout"),
               hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Label exactly floor(fraction * N) rows ``train`` and the rest ``holdout``."""
    cols = df.columns
    pos = seeded_positions(df, seed, hash_cols=hash_cols)
    cut = F.floor(F.lit(Decimal(str(fraction))) * F.col("_group_rows"))
    n_first = F.greatest(F.lit(0), F.least(F.col("_copies"), cut - F.col("_start")))
    parts = F.array(F.struct(F.lit(names[0]).alias("p"), n_first.alias("n")),
                    F.struct(F.lit(names[1]).alias("p"), (F.col("_copies") - n_first).alias("n")))
    labelled = pos.select(*cols, F.explode(parts).alias("_part"))
    labelled = labelled.select(*cols, F.col("_part.p").alias(part_col), F.col("_part.n").alias("_n"))
    out = expand_copies(labelled.where(F.col("_n") > 0), "_n")
    return out.select(part_col, *cols)


def sample_exact(df: DataFrame, n: int, seed: int, by: str | Sequence[str]) -> DataFrame:
    """Exactly ``n`` rows of every ``by`` group holding at least ``n``, without replacement.

    Groups with fewer rows contribute nothing (see ``short_groups``).
    Buckets lying wholly past the first ``n`` rows of their group are dropped
    before any window runs.
    """
    keys = [by] if isinstance(by, str) else list(by)
    cols = df.columns
    pos = seeded_positions(df, seed, keys, keep_start_below=n)
    take = F.greatest(F.lit(0), F.least(F.col("_copies"), F.lit(n) - F.col("_start")))
    chosen = pos.where(F.col("_group_rows") >= n).withColumn("_take", take).where(F.col("_take") > 0)
    return expand_copies(chosen, "_take").select(*cols)


def short_groups(df: DataFrame, n: int, by: str | Sequence[str]) -> DataFrame:
    """Groups holding fewer than ``n`` rows, with their row counts."""
    keys = [by] if isinstance(by, str) else list(by)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") < n))


def number_rows(df: DataFrame, *order: Column | str, index_col: str = "row_no") -> DataFrame:
    """Number the rows 1..N in the given order, sorting over all tasks.

    Give an order without ties for the same numbers on every run.
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    # the upper bits of _at number the sorted partitions, the lower 33 the rows in each
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (placed.join(F.broadcast(before), part == F.col("_part"))
            .withColumn(index_col, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .select(*df.columns, index_col))
