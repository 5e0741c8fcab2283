"""Boosted regression trees grown from histograms, for tables far larger than a tree.

Each feature is cut into at most 32 bins, so that a row takes one byte for each feature and
four for what the trees so far leave of its label. Rows are kept in blocks of arrays. Each tree level is
one pass over the blocks, in which tasks add up counts and labels by node, feature and bin.
Only the smaller child of each node is counted: the other is its parent without it.

Labels are kept as multiples of a power of two. Sums of them are exact, so neither the order
of the rows nor that of the tasks can change a tree.

The result is an MLlib model, which scores, saves and explains itself like any other.
"""

from __future__ import annotations

import json
import math
import sys
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_scratch_path

# The functions of this module travel to the executors by value, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
BLOCK_ROWS = 1 << 16
#: Labels are kept with this many binary digits.
LABEL_BITS = 24
#: Statistics of this many nodes are added up in one task; those of fewer on the driver.
NODES_TOGETHER = 128
#: Features are counted together while their bins have at most this many combinations over all nodes.
CELLS = 1 << 13
#: Rounds after which the blocks are written, so that a lost one is not made from the start.
CHECKPOINT_ROUNDS = 20


def bin_edges(train: DataFrame, features: str = "features") -> list[np.ndarray]:
    """For each feature the values that bound its bins: between all its values if they are few, else quantiles."""
    width = len(train.select(vector_to_array(features).alias("v")).first()["v"])
    columns = [f"f{i}" for i in range(width)]
    values = train.select(vector_to_array(features).alias("v")).select(*[F.get("v", F.lit(i)).alias(c) for i, c in enumerate(columns)])
    about = values.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    few = [c for c in columns if about[c] <= 2 * BINS]
    sets = values.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in few]).first().asDict() if few else {}
    edges = {c: (np.array(v[1:]) + np.array(v[:-1])) / 2 for c, v in sets.items() if len(v) <= BINS}
    if many := [c for c in columns if c not in edges]:
        places = [i / BINS for i in range(1, BINS)]
        edges |= {c: np.unique(q) for c, q in zip(many, values.approxQuantile(many, places, 0.001))}
    return [edges[c] for c in columns]


class BinnedRows:
    """The rows of a training table as blocks, made when first used and then shared by all fits."""

    def __init__(self, train: DataFrame, label: str = "label"):
        self.train, self.label, self._lock = train, label, threading.Lock()
        self.growths: dict[tuple, Growth] = {}

    @cached_property
    def _made(self) -> tuple[list[np.ndarray], float, RDD]:
        spark, label = self.train.sparkSession, F.col(self.label).cast("double")
        rows, usable, largest = self.train.agg(
            F.count(F.lit(1)), F.count_if(F.abs(label) < float("inf")), F.max(F.abs(label))).first()
        if not rows or usable < rows:
            raise ValueError("training needs rows, all of them with a finite label")
        unit = 2.0 ** (math.frexp(largest)[1] - LABEL_BITS)
        edges = bin_edges(self.train)
        packed = self.train.select(F.spark_partition_id().alias("part"), vector_to_array("features").alias("v"), label.alias("label")).mapInArrow(
            lambda batches: _packed(batches, edges, unit), "part int, nth int, bins binary, label binary")
        tasks = min(spark.sparkContext.defaultParallelism, 1 + rows // BLOCK_ROWS)
        blocks = packed.rdd.map(lambda r: ((r[0], r[1]), (r[2], r[3]))).partitionBy(tasks, lambda key: key[0] + key[1]).map(
            lambda r: _block(r[0], *r[1], len(edges)))
        return edges, unit, blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def get(self) -> tuple[list[np.ndarray], float, RDD]:
        """The edges of the bins, the unit of the labels and the blocks: (number, bins by feature, labels)."""
        with self._lock:
            return self._made

    def release(self) -> None:
        for growth in self.growths.values():
            growth.release()
        if "_made" in self.__dict__:
            self._made[2].unpersist()


@dataclass
class Growth:
    """A model so far: its trees, and the blocks with what they leave of the labels.

    Those blocks are made from ``before`` when they are first read, so both are kept until then.
    """
    blocks: RDD
    before: RDD | None = None
    tables: list[pa.Table] = field(default_factory=list)

    def release(self) -> None:
        if self.before is not None:
            self.blocks.unpersist()
            self.let_go()

    def let_go(self) -> None:
        """Unpersist the blocks before the last tree, unless they are those that all models share."""
        if len(self.tables) > 1:
            self.before.unpersist()


@contextmanager
def binned(train: DataFrame) -> Iterator[BinnedRows]:
    """The rows of a training table for the fits of a block; they are let go at its end."""
    rows = BinnedRows(train)
    try:
        yield rows
    finally:
        rows.release()


def _packed(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], unit: float) -> Iterator[pa.RecordBatch]:
    held, size, nth = [], 0, 0

    def block(rows: list) -> pa.RecordBatch:
        part, bins, labels = rows[0][0], np.concatenate([r[1] for r in rows], 1), np.concatenate([r[2] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([nth], pa.int32()), pa.array([bins.tobytes()], pa.binary()),
                                           pa.array([labels.tobytes()], pa.binary())], ["part", "nth", "bins", "label"])

    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(edges))
        bins = np.stack([np.searchsorted(e, values[:, i]).astype(np.uint8) for i, e in enumerate(edges)])
        held.append((batch.column(0)[0].as_py(), bins, np.rint(batch.column(2).to_numpy() / unit).astype(np.int32)))
        size += len(batch)
        if size >= BLOCK_ROWS:
            yield block(held)
            held, size, nth = [], 0, nth + 1
    if held:
        yield block(held)


def _block(number: tuple[int, int], bins: bytes, labels: bytes, width: int) -> tuple:
    return number, np.frombuffer(bins, np.uint8).reshape(width, -1), np.frombuffer(labels, np.int32)


@dataclass
class Tree:
    """A tree whose node n has the children 2n and 2n + 1; the root is 1.

    Rows in a bin above ``above`` of the node's feature go right. Leaves send all rows left.
    """
    feature: np.ndarray
    above: np.ndarray

    def nodes(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row reaches at a depth."""
        rows, flat = np.arange(bins.shape[1], dtype=np.int32), bins.ravel()
        first = self.feature * np.int32(len(rows))
        node = np.ones(len(rows), np.int32)
        for _ in range(depth):
            at = first.take(node)
            at += rows
            right = flat.take(at) > self.above.take(node)
            node += node
            node += right
        return node


def _together(sizes: list[int], most: int) -> list[list[int]]:
    """Features in groups whose bins have at most ``most`` combinations, or of one feature."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = (g for g in groups if math.prod(sizes[i] for i in g) * sizes[feature] <= most)
        if group := next(fits, None):
            group.append(feature)
        else:
            groups.append([feature])
    return groups


def _statistics(blocks: Iterator[tuple], sizes: list[int], tree: Tree, depth: int, slot: np.ndarray, slots: int, share: float,
                seed: list[int]) -> Iterator[tuple]:
    """Counts and label sums by feature, slot and bin, over a random share of the rows. slot has -1 for nodes not to count.

    ``sizes`` has the number of bins of each feature. Features with few bins are counted by their
    combinations, which takes fewer passes over the rows, and told apart at the end.
    """
    groups = _together(sizes, CELLS // slots)
    combined = [math.prod(sizes[i] for i in g) for g in groups]
    found = None
    for number, bins, labels in blocks:
        if found is None:
            found = [np.zeros((2, slots * n)) for n in combined]
        drawn = np.random.default_rng([*seed, *number]).integers(0, 1 << 16, len(labels), np.uint16) < share * (1 << 16)
        at = slot.take(tree.nodes(bins, depth) - (1 << depth))
        rows = np.flatnonzero(drawn & (at >= 0))
        at, weights = at.take(rows).astype(np.int64), labels.take(rows).astype(float)
        for group, n, total in zip(groups, combined, found):
            code = bins[group[0]].astype(np.uint16)
            for i in group[1:]:
                code *= np.uint16(sizes[i])
                code += bins[i]
            cell = at * n
            cell += code.take(rows)
            total[0] += np.bincount(cell, minlength=slots * n)
            total[1] += np.bincount(cell, weights, slots * n)
    if found is not None:
        stats = np.zeros((2, len(sizes), slots, BINS))
        for group, total in zip(groups, found):
            total = total.reshape(2, slots, *[sizes[i] for i in group])
            for axis, i in enumerate(group, 2):
                stats[:, i, :, :sizes[i]] = total.sum(tuple(a for a in range(2, total.ndim) if a != axis))
        for first in range(0, slots, NODES_TOGETHER):
            yield first, stats[:, :, first:first + NODES_TOGETHER]


def _gathered(blocks: RDD, sizes: list[int], tree: Tree, depth: int, slot: np.ndarray, slots: int, share: float, seed: list[int]) -> np.ndarray:
    """(slot, count or sum, feature, bin) over all blocks."""
    found = blocks.mapPartitions(lambda b: _statistics(b, sizes, tree, depth, slot, slots, share, seed))
    if slots > NODES_TOGETHER:
        found = found.reduceByKey(np.add, -(-slots // NODES_TOGETHER))
    total: dict[int, np.ndarray] = {}
    for first, part in found.collect():
        total[first] = total[first] + part if first in total else part
    return np.concatenate([total[k] for k in sorted(total)], 2).transpose(2, 0, 1, 3)


def _best_splits(stats: np.ndarray, allowed: np.ndarray, least: int):
    """The gain, feature, bin and left count and sum of each node's best split; see _gathered for stats."""
    left = np.cumsum(stats, 3)[..., :-1]
    whole = stats[:, :, :1].sum(3, keepdims=True)
    n, total = left[:, 0], left[:, 1]
    rest, others = whole[:, 0] - n, whole[:, 1] - total
    usable = (n >= least) & (rest >= least) & allowed[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(usable, (total * rest - others * n) ** 2 / (n * rest * whole[:, 0] ** 2), 0)
    best = gain.reshape(len(gain), -1).argmax(1)
    feature, cut = np.divmod(best, BINS - 1)
    each = np.arange(len(gain))
    return gain[each, feature, cut], feature, cut, n[each, feature, cut], total[each, feature, cut]


def _grow(blocks: RDD, root: np.ndarray, sizes: list[int], depth: int, share: float, features: int, least: int, seed: list[int]):
    """One tree with its nodes' counts, label sums and gains. root has the statistics of all rows."""
    size = 2 << depth
    tree = Tree(np.zeros(size, np.int32), np.full(size, BINS, np.uint8))
    count, total, gains = np.zeros(size), np.zeros(size), np.zeros(size)
    nodes, stats = np.array([1]), root
    count[1], total[1] = root[0, :, 0].sum(1)
    for level in range(depth):
        draw = np.random.default_rng([*seed, level]).random((len(nodes), len(sizes))).argsort(1).argsort(1)
        gain, feature, cut, n, s = _best_splits(stats, draw < features, least)
        split = gain > 0
        nodes, stats, feature, cut, n, s = (x[split] for x in (nodes, stats, feature, cut, n, s))
        tree.feature[nodes], tree.above[nodes], gains[nodes] = feature, cut, gain[split]
        count[2 * nodes], total[2 * nodes] = n, s
        count[2 * nodes + 1], total[2 * nodes + 1] = count[nodes] - n, total[nodes] - s
        # a node with fewer rows than two leaves need can't be split
        more = np.maximum(count[2 * nodes], count[2 * nodes + 1]) >= 2 * least
        nodes, stats = nodes[more], stats[more]
        if level + 1 == depth or not len(nodes):
            break
        small = 2 * nodes + (count[2 * nodes + 1] < count[2 * nodes])
        slot = np.full(2 << level, -1, np.int32)
        slot[small - (2 << level)] = np.arange(len(small))
        counted = _gathered(blocks, sizes, tree, level + 1, slot, len(small), share, seed)
        nodes, stats = np.concatenate((small, small ^ 1)), np.concatenate((counted, stats - counted))
        more = count[nodes] >= 2 * least
        nodes, stats = nodes[more], stats[more]
    return tree, count, total, gains


def _without(blocks: RDD, tree: Tree, leaves: np.ndarray, values: np.ndarray, depth: int) -> RDD:
    """The blocks with what the tree leaves of their labels."""
    # rows that reach a leaf early go on to the left
    below = np.zeros(2 << depth, np.int32)
    below[leaves << (depth + 1 - np.frexp(leaves)[1])] = values
    return blocks.map(lambda b: (b[0], b[1], b[2] - below.take(tree.nodes(b[1], depth))), preservesPartitioning=True)


def fit_boosted_trees(rows: BinnedRows, depth: int, rounds: int, step: float, share: float, feature_share: float,
                      least: int, seed: int) -> GBTRegressionModel:
    """Grow squared-error trees, each on a random share of the rows and each split on a share of the features.

    As in MLlib, the first tree counts in full. Each further one is fitted to the error's
    gradient, twice what is left of the labels, and counts by ``step``.

    A fit goes on from the trees of an earlier one of the same rows and settings, however many rounds that had.
    """
    edges, unit, blocks = rows.get()
    ensure_checkpoint_dir(rows.train.sparkSession)
    width, sizes = len(edges), [len(e) + 1 for e in edges]
    growth = rows.growths.setdefault((depth, step, share, feature_share, least, seed), Growth(blocks))
    for nth in range(len(growth.tables), rounds):
        drawn = [seed % 2**63, nth]
        blocks = growth.blocks
        root = _gathered(blocks, sizes, Tree(np.zeros(2, np.int32), np.full(2, BINS, np.uint8)), 0, np.zeros(1, np.int32), 1, share, drawn)
        growth.let_go()
        tree, count, total, gains = _grow(blocks, root, sizes, depth, share, math.ceil(feature_share * width), least, drawn)
        weight, target = (step, 2.0) if nth else (1.0, 1.0)
        nodes = np.flatnonzero((count > 0) | (np.arange(len(count)) == 1))
        value = np.rint(weight * target * total[nodes] / np.maximum(count[nodes], 1)).astype(np.int32)
        inner = gains[nodes] > 0
        child = np.where(inner, np.searchsorted(nodes, 2 * nodes), -1)
        growth.tables.append(pa.table({
            "treeID": pa.array(np.full(len(nodes), nth, np.int32)),
            "nodeData": _node_data(child, np.where(inner, np.searchsorted(nodes, 2 * nodes + 1), -1), value * unit / weight, count[nodes],
                                   total[nodes] * unit * target, np.where(inner, gains[nodes] * (unit * target) ** 2, -1),
                                   np.where(inner, tree.feature[nodes], -1),
                                   [[edges[f][c]] if i else [] for i, f, c in zip(inner, tree.feature[nodes], tree.above[nodes])])}))
        growth.before, growth.blocks = blocks, _without(blocks, tree, nodes[~inner], value[~inner], depth).persist(StorageLevel.MEMORY_AND_DISK)
        if nth % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            growth.blocks.checkpoint()
    settings = {"maxDepth": depth, "maxIter": rounds, "stepSize": step, "subsamplingRate": share, "featureSubsetStrategy": str(feature_share),
                "minInstancesPerNode": least, "maxBins": BINS, "seed": seed}
    return _as_model(rows.train.sparkSession, pa.concat_tables(growth.tables[:rounds]), [1.0] + [step] * (rounds - 1), width, settings)


def _node_data(left, right, prediction, count, total, gain, feature, threshold) -> pa.StructArray:
    """Nodes in the form in which MLlib stores them. The variance within a node is not known."""
    unknown = np.full(len(left), np.nan)
    stats = pa.array(list(np.stack((count, total, unknown), 1)), pa.list_(pa.float64()))
    split = pa.StructArray.from_arrays(
        [pa.array(feature, pa.int32()), pa.array(threshold, pa.list_(pa.float64())), pa.array(np.full(len(left), -1), pa.int32())],
        ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    return pa.StructArray.from_arrays(
        [pa.array(np.arange(len(left)), pa.int32()), pa.array(prediction), pa.array(unknown), stats, pa.array(count.astype(np.int64)), pa.array(gain),
         pa.array(left, pa.int32()), pa.array(right, pa.int32()), split],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])


def _as_model(spark: SparkSession, nodes: pa.Table, weights: list[float], width: int, settings: dict) -> GBTRegressionModel:
    """Write the trees as a saved MLlib model and load it."""
    def about(kind: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": f"{kind}_{uuid.uuid4().hex[:12]}", "defaultParamMap": {"impurity": "variance"}, **more})

    path = new_scratch_path(spark, "boosted-trees")
    trees = [(i, about("DecisionTreeRegressionModel", paramMap={"maxDepth": settings["maxDepth"]}), w) for i, w in enumerate(weights)]
    whole = about("GBTRegressionModel", paramMap=settings, numFeatures=width, numTrees=len(weights))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes).coalesce(1).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
