"""Boosted trees grown from histograms."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandkit.operators import boosting
from demandkit.operators.boosting import binned, fit_boosted_trees


def table(spark, rows, parts):
    columns = [F.col(c).cast("double") for c in ("a", "b")]
    return spark.createDataFrame(rows, "a long, b long, label double").repartition(parts).select(
        array_to_vector(F.array(*columns)).alias("features"), "label")


def grown(train, **changed):
    settings = {"depth": 3, "rounds": 3, "step": 0.5, "share": 1.0, "feature_share": 1.0, "least": 1, "seed": 7} | changed
    with binned(train) as rows:
        return fit_boosted_trees(rows, **settings)


def test_trees_do_not_depend_on_the_order_of_rows(spark):
    draw = np.random.default_rng(1)
    rows = [(int(a), int(b), float(a * b) + e) for a, b, e in zip(draw.integers(0, 9, 900), draw.integers(0, 500, 900), draw.random(900).tolist())]
    one, other = (grown(table(spark, r, parts)) for r, parts in ((rows, 1), (rows[::-1], 5)))
    assert [t.toDebugString.split("\n", 1)[1] for t in one.trees] == [t.toDebugString.split("\n", 1)[1] for t in other.trees]


def test_the_best_split_is_taken(spark):
    rows = [(a, b, 100.0 * (a > 3) + 10.0 * (b > 1)) for a in range(8) for b in range(4)]
    train = table(spark, rows, 2)
    model = grown(train, depth=2, rounds=1)
    assert model.getNumTrees == 1 and "feature 0 <= 3.5" in model.toDebugString and "feature 1 <= 1.5" in model.toDebugString
    assert model.transform(train).where("abs(prediction - label) > 0.001").count() == 0


def test_a_missing_label_is_an_error(spark):
    with pytest.raises(ValueError, match="finite label"):
        grown(table(spark, [(1, 1, 1.0), (1, 2, None)], 1))


def test_a_longer_fit_goes_on_from_a_shorter_one(spark, monkeypatch):
    rows = [(a, b, float(a * b % 7)) for a in range(20) for b in range(20)]
    settings = {"depth": 3, "step": 0.5, "share": 0.9, "feature_share": 1.0, "least": 1, "seed": 7}
    whole = grown(table(spark, rows, 2), **settings, rounds=5)
    trees, grow = [], boosting._grow
    monkeypatch.setattr(boosting, "_grow", lambda *how: trees.append(1) or grow(*how))
    with binned(table(spark, rows, 2)) as held:
        few, more, again = (fit_boosted_trees(held, **settings, rounds=n) for n in (2, 5, 3))
    assert len(trees) == 5
    for model, n in ((few, 2), (more, 5), (again, 3)):
        assert [t.toDebugString.split("\n", 1)[1] for t in model.trees] == [t.toDebugString.split("\n", 1)[1] for t in whole.trees[:n]]


@pytest.mark.parametrize("cells", [1, 64, 1 << 13])
def test_features_counted_together_have_their_own_statistics(monkeypatch, cells):
    monkeypatch.setattr(boosting, "CELLS", cells)
    draw, sizes = np.random.default_rng(2), [2, 32, 5, 1, 7]
    bins, labels = np.stack([draw.integers(0, n, 3000).astype(np.uint8) for n in sizes]), draw.integers(-99, 99, 3000).astype(np.int32)
    tree = boosting.Tree(np.array([0, 2], np.int32), np.array([0, 2], np.uint8))
    blocks = [((0, 0), bins[:, :1000], labels[:1000]), ((0, 1), bins[:, 1000:], labels[1000:])]
    (_, found), = boosting._statistics(iter(blocks), sizes, tree, 1, np.array([0, 1], np.int32), 2, 1.0, [1])
    for slot, rows in enumerate((bins[2] <= 2, bins[2] > 2)):
        for i, column in enumerate(bins):
            assert found[0, i, slot].tolist() == np.bincount(column[rows], minlength=boosting.BINS).tolist()
            assert found[1, i, slot].tolist() == np.bincount(column[rows], labels[rows], boosting.BINS).tolist()
