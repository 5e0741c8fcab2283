"""The skew-aware lookup join gives the rows of a plain join on every path."""

import pytest
from pyspark.sql import functions as F

from demandkit.operators.joins import hot_keys, lookup_join


def _fact(spark):
    # One hot key with most rows, a few cold keys, null keys and an unknown key.
    rows = [(1, "a")] * 300 + [(2, "b"), (3, "c"), (None, "n"), (None, "n"), (9, "x")]
    return spark.createDataFrame(rows, "k int, v string")


def _lookup(spark):
    return spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (3, "drei")],
                                 "k int, name string")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_paths_agree_with_plain_join(spark, how, limit):
    fact, lookup = _fact(spark), _lookup(spark)
    got = lookup_join(fact, lookup, "k", how, max_broadcast_rows=limit, hot_share=0.1)
    want = fact.join(lookup, "k", how).select("k", "v", "name")
    assert got.columns == ["k", "v", "name"]
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_hot_keys_are_bounded_by_share(spark):
    keys = hot_keys(_fact(spark), ["k"], 0.1).collect()
    assert [r.k for r in keys] == [1]


def test_large_lookup_is_joined_once(spark, tmp_path, monkeypatch):
    from demandkit.operators import joins

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    path = str(tmp_path / "fact")
    _fact(spark).write.parquet(path)
    fact = spark.read.parquet(path)
    means = fact.groupBy("k").count()
    plan = lookup_join(fact, means, "k")._jdf.queryExecution().optimizedPlan().toString()
    # the fact rows, the lookup made from them, and the count of hot keys for either side
    assert plan.count("Relation [") <= 4


def test_large_tables_are_not_written_before_a_join(spark, monkeypatch):
    """Only the few hot keys are written, and rows of a hot key are still dealt over many parts."""
    from demandkit.operators import joins

    written = []
    monkeypatch.setattr(joins, "materialize", lambda df, save=joins.materialize: written.append(df.count()) or save(df))
    rows = spark.range(5000).selectExpr("if(id % 5 = 0, id, -1) AS k", "concat('v', id) AS v")
    lookup = rows.select("k").distinct().withColumn("name", F.concat(F.lit("n"), "k"))
    got = lookup_join(rows, lookup, "k", max_broadcast_rows=0)
    assert written == [1]
    assert sorted(got.collect()) == sorted(rows.withColumn("name", F.concat(F.lit("n"), "k")).collect())
    assert rows.select(joins._dealt(rows).alias("part")).distinct().count() == joins.HOT_PARTS
