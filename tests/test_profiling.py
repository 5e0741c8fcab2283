"""Profiles on small built tables with known answers."""

from demandkit.operators import profiling as prof


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, None)], "a int, b int")
    got = {r.column: r for r in prof.describe(df, ["a", "b"]).collect()}
    a = got["a"]
    assert (a["count"], a["q25"], a["q50"], a["q75"]) == (4, 1.75, 2.5, 3.25)
    assert (got["b"]["count"], got["b"]["q50"], got["b"]["std"]) == (2, 5.0, 0.0)


def test_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([(7,)], "a int")
    row = prof.describe(df, ["a"]).collect()[0]
    assert row["std"] is None and row["q25"] == 7.0


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 5, 9, 10, 10]], "v int")
    rows = prof.histogram(df, "v", 10).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 3]
    assert rows[0]["lo"] == 0.0 and rows[9]["hi"] == 10.0
    const = prof.histogram(spark.createDataFrame([(3,), (3,)], "v int"), "v", 10)
    rows = const.orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2] + [0] * 9
    assert all(r["lo"] == r["hi"] == 3.0 for r in rows)


def test_value_counts_rank_ties_by_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    got = [(r.value, r.frequency, r.rank) for r in prof.value_counts(df, ["x"]).orderBy("rank").collect()]
    assert got == [("c", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_column_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a bigint, b string")
    got = [tuple(r) for r in prof.column_profile(df).collect()]
    assert got == [(1, "a", "bigint", 2, 0), (2, "b", "string", 1, 1)]


def test_describe_of_an_empty_column_and_exact_quartiles(spark):
    import numpy as np

    from demandkit.operators.profiling import describe

    df = spark.range(50_001).selectExpr("pmod(id * 7919, 50001) * (id % 3) AS v", "cast(NULL AS long) AS none")
    rows = {r["column"]: r for r in describe(df, ["v", "none"]).collect()}
    values = np.array([r.v for r in df.select("v").collect()])
    assert [rows["v"][q] for q in ("q25", "q50", "q75")] == np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    assert rows["none"]["count"] == 0 and rows["none"]["q50"] is None and rows["none"]["mean"] is None
