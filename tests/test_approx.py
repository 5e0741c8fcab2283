"""Approximate answers stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from demandkit.plans import coord_reports, purchases


def test_distinct_points_within_five_percent(spark, sf001):
    est = coord_reports.approx_distinct_coordinates(spark, sf001).first()
    exact = coord_reports.distinct_coordinates(spark, sf001)
    n = exact.count()
    assert abs(est.distinct_points - n) <= 0.05 * n
    assert est.rows_counted == exact.agg(F.sum("trip_count")).first()[0]


def test_quartiles_within_rank_error(spark, sf001):
    train = spark.read.parquet(f"{sf001}/purchase_train.parquet")
    values = {}
    for r in train.select("city_category", "purchase").collect():
        values.setdefault(r.city_category, []).append(r.purchase)
    for row in purchases.approx_purchase_quantiles(spark, sf001).collect():
        v = sorted(values[row.city_category])
        n = len(v)
        assert row.n == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in v
            target = math.ceil(p * n)
            lo = v.index(q) + 1
            hi = n - v[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
