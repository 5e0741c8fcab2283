"""Spend-model pieces: the stopping rule, partial scoring and the ensemble laws."""

import math

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from demandkit.operators import models as mdl
from demandkit.plans import sampling, spend_models


def test_early_stopping_rule(spark):
    curves = {1: [5.0, 4.0, 4.5, 4.6, 3.0], 2: [5.0, 4.0, 3.0], 3: [3.0, 3.0, 3.0, 2.0]}
    rows = [(m, r + 1, 1.0, v) for m, c in curves.items() for r, v in enumerate(c)]
    curve = spark.createDataFrame(rows, "model int, round int, train_rmse double, holdout_rmse double")
    got = {r.model: (r.best_round, r.stop_round, r.best_score)
           for r in mdl.early_stopping(curve).collect()}
    assert got == {1: (2, 4, 4.0), 2: (3, 3, 3.0), 3: (1, 3, 3.0)}


def test_rmse_table(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (3.0, 1.0, 3.0)], "y double, a double, b double")
    got = {r.model: (r.rows, r.rmse) for r in mdl.rmse_table(df, "y", {"a": "a", "b": "b"}).collect()}
    assert got == {"a": (2, math.sqrt(2.5)), "b": (2, 0.0)}


@pytest.fixture(scope="module")
def small_run(spark, sf0001):
    return spend_models.validation_run(spark, sf0001)


def test_partial_scoring_matches_curve(small_run):
    model = small_run.models[3]
    curve = mdl.rmse_curve(model, small_run.holdout)
    for k in (1, 5, model.getNumTrees):
        scored = mdl.predict_rounds(model, small_run.holdout, k, "p")
        rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("p"), 2)))).first()[0]
        assert rmse == pytest.approx(curve[k - 1], rel=1e-9)


def test_models_grow_only_until_the_stopping_rule_ends_them(spark, sf0001, small_run):
    """The trees grown are those of the whole models, and so are the rounds used."""
    grown = mdl.fit_until_stopped(small_run.train, small_run.holdout, seed=sampling.DEFAULT_SEED)
    for r in small_run.stopping.collect():
        few, whole = grown[r.model], small_run.models[r.model]
        assert r.stop_round <= few.getNumTrees <= max(mdl.FIRST_ROUNDS, 2 * r.stop_round)
        assert [t.toDebugString.split("\n", 1)[1] for t in few.trees] == [
            t.toDebugString.split("\n", 1)[1] for t in whole.trees[:few.getNumTrees]]


@pytest.mark.parametrize("errors, stopped", [([5, 4, 4.5, 4.6, 3], True), ([5, 4, 4.5, 3, 3], False), ([3, 3, 3], True), ([], False)])
def test_stopping_rule_on_a_growing_model(errors, stopped):
    assert mdl.has_stopped(errors) == stopped


def test_a_model_that_keeps_improving_is_grown_whole_at_once(monkeypatch):
    grown = []
    monkeypatch.setattr(mdl, "fit_gbt", lambda train, cfg, seed: grown.append(cfg.rounds) or cfg)
    monkeypatch.setattr(mdl, "rmse_curve", lambda cfg, df: [1 / (r + 1) for r in range(cfg.rounds)])
    config = mdl.TreeConfig(1, 8, 35)
    assert mdl.fit_until_stopped(None, None, [config]) == {1: config}
    assert grown == [mdl.FIRST_ROUNDS, 35]


def test_training_rows_are_scored_only_for_reports_of_their_errors(spark, small_run, monkeypatch):
    scored, evaluate = [], mdl.evaluate_curves
    monkeypatch.setattr(mdl, "evaluate_curves", lambda models, tables: scored.extend(tables) or evaluate(models, tables))
    run = spend_models._evaluated(spark, small_run.train, small_run.holdout, small_run.models, small_run.levels, small_run.means)
    assert run.best_rounds == small_run.best_rounds and scored == ["holdout"]
    assert run.curve.columns == ["model", "round", "train_rmse", "holdout_rmse"]
    assert run.curve.count() == sum(m.getNumTrees for m in run.models.values()) and scored == ["holdout", "train"]


def test_ensemble_laws(spark, sf0001, small_run):
    scored = spend_models.ensemble_mean_predictions(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/purchase_train.parquet").count()
    assert scored.count() == n - int(0.8 * n)
    cols = ["purchase_predicted_1", "purchase_predicted_2", "purchase_predicted_3",
            "purchase_predicted_avg"]
    for r in scored.select(*cols).collect():
        assert all(math.isfinite(v) for v in r)
    rm = {r.model: r.rmse for r in spend_models.prediction_rmse(spark, sf0001).collect()}
    std = scored.agg(F.stddev_samp("purchase")).first()[0]
    assert all(v < 0.8 * std for v in rm.values())
    assert rm["avg"] <= (rm["1"] + rm["2"] + rm["3"]) / 3
    hist = spend_models.prediction_histogram(spark, sf0001)
    totals = dict(hist.groupBy("series").agg(F.sum("count")).collect())
    assert totals == {"actual": scored.count(), "predicted": scored.count()}


def test_holdout_labels_change_no_feature_or_model(spark, sf0001, small_run, tmp_path):
    """Hold-out labels reach only the stopping round, never a feature or a tree."""
    parts = sampling.split_purchases_holdout(spark, sf0001)
    changed = parts.withColumn("purchase", F.when(F.col("part") == "holdout", F.col("purchase") + 777)
                               .otherwise(F.col("purchase"))).drop("part")
    other = str(tmp_path / "data")
    changed.write.parquet(f"{other}/purchase_train.parquet")
    other_run = spend_models.validation_run(spark, other)

    def full_predictions(run):
        out = run.holdout
        for m, model in run.models.items():
            out = mdl.predict_rounds(model, out, None, f"p{m}")
        cols = ["user_id", "product_id", *spend_models.FEATURE_COLUMNS, "p1", "p2", "p3"]
        return sorted(map(tuple, out.select(*cols).collect()))

    assert full_predictions(small_run) == full_predictions(other_run)


def test_scoring_covers_every_row(spark, sf0001):
    out = spend_models.score_purchases(spark, sf0001)
    test = spark.read.parquet(f"{sf0001}/purchase_test.parquet")
    rows = out.collect()
    assert len(rows) == test.count()
    assert all(math.isfinite(r.purchase) for r in rows)
    mean_train = spark.read.parquet(f"{sf0001}/purchase_train.parquet").agg(F.avg("purchase")).first()[0]
    mean_pred = sum(r.purchase for r in rows) / len(rows)
    assert abs(mean_pred - mean_train) <= 0.1 * mean_train


def test_a_level_that_only_held_out_rows_have_gets_its_column(spark, tmp_path):
    from demandkit.plans.purchases import TargetMeans
    from demandkit.plans.spend_models import features_for
    from demandkit.operators.features import learn_levels

    row = "user_id long, product_id string, gender string, age string, occupation int, city_category string, " \
          "stay_in_current_city_years string, marital_status int, product_category_1 int, product_category_2 int, " \
          "product_category_3 int, purchase long"
    rows = spark.createDataFrame([(1, "P1", "M", "0-17", 1, "A", "1", 0, 1, None, None, 100),
                                  (1, "P2", "M", "0-17", 1, "B", "1", 0, 1, None, None, 300),
                                  (2, "P3", "F", "55+", 1, "C", "4+", 0, 1, None, None, 900)], row)
    levels = learn_levels(rows, "city_category")
    held_out = features_for(rows.where("user_id = 2"), levels, TargetMeans.fit(rows.where("user_id = 1")))
    found = held_out.first()
    assert found["label"] == 900.0
    # an unseen customer and product get the overall mean of the training rows
    assert list(found["features"]).count(200.0) == 2


def test_personal_offers_are_the_best_predictions(spark, sf0001, monkeypatch):
    # Made-up predictions: a repeated pair, ties, and a customer with a single product.
    scored = spark.createDataFrame(
        [(1, "b", 5.0), (1, "a", 5.0), (1, "c", 9.0), (1, "c", 2.0), (1, "d", 1.0), (2, "a", 3.0)],
        "user_id long, product_id string, purchase double")
    monkeypatch.setattr(spend_models, "score_purchases", lambda *_: scored)
    got = sorted(tuple(r) for r in spend_models.personal_offers(spark, sf0001, k=3).collect())
    assert got == [(1, 1, "c", 9.0, False), (1, 2, "a", 5.0, False), (1, 3, "b", 5.0, False), (2, 1, "a", 3.0, False)]
    old = spark.read.parquet(f"{sf0001}/purchase_train.parquet").select("user_id", "product_id").first()
    monkeypatch.setattr(spend_models, "score_purchases", lambda *_: spark.createDataFrame([(*old, 4.0)], scored.schema))
    assert [tuple(r) for r in spend_models.personal_offers(spark, sf0001).collect()] == [(old[0], 1, old[1], 4.0, True)]


def test_feature_importance(spark, sf0001, small_run):
    found = spend_models.spend_feature_importance(spark, sf0001).orderBy("rank").collect()
    assert sorted(r.feature for r in found) == sorted(spend_models.FEATURE_COLUMNS)
    assert [r.rank for r in found] == list(range(1, 14))
    rmse = {r.model: r.rmse for r in spend_models.prediction_rmse(spark, sf0001).collect()}
    assert all(r.base_rmse == pytest.approx(rmse["avg"]) for r in found)
    assert found[0].importance > 0 and found[0].feature in ("user_avg_purchase", "product_avg_purchase")
    values = small_run.holdout.agg(*[F.count_distinct(c).alias(c) for c in spend_models.FEATURE_COLUMNS]).first()
    assert all(r.importance == 0 for r in found if values[r.feature] == 1)


def test_validation_writes_its_models(spark, sf0001, small_run, tmp_out):
    spend_models.run_validation(spark, sf0001, f"{tmp_out}/run")
    held = small_run.holdout.select("features")
    for number, model in small_run.models.items():
        loaded = GBTRegressionModel.load(f"{tmp_out}/run/models/{number}")
        assert loaded.transform(held).collect() == model.transform(held).collect()
    assert spark.read.parquet(f"{tmp_out}/run/early_stopping").count() == 3


def test_spend_ranges_hold_as_often_as_asked(spark, sf001):
    ranges = spend_models.predict_spend_ranges(spark, sf001)
    assert ranges.where("NOT (lower <= predicted AND predicted <= upper)").count() == 0
    parts = {r["part"]: r["count"] for r in ranges.groupBy("part").count().collect()}
    holdout = spend_models.validation_run(spark, sf001).holdout.count()
    assert parts == {"check": holdout - holdout // 2, "score": spark.read.parquet(f"{sf001}/purchase_test.parquet").count()}
    report = spend_models.measured_coverage(ranges).first()
    assert report["rows"] == parts["check"] and abs(report["coverage"] - 0.9) <= 0.02 + 2 / math.sqrt(parts["check"])
    low, high = ranges.where("part = 'check'").selectExpr("percentile(purchase, 0.05)", "percentile(purchase, 0.95)").first()
    assert ranges.where("part = 'check'").selectExpr("avg(upper - lower)").first()[0] < high - low


def test_range_width_is_the_ranked_error(spark):
    rows = spark.createDataFrame([(100 + e, 100.0) for e in range(1, 20)], "purchase long, predicted double")
    got = spend_models.spend_ranges(rows, rows.limit(1), 0.9).first()
    # of 19 errors the 18th, ceil(20 * 0.9), is 18
    assert (got["lower"], got["upper"]) == (82.0, 118.0)
