"""Spend-model jobs: validate the three-model ensemble and score unlabelled purchases.

Validation splits the labelled purchases 80:20 with a seed, learns the
one-hot levels and the mean-spend features on the training part only (so no
hold-out label leaks into a feature), grows the three boosted-tree models until
their hold-out curves stop improving and scores the hold-out rows.
Scoring fits the same ensemble on all labelled rows and predicts every row to
score; customers and products the labelled rows never show take the overall
mean spend as their mean feature.

A validation run is expensive, so the fitted state of a run (models, curves,
persisted feature tables) is kept per session, data folder and seed, and the
reporting queries below share it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import models as mdl
from ..operators import profiling as prof
from ..operators.features import (FEATURE_COLUMNS, TargetMeans, encode_purchases,
                                  feature_columns, learn_levels)
from ..operators.ordering import number_rows, shuffle_rows, split_rows
from ..session import materialize, new_scratch_path
from ..sources.tables import read_table, table_version
from .sampling import DEFAULT_SEED

PREDICTION_COLUMNS = {m.model: f"purchase_predicted_{m.model}" for m in mdl.SPEND_MODELS}


def features_for(df: DataFrame, levels: list[str], means: TargetMeans) -> DataFrame:
    """Encoded rows with the thirteen model features and, when labelled, the label."""
    out = feature_columns(means.apply(encode_purchases(df, levels), default=means.global_mean))
    if "purchase" in df.columns:
        out = out.withColumn("label", F.col("purchase").cast("double"))
    return mdl.assemble(out, FEATURE_COLUMNS)


def training_table(rows: DataFrame) -> DataFrame:
    """Only what the fits read, features and labels, kept for all of them."""
    return mdl.persist(rows.select("features", "label"))


@dataclass
class ValidationRun:
    """Fitted state of one validation: feature tables, models, hold-out errors by round, stopping."""
    train: DataFrame
    holdout: DataFrame
    models: dict[int, GBTRegressionModel]
    errors: dict[int, dict[str, list[float]]]
    stopping: DataFrame
    levels: list[str]
    means: TargetMeans
    best_rounds: dict[int, int] = field(default_factory=dict)

    @cached_property
    def curve(self) -> DataFrame:
        """Errors on both parts after every round. Only reports of training errors need the larger part scored."""
        both = mdl.evaluate_curves(self.models, {"train": self.train})
        return mdl.learning_curves(self.train.sparkSession, {m: both[m] | self.errors[m] for m in both})


_RUNS: dict[tuple, ValidationRun] = {}


def validation_run(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   fraction: float = 0.8, whole: bool = True) -> ValidationRun:
    """Split, featurise, fit the three models and evaluate them (kept per session).

    Unless ``whole``, models stop growing once the stopping rule has ended them, and the
    curve ends there too. Stopping rounds and all scores are the same.
    """
    key = (id(spark.sparkContext), data_dir, table_version(spark, data_dir, "purchase_train"), seed, fraction, True)
    short = (*key[:-1], False)
    if key in _RUNS:
        return _RUNS[key]
    if short in _RUNS:
        if not whole:
            return _RUNS[short]
        run = _RUNS.pop(short)
        _RUNS[key] = _evaluated(spark, run.train, run.holdout, mdl.fit_ensemble(run.train, mdl.SPEND_MODELS, seed), run.levels, run.means)
        return _RUNS[key]
    for old in [k for k in _RUNS if k[:2] == key[:2] and k[2] != key[2]]:  # its table was replaced
        _RUNS[old].train.unpersist()
        _RUNS.pop(old).holdout.unpersist()
    labelled = read_table(spark, data_dir, "purchase_train")
    # The label does not take part in the order, so a changed label never moves a row.
    parts = split_rows(labelled, seed, fraction,
                       hash_cols=[c for c in labelled.columns if c != "purchase"])
    # Levels, means and both feature tables all read the split; write it once.
    parts = materialize(parts)
    train_rows = parts.where(F.col("part") == "train").drop("part")
    holdout_rows = parts.where(F.col("part") == "holdout").drop("part")
    levels = learn_levels(labelled, "city_category")
    means = TargetMeans.fit(train_rows)
    train = training_table(features_for(train_rows, levels, means))
    holdout = mdl.persist(features_for(holdout_rows, levels, means))
    models = mdl.fit_ensemble(train, mdl.SPEND_MODELS, seed) if whole else mdl.fit_until_stopped(train, holdout, mdl.SPEND_MODELS, seed)
    run = _evaluated(spark, train, holdout, models, levels, means)
    _RUNS[key if whole else short] = run
    return run


def _evaluated(spark: SparkSession, train: DataFrame, holdout: DataFrame, models: dict[int, GBTRegressionModel],
               levels: list[str], means: TargetMeans) -> ValidationRun:
    errors = mdl.evaluate_curves(models, {"holdout": holdout})
    stopping = mdl.early_stopping(mdl.learning_curves(spark, errors))
    best = {r["model"]: r["best_round"] for r in stopping.collect()}
    return ValidationRun(train, holdout, models, errors, stopping, levels, means, best)


def gbt_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and hold-out RMSE of each model after every boosting round."""
    return validation_run(spark, data_dir).curve


def early_stopping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, stopping round and best hold-out RMSE of each model."""
    return validation_run(spark, data_dir, whole=False).stopping


def fit_spend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's size, rounds used and its errors at that round."""
    run = validation_run(spark, data_dir, whole=False)
    configs = spark.createDataFrame(
        [(c.model, c.max_depth, c.rounds) for c in mdl.SPEND_MODELS],
        "model int, max_depth int, max_rounds int")
    at_best = run.curve.join(run.stopping, "model").where(F.col("round") == F.col("best_round"))
    return (configs.join(at_best, "model")
            .select("model", "max_depth", "max_rounds", F.col("best_round").alias("rounds_used"),
                    "train_rmse", "holdout_rmse"))


def predict_spend(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every hold-out row scored by each model with its first best_round trees."""
    run = validation_run(spark, data_dir, seed, whole=False)
    out = run.holdout
    for m, col in PREDICTION_COLUMNS.items():
        out = mdl.predict_rounds(run.models[m], out, run.best_rounds[m], col)
    return out.select("user_id", "product_id", "purchase", *PREDICTION_COLUMNS.values())


def ensemble_mean(df: DataFrame, columns: list[str], output: str) -> DataFrame:
    """Unweighted row mean of the prediction columns."""
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return df.withColumn(output, total / F.lit(float(len(columns))))


def ensemble_mean_predictions(spark: SparkSession, data_dir: str,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out predictions with their three-model average."""
    return ensemble_mean(predict_spend(spark, data_dir, seed), list(PREDICTION_COLUMNS.values()),
                         "purchase_predicted_avg")


def validate_purchase_model(spark: SparkSession, data_dir: str,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Scored hold-out rows of a full validation: split, featurise, fit, stop early, score.

    ``run_validation`` runs the same job and also writes the table profile,
    the scored rows and the RMSE report.
    """
    return ensemble_mean_predictions(spark, data_dir, seed)


def spend_ranges(measured: DataFrame, rows: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Add lower and upper to ``rows``, around predicted, by the errors of the ``measured`` rows.

    The half width is the smallest that holds ceil((n + 1) * coverage) of the n measured
    rows, which is how often it holds for further rows of the same kind. With fewer rows
    than that takes, it is the largest error. Rows need no label.
    """
    errors = materialize(measured.select(F.abs(F.col("purchase") - F.col("predicted")).alias("error")))
    n = errors.count()
    if not n:
        raise ValueError("no measured rows to take a width from")
    place = min(n, math.ceil(Decimal(n + 1) * Decimal(str(coverage))))
    width = number_rows(errors, "error").where(F.col("row_no") == place).first()["error"]
    return rows.withColumns({"lower": F.col("predicted") - width, "upper": F.col("predicted") + width})


def measured_coverage(ranges: DataFrame) -> DataFrame:
    """One row: how many labelled rows there are, and the share whose purchase lies in its range."""
    inside = F.col("purchase").between(F.col("lower"), F.col("upper")).cast("int")
    return ranges.where("purchase IS NOT NULL").agg(F.count(F.lit(1)).alias("rows"), F.avg(inside).alias("coverage"))


def predict_spend_ranges(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, coverage: float = 0.9,
                         out_dir: str | None = None) -> DataFrame:
    """A range of spend for each row to score, and for the hold-out rows that check how often it holds.

    Half of the hold-out rows, drawn by seed, set the width; the others are the check
    rows. The rows are written to ``ranges`` below out_dir, a new scratch folder by
    default, and the measured coverage to ``coverage``.
    """
    run = validation_run(spark, data_dir, seed, whole=False)
    columns = list(PREDICTION_COLUMNS.values())
    pair = ["user_id", "product_id"]
    halves = materialize(split_rows(ensemble_mean(predict_spend(spark, data_dir, seed), columns, "predicted").select(
        *pair, "purchase", "predicted"), seed + 1, 0.5, names=("width", "check")))
    to_score = features_for(read_table(spark, data_dir, "purchase_test"), run.levels, run.means)
    for m, col in PREDICTION_COLUMNS.items():
        to_score = mdl.predict_rounds(run.models[m], to_score, run.best_rounds[m], col)
    scored = ensemble_mean(to_score, columns, "predicted").select(
        F.lit("score").alias("part"), *pair, F.lit(None).cast("long").alias("purchase"), "predicted")
    rows = halves.where("part = 'check'").select("part", *pair, "purchase", "predicted").union(scored)
    out_dir = (out_dir or new_scratch_path(spark, "spend-ranges")).rstrip("/")
    spend_ranges(halves.where("part = 'width'"), rows, coverage).write.mode("errorifexists").parquet(f"{out_dir}/ranges")
    ranges = spark.read.parquet(f"{out_dir}/ranges")
    measured_coverage(ranges).write.mode("errorifexists").parquet(f"{out_dir}/coverage")
    return ranges


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each model and of the ensemble over all hold-out rows."""
    scored = ensemble_mean_predictions(spark, data_dir)
    cols = {str(m): c for m, c in PREDICTION_COLUMNS.items()}
    cols["avg"] = "purchase_predicted_avg"
    return mdl.rmse_table(scored, "purchase", cols)


def holdout_rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble RMSE on the hold-out rows per city category and encoded age band."""
    run = validation_run(spark, data_dir, whole=False)
    out = run.holdout
    for m, col in PREDICTION_COLUMNS.items():
        out = mdl.predict_rounds(run.models[m], out, run.best_rounds[m], col)
    out = ensemble_mean(out, list(PREDICTION_COLUMNS.values()), "purchase_predicted_avg")
    err = F.pow(F.col("purchase") - F.col("purchase_predicted_avg"), 2)
    return (out.groupBy("city_category", F.col("age").cast("int").alias("age"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse")))


def spend_feature_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much the ensemble's hold-out error grows when one feature's values are dealt out anew.

    Every hold-out row is paired with a random one, each used once. For each feature
    the row is scored with its partner's value of that feature and its own other values.
    """
    run = validation_run(spark, data_dir, seed, whole=False)
    rows = run.holdout.select("label", F.array(*FEATURE_COLUMNS).alias("own"))
    partners = shuffle_rows(rows.select(F.col("own").alias("other")), seed + 1)
    # 0 leaves the row as it is, k takes feature k from the partner
    trials = shuffle_rows(rows, seed).join(partners, "row_idx").withColumn(
        "taken", F.explode(F.sequence(F.lit(0), F.lit(len(FEATURE_COLUMNS)))))
    mixed = F.transform("own", lambda v, k: F.when(k + 1 == F.col("taken"), F.get("other", k)).otherwise(v))
    scored = trials.select("label", "taken", array_to_vector(mixed).alias("features"))
    for m, col in PREDICTION_COLUMNS.items():
        scored = mdl.predict_rounds(run.models[m], scored, run.best_rounds[m], col)
    scored = ensemble_mean(scored, list(PREDICTION_COLUMNS.values()), "predicted")
    # summed as decimals, so that the order of the rows can't change the result
    error = F.pow(F.col("label") - F.col("predicted"), 2).cast("decimal(28,6)")
    by_trial = scored.groupBy("taken").agg(F.sqrt(F.sum(error).cast("double") / F.count(F.lit(1))).alias("shuffled_rmse"))
    # one row for each feature from here on
    names = F.array(*map(F.lit, FEATURE_COLUMNS))
    importance = F.col("shuffled_rmse") - F.col("base_rmse")
    whole = Window.partitionBy(F.lit(0))
    return (by_trial.withColumn("base_rmse", F.max(F.when(F.col("taken") == 0, F.col("shuffled_rmse"))).over(whole))
            .where("taken > 0")
            .select(F.get(names, F.col("taken") - 1).alias("feature"), "base_rmse", "shuffled_rmse", importance.alias("importance"))
            .withColumn("rank", F.row_number().over(whole.orderBy(F.desc("importance"), "feature"))))


def prediction_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Actual and ensemble-predicted hold-out spend over ten equal-width bins each."""
    scored = ensemble_mean_predictions(spark, data_dir)
    actual = prof.histogram(scored, "purchase", bins).withColumn("series", F.lit("actual"))
    predicted = prof.histogram(scored, "purchase_predicted_avg", bins).withColumn(
        "series", F.lit("predicted"))
    return actual.unionByName(predicted).select("series", "bin", "lo", "hi", "count")


def run_validation(spark: SparkSession, data_dir: str, out_dir: str,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Profile the labelled rows, validate the ensemble, write the scored hold-out
    rows, the fitted models with their stopping rounds, and the RMSE report.

    Returns the RMSE report (per model and for the ensemble). Each model is saved
    with all its trees below ``models/<number>``.
    """
    run = validation_run(spark, data_dir, seed)
    labelled = read_table(spark, data_dir, "purchase_train")
    prof.describe(labelled, [f.name for f in labelled.schema.fields
                             if f.dataType.typeName() in ("integer", "long")]) \
        .write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/profile_describe")
    prof.column_profile(labelled).write.mode("errorifexists").parquet(
        f"{out_dir.rstrip('/')}/profile_columns")
    scored = ensemble_mean_predictions(spark, data_dir, seed)
    scored.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/scored_holdout")
    for m, model in run.models.items():
        model.save(f"{out_dir.rstrip('/')}/models/{m}")
    run.stopping.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/early_stopping")
    cols = {str(m): c for m, c in PREDICTION_COLUMNS.items()}
    cols["avg"] = "purchase_predicted_avg"
    report = mdl.rmse_table(scored, "purchase", cols)
    report.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/rmse")
    return report


def score_purchases(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the ensemble on all labelled rows and predict spend for every row to score."""
    labelled = read_table(spark, data_dir, "purchase_train")
    to_score = read_table(spark, data_dir, "purchase_test")
    levels = learn_levels(labelled, "city_category")
    means = TargetMeans.fit(labelled)
    train = training_table(features_for(labelled, levels, means))
    scored = features_for(to_score, levels, means)
    models = mdl.fit_ensemble(train, mdl.SPEND_MODELS, seed)
    train.unpersist()
    for m, model in models.items():
        scored = mdl.predict_rounds(model, scored, None, PREDICTION_COLUMNS[m])
    scored = ensemble_mean(scored, list(PREDICTION_COLUMNS.values()), "purchase")
    return scored.select("user_id", "product_id", "purchase")


def write_submission(spark: SparkSession, data_dir: str, out_path: str,
                     seed: int = DEFAULT_SEED) -> None:
    """Write the three-column table of predicted spend for the rows to score."""
    score_purchases(spark, data_dir, seed).write.mode("errorifexists").parquet(out_path)


def personal_offers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each customer to score, the k products with the highest predicted spend.

    Products are those the customer has rows to score for; ties go to the smaller
    product_id. ``bought_before`` tells whether the labelled purchases hold the pair.
    """
    pair = ["user_id", "product_id"]
    best = score_purchases(spark, data_dir, seed).groupBy(*pair).agg(F.max("purchase").alias("predicted_purchase"))
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted_purchase"), "product_id")
    offers = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    bought = read_table(spark, data_dir, "purchase_train").select(*pair).distinct().withColumn("bought_before", F.lit(True))
    return offers.join(bought, pair, "left").select(
        "user_id", "rank", "product_id", "predicted_purchase", F.coalesce("bought_before", F.lit(False)).alias("bought_before"))
