"""Boosted-tree spend models on MLlib: fit, learning curves, early stopping, scoring.

Three squared-error gradient-boosted tree ensembles are averaged. The operator
in ``boosting`` grows them: each tree level is one distributed pass that sends
split statistics, not rows, to the Spark driver. The training rows are binned
once and shared by all three fits.

MLlib's own validation-based stopping uses a tolerance, not a patience, so the
stopping rule runs on the per-round error curve of ``evaluateEachIteration``.
``fit_until_stopped`` grows a few rounds, and all of them only if the rule lets it:
with the same seed, the first trees are the same however many follow. A model is
scored with its first ``best_round`` trees, as a model of their own.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import SparkContext, StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .boosting import BinnedRows, binned, fit_boosted_trees


@dataclass(frozen=True)
class TreeConfig:
    """One boosted-tree model of the ensemble."""
    model: int
    max_depth: int
    rounds: int


# The three ensemble members: (model, tree depth, boosting rounds).
SPEND_MODELS = (TreeConfig(1, 8, 20), TreeConfig(2, 12, 20), TreeConfig(3, 6, 35))
# Shared booster settings: learning rate, row subsample, feature fraction per
# split, and the smallest number of rows in a leaf.
STEP_SIZE = 0.5
SUBSAMPLE = 0.9
FEATURE_FRACTION = 0.9
MIN_ROWS_PER_LEAF = 1
# Rounds without improvement on the hold-out rows before training stops.
PATIENCE = 2
# Rounds grown before the stopping rule is first asked.
FIRST_ROUNDS = 4


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector column (all inputs must be non-null doubles)."""
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def fit_gbt(train: BinnedRows, cfg: TreeConfig, seed: int) -> GBTRegressionModel:
    """Grow one squared-error boosted-tree model to its full round count."""
    return fit_boosted_trees(train, cfg.max_depth, cfg.rounds, STEP_SIZE, SUBSAMPLE, FEATURE_FRACTION, MIN_ROWS_PER_LEAF, seed)


def fit_ensemble(train: DataFrame, configs=SPEND_MODELS, seed: int = 42,
                 parallelism: int = 3) -> dict[int, GBTRegressionModel]:
    """Fit every member of the ensemble on the same persisted training table.

    Members are independent, so they are fitted from parallel driver
    threads: each tree level of a small model is a short Spark job, and
    running the members side by side keeps the executors busy instead of
    waiting on one job at a time.
    """
    with binned(train) as rows, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {cfg.model: pool.submit(fit_gbt, rows, cfg, seed) for cfg in configs}
        return {model: f.result() for model, f in futures.items()}


def fit_until_stopped(train: DataFrame, holdout: DataFrame, configs=SPEND_MODELS, seed: int = 42,
                      patience: int = PATIENCE, parallelism: int = 3) -> dict[int, GBTRegressionModel]:
    """As ``fit_ensemble``, but a model whose hold-out error stops improving early grows no further.

    Its first trees are those of the full model. One that is still improving after the first
    few rounds goes on from there to all of them, as on large tables most are. Trees after
    the round at which it stops are then left out.
    """
    def grow(cfg: TreeConfig) -> GBTRegressionModel:
        if cfg.rounds > FIRST_ROUNDS:
            model = fit_gbt(rows, replace(cfg, rounds=FIRST_ROUNDS), seed)
            if has_stopped(rmse_curve(model, holdout), patience):
                return model
        model = fit_gbt(rows, cfg, seed)
        errors = rmse_curve(model, holdout)
        stop = next((r for r in range(1, len(errors)) if has_stopped(errors[:r], patience)), None)
        return first_trees(model, stop) if stop else model

    with binned(train) as rows, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip([cfg.model for cfg in configs], pool.map(grow, configs)))


def has_stopped(errors: list[float], patience: int = PATIENCE) -> bool:
    """Whether some ``patience`` rounds in a row have no error below every earlier one."""
    least, failed = math.inf, 0
    for error in errors:
        failed = 0 if error < least else failed + 1
        least = min(least, error)
        if failed == patience:
            return True
    return False


def persist(df: DataFrame) -> DataFrame:
    """Keep a table that several fits and evaluations reread."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def rmse_curve(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Root mean squared error after each boosting round on ``df``.

    ``evaluateEachIteration`` returns the mean squared error per round in one
    distributed pass over ``df``.
    """
    return [float(v) ** 0.5 for v in model.evaluateEachIteration(df, "squared")]


def evaluate_curves(models: dict[int, GBTRegressionModel], tables: dict[str, DataFrame],
                    parallelism: int = 6) -> dict[int, dict[str, list[float]]]:
    """Per model and table, the RMSE after each round (passes run side by side)."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {(m, name): pool.submit(rmse_curve, model, df)
                   for m, model in models.items() for name, df in tables.items()}
        out: dict[int, dict[str, list[float]]] = {}
        for (m, name), f in futures.items():
            out.setdefault(m, {})[name] = f.result()
    return out


def learning_curves(spark: SparkSession, curves: dict[int, dict[str, list[float]]]) -> DataFrame:
    """(model, round) rows with one error column for each table of the per-model curves, such as holdout_rmse."""
    tables = list(next(iter(curves.values())))
    rows = [(model, r, *errors) for model, c in sorted(curves.items()) for r, errors in enumerate(zip(*[c[t] for t in tables]), start=1)]
    return spark.createDataFrame(rows, ", ".join(["model int", "round int", *[f"{t}_rmse double" for t in tables]]))


def early_stopping(curve: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per model: best_round, stop_round and best_score from its hold-out curve.

    A round improves when its error is below every earlier round's.
    ``stop_round`` is the first round ending ``patience`` rounds in a row
    without improvement (the last round if none); ``best_round`` is the
    improving round with the lowest error up to it, the earliest on a tie.
    """
    by_model = Window.partitionBy("model").orderBy("round")
    earlier = by_model.rowsBetween(Window.unboundedPreceding, -1)
    c = curve.withColumn("_improves", F.coalesce(
        F.col("holdout_rmse") < F.min("holdout_rmse").over(earlier), F.lit(True)))
    fails = ~F.col("_improves")
    for lag in range(1, patience):
        fails = fails & ~F.coalesce(F.lag("_improves", lag).over(by_model), F.lit(True))
    c = c.withColumn("_stops", fails)
    stops = c.groupBy("model").agg(F.coalesce(F.min(F.when(F.col("_stops"), F.col("round"))),
                                              F.max("round")).alias("stop_round"))
    # ``stops`` has one row per model.
    c = c.join(F.broadcast(stops), "model")
    best = (c.where(F.col("_improves") & (F.col("round") <= F.col("stop_round")))
            .groupBy("model", "stop_round")
            .agg(F.min_by(F.struct("round", "holdout_rmse"),
                          F.struct("holdout_rmse", "round")).alias("_b")))
    return best.select("model", F.col("_b.round").alias("best_round"), "stop_round",
                       F.col("_b.holdout_rmse").alias("best_score"))


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model of the first ``rounds`` trees alone."""
    context = SparkContext.getOrCreate()
    regression, array = context._jvm.org.apache.spark.ml.regression, context._gateway.new_array
    trees, weights = array(regression.DecisionTreeRegressionModel, rounds), array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(regression.GBTRegressionModel(f"{model.uid}_{rounds}", trees, weights)).setFeaturesCol(model.getFeaturesCol())


def predict_rounds(model: GBTRegressionModel, df: DataFrame, rounds: int | None,
                   output: str) -> DataFrame:
    """Add ``output``: the prediction of the model's first ``rounds`` trees."""
    some = model.copy() if rounds is None or rounds >= model.getNumTrees else first_trees(model, rounds)
    return some.setPredictionCol(output).transform(df)


def rmse_table(df: DataFrame, label: str, predictions: dict[str, str]) -> DataFrame:
    """(model, rows, rmse) for each named prediction column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, col in predictions.items():
        aggs.append(F.sqrt(F.avg(F.pow(F.col(label) - F.col(col), 2))).alias(f"_r_{name}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("model"), F.col("rows").alias("rows"),
                              F.col(f"_r_{name}").alias("rmse")) for name in predictions])
    return one.select(F.inline(rows))
