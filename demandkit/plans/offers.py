"""Offers of products that a customer has never had.

Matrix factorisation (ALS) learns from the labelled amounts what kind of products each
customer spends on. Ranking every product for every customer would grow with the product
of both, so customers are gathered into a few tastes by their factors. Products are ranked
once for each taste, and a customer reads the ranking only as far as k products beyond the
number they already have. The level of a customer's own spending shifts their predictions
without changing the order.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import ensure_checkpoint_dir, materialize
from ..sources.tables import read_table
from .sampling import DEFAULT_SEED

TASTES = 16
RANK = 8
#: A customer's own level counts half once they have so many purchases.
LEVEL_PURCHASES = 5


def _tastes(pairs: DataFrame, seed: int, tastes: int) -> tuple[DataFrame, DataFrame]:
    """(user_no, taste) and (taste, product_no, score), score in spend relative to the mean, from (user_no, product_no, share)."""
    ensure_checkpoint_dir(pairs.sparkSession)  # ALS cuts its lineage there
    model = ALS(rank=RANK, maxIter=5, regParam=0.05, seed=seed, userCol="user_no", itemCol="product_no", ratingCol="share",
                checkpointInterval=2).fit(pairs)
    users = materialize(model.userFactors.select(F.col("id").alias("user_no"), array_to_vector("features").alias("features")))
    clusters = KMeans(k=tastes, seed=seed, maxIter=10).fit(users)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in clusters.clusterCenters()])
    likes = clusters.transform(users).select("user_no", F.col("prediction").alias("taste"))
    score = F.aggregate(F.zip_with("centre", F.col("features").cast("array<double>"), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    ranked = (model.itemFactors.select(F.col("id").alias("product_no"), "features", F.posexplode(centres).alias("taste", "centre"))
              .select("taste", "product_no", score.alias("score")))
    return likes, ranked


def offers_beyond(bought: DataFrame, seen: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, tastes: int = TASTES) -> DataFrame:
    """(user_id, rank, product_id, predicted_purchase): k products for each customer of ``seen`` that they don't have there.

    ``bought`` holds labelled amounts (user_id, product_id, purchase); its products are
    the ones on offer. ``seen`` holds every known pair of customer and product, those of
    ``bought`` among them. Customers without labelled amounts get what the mean
    customer would spend most on. Without labelled amounts there are no offers.
    """
    amounts = materialize(bought.groupBy("user_id", "product_id").agg(F.avg("purchase").alias("amount"), F.count(F.lit(1)).alias("n")))
    mean = amounts.agg(F.sum(F.col("amount") * F.col("n")) / F.sum("n")).first()[0]
    if not mean:
        return seen.sparkSession.createDataFrame([], "user_id long, rank int, product_id string, predicted_purchase double")
    products = materialize(number_rows(amounts.select("product_id").distinct(), "product_id", index_col="product_no"))
    users = materialize(number_rows(seen.select("user_id").distinct(), "user_id", index_col="user_no"))
    known = amounts.join(users, "user_id").join(products, "product_id").select(
        F.col("user_no").cast("int"), F.col("product_no").cast("int"), (F.col("amount") / mean).cast("float").alias("share"), "amount", "n")
    # customer 0 has bought every product at its mean and stands for all who have no amounts
    average = known.groupBy("product_no").agg((F.sum(F.col("amount") * F.col("n")) / F.sum("n")).alias("amount"))
    known = materialize(known.select("user_no", "product_no", "share", "amount").union(
        average.select(F.lit(0), "product_no", (F.col("amount") / mean).cast("float"), "amount")))
    likes, scored = _tastes(known.select("user_no", "product_no", "share"), seed, min(tastes, known.select("user_no").distinct().count()))
    cents = lambda c: F.round(c, 2).cast("decimal(18,2)")
    ranking = materialize(scored.join(products, "product_no").select("taste", "product_no", "product_id", cents(F.col("score") * mean).alias("score"))
                          .withColumn("place", F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "product_id"))))
    # how much more than their taste suggests a customer spends on what they buy
    likes = materialize(likes)
    level = (known.join(likes, "user_no").join(ranking, ["taste", "product_no"]).groupBy("user_no")
             .agg(cents(F.sum(F.col("amount") - F.col("score")) / (F.count(F.lit(1)) + LEVEL_PURCHASES)).alias("level")))
    owned = seen.distinct().join(products, "product_id").select("user_id", "product_id")
    average_taste = likes.where("user_no = 0").select(F.col("taste").alias("average_taste"))
    customers = (users.join(owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned")), "user_id", "left")
                 .join(likes, "user_no", "left").join(level, "user_no", "left").withColumn("average_taste", F.lit(average_taste.first()[0]))
                 .select("user_id", F.coalesce("taste", "average_taste").alias("taste"), F.coalesce("level", F.lit(0).cast("decimal(18,2)")).alias("level"),
                         F.explode(F.sequence(F.lit(1), (F.coalesce("owned", F.lit(0)) + k).cast("int"))).alias("place")))
    new = customers.join(ranking, ["taste", "place"]).join(owned, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy("place")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", (F.col("score") + F.col("level")).cast("double").alias("predicted_purchase")))


def new_product_offers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each customer the k products they have never bought on which they would probably spend most."""
    bought = read_table(spark, data_dir, "purchase_train").select("user_id", "product_id", "purchase")
    seen = bought.select("user_id", "product_id").union(read_table(spark, data_dir, "purchase_test").select("user_id", "product_id"))
    return offers_beyond(bought, seen, k, seed)
