"""Purchase-table jobs: encodings, mean-spend features and profiles.

The labelled table (``purchase_train``) fixes everything learned: one-hot
levels and the mean spend per customer and per product. The unlabelled table
(``purchase_test``) only receives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import encoding as enc
from ..operators import profiling as prof
from ..operators.features import (FEATURE_COLUMNS, TargetMeans, encode_purchases,
                                  feature_columns, learn_levels, one_hot)
from ..operators.joins import lookup_join
from ..session import materialize
from ..sources.tables import read_table

INTEGER_COLUMNS = ["user_id", "occupation", "marital_status", "product_category_1",
                   "product_category_2", "product_category_3", "purchase"]
CATEGORICAL_COLUMNS = ["age", "gender", "occupation", "city_category",
                       "stay_in_current_city_years", "product_category_1",
                       "product_category_2", "product_category_3"]
ENCODED_ORDER = ["user_id", "product_id", "gender", "age", "occupation", "city_category",
                 "stay_in_current_city_years", "marital_status", "product_category_1",
                 "product_category_2", "product_category_3"]


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_train")


def test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_test")


def city_levels(train: DataFrame) -> list[str]:
    return learn_levels(train, "city_category")


def prepare_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows, encoded exactly as the rows to score are."""
    train = train_table(spark, data_dir)
    levels = city_levels(train)
    out = encode_purchases(train, levels)
    onehots = [c for c in out.columns if c.startswith("city_category_")]
    return out.select(*ENCODED_ORDER, *onehots, "purchase")


def prepare_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to score, encoded with the levels of the labelled rows."""
    levels = city_levels(train_table(spark, data_dir))
    out = encode_purchases(test_table(spark, data_dir), levels)
    onehots = [c for c in out.columns if c.startswith("city_category_")]
    return out.select(*ENCODED_ORDER, *onehots)


def encode_purchase_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and distinct attribute combination, encoded, with its row count.

    Rows are grouped on the raw attributes first, so the encoding runs once
    per combination rather than once per purchase.
    """
    keys = ["user_id", "gender", "age", "occupation", "city_category",
            "stay_in_current_city_years", "marital_status"]
    combos = train_table(spark, data_dir).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchase_rows"))
    return combos.select("user_id", enc.encode_gender("gender").alias("gender"),
                         enc.encode_age("age").alias("age"), "occupation", "city_category",
                         enc.encode_stay("stay_in_current_city_years")
                         .alias("stay_in_current_city_years"),
                         "marital_status", "purchase_rows")


ENCODE_PURCHASE_DEMOGRAPHICS_SQL = """
SELECT user_id,
  CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender,
  CASE age WHEN '0-17' THEN 15 WHEN '18-25' THEN 21 WHEN '26-35' THEN 30 WHEN '36-45' THEN 40
           WHEN '46-50' THEN 48 WHEN '51-55' THEN 53 WHEN '55+' THEN 60 END AS age,
  occupation, city_category,
  CASE WHEN stay_in_current_city_years = '4+' THEN 4 ELSE stay_in_current_city_years::INT END
    AS stay_in_current_city_years,
  marital_status, count(*) AS purchase_rows
FROM purchase_train
GROUP BY user_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status
"""

PREPARE_PURCHASE_FEATURES_SQL = """
SELECT user_id, product_id,
  CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender,
  CASE age WHEN '0-17' THEN 15 WHEN '18-25' THEN 21 WHEN '26-35' THEN 30 WHEN '36-45' THEN 40
           WHEN '46-50' THEN 48 WHEN '51-55' THEN 53 WHEN '55+' THEN 60 END AS age,
  occupation, city_category,
  CASE WHEN stay_in_current_city_years = '4+' THEN 4 ELSE stay_in_current_city_years::INT END
    AS stay_in_current_city_years,
  marital_status, product_category_1, product_category_2, product_category_3,
  coalesce((city_category = 'A')::INT, 0) AS city_category_a,
  coalesce((city_category = 'B')::INT, 0) AS city_category_b,
  coalesce((city_category = 'C')::INT, 0) AS city_category_c,
  purchase
FROM purchase_train
"""


def one_hot_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to score with 0/1 city columns for the levels of the labelled rows."""
    levels = city_levels(train_table(spark, data_dir))
    out = one_hot(test_table(spark, data_dir).select("user_id", "product_id", "city_category"),
                  "city_category", levels)
    return out


ONE_HOT_CITY_CATEGORY_SQL = """
SELECT user_id, product_id, city_category,
  coalesce((city_category = 'A')::INT, 0) AS city_category_a,
  coalesce((city_category = 'B')::INT, 0) AS city_category_b,
  coalesce((city_category = 'C')::INT, 0) AS city_category_c
FROM purchase_test
"""


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows with every missing numeric value replaced by 0."""
    return train_table(spark, data_dir).na.fill(0)


FILL_MISSING_CATEGORIES_SQL = """
SELECT user_id, product_id, gender, age, occupation, city_category, stay_in_current_city_years,
  marital_status, product_category_1, coalesce(product_category_2, 0) AS product_category_2,
  coalesce(product_category_3, 0) AS product_category_3, purchase
FROM purchase_train
"""


def user_avg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean purchase per customer."""
    return train_table(spark, data_dir).groupBy("user_id").agg(
        F.avg("purchase").alias("user_avg_purchase"))


USER_AVG_PURCHASE_SQL = """
SELECT user_id, avg(purchase) AS user_avg_purchase FROM purchase_train GROUP BY user_id
"""


def product_avg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean purchase per product."""
    return train_table(spark, data_dir).groupBy("product_id").agg(
        F.avg("purchase").alias("product_avg_purchase"))


PRODUCT_AVG_PURCHASE_SQL = """
SELECT product_id, avg(purchase) AS product_avg_purchase FROM purchase_train GROUP BY product_id
"""


def purchase_in_sample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row with its customer's and product's mean over the same table."""
    train = train_table(spark, data_dir)
    means = TargetMeans.fit(train)
    return means.apply(train.select("user_id", "product_id", "purchase"))


PURCHASE_IN_SAMPLE_MEANS_SQL = """
SELECT user_id, product_id, purchase,
  avg(purchase) OVER (PARTITION BY user_id) AS user_avg_purchase,
  avg(purchase) OVER (PARTITION BY product_id) AS product_avg_purchase
FROM purchase_train
"""


def test_with_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to score with the means learned on the labelled rows (null when unseen)."""
    means = TargetMeans.fit(train_table(spark, data_dir))
    return means.apply(test_table(spark, data_dir).select("user_id", "product_id"))


TEST_WITH_TRAINING_MEANS_SQL = """
SELECT t.user_id, t.product_id, u.m AS user_avg_purchase, p.m AS product_avg_purchase
FROM purchase_test t
LEFT JOIN (SELECT user_id, avg(purchase) AS m FROM purchase_train GROUP BY 1) u USING (user_id)
LEFT JOIN (SELECT product_id, avg(purchase) AS m FROM purchase_train GROUP BY 1) p USING (product_id)
"""


def purchase_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen model features (doubles, missing as -1) and the label of each labelled row."""
    encoded = prepare_purchase_features(spark, data_dir)
    means = TargetMeans.fit(train_table(spark, data_dir))
    out = feature_columns(means.apply(encoded))
    return out.select("user_id", "product_id", *FEATURE_COLUMNS,
                      F.col("purchase").cast("double").alias("label"))


PURCHASE_FEATURE_MATRIX_SQL = """
WITH e AS (""" + PREPARE_PURCHASE_FEATURES_SQL + """),
m AS (SELECT *, avg(purchase) OVER (PARTITION BY user_id) AS u,
             avg(purchase) OVER (PARTITION BY product_id) AS p FROM e)
SELECT user_id, product_id, gender::DOUBLE AS gender, age::DOUBLE AS age,
  occupation::DOUBLE AS occupation, stay_in_current_city_years::DOUBLE AS stay_in_current_city_years,
  marital_status::DOUBLE AS marital_status, product_category_1::DOUBLE AS product_category_1,
  coalesce(product_category_2::DOUBLE, -1.0) AS product_category_2,
  coalesce(product_category_3::DOUBLE, -1.0) AS product_category_3,
  city_category_a::DOUBLE AS city_category_a, city_category_b::DOUBLE AS city_category_b,
  city_category_c::DOUBLE AS city_category_c, u AS user_avg_purchase, p AS product_avg_purchase,
  purchase::DOUBLE AS label
FROM m
"""


def purchase_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, extremes and exact quartiles of every integer column."""
    return prof.describe(train_table(spark, data_dir), INTEGER_COLUMNS)


PURCHASE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM purchase_train"""
    for c in INTEGER_COLUMNS)


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, present and missing counts of each labelled-table column."""
    return prof.column_profile(train_table(spark, data_dir))


def purchase_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked frequency of each value of the eight categorical columns."""
    return prof.value_counts(train_table(spark, data_dir), CATEGORICAL_COLUMNS)


PURCHASE_VALUE_COUNTS_SQL = """
WITH v AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS value FROM purchase_train WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_COLUMNS) + """),
f AS (SELECT "column", value, count(*) AS frequency FROM v GROUP BY ALL)
SELECT "column", value, frequency,
  row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC)::INT AS rank
FROM f
"""


def purchase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amounts over ten equal-width bins."""
    return prof.histogram(train_table(spark, data_dir), "purchase", 10)


PURCHASE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(purchase)::DOUBLE AS lo, max(purchase)::DOUBLE AS hi,
                  (max(purchase) - min(purchase))::DOUBLE / 10 AS w FROM purchase_train),
b AS (SELECT range::INT AS bin FROM range(1, 11)),
e AS (SELECT bin, CASE WHEN w > 0 THEN lo + (bin - 1) * w ELSE lo END AS lo_e,
             CASE WHEN w > 0 THEN lo + bin * w ELSE lo END AS hi_e FROM b, s)
SELECT bin, lo_e AS lo, hi_e AS hi,
  (SELECT count(*) FROM purchase_train, s
   WHERE CASE WHEN s.w = 0 THEN e.bin = 1
              ELSE purchase >= e.lo_e AND (purchase < e.hi_e OR (e.bin = 10 AND purchase <= s.hi)) END
  ) AS count
FROM e
"""


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate purchase quartiles per city category (rank error 1e-4)."""
    q = prof.approx_quantiles(train_table(spark, data_dir), "purchase", "city_category")
    return q.select("city_category", "n", *[F.col("_q")[i].cast("long").alias(name)
                                            for i, name in enumerate(["q25", "q50", "q75"])])


def spend_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct customers, total and mean spend per gender, age band and city."""
    return (train_table(spark, data_dir).groupBy("gender", "age", "city_category")
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.countDistinct("user_id").alias("users"),
                 F.sum("purchase").alias("total_purchase"))
            .withColumn("avg_purchase", F.col("total_purchase") / F.col("purchase_rows")))


SPEND_BY_DEMOGRAPHIC_SQL = """
SELECT gender, age, city_category, count(*) AS purchase_rows, count(DISTINCT user_id) AS users,
  sum(purchase)::BIGINT AS total_purchase, sum(purchase) / count(*) AS avg_purchase
FROM purchase_train GROUP BY ALL
"""


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: rows, distinct products, total, mean, smallest and largest amount."""
    return (train_table(spark, data_dir).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.countDistinct("product_id").alias("products"),
                 F.sum("purchase").alias("total_purchase"),
                 F.min("purchase").alias("min_purchase"),
                 F.max("purchase").alias("max_purchase"))
            .select("user_id", "purchase_rows", "products", "total_purchase",
                    (F.col("total_purchase") / F.col("purchase_rows")).alias("avg_purchase"),
                    "min_purchase", "max_purchase"))


USER_PURCHASE_SUMMARY_SQL = """
SELECT user_id, count(*) AS purchase_rows, count(DISTINCT product_id) AS products,
  sum(purchase)::BIGINT AS total_purchase, sum(purchase) / count(*) AS avg_purchase,
  min(purchase) AS min_purchase, max(purchase) AS max_purchase
FROM purchase_train GROUP BY user_id
"""


def unseen_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows to score carry a customer or product the labelled rows never show.

    The labelled keys are reduced to distinct ids and flagged onto the rows
    to score with ``lookup_join``; everything else is one aggregation.
    """
    train = train_table(spark, data_dir)
    users = materialize(train.select("user_id").distinct().withColumn("_seen_user", F.lit(True)))
    products = materialize(train.select("product_id").distinct()
                           .withColumn("_seen_product", F.lit(True)))
    test = test_table(spark, data_dir).select("user_id", "product_id")
    flagged = lookup_join(lookup_join(test, users, "user_id"), products, "product_id")
    uu = F.col("_seen_user").isNull()
    up = F.col("_seen_product").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(uu).alias("unseen_user_rows"),
        F.count_if(up).alias("unseen_product_rows"),
        F.count_if(uu & up).alias("unseen_both_rows"),
        F.countDistinct(F.when(uu, F.col("user_id"))).alias("unseen_users"),
        F.countDistinct(F.when(up, F.col("product_id"))).alias("unseen_products"))


UNSEEN_KEY_RATES_SQL = """
WITH t AS (
  SELECT user_id, product_id,
    user_id NOT IN (SELECT user_id FROM purchase_train) AS uu,
    product_id NOT IN (SELECT product_id FROM purchase_train) AS up
  FROM purchase_test)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE uu) AS unseen_user_rows,
  count(*) FILTER (WHERE up) AS unseen_product_rows, count(*) FILTER (WHERE uu AND up) AS unseen_both_rows,
  count(DISTINCT CASE WHEN uu THEN user_id END) AS unseen_users,
  count(DISTINCT CASE WHEN up THEN product_id END) AS unseen_products
FROM t
"""

PURCHASE_COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
""" + ",\n".join(
    f"  ({i + 1}, '{c}', '{t}', (SELECT count({c}) FROM purchase_train), "
    f"(SELECT count(*) - count({c}) FROM purchase_train))"
    for i, (c, t) in enumerate([
        ("user_id", "bigint"), ("product_id", "string"), ("gender", "string"), ("age", "string"),
        ("occupation", "int"), ("city_category", "string"),
        ("stay_in_current_city_years", "string"), ("marital_status", "int"),
        ("product_category_1", "int"), ("product_category_2", "int"),
        ("product_category_3", "int"), ("purchase", "bigint")])) + """
) AS p(position, "column", data_type, non_null, null_count)
"""
