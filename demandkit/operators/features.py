"""Feature preparation for the spend model.

The fitted state of the preparation is small and explicit: the one-hot
levels of the city category (learned once, on the labelled table) and two
mean-spend tables (per customer and per product). The mean tables stay
distributed; they are written to the shared checkpoint folder once, counted
to choose a join strategy, and joined to any number of tables with
``lookup_join``, so a customer holding a large share of rows never lands in
one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import encoding as enc
from ..session import materialize
from .joins import lookup_join

#: More distinct levels than this means the column is not categorical.
MAX_ONE_HOT_LEVELS = 1000

#: Model features, in the order the models see them.
FEATURE_COLUMNS = [
    "gender", "age", "occupation", "stay_in_current_city_years", "marital_status",
    "product_category_1", "product_category_2", "product_category_3",
    "city_category_a", "city_category_b", "city_category_c",
    "user_avg_purchase", "product_avg_purchase",
]
#: Value given to a missing feature; tree models need a number.
MISSING_FEATURE = -1.0


def learn_levels(df: DataFrame, col: str, max_levels: int = MAX_ONE_HOT_LEVELS) -> list[str]:
    """Sorted distinct non-null values of ``col``; fails above ``max_levels``.

    The list becomes output columns, so it is brought to the driver, with
    its size bounded before anything is collected.
    """
    levels = (df.where(F.col(col).isNotNull()).select(F.col(col).cast("string")).distinct()
              .limit(max_levels + 1).collect())
    if len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} distinct values")
    return sorted(r[0] for r in levels)


def level_column(col: str, level: str) -> str:
    return f"{col}_{re.sub(r'[^0-9a-z]+', '_', level.lower())}"


def one_hot(df: DataFrame, col: str, levels: list[str]) -> DataFrame:
    """Add one 0/1 column per level; the source column is kept."""
    return df.withColumns({level_column(col, lv): enc.indicator(col, lv) for lv in levels})


def encode_purchases(df: DataFrame, city_levels: list[str]) -> DataFrame:
    """Encode gender, age and stay as integers and one-hot the city category.

    Applied identically to labelled and unlabelled tables; ``city_levels``
    comes from the labelled table, so both get the same columns.
    """
    encoded = df.withColumns({
        "gender": enc.encode_gender("gender"),
        "age": enc.encode_age("age"),
        "stay_in_current_city_years": enc.encode_stay("stay_in_current_city_years"),
    })
    return one_hot(encoded, "city_category", city_levels)


def mean_by(df: DataFrame, key: str, target: str, name: str) -> DataFrame:
    """Plain mean of ``target`` per ``key`` (partial aggregation, no smoothing)."""
    return df.groupBy(key).agg(F.avg(target).alias(name))


@dataclass
class TargetMeans:
    """Per-customer and per-product mean spend learned on labelled rows."""
    user_means: DataFrame
    product_means: DataFrame
    global_mean: float

    @classmethod
    def fit(cls, labelled: DataFrame, target: str = "purchase") -> "TargetMeans":
        users = materialize(mean_by(labelled, "user_id", target, "user_avg_purchase"))
        products = materialize(mean_by(labelled, "product_id", target, "product_avg_purchase"))
        overall = labelled.agg(F.avg(target)).first()[0]
        return cls(users, products, float(overall) if overall is not None else 0.0)

    def apply(self, df: DataFrame, default: float | None = None) -> DataFrame:
        """Attach both means; unseen keys get ``default`` (null when None)."""
        out = lookup_join(df, self.user_means, "user_id", "left")
        out = lookup_join(out, self.product_means, "product_id", "left")
        if default is not None:
            out = out.withColumns({
                "user_avg_purchase": F.coalesce("user_avg_purchase", F.lit(float(default))),
                "product_avg_purchase": F.coalesce("product_avg_purchase", F.lit(float(default))),
            })
        return out


def feature_columns(df: DataFrame, columns: list[str] = FEATURE_COLUMNS,
                    missing: float = MISSING_FEATURE) -> DataFrame:
    """Cast each feature to double, a missing value becoming ``missing``."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(missing))
                           for c in columns})
