"""Predict bike buyers from customer demographics.

Each customer is encoded as a list of traits: readable binary features such as ``cars >= 2`` or
``commute = 2-5 KM``. Null or invalid values produce no trait, so no rows need to be dropped. The
scoring model and the explanatory rules share the same vocabulary.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    from_json,
    lit,
    when,
)

from martwright.functions.dates import age_in_years
from martwright.operators.integrity import BYTE_RANGE
from martwright.operators.ordering import assign_row_numbers
from martwright.plans.sales.features import (
    Warehouse,
    compute_buyer_flags,
    get_product_lines,
)
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df

# Numeric features produce a "name >= threshold" trait for every threshold the value meets.
BUCKET_BOUNDARIES = {
    "age": (30, 35, 40, 45, 50, 55, 60, 65, 70, 80),
    "income": (20_000, 30_000, 40_000, 50_000, 60_000, 80_000, 100_000, 150_000),
    "children": (0, 1, 2, 3, 4, 5),
    "children_at_home": (0, 1, 2, 3, 4),
    "cars": (0, 1, 2, 3, 4),
}

# Each of these columns produces a "name = VALUE" trait.
CATEGORICAL_FEATURES = {
    "region": "region",
    "commute": "commute_distance",
    "education": "english_education",
    "occupation": "english_occupation",
    "gender": "gender",
    "marital_status": "marital_status",
    "home_owner": "house_owner_flag",
}

# Constant trait shared by all customers. Its weight is the intercept.
INTERCEPT_TRAIT = "everyone"

# CountVectorizer keeps only the most frequent terms by default; raise the limit to keep every trait.
_ALL_TRAITS = 2**31 - 1

# Number of equal-width probability bins used to compute holdout metrics.
_NUM_SCORE_BANDS = 10_000


def plausible_count(column: str) -> Column:
    """Return a child or car count, replacing sentinel values such as -1 and 999 with null."""
    return when(col(column).between(*BYTE_RANGE), col(column))


def with_traits(customers: DataFrame, as_of: date | str) -> DataFrame:
    """Add the ``traits`` array column. ``customers`` must have a ``region`` column."""
    with_numeric_features = customers.withColumns(
        {
            "age": age_in_years("birth_date", as_of),
            "income": col("yearly_income"),
            "children": plausible_count("total_children"),
            "children_at_home": plausible_count("number_children_at_home"),
            "cars": plausible_count("number_cars_owned"),
        }
    )
    predicates = [
        f"{name} >= {bound}"
        for name, bounds in BUCKET_BOUNDARIES.items()
        for bound in bounds
    ]
    trait_exprs = [
        f"'{INTERCEPT_TRAIT}'",
        *(f"IF({predicate}, '{predicate}', NULL)" for predicate in predicates),
    ]
    trait_exprs += [
        f"'{name} = ' || upper(rtrim({column}))"
        for name, column in CATEGORICAL_FEATURES.items()
    ]
    non_null_traits = array_compact(expr(f"array({', '.join(trait_exprs)})"))
    return with_numeric_features.select(
        *customers.columns, non_null_traits.alias("traits")
    )


def get_labelled_customers(warehouse: Warehouse, as_of: date | str) -> DataFrame:
    """Return ``traits`` and the ``bike_buyer`` label for customers with at least one purchase."""
    buyers = warehouse.customers_with_region().join(
        compute_buyer_flags(get_product_lines(warehouse)), "customer_key"
    )
    return materialize(
        with_traits(buyers, as_of).select("customer_key", "bike_buyer", "traits")
    )


def get_prospects(warehouse: Warehouse, as_of: date | str) -> DataFrame:
    """Return ``traits`` for customers with no sales rows, including those with an unknown region."""
    buyer_keys = warehouse.sales.select("customer_key").distinct()
    prospects = warehouse.customers_with_region("left").join(
        buyer_keys, "customer_key", "left_anti"
    )
    return with_traits(prospects, as_of).select("customer_key", "traits")


@dataclass(frozen=True)
class BuyerModel:
    """Logistic regression model whose log-odds are the sum of a customer's trait ``weights``.

    It is persisted as a table of traits and weights so analysts can inspect it directly.
    """

    weights: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> BuyerModel:
        """Train a model to predict ``bike_buyer`` from ``traits``.

        One synthetic example per class acts as a prior, so the model is defined even if the
        training data is empty or contains only one class.
        """
        prior = labelled.sparkSession.range(0, 2, numPartitions=1)
        training_data = labelled.select("bike_buyer", "traits").union(
            prior.selectExpr("int(id)", f"array('{INTERCEPT_TRAIT}')")
        )
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", binary=True, vocabSize=_ALL_TRAITS
        ).fit(training_data)
        regression = LogisticRegression(
            labelCol="bike_buyer", regParam=0.02, maxIter=50, tol=1e-4
        )
        model = regression.fit(vectorizer.transform(training_data))
        weights = dict(
            zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())
        )
        weights[INTERCEPT_TRAIT] += model.intercept
        return cls(weights)

    @classmethod
    def from_table(cls, table: DataFrame) -> BuyerModel:
        return cls(dict(table.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, sorted(self.weights.items()), "trait string, weight double"
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Replace ``traits`` with the predicted ``probability`` of buying a bike."""
        weights = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        log_odds = aggregate(
            "traits",
            lit(0.0),
            lambda acc, trait: acc + coalesce(weights[trait], lit(0.0)),
        )
        return customers.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
            "traits"
        )


class ClassificationMetrics(NamedTuple):
    """Binary classification metrics. A metric is None if there is too little data to compute it."""

    customers: int
    buyers: int
    area_under_roc: float | None
    accuracy: float | None


METRICS_DDL = "customers bigint, buyers bigint, area_under_roc double, accuracy double"


def quality(scored: DataFrame) -> ClassificationMetrics:
    """Compute ROC AUC and accuracy from a histogram of predicted probabilities, avoiding a sort."""
    score_bin = floor(col("probability") * _NUM_SCORE_BANDS)
    negatives, positives = histogram = np.zeros((2, _NUM_SCORE_BANDS + 1))
    for label, bin_index, count in (
        scored.groupBy("bike_buyer", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    total_pairs = positives.sum() * negatives.sum()
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    correct_count = (
        negatives[: _NUM_SCORE_BANDS // 2].sum()
        + positives[_NUM_SCORE_BANDS // 2 :].sum()
    )
    return ClassificationMetrics(
        customers=int(histogram.sum()),
        buyers=int(positives.sum()),
        area_under_roc=float(concordant_pairs / total_pairs) if total_pairs else None,
        accuracy=float(correct_count / histogram.sum()) if histogram.any() else None,
    )


def rank_for_mailing(scored: DataFrame, one_in: int) -> DataFrame:
    """Rank customers by descending probability and flag the top ``1 / one_in`` as selected."""
    ranked = assign_row_numbers(
        materialize(scored), [desc("probability"), "customer_key"], "mail_rank"
    )
    is_selected = col("mail_rank") <= math.ceil(ranked.row_count / one_in)
    return ranked.rows.select(
        *scored.columns, "mail_rank", is_selected.alias("is_selected")
    )
