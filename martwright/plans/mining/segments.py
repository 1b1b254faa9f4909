"""Demographic customer segmentation using k-means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, var_pop

from martwright.plans.mining.buyers import plausible_count
from martwright.sources.scratch import materialize

FEATURES = (
    "age",
    "yearly_income",
    "total_children",
    "number_children_at_home",
    "number_cars_owned",
)


class Segmentation(NamedTuple):
    """Each customer's ``segment_id`` and ``distance``, and each segment's size and feature means."""

    customers: DataFrame
    segments: DataFrame


def segment_customers(
    customers: DataFrame, num_segments: int, year: int
) -> Segmentation:
    """Cluster customers on ``FEATURES``, each scaled to unit variance, with age as of ``year``.

    Null or invalid values are imputed with the feature mean. ``distance`` is the Euclidean distance
    from a customer's scaled features to the segment centroid.
    """
    feature_cols = [
        year - F.year("birth_date"),
        col("yearly_income"),
        *map(plausible_count, FEATURES[2:]),
    ]
    raw_features = customers.select(
        "customer_key",
        *(
            column.cast("double").alias(name)
            for name, column in zip(FEATURES, feature_cols)
        ),
    )
    row_count, *moments = raw_features.agg(
        count("*"),
        *(array(avg(name), var_pop(name) * count(name)) for name in FEATURES),
    ).first()
    means = {name: mean or 0.0 for name, (mean, _) in zip(FEATURES, moments)}
    # Imputed values add to the row count but not the sum of squares. Constant features scale to 0.
    scales = {
        name: (row_count / sum_squares) ** 0.5 if sum_squares else 0.0
        for name, (_, sum_squares) in zip(FEATURES, moments)
    }
    scaled = array(*((col(name) - means[name]) * scales[name] for name in FEATURES))
    vectorized = raw_features.fillna(means).withColumn(
        "features", array_to_vector(scaled)
    )
    if row_count:
        kmeans = KMeans(
            k=num_segments, predictionCol="segment_id", maxIter=20, tol=0.01, seed=0
        )
        assigned = kmeans.fit(vectorized).transform(vectorized)
    else:
        assigned = vectorized.withColumn("segment_id", lit(0))

    segments = materialize(
        assigned.groupBy("segment_id").agg(
            count("*").alias("customers"),
            *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        )
    )
    offsets = [(col(name) - col(f"mean_{name}")) * scales[name] for name in FEATURES]
    distance = sqrt(sum(offset**2 for offset in offsets))
    with_centroids = assigned.join(segments, "segment_id")
    return Segmentation(
        with_centroids.select("customer_key", "segment_id", distance.alias("distance")),
        segments,
    )
