"""Customer segmentation with k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    row_number,
    stddev_pop,
)

from tillwise.analytics.sales import aggregate_customer_rfm
from tillwise.sources.scratch import materialize

log = logging.getLogger(__name__)

_SEEDS = range(10)
_MAX_ITERATIONS = 100
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def cluster_customers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each known customer's RFM metrics and a ``segment`` numbered by ascending spend.

    The features are recency, ln(frequency) and ln(1 + monetary), each standardized to unit variance so
    that neither units nor a few high spenders dominate the clustering.
    """
    customers = materialize(aggregate_customer_rfm(sales))
    features_df = _assemble_features(customers)
    # K-means needs more distinct points than segments. Otherwise, assign each distinct point its own segment.
    distinct_points = features_df.select("features").distinct().limit(num_segments + 1)
    if distinct_points.count() <= num_segments:
        assignments = distinct_points.withColumn(
            "segment", row_number().over(Window.orderBy("features")) - 1
        )
        return features_df.join(broadcast(assignments), "features").select(
            *customers.columns, "segment"
        )

    model = _fit_kmeans(features_df, num_segments)
    clusters_by_spend = sorted(
        range(num_segments),
        key=[center[0] for center in model.clusterCenters()].__getitem__,
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def _assemble_features(customers: DataFrame) -> DataFrame:
    features = {
        "x_money": log1p(greatest(col("monetary").cast("double"), lit(0.0))),
        "x_frequency": F.log("frequency"),
        "x_recency": col("recency_days").cast("double"),
    }
    stats = customers.agg(
        *(array(avg(x), stddev_pop(x)).alias(name) for name, x in features.items())
    ).first()
    scaled = {}
    for name, feature in features.items():
        mean, stddev = stats[name]
        scaled[name] = (feature - mean) / stddev if stddev else lit(0.0)
    return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        customers.withColumns(scaled)
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a different initialization if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            if model.summary.numIter >= _MAX_ITERATIONS:
                log.warning(
                    "The segments had not settled after %d iterations", _MAX_ITERATIONS
                )
            return model
    raise RuntimeError(
        f"K-means found fewer than {num_segments} segments from {len(_SEEDS)} starts"
    )
