"""Buyer segmentation by recency, tenure and order frequency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.plans.parallel import run_in_parallel
from tierhouse.sources.scratch import materialize

# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)


def segment_buyers(orders: DataFrame, as_of: date, num_segments: int = 5) -> DataFrame:
    """Cluster the customers who ordered before ``as_of`` with k-means.

    The features are days since the last order, days since the first order and log order count,
    each standardized. Identical feature vectors are deduplicated and weighted by their count,
    so the training set scales with the date range rather than the number of customers.
    """
    days_ago = F.datediff(F.lit(as_of), utc.day("order_ts"))
    buyers = materialize(
        orders.filter((F.col("order_id") != 0) & (F.col("customer_id") != 0))
        .filter(F.col("order_ts") < utc.midnight(as_of))
        .groupBy("customer_id")
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count("*").alias("order_count"),
        )
    )
    features = (F.col("recency_days"), F.col("tenure_days"), F.log("order_count"))
    moments = buyers.agg(
        *(F.struct(F.mean(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(std for _, std in moments):
        return buyers.withColumn("segment", F.lit(0))

    standardized = (
        (col - mean) / (std or 1.0) for col, (mean, std) in zip(features, moments)
    )
    feature_vector = array_to_vector(F.array(*standardized))
    points = materialize(
        buyers.groupBy("recency_days", "tenure_days", "order_count").count()
    )
    # Spark's fit fails without k distinct initial centroids, which only random init guarantees.
    init_params = {"k": min(num_segments, points.count()), "initMode": "random"}

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(seed=seed, tol=0.01, weightCol="count", **init_params)
        return kmeans.setPredictionCol("segment").fit(
            points.withColumn("features", feature_vector)
        )

    models = run_in_parallel(orders.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(buyers.withColumn("features", feature_vector)).drop(
        "features"
    )
