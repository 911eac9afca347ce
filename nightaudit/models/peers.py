"""Cluster hotels into peer groups by business mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.plans.gold import is_cancelled
from nightaudit.session import run_concurrently
from nightaudit.sources.scratch import materialize

_NUM_INITS = 3


def compute_business_mix(bookings: DataFrame, min_bookings: int = 20) -> DataFrame:
    """Compute corporate, group, OTA and cancelled shares for each hotel with at least ``min_bookings`` bookings."""
    conditions = {
        "corporate_share": F.col("market_segment") == "Corporate",
        "group_share": F.col("market_segment") == "Group",
        "ota_share": F.col("booking_channel") == "OTA",
        "cancelled_share": is_cancelled(),
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    hotels = bookings.groupBy("hotel_id").agg(*shares, F.count("*").alias("bookings"))
    return hotels.filter(F.col("bookings") >= min_bookings).drop("bookings")


def assign_peer_groups(mix: DataFrame, num_groups: int = 4) -> DataFrame:
    """Add a k-means ``peer_group`` to the output of ``compute_business_mix``, numbered by ascending corporate share.

    K-means can converge to a poor local optimum or leave a cluster empty, so it is run with several initializations
    and the best model is selected.
    """
    feature_cols = [name for name in mix.columns if name != "hotel_id"]
    hotels = materialize(mix).withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    if hotels.isEmpty():
        return hotels.select(*mix.columns, F.lit(0).alias("peer_group"))

    # Spark would choose the block solver, which fails when there are fewer distinct hotels than clusters.
    kmeans = partial(
        KMeans, k=num_groups, initSteps=num_groups, maxIter=100, tol=1e-3, solver="row"
    )
    estimators = [kmeans(seed=seed) for seed in range(_NUM_INITS)]
    best_model = min(
        run_concurrently(
            mix.sparkSession,
            [partial(estimator.fit, hotels) for estimator in estimators],
        ),
        key=_model_selection_key,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    group_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(hotels).select(
        *mix.columns, F.get(group_ids, "prediction").alias("peer_group")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
