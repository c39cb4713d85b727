"""Visitor segmentation using k-means clustering on request type distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.operators.enrich import deduplicate_requests
from loglens.session import materialize

SHARE_COLUMNS = ("search_share", "view_share", "login_share", "checkout_share")


def request_mix(logs: DataFrame) -> DataFrame:
    """Return each host's fraction of requests by type, in :data:`SHARE_COLUMNS`."""
    predicates = (
        endpoints.is_search,
        endpoints.is_view,
        endpoints.is_login,
        endpoints.is_checkout,
    )
    flags = [
        predicate().cast("int").alias(name)
        for predicate, name in zip(predicates, SHARE_COLUMNS)
    ]
    requests = deduplicate_requests(logs, "host", *flags)
    return requests.groupBy("host").agg(
        *[F.avg(name).alias(name) for name in SHARE_COLUMNS]
    )


def _fit_centroids(
    host_features: DataFrame, k: int, num_runs: int
) -> list[list[float]]:
    # Most hosts send few requests, so vectors repeat. Cluster distinct vectors, weighted by count.
    points = materialize(host_features.groupBy(*SHARE_COLUMNS).count())
    first_points = points.orderBy(*SHARE_COLUMNS).select(*SHARE_COLUMNS).take(k + 1)
    if len(first_points) <= k:
        return [list(point) for point in first_points]
    vectors = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(points)
    models = [
        KMeans(k=k, weightCol="count", seed=seed, maxIter=50, tol=2e-3).fit(vectors)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *[
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_hosts(logs: DataFrame, k: int = 6, num_runs: int = 2) -> DataFrame:
    """Return each host's request mix and k-means ``segment``, using the best of ``num_runs`` fits."""
    host_features = materialize(request_mix(logs))
    return host_features.withColumn(
        "segment", _nearest_centroid(_fit_centroids(host_features, k, num_runs))
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the number of ``hosts`` and the mean request mix for each segment."""
    means = [F.avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("hosts"), *means)
