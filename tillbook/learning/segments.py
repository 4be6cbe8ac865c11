"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.functions.money import amounts_as_doubles
from tillbook.operators.customer_value import rfm_measures
from tillbook.session import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_customers(
    orders: DataFrame,
    items: DataFrame,
    as_of: datetime,
    num_segments: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Return ``customer_id, recency_days, frequency, monetary, segment`` using k-means. Segment 0 spends the most.

    Features are log-transformed and standardized so that neither their scales nor outliers dominate the clustering.
    """
    rfm_df = rfm_measures(orders, items, as_of)
    customers = materialize(
        rfm_df.select(
            "customer_id", "recency_days", "frequency", *amounts_as_doubles("monetary")
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    log_features = [_log_scale(name) for name in RFM_COLUMNS]
    stats = customers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = array(
        *(
            (value - mean) / (stddev or 1)
            for value, (mean, stddev) in zip(log_features, stats)
        )
    )
    features_df = customers.withColumn("features", array_to_vector(scaled_features))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        features_df
    )

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: -centroids[cluster][RFM_COLUMNS.index("monetary")],
    )
    segment = get(
        lit([clusters_by_spend.index(cluster) for cluster in range(len(centroids))]),
        "prediction",
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def summarize_segments(segmented_customers: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, averaged in log space and converted back to the original units."""
    centroid = [expm1(avg(_log_scale(name))).alias(name) for name in RFM_COLUMNS]
    return segmented_customers.groupBy("segment").agg(
        count("*").alias("customer_count"), *centroid
    )


def _log_scale(column_name: str) -> Column:
    return log1p(greatest(col(column_name), lit(0)))
