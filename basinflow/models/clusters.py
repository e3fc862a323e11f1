"""Cluster basins by terrain, soil and land cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    lit,
    stddev_pop,
    struct,
    when,
)

from basinflow.functions.columns import finite_or_null
from basinflow.functions.stats import has_multiple_values
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN
from basinflow.storage import materialize

CLUSTER_FEATURES = ("mean_elev_m", "mean_slope_deg", "forest_frac", "soil_depth_m")
_MAX_ATTEMPTS = 20


def cluster_basins(
    attributes: DataFrame,
    feature_cols: Sequence[str] = CLUSTER_FEATURES,
    n_clusters: int = 6,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on standardised features, excluding basins with any missing or non-finite feature.

    Returns two DataFrames. The first has each basin's `cluster` and `distance` to its centroid. The second has each
    cluster's size and centroid, both standardised (`centre`) and in the features' original units.
    """
    basins = (
        basin_attributes(attributes)
        .select(*BASIN, *(finite_or_null(name).alias(name) for name in feature_cols))
        .dropna()
    )
    assignments = _assign_clusters(
        materialize(_standardise_features(basins, feature_cols), "traits"), n_clusters
    )
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("n_basins"),
        array(*(avg(col("point")[axis]) for axis in range(len(feature_cols)))).alias(
            "centre"
        ),
        *(avg(name).alias(name) for name in feature_cols),
    )
    distance_sql = "sqrt(aggregate(zip_with(point, centre, (p, c) -> pow(p - c, 2)), 0D, (a, b) -> a + b))"
    centroid_by_cluster = centroids.selectExpr(
        "map_from_entries(collect_list(struct(cluster, centre)))"
    ).scalar()
    assignments_with_centroids = assignments.withColumn(
        "centre", element_at(centroid_by_cluster, col("cluster"))
    )
    return (
        assignments_with_centroids.selectExpr(
            *BASIN, "cluster", f"{distance_sql} AS distance"
        ),
        centroids,
    )


def _standardise_features(basins: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a `point` array of features scaled to zero mean and unit variance. Constant features become 0."""
    moments = basins.agg(
        *(
            struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in feature_cols
        )
    ).first()
    scaled_features = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    )
    return basins.withColumn("point", array(*scaled_features))


def _assign_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Add a `cluster` column, retrying with random initialisation if k-means leaves a cluster empty."""
    effective_k = points.select("point").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return points.withColumn("cluster", lit(0))
    weighted_points = (
        points.groupBy("point").count().withColumn("features", array_to_vector("point"))
    )
    for attempt in range(_MAX_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            k=effective_k,
            initMode=init_mode,
            seed=attempt,
            maxIter=200,
            tol=0.005,
            weightCol="count",
            predictionCol="cluster",
        ).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            return model.transform(
                points.withColumn("features", array_to_vector("point"))
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
