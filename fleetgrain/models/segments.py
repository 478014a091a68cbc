"""Unsupervised segmentation of drivers by driving behaviour, using k-means."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from fleetgrain.models.held import cache_as_vectors
from fleetgrain.operators.splits import SEED
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources.scratch import create_small_dataframe

NUM_SEGMENTS = 8
# Clustering has converged once at most this fraction of drivers would be reassigned to another segment.
REASSIGNMENT_TOLERANCE = 0.005


class Segmentation(NamedTuple):
    """Per-driver segment assignments with the distance to the centre, and the segment centres."""

    drivers: DataFrame
    centres: DataFrame


def _centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    return array(*[lit(np.array(centre, float)) for centre in centres])


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _with_nearest_centre(
    points: DataFrame, centres: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    nearest_index = array_position("squares", array_min("squares")).cast("int") - 1
    return points.withColumn(
        "squares", transform(_centres_literal(centres), _squared_distance)
    ).withColumn(output_col, nearest_index)


def _summarize_clusters(assignments: DataFrame, dimensions: int) -> list[Row]:
    """Return the size, mean, minimum driver key and farthest point of each non-empty cluster, largest first."""
    cluster_stats = assignments.groupBy("cluster").agg(
        count("*").alias("drivers"),
        array(*[avg(col("point")[axis]) for axis in range(dimensions)]).alias("mean"),
        F.min(struct(*DRIVER_KEY)).alias("least"),
        F.max(struct(array_min("squares").alias("square"), "point")).alias("farthest"),
        (F.min("point") != F.max("point")).alias("can_split"),
    )
    return sorted(
        cluster_stats.collect(), key=lambda cluster: (-cluster.drivers, cluster.least)
    )


def _fit_initial_centres(points: DataFrame, num_segments: int, seed: int) -> list:
    """Fit centres with MLlib k-means, or return the distinct points if there are at most ``num_segments``.

    MLlib fails if initialization finds fewer distinct points than centres, so ``initSteps`` scales with ``k``.
    """
    distinct_points = points.select("point").distinct().head(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(row.point for row in distinct_points)
    return (
        KMeans(k=num_segments, seed=seed, initSteps=num_segments - 1, maxIter=100)
        .fit(points)
        .clusterCenters()
    )


def _settle(
    points: DataFrame, centres: list, num_drivers: int, num_segments: int
) -> tuple[list, list[Row]]:
    """Run Lloyd iterations until the assignments converge, reseeding empty clusters where possible."""
    while True:
        assignments = _with_nearest_centre(points, centres, "cluster")
        clusters = _summarize_clusters(assignments, len(centres[0]))
        means = [cluster.mean for cluster in clusters]
        candidates = [
            cluster.farthest
            for cluster in clusters
            if cluster.can_split and cluster.farthest.square > 0
        ]
        if len(clusters) < num_segments and candidates:
            centres = [
                *(centres[cluster.cluster] for cluster in clusters),
                max(candidates).point,
            ]
            continue
        is_unchanged = lit([cluster.cluster for cluster in clusters])[
            col("nearest")
        ] == col("cluster")
        if (
            _with_nearest_centre(assignments, means, "nearest")
            .filter(~is_unchanged)
            .count()
            <= REASSIGNMENT_TOLERANCE * num_drivers
        ):
            return centres, clusters
        centres = means


def segment_drivers(
    drivers: DataFrame,
    inputs: Sequence[str],
    num_segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> Segmentation:
    """Cluster drivers on their scaled features. Segments are numbered by descending size, then minimum driver key."""
    points = drivers.withColumn("point", array(*inputs))
    num_drivers = drivers.count()
    if not num_drivers:
        raise ValueError("there are no drivers to segment")
    with cache_as_vectors(points, inputs, num_drivers) as cached_df:
        centres, clusters = _settle(
            cached_df,
            _fit_initial_centres(cached_df, num_segments, seed),
            num_drivers,
            num_segments,
        )

    segment = (
        array_position(
            lit([cluster.cluster for cluster in clusters]), col("cluster")
        ).cast("int")
        - 1
    )
    size = lit([cluster.drivers for cluster in clusters])[col("segment")].cast("bigint")
    distance = sqrt(
        _squared_distance(
            _centres_literal([cluster.mean for cluster in clusters])[col("segment")]
        )
    )
    assignments = (
        _with_nearest_centre(points, centres, "cluster")
        .withColumn("segment", segment)
        .select(
            *DRIVER_KEY,
            "segment",
            size.alias("segment_drivers"),
            distance.alias("distance"),
        )
    )
    schema = ", ".join(
        [
            "segment int",
            "segment_drivers bigint",
            *(f"{name} double" for name in inputs),
        ]
    )
    centre_rows = [
        (segment_id, cluster.drivers, *cluster.mean)
        for segment_id, cluster in enumerate(clusters)
    ]
    return Segmentation(
        assignments, create_small_dataframe(drivers.sparkSession, centre_rows, schema)
    )
