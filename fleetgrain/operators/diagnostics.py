"""Feature table diagnostics to run before modelling: correlation, drift and label trend by exposure."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    lit,
    sequence,
    signum,
    try_divide,
    when,
)

from fleetgrain.functions.clock import driven_seconds, seconds_to_minutes
from fleetgrain.functions.numbers import zero_if_null, sample_stddev
from fleetgrain.operators.labels import get_labelled_drivers
from fleetgrain.operators.splits import with_deciles
from fleetgrain.operators.statistics import describe_groups
from fleetgrain.operators.tracks import Tracks
from fleetgrain.schema import DRIVER_KEY, TEST, TRAIN
from fleetgrain.sources.scratch import materialize, create_small_dataframe


def compute_correlations(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over drivers with both values; null if either column is constant."""
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    values, pair_id = col("values"), col("pair")
    a, b = (
        values[lit(np.array(indices, np.int32))[pair_id]] for indices in zip(*pairs)
    )
    coefficient = try_divide(
        covar_samp("a", "b"), sample_stddev("a") * sample_stddev("b")
    )
    # Rounding error can push a perfect correlation just outside [-1, 1].
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    correlations_df = (
        features.select(
            array(*[col(name).cast("double") for name in names]).alias("values")
        )
        .withColumn("pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select(pair_id, a.alias("a"), b.alias("b"))
        .dropna()
        .groupBy(pair_id)
        .agg(count("*").alias("drivers"), clamped.alias("correlation"))
    )
    pair_rows = [(index, names[i], names[j]) for index, (i, j) in enumerate(pairs)]
    pairs_df = create_small_dataframe(
        features.sparkSession, pair_rows, "pair int, name_a string, name_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left").fillna(0, "drivers").drop("pair")
    )


def compute_feature_drift(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's train and test summary statistics and the standardised mean shift."""
    features = materialize(
        features.select("dataset", *[col(name).cast("double") for name in columns])
    )
    dataset_sizes = dict(features.groupBy("dataset").count().collect())
    unpivoted_df = features.unpivot("dataset", list(columns), "feature", "value")
    stats_df = describe_groups(unpivoted_df, ["dataset", "feature"], "value")

    def build_stat_columns(dataset: str) -> list[Column]:
        def get_stat(statistic: str) -> Column:
            return F.max(when(col("dataset") == dataset, col(statistic)))

        non_null_count = zero_if_null(get_stat("count"))
        counts = [
            non_null_count.alias(f"{dataset}_drivers"),
            (dataset_sizes.get(dataset, 0) - non_null_count).alias(
                f"{dataset}_missing"
            ),
        ]
        return counts + [
            get_stat(statistic).alias(f"{dataset}_{statistic}")
            for statistic in ("mean", "median", "std")
        ]

    names_df = create_small_dataframe(
        features.sparkSession, [(name,) for name in columns], "feature string"
    )
    comparison_df = (
        names_df.join(stats_df, "feature", "left")
        .groupBy("feature")
        .agg(*build_stat_columns(TRAIN), *build_stat_columns(TEST))
    )
    return comparison_df.withColumn(
        "mean_shift", try_divide(col("test_mean") - col("train_mean"), "train_std")
    )


def summarise_labels_by_exposure(pings: DataFrame) -> DataFrame:
    """Summarise labelled drivers by driving-time decile: driver and loss counts, time range and mean label."""
    driven_s = F.sum(driven_seconds(col("gap_s"))).alias("driven_s")
    exposure = Tracks.of(pings).by_time().rows.groupBy(*DRIVER_KEY).agg(driven_s)
    drivers = materialize(exposure.join(get_labelled_drivers(pings), list(DRIVER_KEY)))
    return (
        with_deciles(drivers, ["driven_s", "driver_id"])
        .groupBy("decile")
        .agg(
            count("*").alias("drivers"),
            count_if(col("y") > 0).alias("positives"),
            seconds_to_minutes(F.min("driven_s")).alias("min_minutes"),
            seconds_to_minutes(F.max("driven_s")).alias("max_minutes"),
            avg("y").alias("mean_y"),
        )
    )
