"""Aggregate pings into one row of model inputs per driver, in five alternative feature sets.

``explore``
    Ranges, means and call ratios over raw rows.
``v2``
    Ranges and means over pings deduplicated by timestamp, plus distance and driving time.
``v3``, ``v4`` and ``final``
    Statistics over a driver's distinct values, so that readings repeated while parked don't dominate.
    ``v3`` adds the longest trip, and ``final``, used by the batch job, adds standard deviations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from fleetgrain.functions.clock import driven_seconds, seconds_to_minutes
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators.cleaning import get_first_pings, is_off_call, is_on_call
from fleetgrain.operators.readings import (
    compute_reading_statistics,
    compute_statistics_with_totals,
)
from fleetgrain.operators.tracks import Tracks, compute_steps_by_minute
from fleetgrain.schema import TRIP_GAP_S, DRIVER_KEY


def row_aggregates() -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Map each summary column to its aggregate expression and the function that merges partial results."""
    return {
        "trip_max": (F.max("trip_id"), F.max),
        "lon_max": (F.max("longitude"), F.max),
        "lon_min": (F.min("longitude"), F.min),
        "lat_max": (F.max("latitude"), F.max),
        "lat_min": (F.min("latitude"), F.min),
        "heg_max": (F.max("height"), F.max),
        "heg_min": (F.min("height"), F.min),
        "heg_sum": (F.sum("height"), F.sum),
        "heg_count": (count("height"), F.sum),
        "sp_max": (F.max("speed"), F.max),
        "sp_sum": (F.sum("speed"), F.sum),
        "sp_count": (count("speed"), F.sum),
        "call0": (count_if(is_off_call()), F.sum),
        "call1": (count_if(is_on_call()), F.sum),
    }


def summarise_rows(pings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each driver's minima, maxima, sums and counts, plus any ``extra_aggs``."""
    return pings.groupBy(*DRIVER_KEY).agg(
        *[expr.alias(name) for name, (expr, _) in row_aggregates().items()], *extra_aggs
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`summarise_rows` results into one summary per driver."""
    return summaries.groupBy(*DRIVER_KEY).agg(
        *[merge(name).alias(name) for name, (_, merge) in row_aggregates().items()]
    )


def with_call_ratios(counts: DataFrame) -> DataFrame:
    """Add the ratios of ``call0`` and ``call1`` to their sum; null if the sum is 0."""
    total = col("call0") + col("call1")
    return counts.withColumns(
        {f"call_ratio_{state}": try_divide(f"call{state}", total) for state in (0, 1)}
    )


def with_row_features(summaries: DataFrame) -> DataFrame:
    """Add means, call ratios, and each driver's bounding box extents and volume (in mixed units)."""
    extents = {
        axis: col(f"{axis}_max") - col(f"{axis}_min") for axis in ("lon", "lat", "heg")
    }
    means = {
        f"{prefix}_mean": try_divide(f"{prefix}_sum", f"{prefix}_count")
        for prefix in ("heg", "sp")
    }
    volume = extents["lon"] * extents["lat"] * extents["heg"]
    return with_call_ratios(summaries).withColumns({**extents, **means, "vol": volume})


def travel_aggregates(
    break_s: int = TRIP_GAP_S,
) -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Map each :func:`compute_travel_totals` column to its aggregate and the function that merges partial results."""
    is_first_at_timestamp = ~col("gap_s").eqNullSafe(0)
    return {
        "trip_max": (F.max(when(is_first_at_timestamp, col("trip_id"))), F.max),
        "dis": (F.sum("step"), F.sum),
        "driven_s": (F.sum(driven_seconds(col("gap_s"), break_s)), F.sum),
    }


def compute_travel_totals(
    points: DataFrame, keys: Sequence[str], break_s: int = TRIP_GAP_S
) -> DataFrame:
    """Compute ``trip_max``, ``dis`` in degrees and ``driven_s`` per key, from points with ``gap_s`` and ``step``."""
    return points.groupBy(*keys).agg(
        *[expr.alias(name) for name, (expr, _) in travel_aggregates(break_s).items()]
    )


def with_trip_averages(totals: DataFrame) -> DataFrame:
    """Add ``dri_time`` in minutes and average time and distance per trip, using the max trip id as the trip count."""
    dri_time = seconds_to_minutes(col("driven_s"))
    trip_averages = {
        "ave_dri_time": try_divide(dri_time, "trip_max"),
        "avg_dis": try_divide("dis", "trip_max"),
    }
    return totals.withColumns({"dri_time": dri_time, **trip_averages})


def compute_travel_features(tracks: Tracks, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute each driver's trip, distance and driving time features."""
    return with_trip_averages(
        compute_travel_totals(tracks.by_position().rows, DRIVER_KEY, break_s)
    )


def compute_travel_features_by_trip(
    tracks: Tracks, break_s: int = TRIP_GAP_S
) -> DataFrame:
    """Compute the travel features plus the longest trip's driving time, by aggregating per trip first."""
    points = tracks.by_position().rows.withColumn("trip", zero_if_null("trip_id"))
    driver_totals = (
        compute_travel_totals(points, (*DRIVER_KEY, "trip"), break_s)
        .groupBy(*DRIVER_KEY)
        .agg(
            F.max("trip_max").alias("trip_max"),
            F.sum("dis").alias("dis"),
            F.sum("driven_s").alias("driven_s"),
            seconds_to_minutes(F.max("driven_s")).alias("dri_time_trip_max"),
        )
    )
    return with_trip_averages(driver_totals)


def raw_row_features(pings: DataFrame) -> DataFrame:
    """Compute features over all rows, including duplicates, in a single aggregation regardless of skew."""
    return with_row_features(summarise_rows(pings))


def kept_row_features(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute features over the first ping for each driver and timestamp."""
    driven_s = F.sum(driven_seconds(col("gap_s"), break_s)).alias("driven_s")
    summaries = summarise_rows(
        compute_steps_by_minute(pings), F.sum("step").alias("dis"), driven_s
    )
    return with_trip_averages(with_row_features(summaries))


def distinct_value_features(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute statistics over each driver's distinct readings, along with the travel features.

    With a hot driver key the two results would be partitioned differently, and joining them would reshuffle every
    driver. In that case both reuse the tracks' shuffle, provided each chunk's values fit in arrays.
    """
    tracks = Tracks.of(pings)
    if (
        tracks.cuts.any_hot
        and tracks.cuts.pieces_are_small
        and not tracks.cuts.has_hot_value
    ):
        return with_trip_averages(
            compute_statistics_with_totals(
                tracks.with_repeats(), travel_aggregates(break_s)
            )
        )
    return compute_travel_features(tracks, break_s).join(
        compute_reading_statistics(pings, tracks.cuts), list(DRIVER_KEY)
    )


def longest_trip_features(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute the same features as :func:`distinct_value_features`, plus ``dri_time_trip_max``."""
    tracks = Tracks.of(pings)
    return compute_travel_features_by_trip(tracks, break_s).join(
        compute_reading_statistics(pings, tracks.cuts), list(DRIVER_KEY)
    )


@dataclass(frozen=True)
class FeatureSet:
    """An ordered list of features, the operator that computes them, and the subset excluded from model inputs."""

    name: str
    features: tuple[str, ...]
    operator: Callable[[DataFrame], DataFrame]
    only_shown: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's inputs, in order."""
        return tuple(name for name in self.features if name not in self.only_shown)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature table's columns."""
        return (*DRIVER_KEY, *self.features)

    def build(self, pings: DataFrame) -> DataFrame:
        """Build one row of unscaled features per driver. Undefined features are null."""
        return self.operator(pings).select(*self.columns)


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Each set lists its features in the order its model expects.
EXPLORE = FeatureSet(
    "explore",
    _split_names(
        "trip_max lon_max lon_min lon lat_max lat_min lat heg_max heg_min heg_mean heg vol "
        "sp_max sp_mean call0 call1 call_ratio_0 call_ratio_1"
    ),
    raw_row_features,
    only_shown=("call0", "call1"),
)
V2 = FeatureSet(
    "v2",
    _split_names(
        "trip_max lon_max lon_min lon lat_max lat_min lat heg_max heg_min heg_mean heg vol "
        "sp_max sp_mean dis ave_dri_time dri_time"
    ),
    kept_row_features,
)
V3 = FeatureSet(
    "v3",
    _split_names(
        "trip_max lon_max lon_min lon_50 lat_max lat_min lat_50 heg_max heg_min heg_mean heg_50 "
        "sp_max sp_mean sp_50 dis avg_dis dri_time ave_dri_time dri_time_trip_max"
    ),
    longest_trip_features,
)
V4 = FeatureSet(
    "v4",
    _split_names(
        "trip_max lon_max lon_min lon_50 lat_max lat_min lat_50 heg_max heg_min heg_mean heg_50 "
        "sp_max sp_mean sp_50 dis avg_dis ave_dri_time dri_time"
    ),
    distinct_value_features,
)
FINAL = FeatureSet(
    "final",
    _split_names(
        "trip_max lon_max lon_min lon_50 lon_std lat_max lat_min lat_50 lat_std "
        "heg_max heg_min heg_mean heg_50 heg_std sp_max sp_mean sp_50 sp_std dis avg_dis ave_dri_time dri_time"
    ),
    distinct_value_features,
)
FEATURE_SETS = (EXPLORE, V2, V3, V4, FINAL)


def enrich_first_pings(
    pings: DataFrame, feature_set: FeatureSet = EXPLORE
) -> DataFrame:
    """Join each driver's first ping in file order with that driver's features."""
    return get_first_pings(pings).join(feature_set.build(pings), list(DRIVER_KEY))
