"""Driving time and trip aggregations, based on device-reported trip IDs or gap-based sessionization."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    try_subtract,
    when,
)

from fleetgrain.functions.clock import driven_seconds, seconds_to_minutes
from fleetgrain.functions.numbers import floor_div, zero_if_null
from fleetgrain.operators.statistics import with_histogram_median
from fleetgrain.operators.tracks import Tracks, step_km
from fleetgrain.schema import TRIP_GAP_S, DRIVER_KEY, POSITION_COLUMNS

SWEEP_CUTOFFS_S = (20, 120, 300, 600, 1200, 1800, 3600)


def is_trip_start(break_s: int = TRIP_GAP_S) -> Column:
    """Return whether a ping starts a trip: ``gap_s`` is null (the driver's first ping) or at least ``break_s``."""
    return col("gap_s").isNull() | (col("gap_s") >= break_s)


def driven_km(break_s: int = TRIP_GAP_S) -> Column:
    """Return the distance from the previous ping in km, or 0 at a trip start or if a position is missing."""
    return zero_if_null(when(col("gap_s") < break_s, step_km()))


def summarise_device_trips(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Aggregate pings by driver and device-reported trip ID, treating a null ID as 0.

    A gap shorter than ``break_s`` between two trips counts towards the later trip.
    """
    steps = Tracks.of(pings).by_time().rows.withColumnRenamed("trip_id", "reported_id")
    return steps.groupBy(*DRIVER_KEY, zero_if_null("reported_id").alias("trip_id")).agg(
        F.max("reported_id").alias("reported_id"),
        F.count("*").alias("pings"),
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.sum(driven_seconds(col("gap_s"), break_s)).alias("driven_s"),
    )


def driving_time(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute each driver's total, average per-trip and longest-trip driving time in minutes."""
    total_minutes = seconds_to_minutes(F.sum("driven_s"))
    trip_max = F.max("reported_id")
    return (
        summarise_device_trips(pings, break_s)
        .groupBy(*DRIVER_KEY)
        .agg(
            trip_max.alias("trip_max"),
            total_minutes.alias("dri_time"),
            try_divide(total_minutes, trip_max).alias("ave_dri_time"),
            seconds_to_minutes(F.max("driven_s")).alias("dri_time_trip_max"),
        )
    )


def trip_slot(break_s: int = TRIP_GAP_S) -> Column:
    """Return a ping's slot, a time bucket of ``break_s`` seconds. A driver's pings in one slot always share a trip."""
    return floor_div(col("epoch_s"), break_s)


def summarise_slots(
    deduped_pings: DataFrame, *extra_aggs: Column, break_s: int = TRIP_GAP_S
) -> DataFrame:
    """Aggregate pings by driver and slot for :func:`merge_slots_into_trips`, including any ``extra_aggs``."""
    return deduped_pings.groupBy(*DRIVER_KEY, trip_slot(break_s).alias("slot")).agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("pings"),
        F.max("speed").alias("sp_max"),
        *extra_aggs,
    )


def merge_slots_into_trips(
    slots: DataFrame,
    extra_agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    break_s: int = TRIP_GAP_S,
    keys: Sequence[str] = DRIVER_KEY,
) -> DataFrame:
    """Merge consecutive slots into trips, starting a new trip after a gap of at least ``break_s``.

    ``extra_agg_funcs`` maps additional column names to their aggregate functions.
    Window partition size is bounded by the time span, regardless of ping volume: 72 slots a day at the default gap.
    """
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    return (
        slots.withColumn(
            "gap_s", try_subtract("start_s", lag("end_s").over(slot_window))
        )
        .withColumn("trip_no", count_if(is_trip_start(break_s)).over(slot_window))
        .groupBy(*keys, "trip_no")
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("pings").alias("pings"),
            seconds_to_minutes(F.max("end_s") - F.min("start_s")).alias(
                "driving_minutes"
            ),
            *[
                agg_func(name).alias(name)
                for name, agg_func in (extra_agg_funcs or {}).items()
            ],
            F.max("sp_max").alias("sp_max"),
        )
    )


def gap_trips(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Sessionize each driver's pings by time gap, returning one row per trip, numbered in time order."""
    steps = Tracks.of(pings).by_time(*POSITION_COLUMNS).rows
    slots = summarise_slots(
        steps, F.sum(driven_km(break_s)).alias("km"), break_s=break_s
    )
    return merge_slots_into_trips(slots, {"km": F.sum}, break_s)


def get_trip_endpoints(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Return the first and last ping positions of each gap-based trip. A single-ping trip yields one row."""
    agg_funcs = {"first": min_by, "last": max_by}
    specs = {
        f"{end}_{axis}": (func, axis)
        for end, func in agg_funcs.items()
        for axis in POSITION_COLUMNS
    }
    slot_aggs = [
        func(axis, "epoch_s").alias(name) for name, (func, axis) in specs.items()
    ]
    slots = summarise_slots(Tracks.of(pings).kept().rows, *slot_aggs, break_s=break_s)
    trips = merge_slots_into_trips(
        slots, dict.fromkeys(specs, lambda name: specs[name][0](name, "slot")), break_s
    )
    endpoints = array(
        *[
            struct(*[col(f"{end}_{axis}").alias(axis) for axis in POSITION_COLUMNS])
            for end in agg_funcs
        ]
    )
    return trips.select(
        *DRIVER_KEY,
        "trip_no",
        inline(F.slice(endpoints, 1, least("pings", lit(2)).cast("int"))),
    )


def audit_trip_ids(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Count how often each driver's trip ID changes within a gap-based trip or stays the same between two."""
    trip_id = col("trip_id")
    prev_trip_id = col("prev_trip_id")
    is_start = is_trip_start(break_s)
    return (
        Tracks.of(pings)
        .by_time("trip_id")
        .rows.groupBy(*DRIVER_KEY)
        .agg(
            F.max(trip_id).alias("trip_max"),
            count_distinct(trip_id).alias("reported_trips"),
            count_if(is_start).alias("gap_trips"),
            count_if(~is_start & (trip_id != prev_trip_id)).alias("false_splits"),
            count_if(is_start & (trip_id == prev_trip_id)).alias("missed_splits"),
        )
    )


def sweep_cutoffs(
    pings: DataFrame, cutoffs_s: Sequence[int] = SWEEP_CUTOFFS_S
) -> DataFrame:
    """Compute trip counts and durations per dataset and gap cutoff, shuffling the pings only once."""
    # A trip ends at the next ping followed by a gap of at least the cutoff, or else at the driver's last ping.
    neg_ends = {
        f"minus_end_{cutoff}": when(is_trip_start(cutoff), -col("prev_epoch_s"))
        for cutoff in cutoffs_s
    }
    times = (
        Tracks.of(pings)
        .by_time()
        .running_max(["epoch_s"], {**neg_ends, "last_s": col("epoch_s")}, ahead=True)
        .rows
    )

    def build_duration_struct(cutoff: int) -> Column:
        length_s = coalesce(-col(f"minus_end_{cutoff}"), "last_s", "epoch_s") - col(
            "epoch_s"
        )
        return struct(
            lit(cutoff).alias("cutoff_s"),
            when(is_trip_start(cutoff), length_s).alias("length_s"),
        )

    keys = ("dataset", "cutoff_s")
    length_s = col("length_s")
    count = col("count")
    durations = times.select(
        "dataset", inline(array(*map(build_duration_struct, cutoffs_s)))
    )
    # Durations are whole seconds, so the histogram size is bounded by the longest trip, not the number of trips.
    histogram = durations.filter(length_s.isNotNull()).groupBy(*keys, length_s).count()
    return (
        with_histogram_median(histogram, keys, "length_s", "count")
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("trips"),
            F.sum(when(length_s == 0, count).otherwise(0)).alias("lone_pings"),
            seconds_to_minutes(F.sum(length_s * count)).alias("driving_minutes"),
            seconds_to_minutes(F.sum("median_part")).alias("median_minutes"),
            seconds_to_minutes(F.max(length_s)).alias("longest_minutes"),
        )
    )
