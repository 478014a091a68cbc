"""Driving behaviour features: phone use, manoeuvres, hourly profiles and weekly exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from fleetgrain.functions.clock import (
    date_key,
    day_number_to_date,
    day_number,
    driven_seconds,
    seconds_to_minutes,
    utc_hour,
    to_local_epoch_s,
)
from fleetgrain.functions.numbers import null_if_negative
from fleetgrain.operators.cleaning import dedup_pings, is_on_call
from fleetgrain.operators.features import summarise_rows, with_call_ratios
from fleetgrain.operators.tracks import Tracks, delta_from_previous
from fleetgrain.operators.trips import driven_km, is_trip_start
from fleetgrain.schema import TRIP_GAP_S, DRIVER_KEY, POSITION_COLUMNS
from fleetgrain.sources.scratch import materialize

WEEK_DAYS = 7


def call_ratios(pings: DataFrame) -> DataFrame:
    """Compute each driver's shares of deduplicated pings off and on a call, imputing nulls with the fleet mean."""
    ratio_cols = ("call_ratio_0", "call_ratio_1")
    ratios = with_call_ratios(
        materialize(
            summarise_rows(dedup_pings(pings)).select(*DRIVER_KEY, "call0", "call1")
        )
    )
    fleet_means = ratios.agg(*map(avg, ratio_cols)).first()
    imputed_cols = {
        name: coalesce(name, lit(mean)) for name, mean in zip(ratio_cols, fleet_means)
    }
    return ratios.withColumns(
        {**imputed_cols, "is_imputed": col("call_ratio_0").isNull()}
    )


def call_episodes(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Sessionize each driver's consecutive on-call pings into one row per episode, with speed statistics."""
    prev_on_call = coalesce(col("prev_call_state") > 0, lit(False))
    episode_start = when(
        is_on_call() & (is_trip_start(break_s) | ~prev_on_call), col("epoch_s")
    )
    speed = null_if_negative(col("speed"))
    return (
        Tracks.of(pings)
        .by_time("call_state")
        .running_max(["epoch_s"], {"earlier_start": episode_start})
        .rows.filter(is_on_call())
        .groupBy(*DRIVER_KEY, coalesce(episode_start, "earlier_start").alias("start_s"))
        .agg(
            F.max("epoch_s").alias("end_s"),
            count("*").alias("pings"),
            F.max(speed).alias("sp_max"),
            avg(speed).alias("sp_mean"),
        )
    )


def manoeuvre_features(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Compute each driver's peak acceleration and braking, mean turn and total climb between pings of the same trip."""
    cleaned_pings = pings.withColumns(
        {name: null_if_negative(col(name)) for name in ("speed", "direction")}
    )
    is_same_trip = ~is_trip_start(break_s)
    acceleration = when(is_same_trip, delta_from_previous("speed") / col("gap_s"))
    heading_change = when(is_same_trip, F.abs(delta_from_previous("direction")) % 360)

    def clip_at_zero(delta: Column) -> Column:
        return when(delta > 0, delta).when(delta.isNotNull(), 0.0)

    return (
        Tracks.of(cleaned_pings)
        .by_time("speed", "direction", "height")
        .rows.groupBy(*DRIVER_KEY)
        .agg(
            count_if(is_same_trip).alias("pairs"),
            clip_at_zero(F.max(acceleration)).alias("max_acceleration"),
            clip_at_zero(-F.min(acceleration)).alias("max_braking"),
            avg(least(heading_change, 360 - heading_change)).alias("mean_turn"),
            F.sum(
                clip_at_zero(when(is_same_trip, delta_from_previous("height")))
            ).alias("climb"),
        )
    )


def hourly_profile(
    pings: DataFrame, timezone: str = "UTC", break_s: int = TRIP_GAP_S
) -> DataFrame:
    """Aggregate ping count, driving time and mean speed per driver and hour of day in ``timezone``."""
    hourly = (
        Tracks.of(pings)
        .by_time()
        .rows.groupBy(
            *DRIVER_KEY,
            utc_hour(to_local_epoch_s(col("epoch_s"), timezone)).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("pings"),
            F.sum(driven_seconds(col("gap_s"), break_s)).alias("driven_s"),
            avg(null_if_negative(col("speed"))).alias("sp_mean"),
        )
    )
    time_share = try_divide(
        "driven_s", F.sum("driven_s").over(Window.partitionBy(*DRIVER_KEY))
    )
    driving_minutes = seconds_to_minutes(col("driven_s")).alias("driving_minutes")
    return hourly.select(
        *DRIVER_KEY,
        "hour_of_day",
        "pings",
        driving_minutes,
        time_share.alias("time_share"),
        "sp_mean",
    )


def compute_rolling_exposure(
    pings: DataFrame, window_days: int = WEEK_DAYS, break_s: int = TRIP_GAP_S
) -> DataFrame:
    """Compute each driver's minutes and kilometres per UTC day and over the trailing ``window_days`` calendar days."""
    daily = (
        Tracks.of(pings)
        .by_time(*POSITION_COLUMNS)
        .rows.groupBy(*DRIVER_KEY, day_number(col("epoch_s")).alias("day"))
        .agg(
            F.sum(driven_seconds(col("gap_s"), break_s)).alias("driven_s"),
            F.sum(driven_km(break_s)).alias("km"),
        )
    )
    rolling_window = (
        Window.partitionBy(*DRIVER_KEY).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        *DRIVER_KEY,
        date_key(day_number_to_date(col("day"))).alias("date_key"),
        seconds_to_minutes(col("driven_s")).alias("day_minutes"),
        col("km").alias("day_km"),
        seconds_to_minutes(F.sum("driven_s").over(rolling_window)).alias(
            "week_minutes"
        ),
        F.sum("km").over(rolling_window).alias("week_km"),
        count("*").over(rolling_window).cast("int").alias("week_days"),
    )
