"""Distance travelled in planar degrees and great-circle kilometres, plus GPS jump detection and interpolation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_subtract, when

from fleetgrain.functions.clock import (
    HOUR_S,
    date_key,
    day_number_to_date,
    day_number,
    ping_date_key,
)
from fleetgrain.functions.geo import has_position, haversine_m
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators.tracks import (
    Tracks,
    delta_from_previous,
    step_endpoints,
    step_km,
    compute_steps_within_days,
)
from fleetgrain.schema import TRIP_GAP_S, DRIVER_KEY, POSITION_COLUMNS, TIME_ORDER

SPEED_LIMIT_KMH = 300.0


def planar_steps(pings: DataFrame) -> DataFrame:
    """Number each driver's distinct points by time, with the time gap and planar distance from the previous one."""
    points = Tracks.of(pings).by_position().numbered(TIME_ORDER, "point_no").rows
    gap_s = zero_if_null("gap_s").alias("gap_s")
    return points.select(
        *DRIVER_KEY, "point_no", "seq", "epoch_s", gap_s, "difflon", "difflat", "step"
    )


def distance_breakdown(pings: DataFrame, break_s: int = TRIP_GAP_S) -> DataFrame:
    """Break down each driver's planar distance by cause: missing position, same timestamp, break or driving."""
    gap_s, cause = col("gap_s"), col("cause")
    has_endpoints = (
        has_position()
        & col("prev_longitude").isNotNull()
        & col("prev_latitude").isNotNull()
    )
    causes = {
        "dis_missing": ~has_endpoints,
        "dis_same_time": gap_s == 0,
        "dis_breaks": gap_s >= break_s,
    }
    first_match = coalesce(
        *[when(condition, name) for name, condition in causes.items()],
        lit("dis_driving"),
    )
    subtotals = [
        zero_if_null(F.sum(when(cause == name, col("step")))).alias(name)
        for name in (*causes, "dis_driving")
    ]
    points = Tracks.of(pings).by_position().rows.withColumn("cause", first_match)
    return points.groupBy(*DRIVER_KEY).agg(F.sum("step").alias("dis"), *subtotals)


def haversine_steps(pings: DataFrame) -> DataFrame:
    """Return each ping with the great-circle distance from the driver's previous ping that day, if any."""
    return compute_steps_within_days(pings).select(
        "dataset",
        "seq",
        "driver_id",
        ping_date_key().alias("date_key"),
        "epoch_s",
        "prev_seq",
        step_km().alias("step_km"),
        haversine_m(*step_endpoints()).alias("step_m"),
    )


def compute_daily_distance(pings: DataFrame) -> DataFrame:
    """Compute the ping count and kilometres per driver and UTC day. Steps across midnight are excluded."""
    grouped = compute_steps_within_days(pings).groupBy(
        *DRIVER_KEY, day_number(col("epoch_s")).alias("day")
    )
    totals = grouped.agg(
        count("*").alias("pings"), zero_if_null(F.sum(step_km())).alias("km")
    )
    return totals.select(
        *DRIVER_KEY,
        date_key(day_number_to_date(col("day"))).alias("date_key"),
        "pings",
        "km",
    )


def compute_total_distance(pings: DataFrame) -> DataFrame:
    """Compute each driver's number of active days, total distance and maximum daily distance."""
    return (
        compute_daily_distance(pings)
        .groupBy(*DRIVER_KEY)
        .agg(
            count("*").alias("active_days"),
            F.sum("km").alias("total_km"),
            F.max("km").alias("longest_day_km"),
        )
    )


def _gps_fix_columns(prefix: str) -> dict[str, Column]:
    """Build prefixed timestamp and position columns that are null unless the ping has both coordinates."""
    return {
        f"{prefix}_{name}": when(has_position(), col(name))
        for name in ("epoch_s", *POSITION_COLUMNS)
    }


def detect_position_jumps(
    pings: DataFrame, limit_kmh: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return pings whose implied speed from the driver's previous position exceeds ``limit_kmh``."""
    return (
        Tracks.of(pings)
        .kept()
        .nearest("epoch_s", _gps_fix_columns("prev"))
        .rows.select(
            *DRIVER_KEY,
            "epoch_s",
            "seq",
            *POSITION_COLUMNS,
            delta_from_previous("epoch_s").alias("gap_s"),
            step_km().alias("step_km"),
        )
        .withColumn("implied_kmh", HOUR_S * col("step_km") / col("gap_s"))
        .filter(col("implied_kmh") > limit_kmh)
    )


def fill_positions(pings: DataFrame, max_gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return pings missing a coordinate, interpolated in time if both adjacent fixes are under ``max_gap_s`` away."""
    neighbours = (
        Tracks.of(pings)
        .kept()
        .nearest("epoch_s", _gps_fix_columns("prev"))
        .nearest("epoch_s", _gps_fix_columns("next"), ahead=True)
    )
    epoch_s = col("epoch_s")
    before_s, after_s = (
        when(F.abs(try_subtract(name, epoch_s)) < max_gap_s, col(name))
        for name in ("prev_epoch_s", "next_epoch_s")
    )
    fraction = (epoch_s - before_s) / (after_s - before_s)

    def interpolate(name: str) -> Column:
        start = col(f"prev_{name}")
        end = col(f"next_{name}")
        return coalesce(name, start + (end - start) * fraction).alias(name)

    return neighbours.rows.filter(~has_position()).select(
        *DRIVER_KEY,
        "epoch_s",
        before_s.alias("before_s"),
        after_s.alias("after_s"),
        fraction.isNotNull().alias("is_filled"),
        *map(interpolate, POSITION_COLUMNS),
    )
