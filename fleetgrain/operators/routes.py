"""Recurring route detection: cluster each driver's trips that follow the same path.

Each trip is resampled to a few waypoints evenly spaced along its length, which makes its shape
independent of speed and ping frequency. To avoid pairwise comparisons, the waypoints are snapped to
several shifted grids (locality-sensitive hashing; Driemel and Silvestri, 2017). A driver's trips that
share all their cells on a grid form a bucket. Routes are chosen greedily: the largest bucket first,
then the largest among the remaining trips, and so on.

Cell size scales with trip length, so short trips in different directions are not merged.
Corresponding waypoints of a route are never more than one cell apart. False negatives are possible:
two similar trips are not matched if a cell border separates them on every grid.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    degrees,
    desc,
    element_at,
    explode,
    floor,
    least,
    lit,
    log2,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetgrain.functions.clock import seconds_to_minutes
from fleetgrain.functions.geo import EARTH_RADIUS_KM, has_valid_position
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators.ordered import SplitPoints
from fleetgrain.operators.tracks import Tracks, delta_from_previous, step_km
from fleetgrain.operators.trips import is_trip_start
from fleetgrain.schema import TRIP_GAP_S, DRIVER_KEY, POSITION_COLUMNS
from fleetgrain.sources.scratch import materialize

# Waypoint positions as fractions of trip length.
WAYPOINT_FRACTIONS = (0.0, 1 / 3, 2 / 3, 1.0)
# Maximum cell width as a fraction of trip length, capped at MAX_CELL_KM. Actual widths are 50-100% of the maximum.
CELL_SIZE_RATIO = 0.5
MAX_CELL_KM = 4.0
GRIDS = 12
# Shorter trips are treated as a stationary vehicle and are not assigned a route.
MIN_TRIP_KM = 0.5
FAMILIAR_ROUTE_MIN_TRIPS = 2
# Target rows per task. Tasks here sort several times, and Spark would size them by their much smaller compressed size.
TASK_ROWS = 250_000

_TRIP_KEY = (*DRIVER_KEY, "start_s")


def _estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    return max(-(-num_rows // TASK_ROWS), spark.sparkContext.defaultParallelism)


def compute_trip_shapes(pings: DataFrame, trip_gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return one row per trip with its duration, plus the length and ``shape`` (lon, lat, lon, ...) of its valid positions."""
    trip_start = when(is_trip_start(trip_gap_s), col("epoch_s"))
    fix_columns = ("fix_s", *POSITION_COLUMNS)
    cleaned = pings.withColumns(
        {name: when(has_valid_position(), col(name)) for name in POSITION_COLUMNS}
    )
    steps = (
        Tracks.of(
            cleaned.withColumn("fix_s", when(has_valid_position(), col("epoch_s")))
        )
        .by_time()
        .running_max(["epoch_s"], {"start_s": trip_start})
        .nearest("epoch_s", {f"prev_{name}": col(name) for name in fix_columns})
        .rows.withColumn("start_s", coalesce(trip_start, "start_s"))
        .withColumn(
            "km", zero_if_null(when(col("prev_fix_s") >= col("start_s"), step_km()))
        )
    )
    deltas = [
        delta_from_previous(axis).alias(f"{axis}_change") for axis in POSITION_COLUMNS
    ]
    steps = materialize(
        steps.select(*_TRIP_KEY, "epoch_s", "km", *fix_columns, *deltas)
    )
    km = col("km")
    cumulative = (
        SplitPoints.sample(steps, _TRIP_KEY, ["epoch_s"])
        .pieces(steps)
        .spread(_estimate_num_partitions(steps.sparkSession, steps.count()))
        .running_sum(["epoch_s"], {"km_before": km})
        .running_sum(["epoch_s"], {"km_after": km}, ahead=True)
    )

    def interpolate(fraction: float, axis: str) -> Column:
        """Interpolate a waypoint coordinate within the last step that starts at or before ``fraction`` of the trip."""
        km_to_waypoint = fraction * (col("km_before") + km + col("km_after")) - col(
            "km_before"
        )
        remaining_fraction = 1 - least(try_divide(km_to_waypoint, km), lit(1.0))
        coordinate = col(axis) - remaining_fraction * coalesce(
            when(km > 0, col(f"{axis}_change")), lit(0.0)
        )
        return max_by(coordinate, when(km_to_waypoint >= 0, col("fix_s")))

    return cumulative.rows.groupBy(*_TRIP_KEY).agg(
        (F.max("epoch_s") - col("start_s")).alias("driven_s"),
        F.sum(km).alias("km"),
        array(
            *[
                interpolate(fraction, axis)
                for fraction in WAYPOINT_FRACTIONS
                for axis in POSITION_COLUMNS
            ]
        ).alias("shape"),
    )


def assign_routes(shapes: DataFrame, cell_ratio: float = CELL_SIZE_RATIO) -> DataFrame:
    """Assign each trip a ``route`` ID, shared by a driver's trips that follow the same path in the same direction.

    In each iteration, a bucket becomes a route if it is the largest candidate for all of its unassigned trips.
    The gap required between trips limits a driver to 72 per day, which bounds the window partitions.
    """
    num_coordinates = len(WAYPOINT_FRACTIONS) * len(POSITION_COLUMNS)
    shift = col("grid") / GRIDS
    max_width = degrees(
        least(col("km") * cell_ratio, lit(MAX_CELL_KM)) / EARTH_RADIUS_KM
    )
    width = F.pow(2.0, floor(log2(max_width) + shift) - shift)
    cells = [
        floor(col("shape")[index] / width + shift) for index in range(num_coordinates)
    ]
    candidates = shapes.withColumn("grid", explode(sequence(lit(0), lit(GRIDS - 1))))
    pending = candidates.select(*_TRIP_KEY, xxhash64(width, *cells).alias("route"))
    assigned = []
    by_route = Window.partitionBy("route", *DRIVER_KEY)
    by_trip = Window.partitionBy(*_TRIP_KEY[::-1])
    route = col("route")
    while (num_rows := pending.count()) or not assigned:
        evaluated = (
            pending.repartition(
                _estimate_num_partitions(shapes.sparkSession, num_rows), *DRIVER_KEY
            )
            .withColumn("sharing", count("*").over(by_route))
            .withColumn(
                "is_choice",
                F.max(struct("sharing", route)).over(by_trip)["route"] == route,
            )
            .withColumn("is_agreed", bool_and("is_choice").over(by_route))
            .withColumn("is_settled", bool_or("is_agreed").over(by_trip))
        )
        evaluated = materialize(
            evaluated.filter("is_agreed OR NOT is_settled").select(
                *_TRIP_KEY, route, "is_agreed"
            )
        )
        assigned.append(evaluated.filter("is_agreed").drop("is_agreed"))
        pending = evaluated.filter("NOT is_agreed").drop("is_agreed")
    return reduce(DataFrame.unionByName, assigned)


def recurring_routes(
    pings: DataFrame,
    cell_ratio: float = CELL_SIZE_RATIO,
    min_trip_km: float = MIN_TRIP_KM,
) -> DataFrame:
    """Return one row per driver and route, ranked by trip count, with the driver's share of time on familiar routes.

    Trips shorter than ``min_trip_km`` or with fewer than two valid positions have no route. They are grouped
    under ``route_no`` 0, which is never familiar, so a driver's rows sum to its total driving time.
    """
    shapes = materialize(compute_trip_shapes(pings))
    km = col("km")
    has_route = col("route").isNotNull()
    trips = shapes.join(
        assign_routes(shapes.filter((km > 0) & (km >= min_trip_km)), cell_ratio),
        list(_TRIP_KEY),
        "left",
    )
    endpoint_indices = {"start_lon": 1, "start_lat": 2, "end_lon": -2, "end_lat": -1}
    routes = trips.groupBy(*DRIVER_KEY, "route").agg(
        count("*").alias("trips"),
        F.min("start_s").alias("first_start_s"),
        F.sum("driven_s").alias("driven_s"),
        avg("km").alias("mean_km"),
        *[
            avg(when(has_route, element_at("shape", index))).alias(name)
            for name, index in endpoint_indices.items()
        ],
    )
    by_driver = Window.partitionBy(*DRIVER_KEY)
    driven_s = col("driven_s")
    is_familiar = has_route & (col("trips") >= FAMILIAR_ROUTE_MIN_TRIPS)
    route_rank = row_number().over(
        by_driver.orderBy(~has_route, desc("trips"), "first_start_s")
    )
    familiar_s = F.sum(when(is_familiar, driven_s).otherwise(0)).over(by_driver)
    return routes.select(
        *DRIVER_KEY,
        when(has_route, route_rank).otherwise(0).alias("route_no"),
        "trips",
        "first_start_s",
        seconds_to_minutes(driven_s).alias("driving_minutes"),
        "mean_km",
        *endpoint_indices,
        is_familiar.alias("is_familiar"),
        try_divide(familiar_s, F.sum(driven_s).over(by_driver)).alias("familiar_share"),
    )
