"""Spatial aggregations on a longitude/latitude grid: exposure, home cells and stop areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    try_divide,
)

from fleetgrain.functions.geo import grid_cell, has_valid_position
from fleetgrain.functions.numbers import null_if_negative
from fleetgrain.operators.cleaning import is_on_call
from fleetgrain.operators.joins import join_lookup
from fleetgrain.operators.labels import get_labelled_drivers
from fleetgrain.operators.ordered import SplitPoints
from fleetgrain.operators.regions import CELL, with_regions
from fleetgrain.operators.tracks import Tracks
from fleetgrain.operators.trips import get_trip_endpoints
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources.scratch import materialize

AREA_CELLS_PER_DEGREE = 10
STOP_CELLS_PER_DEGREE = 100
MIN_BUSY_CELL_STOPS = 3


def _kept_pings_in_cells(pings: DataFrame, cells_per_degree: int) -> DataFrame:
    return (
        Tracks.of(pings)
        .kept()
        .rows.filter(has_valid_position())
        .select("*", *grid_cell(cells_per_degree))
    )


def area_exposure(
    pings: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate ping count, distinct drivers, phone use and mean speed per grid cell."""
    return (
        _kept_pings_in_cells(pings, cells_per_degree)
        .groupBy(*CELL)
        .agg(
            count("*").alias("pings"),
            count_distinct(*DRIVER_KEY).alias("drivers"),
            count_if(is_on_call()).alias("call_pings"),
            avg(null_if_negative(col("speed"))).alias("sp_mean"),
        )
    )


def home_cells(
    pings: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE
) -> DataFrame:
    """Return the cell with the most pings for each driver, breaking ties by lowest cell coordinates."""
    ping_counts = (
        _kept_pings_in_cells(pings, cells_per_degree)
        .groupBy(*DRIVER_KEY, *CELL)
        .agg(count("*").alias("home_pings"))
    )
    home_cell = min_by(struct(*CELL, "home_pings"), struct(-col("home_pings"), *CELL))
    return (
        ping_counts.groupBy(*DRIVER_KEY)
        .agg(home_cell.alias("home"))
        .select(*DRIVER_KEY, "home.*")
    )


def home_area_label_rate(
    pings: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the leave-one-out count and mean label of the labelled drivers in each driver's home cell.

    Preceding and following peers are summed separately. Subtracting the driver's own label from the cell
    total would be simpler, but would cause target leakage through floating-point rounding.
    """
    homes = materialize(
        home_cells(pings, cells_per_degree).join(
            get_labelled_drivers(pings), list(DRIVER_KEY), "left"
        )
    )
    y = col("y")
    has_label = col("y").isNotNull().cast("int")
    peer_sums = (
        SplitPoints.sample(homes, CELL, DRIVER_KEY)
        .pieces(homes)
        .running_sum(DRIVER_KEY, {"y_before": y, "peers_before": has_label})
        .running_sum(DRIVER_KEY, {"y_after": y, "peers_after": has_label}, ahead=True)
    )
    peer_count = col("peers_before") + col("peers_after")
    peer_mean = try_divide(col("y_before") + col("y_after"), peer_count)
    return peer_sums.rows.select(
        *DRIVER_KEY,
        *CELL,
        "home_pings",
        peer_count.alias("peers"),
        peer_mean.alias("peer_mean_y")
    )


def stop_areas(pings: DataFrame, min_stops: int = MIN_BUSY_CELL_STOPS) -> DataFrame:
    """Return cells with at least ``min_stops`` trip endpoints, each with its connected area and the area's totals."""
    stops_by_cell = (
        get_trip_endpoints(pings)
        .filter(has_valid_position())
        .groupBy(*grid_cell(STOP_CELLS_PER_DEGREE))
    )
    busy_cells = materialize(
        stops_by_cell.agg(count("*").alias("stops")).filter(col("stops") >= min_stops)
    )
    cells = materialize(with_regions(busy_cells))
    area_key = ["area_x", "area_y"]
    area_totals = cells.groupBy(*area_key).agg(
        count("*").alias("area_cells"), F.sum("stops").alias("area_stops")
    )
    return join_lookup(cells, area_totals, area_key).select(
        *CELL, "stops", *area_key, "area_cells", "area_stops"
    )
