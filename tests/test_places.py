"""Test connected regions against a flood fill reference, and route grouping on tracks with known routes."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from fleetgrain.operators.areas import home_area_label_rate
from fleetgrain.operators.regions import with_regions
from fleetgrain.operators.routes import (
    GRIDS,
    assign_routes,
    recurring_routes,
    compute_trip_shapes,
)
from fleetgrain.operators.trips import driving_time
from fleetgrain.sources.scratch import create_small_dataframe
from fleetgrain.sources.tables import read_pings
from tests.made_up import NOON, make_pings_df
from tests.support import simulate_large_data, assert_same_rows

HOME, WORK = (10.0, 0.1), (10.3, 0.1)
MAIN_ROAD = [HOME, WORK]
BYPASS = [HOME, (10.15, 0.25), WORK]


def flood_fill(cells):
    area_by_cell = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            x, y = cell = stack.pop()
            if cell in cells and cell not in area_by_cell:
                area_by_cell[cell] = start
                stack += product(range(x - 1, x + 2), range(y - 1, y + 2))
    return area_by_cell


def test_regions_match_flood_fill_across_tile_boundaries(spark):
    rng = random.Random(1)
    corners = [(0, 0), (256, -512), (4096, 4096), (-17985, 8985), (17985, 8985)]
    cells = {
        (x + rng.randint(-15, 15), y + rng.randint(-15, 15))
        for x, y in corners
        for _ in range(450)
    }
    # Add a U shape whose sides join only after thousands of cells, and a chain connected only diagonally.
    cells |= {(x, y) for x in range(-300, 4500) for y in (1000, 1002)} | {(4500, 1001)}
    cells |= {(8192 + step, -4097 - step) for step in range(-300, 300)}
    actual = with_regions(
        create_small_dataframe(spark, cells, "cell_x int, cell_y int")
    ).collect()
    assert len(actual) == len(cells)
    assert {
        (row.cell_x, row.cell_y): (row.area_x, row.area_y) for row in actual
    } == flood_fill(cells)


def test_home_area_label_rate_does_not_leak_own_label(spark):
    home_ping = {"epoch_s": NOON, "longitude": 10.0, "latitude": 10.0}
    pings = make_pings_df(
        spark,
        [
            {**home_ping, "driver_id": i, "y": y}
            for i, y in enumerate([0.25, 1e30, 0.75])
        ],
    )
    assert home_area_label_rate(pings).where("driver_id = 1").first().peer_mean_y == 0.5


def generate_trip(driver_id, day, vertices, num_pings, noise=0.0):
    """Generate pings for a one-hour trip that accelerates along the polyline given by ``vertices``."""
    rng = random.Random(day)
    progress = np.linspace(0, 1, num_pings)
    lon, lat = (
        np.interp(progress**2, np.linspace(0, 1, len(vertices)), axis)
        for axis in zip(*vertices)
    )
    return [
        {
            "driver_id": driver_id,
            "epoch_s": NOON + day * 86400 + round(3600 * fraction),
            "longitude": x + rng.uniform(-noise, noise),
            "latitude": y + rng.uniform(-noise, noise),
        }
        for fraction, x, y in zip(progress, lon, lat)
    ]


def test_waypoints_are_equidistant_regardless_of_speed(spark):
    shape = compute_trip_shapes(
        make_pings_df(spark, generate_trip(1, 0, MAIN_ROAD, 7))
    ).first()["shape"]
    assert shape == pytest.approx(
        [10.0, 0.1, 10.1, 0.1, 10.2, 0.1, 10.3, 0.1], abs=1e-6
    )


@pytest.mark.parametrize("hot_rows", [20, 10**6])
def test_trips_group_by_track_and_direction(spark, hot_rows):
    tracks = [MAIN_ROAD] * 5 + [BYPASS] * 2 + [MAIN_ROAD[::-1]]
    pings = [
        ping
        for day, track in enumerate(tracks)
        for ping in generate_trip(1, day, track, 40 + 7 * day, noise=0.0002)
    ]
    pings += generate_trip(2, 0, MAIN_ROAD, 9) + generate_trip(2, 1, [HOME, HOME], 9)
    pings.append(
        {"driver_id": 1, "epoch_s": NOON + 7, "longitude": 0.0, "latitude": 0.0}
    )
    pings.append({"driver_id": 1, "epoch_s": NOON + 8})
    with simulate_large_data(spark, hot_rows):
        routes = recurring_routes(make_pings_df(spark, pings))
    route_summary = routes.select(
        "driver_id", "route_no", "trips", "is_familiar", "familiar_share"
    )
    actual = sorted(map(tuple, route_summary.collect()))
    assert actual[:3] == [
        (1, 1, 5, True, 7 / 8),
        (1, 2, 2, True, 7 / 8),
        (1, 3, 1, False, 7 / 8),
    ]
    assert actual[3:] == [(2, 0, 1, False, 0), (2, 1, 1, False, 0)]


def test_route_minutes_sum_to_total_driving_time_per_driver(spark, odd_dir):
    pings = read_pings(spark, odd_dir)
    totals = (
        recurring_routes(pings)
        .groupBy("dataset", "driver_id")
        .agg(F.sum("driving_minutes").alias("dri_time"))
    )
    assert_same_rows(
        totals.toArrow(), driving_time(pings).select(*totals.columns).toArrow()
    )


def test_trips_per_task_stay_bounded_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(
        "fleetgrain.operators.routes.TASK_ROWS", 10 * GRIDS, raising=False
    )
    shapes = compute_trip_shapes(
        make_pings_df(
            spark,
            [
                ping
                for i in range(300)
                for ping in generate_trip(i, 0, MAIN_ROAD, GRIDS)
            ],
        )
    )
    for trips, task_col in (
        (shapes, spark_partition_id()),
        (assign_routes(shapes), input_file_name()),
    ):
        trips_per_task = (
            trips.withColumn("task", task_col).toPandas()["task"].value_counts()
        )
        assert trips_per_task.sum() == 300 and trips_per_task.max() <= 25


def test_short_trips_in_different_directions_are_distinct_routes(spark):
    destinations = [(10.008, 0.1), (10.0, 0.108), (10.006, 0.106), (10.008, 0.1)]
    pings = [
        ping
        for day, dest in enumerate(destinations)
        for ping in generate_trip(1, day, [HOME, dest], 9)
    ]
    assert sorted(
        route.trips for route in recurring_routes(make_pings_df(spark, pings)).collect()
    ) == [1, 1, 2]
