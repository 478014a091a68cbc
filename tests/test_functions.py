"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import array, explode, lit

from fleetgrain.functions import arrays, clock, geo, numbers


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def double_literals(*values):
    return [lit(value).cast("double") for value in values]


def test_non_finite_values_become_null(spark):
    df = spark.range(1).select(
        explode(
            array(*double_literals(1.5, math.nan, math.inf, -math.inf, None))
        ).alias("x")
    )
    assert [row[0] for row in df.select(numbers.finite_or_null("x")).collect()] == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_floor_division_is_exact(evaluate):
    values = [0, 59, 60, -1, -60, -61, 2**63 - 1, -(2**63)]
    assert evaluate(*[numbers.floor_div(lit(value), 60) for value in values]) == [
        value // 60 for value in values
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [None, None, None]),
        ([3.0], [3, 3, None]),
        ([1.0, 2.0, 3.0, 10.0], [2.5, 4, math.sqrt(50 / 3)]),
    ],
)
def test_array_statistics(spark, values, expected):
    df = (
        spark.range(1)
        .select(lit(values).cast("array<double>").alias("x"))
        .withColumn("m", arrays.array_mean("x"))
    )
    actual = df.select(
        arrays.sorted_array_median("x"), "m", arrays.array_stddev("x", "m")
    ).first()
    assert list(actual) == pytest.approx(expected)


def test_great_circle_distances(evaluate):
    segments = [
        (0, 0, 1, 0),
        (110, 30, 110, 30),
        (0, 0, 180, 0),
        (0, 91, 180, 89),
        (None, 0, 1, 0),
    ]
    actual = evaluate(
        *[geo.haversine_km(*double_literals(*segment)) for segment in segments],
        geo.haversine_m(*double_literals(*segments[0]))
    )
    assert actual == pytest.approx(
        [111.194927, 0, math.pi * 6371, 0, None, 111194.927], abs=1e-3
    )


def test_valid_positions(spark):
    positions = {
        (180.0, -90.0): True,
        (0.0, 1.0): True,
        (0.0, 0.0): False,
        (181.0, 0.0): False,
        (None, 1.0): False,
    }
    df = spark.createDataFrame(list(positions), "longitude double, latitude double")
    assert [row[0] for row in df.select(geo.has_valid_position()).collect()] == list(
        positions.values()
    )


@pytest.mark.parametrize(
    ("epoch_s", "zone", "expected"),
    [
        (1704124859, "UTC", [202401011600, 20240101, 16, 0]),
        (1704124800, "Asia/Shanghai", [202401020000, 20240102, 0, 0]),
        (1711846800, "Europe/Berlin", [202403310300, 20240331, 3, 0]),
        # This wall-clock time falls in a DST gap in the session time zone.
        (1710037800, "UTC", [202403100230, 20240310, 2, 30]),
        (-1, "UTC", [196912312359, 19691231, 23, 59]),
    ],
)
def test_time_parts(evaluate, epoch_s, zone, expected):
    assert evaluate(*clock.time_parts(lit(epoch_s), zone).values()) == expected


def test_only_gaps_below_break_threshold_count_as_driving(evaluate):
    gaps = [lit(gap_s).cast("bigint") for gap_s in (60, 1199, 1200, None)]
    assert evaluate(*map(clock.driven_seconds, gaps)) == [60, 1199, 0, 0]
