"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest

from fleetgrain.operators import sketches
from fleetgrain.operators.readings import PREFIXES
from fleetgrain.plans import estimates
from fleetgrain.plans.common_sql import PINGS, date_key
from fleetgrain.plans.features_sql import distinct_values_sql
from tests.support import simulate_large_data, assert_same_rows, run_sql


def run_sql_as_dict(sql, data_dir):
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_approx_medians_are_within_one_percent_rank_error(spark, odd_dir, large):
    actual = {
        (row.dataset, row.driver_id): row
        for row in estimates.approx_driver_medians(spark, odd_dir).collect()
    }
    for reading, prefix in PREFIXES.items():
        select_clause = "SELECT dataset, driver_id, list(value ORDER BY value) FILTER (value IS NOT NULL)"
        exact = run_sql_as_dict(
            f"{select_clause} FROM {distinct_values_sql(PINGS, reading)} GROUP BY ALL",
            odd_dir,
        )
        assert actual.keys() == exact.keys()
        for driver, values in exact.items():
            estimate = actual[driver][f"{prefix}_50"]
            if values:
                assert (
                    values[math.ceil(0.49 * len(values)) - 1]
                    <= estimate
                    <= values[math.floor(0.51 * len(values))]
                )
            else:
                assert estimate is None


def test_approx_medians_are_independent_of_hot_key_threshold(spark, odd_dir):
    with simulate_large_data(spark, 4):
        hot_key_medians = estimates.approx_driver_medians(spark, odd_dir).toArrow()
    assert_same_rows(
        estimates.approx_driver_medians(spark, odd_dir).toArrow(),
        hot_key_medians,
        tolerance=0,
    )


def test_speed_quantiles_are_within_rank_error_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hour = date_key(pattern="%H")
    speeds = run_sql_as_dict(
        f"SELECT dataset, {hour}, list(speed) FROM {PINGS} WHERE speed >= 0 GROUP BY ALL",
        data_dir,
    )
    actual = estimates.approx_speed_quantiles(spark, data_dir).collect()
    assert len(actual) == len(speeds)
    for row in actual:
        values = speeds[row.dataset, row.hour_of_day]
        assert row.readings == len(values)
        for name, quantile in sketches.SPEED_QUANTILES.items():
            assert (
                sum(value < row[name] for value in values) / len(values)
                <= quantile + 0.002
            )
            assert (
                sum(value <= row[name] for value in values) / len(values)
                >= quantile - 0.002
            )


def test_active_drivers_are_counted_once_per_rollup_period(spark):
    # 20,000 drivers a day on 30 and 31 January and 1 February, half of them also active the day before.
    pings = spark.range(60_000).selectExpr(
        "'train' AS dataset",
        "id - id div 20000 * 10000 AS driver_id",
        "1706572800 + id div 20000 * 86400 AS epoch_s",
    )

    def estimate_by_period(df):
        return {
            row.period_key: row
            for row in sketches.estimate_active_drivers(
                sketches.build_daily_driver_sketches(df)
            ).collect()
        }

    baseline = estimate_by_period(pings)
    duplicated = estimate_by_period(pings.union(pings).repartition(3))
    exact = {
        20240130: 20_000,
        20240131: 20_000,
        20240201: 20_000,
        202401: 30_000,
        202402: 20_000,
        0: 40_000,
    }
    assert {key: row.drivers for key, row in baseline.items()} == pytest.approx(
        exact, rel=0.05
    )
    assert {key: (row.drivers, 2 * row.pings) for key, row in baseline.items()} == {
        key: (row.drivers, row.pings) for key, row in duplicated.items()
    }
    assert (baseline[0].grain, baseline[0].pings, baseline[202401].grain) == (
        "all",
        60_000,
        "month",
    )
