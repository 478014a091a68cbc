"""Tests on eleven synthetic pings with hand-computed features, to catch errors shared by the code and reference SQL."""

import pytest

from fleetgrain.operators import trips
from fleetgrain.operators.cleaning import dedup_pings, with_offset_keys, restore_keys
from fleetgrain.operators.features import EXPLORE, FINAL, V2, V3
from tests.made_up import NOON, make_pings_df

COLUMNS = "dataset driver_id epoch_s trip_id longitude latitude height speed call_state".split()
ROWS = [
    ("train", 1, 0, 1, 100, 30, 10, 0, 0),
    ("train", 1, 60, 1, 103, 34, 10, 0, 0),
    # Duplicate timestamp with a different trip and position.
    ("train", 1, 60, 9, 100, 30, 20, 10, 1),
    # A gap just below the break threshold, then one exactly at it; a null height, then a real 0.
    ("train", 1, 1259, 2, 100, 30, None, 20, 4),
    ("train", 1, 2459, 2, 103, 34, 0, 0, 0),
    ("train", 2, 0, 1, 110, 20, 5, 7, 0),
    # Out-of-order timestamps and a null coordinate.
    ("train", 3, 120, 1, 120, 41, 1, 1, 2),
    ("train", 3, 0, 1, 120, 40, 2, 2, 2),
    ("train", 3, 60, 1, None, 40, 4, 4, 2),
    # A driver ID that also appears in train, and zero divisors.
    ("test", 1, 0, 0, 90, 10, 3, 3, None),
    ("test", 1, 60, 0, 90, 11, 3, 5, None),
]
DRIVERS = [("train", 1), ("train", 2), ("train", 3), ("test", 1)]
EXPECTED = {
    FINAL: {
        "trip_max": [2, 1, 1, 0],
        "lon_50": [101.5, 110, 120, 90],
        "lon_std": [2.121320, None, None, None],
        "lat_50": [32, 20, 40.5, 10.5],
        "heg_mean": [7.5, 5, 2.333333, 3],
        "heg_50": [5, 5, 2, 3],
        "heg_std": [9.574271, None, 1.527525, None],
        "sp_mean": [10, 7, 2.333333, 4],
        "sp_std": [10, None, 1.527525, 1.414214],
        "dis": [15, 0, 240.004167, 1],
        "avg_dis": [7.5, 0, 240.004167, None],
        "dri_time": [20.983333, 0, 2, 1],
        "ave_dri_time": [10.491667, 0, 2, None],
    },
    V3: {"dri_time_trip_max": [19.983333, 0, 2, 1]},
    V2: {"sp_mean": [5, 7, 2.333333, 4], "dis": [15, 0, 1, 1], "vol": [120, 0, 0, 0]},
    EXPLORE: {
        "trip_max": [9, 1, 1, 0],
        "sp_mean": [6, 7, 2.333333, 4],
        "vol": [240, 0, 0, 0],
        "call_ratio_1": [0.4, 0, 1, None],
    },
}


@pytest.fixture(scope="module")
def pings(spark):
    return make_pings_df(
        spark, [{**dict(zip(COLUMNS, row)), "epoch_s": NOON + row[2]} for row in ROWS]
    )


@pytest.mark.parametrize(
    "feature_set", EXPECTED, ids=lambda feature_set: feature_set.name
)
def test_features(pings, feature_set):
    rows = {
        (row.dataset, row.driver_id): row for row in feature_set.build(pings).collect()
    }
    for feature, expected in EXPECTED[feature_set].items():
        assert [rows[driver][feature] for driver in DRIVERS] == pytest.approx(
            expected, abs=1e-6
        ), feature


def test_gap_equal_to_break_threshold_starts_new_trip(pings):
    driver_pings = pings.filter("dataset = 'train' AND driver_id = 1")
    assert sorted(
        (trip.trip_no, trip.pings) for trip in trips.gap_trips(driver_pings).collect()
    ) == [(1, 3), (2, 1)]
    assert [
        trip.pings for trip in trips.gap_trips(driver_pings, break_s=1201).collect()
    ] == [4]
    assert trips.driving_time(driver_pings, break_s=1199).first().dri_time == 1


def test_dedup_keeps_first_rows_and_is_idempotent(pings):
    deduped_df = dedup_pings(pings)
    assert sorted(deduped_df.collect()) == sorted(pings.filter("seq <> 3").collect())
    assert sorted(dedup_pings(deduped_df).collect()) == sorted(deduped_df.collect())


def test_offset_keys_separate_datasets_and_are_reversible(pings):
    keyed_df = with_offset_keys(pings)
    assert {row.combined_id for row in keyed_df.collect()} == {1, 2, 3, 14}
    assert (
        restore_keys(keyed_df.drop("driver_id")).select(*pings.columns).collect()
        == pings.collect()
    )
    assert with_offset_keys(pings.filter("dataset = 'test'")).first().combined_id == 11
