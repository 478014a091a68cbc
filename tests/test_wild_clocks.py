"""Timestamps in milliseconds, in nanoseconds or at the bigint limits must not cause failures or drop rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from fleetgrain.cli import get_named_queries
from fleetgrain.jobs.ping_store import DailyPingStore, get_day_partitions
from fleetgrain.streaming import feed
from tests.made_up import NOON, make_messages_df, write_tables

EXTREME_TIMESTAMPS = [
    NOON * 1000,
    NOON * 1000 + 30,
    NOON * 10**9,
    2**63 - 2,
    2**63 - 1,
    -(2**63),
    -(2**63) + 1,
]
TIMESTAMPS = [NOON, NOON + 60, *EXTREME_TIMESTAMPS]
# Expected row count of each query that does timestamp arithmetic, given one driver with pings at ``TIMESTAMPS``.
EXPECTED_ROW_COUNTS = {
    **dict.fromkeys(
        ["haversine_steps", "planar_steps", "minute_keys", "stream_dedup_pings"],
        len(TIMESTAMPS),
    ),
    **dict.fromkeys(
        [
            "daily_haversine_distance",
            "rolling_week_exposure",
            "gap_trips",
            "call_episodes",
        ],
        5,
    ),
    **dict.fromkeys(
        [
            "total_haversine_distance",
            "features_final",
            "features_v2",
            "ping_quality_by_driver",
        ],
        1,
    ),
    **dict.fromkeys(
        [
            "feed_lateness_report",
            "recurring_routes",
            "trip_driving_time",
            "ping_store_by_day",
        ],
        1,
    ),
    "merge_feed_into_store": len(TIMESTAMPS),
    "monthly_feature_snapshots": 3,
    "gap_cutoff_sweep": 7,
    "approx_active_drivers": 5,
    "fill_missing_positions": 4,
    "stream_gap_trips": 4,
    "stream_hourly_activity": 4,
    "stream_daily_distance": 1,
}
NON_EMPTY_QUERIES = ["ping_time_parts", "hourly_driving_profile"]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_ping = {"driver_id": 1, "longitude": 9.0, "call_state": 1}
    pings = [
        {
            **base_ping,
            "seq": seq,
            "epoch_s": epoch_s,
            "latitude": None if seq % 2 else 9.0,
        }
        for seq, epoch_s in enumerate(TIMESTAMPS)
    ]
    messages = [
        {**ping, "dataset": "train", "received_at": datetime.fromtimestamp(NOON, UTC)}
        for ping in pings
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("wild"),
        train_pings=pings,
        test_pings=[],
        ping_feed=messages,
    )

    def run_query(name):
        return get_named_queries()[name](spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in [*EXPECTED_ROW_COUNTS, *NON_EMPTY_QUERIES]
        }


@pytest.mark.parametrize("name", [*EXPECTED_ROW_COUNTS, *NON_EMPTY_QUERIES])
def test_query_returns_expected_row_count(results, name):
    rows = results[name].result()
    assert (
        len(rows) == EXPECTED_ROW_COUNTS[name] if name in EXPECTED_ROW_COUNTS else rows
    )


def test_out_of_range_timestamps_have_null_date_key_but_count_towards_active_days(
    results,
):
    assert {row.date_key for row in results["daily_haversine_distance"].result()} == {
        20240101,
        None,
    }
    assert results["total_haversine_distance"].result()[0].active_days == 5


def test_out_of_range_timestamps_map_to_two_partitions(spark):
    assert (
        len(
            get_day_partitions(
                make_messages_df(
                    spark,
                    NOON,
                    *EXTREME_TIMESTAMPS,
                    *range(NOON * 1000, NOON * 1001, 10**7)
                )
            )
        )
        == 3
    )


def test_daily_tables_quarantine_out_of_range_timestamps(spark, tmp_path):
    ping_store = DailyPingStore(spark, tmp_path / "days")
    distance_job = feed.DailyDistance(spark, tmp_path / "distances")
    ping_store.load(make_messages_df(spark, *TIMESTAMPS))
    distance_job.process(make_messages_df(spark, *TIMESTAMPS), 0)
    for job in (ping_store, distance_job):
        assert sorted(row.epoch_s for row in job.quarantine.read().collect()) == sorted(
            EXTREME_TIMESTAMPS
        )
