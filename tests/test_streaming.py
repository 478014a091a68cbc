"""Each streaming job gives its batch result across batch boundaries, messages out of turn and a crash."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgrain.plans import deliveries_sql, streams_sql
from fleetgrain.plans.common_sql import MESSAGES
from fleetgrain.streaming import feed
from fleetgrain.streaming.csv_ingest import FileIngest, LineIngest
from fleetgrain.streaming.sources import (
    read_csv_file_stream,
    read_feed_stream,
    read_lines_stream,
)
from tests.made_up import NOON, make_messages_df, make_pings_df
from tests.support import assert_same_rows, opened_partitions, run_sql, stopping_before

# Each job, the last table that one of its batches commits, and the SQL for its result.
JOBS = {
    feed.KeptPings: ("pings", streams_sql.STREAM_DEDUP_PINGS),
    feed.DriverStatistics: ("summaries", streams_sql.STREAM_DRIVER_STATISTICS),
    feed.DailyDistance: ("days", streams_sql.STREAM_DAILY_DISTANCE),
    feed.HourlyActivity: ("hours", streams_sql.STREAM_HOURLY_ACTIVITY),
    feed.GapTrips: ("trips", streams_sql.STREAM_GAP_TRIPS),
}


@pytest.fixture(scope="module")
def finished_jobs(spark, odd_dir, tmp_path_factory):
    """The feed jobs after three interleaved batches, the second of which crashes once before its last commit."""
    landing = tmp_path_factory.mktemp("landing")
    output = tmp_path_factory.mktemp("output")
    messages = pq.read_table(Path(odd_dir, "ping_feed.parquet"))

    def deliver(portion):
        pq.write_table(messages[portion::3], landing / f"{portion}.parquet")

    def catch_up(kind):
        job = kind(spark, output / kind.__name__)
        job.catch_up(read_feed_stream(spark, landing, files_per_batch=1))
        return job

    def run_all():
        with ThreadPoolExecutor(len(JOBS)) as pool:
            return {kind: pool.submit(catch_up, kind) for kind in JOBS}

    deliver(0)
    first_runs = run_all()
    deliver(1)
    last_commits = [
        f"{kind.__name__}/{table}/_commits" for kind, (table, _) in JOBS.items()
    ]
    with stopping_before(pytest.MonkeyPatch(), *last_commits):
        crashed = run_all()
    deliver(2)
    for kind in JOBS:
        first_runs[kind].result()
        assert "Stopped" in str(crashed[kind].exception())
    return run_all()


@pytest.mark.parametrize("kind", JOBS)
def test_the_result_is_that_of_one_batch(finished_jobs, odd_dir, kind):
    assert_same_rows(
        finished_jobs[kind].result().result().toArrow(), run_sql(JOBS[kind][1], odd_dir)
    )


def test_late_and_unusable_messages_are_kept_once(finished_jobs, odd_dir):
    job = finished_jobs[feed.GapTrips].result()
    late = f"SELECT seq FROM {MESSAGES} WHERE received_s - epoch_s > 86400"
    unusable = (
        "SELECT DISTINCT seq FROM ping_feed WHERE driver_id IS NULL OR epoch_s IS NULL"
    )
    assert_same_rows(job.late.read().select("seq").toArrow(), run_sql(late, odd_dir))
    assert_same_rows(
        job.quarantine.read().select("seq").toArrow(), run_sql(unusable, odd_dir)
    )


def test_a_delayed_ping_joins_trips_across_midnight_and_opens_only_its_own_day(
    spark, tmp_path
):
    job = feed.GapTrips(spark, tmp_path, max_delay_s=10**6)
    midnight = NOON + 43_200
    job.process(
        make_messages_df(spark, NOON - 86_400, midnight - 900, midnight + 900), 0
    )
    assert job.result().count() == 3
    with opened_partitions(tmp_path) as opened:
        job.process(make_messages_df(spark, midnight + 1), 1)
    assert opened == {f"day={midnight // 86_400}"}
    assert sorted(job.result().select("pings", "driving_minutes").collect()) == [
        (1, 0),
        (3, 30),
    ]


def test_small_batches_open_and_compact_only_their_own_bucket_and_day(
    spark, tmp_path, monkeypatch
):
    def batch(time, drivers):
        pings = [
            {"driver_id": each, "seq": time + place, "epoch_s": time}
            for place, each in enumerate(drivers)
        ]
        received = make_pings_df(spark, [{**ping, "call_state": 0} for ping in pings])
        return received.selectExpr("*", f"timestamp_seconds({time}) AS received_at")

    monkeypatch.setattr("fleetgrain.sources.stored.MAX_MERGED_COMMITS", 1)
    feed.DriverStatistics(spark, tmp_path, buckets=8).process(
        batch(NOON - 86_400, [*range(60), None]), 0
    )
    resumed = feed.DriverStatistics(spark, tmp_path, buckets=99)
    with opened_partitions(tmp_path) as opened:
        for number in (1, 2):
            resumed.process(batch(NOON + 60 * number, [7, None]), number)
    assert len(opened) == 2 and f"day={NOON // 86_400}" in opened
    assert {
        folder.parent.name for folder in tmp_path.glob("*/*/commit=*-folds-*")
    } == opened
    assert (
        not list(tmp_path.glob("*/_commits/*-whole-*"))
        and len(list(tmp_path.glob("summaries/bucket=*"))) == 8
    )
    counts = sorted(resumed.result().select("driver_id", "call0").collect())
    assert counts == [(number, 3 if number == 7 else 1) for number in range(60)]
    assert resumed.quarantine.read().count() == 3


@pytest.mark.parametrize("kind", JOBS)
def test_a_stream_without_a_file_yet_gives_an_empty_table(
    spark, finished_jobs, tmp_path, kind
):
    (tmp_path / "landing").mkdir()
    result = kind(spark, tmp_path / "out").catch_up(
        read_feed_stream(spark, tmp_path / "landing")
    )
    assert (
        result.dtypes == finished_jobs[kind].result().result().dtypes
        and result.count() == 0
    )


def test_csv_lines_are_ingested_once_despite_a_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = pq.read_table(Path(odd_dir, "ping_csv_lines.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    is_first = pc.field("file_name").isin(["train_lower_case", "train_only_header"])
    job = LineIngest(spark, tmp_path / "out")
    pq.write_table(lines.filter(is_first), landing / "first.parquet")
    assert job.catch_up(read_lines_stream(spark, landing)).count() == 0

    pq.write_table(lines.filter(~is_first), landing / "second.parquet")
    with stopping_before(monkeypatch, "quarantine/_commits"), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(read_lines_stream(spark, landing))
    assert_same_rows(
        job.catch_up(read_lines_stream(spark, landing)).toArrow(),
        run_sql(deliveries_sql.CSV_SCAN, odd_dir),
    )
    assert_same_rows(
        job.quarantine.read().toArrow(),
        run_sql(deliveries_sql.CSV_REJECTED_LINES, odd_dir),
    )


def test_csv_files_are_picked_up_in_order_of_arrival(spark, tmp_path):
    landing = tmp_path / "landing"
    job = FileIngest(spark, tmp_path / "out")
    landing.mkdir()
    for name, text in (
        ("b.csv", "TERMINALNO,TIME\n1,10\n1,oops\n"),
        ("a.csv", "TIME,TERMINALNO\r\n20,1\r\n"),
    ):
        Path(landing, name).write_text(text, newline="")
        pings = job.catch_up(read_csv_file_stream(spark, {"test": landing}))
    assert sorted(
        (ping.seq, ping.driver_id, ping.epoch_s) for ping in pings.collect()
    ) == [(2, 1, 10), (5, 1, 20)]
    assert [(row.line_no, row.raw_line) for row in job.quarantine.read().collect()] == [
        (3, "1,oops")
    ]
