"""Test idempotency and crash recovery of stored tables and the jobs that maintain them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from fleetgrain.concurrency import run_concurrently
from fleetgrain.jobs.feature_store import FeatureStore
from fleetgrain.jobs.ping_store import DailyPingStore, MergedPingStore
from fleetgrain.plans import stores_sql
from fleetgrain.session import get_shared_dir
from fleetgrain.sources import files
from fleetgrain.sources.scratch import (
    materialize,
    create_small_dataframe,
    create_scratch_dir,
    short_lived_scratch,
)
from fleetgrain.sources.stored import StoredTable
from fleetgrain.sources.tables import read_feed, read_pings
from tests.made_up import NOON, make_pings_df
from tests.support import (
    Stopped,
    assert_same_rows,
    opened_partitions,
    run_sql,
    stopping_before,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def content(df):
    return sorted(map(tuple, df.collect()))


def test_table_reads_only_committed_data(spark, tmp_path, pairs, monkeypatch):
    table = StoredTable(spark, tmp_path / "a table [1]")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(pairs((1, "a")))
    with stopping_before(monkeypatch, "_commits"), pytest.raises(Stopped):
        table.replace(pairs((9, "lost")))
    table.add(pairs((1, "b")))
    assert content(table.read()) == [(1, "a"), (1, "b")]
    table.replace(pairs())
    assert content(table.read()) == []


def test_upserts_retries_and_compaction(spark, tmp_path, pairs):
    table = StoredTable(spark, tmp_path, keys=("key",), partition_by=("key",))
    table.add(pairs((1, "a"), (2, "a"), (3, "a")), 0)
    table.add(pairs((2, "b"), (4, "b")), 1)
    table.add(pairs((2, None)), 2)
    assert content(table.add(pairs((2, "retried")), 2)) == [(2, None)]
    latest_rows = [(1, "a"), (2, None), (3, "a"), (4, "b")]
    assert content(table.read()) == latest_rows
    assert content(table.read(within=[])) == []
    reopened_table = StoredTable(spark, tmp_path)
    assert content(reopened_table.read()) == latest_rows
    reopened_table.compact()
    assert content(table.read()) == latest_rows
    assert content(table.read(before=2, within=[2, 3, 7])) == [(2, "b"), (3, "a")]
    table.add(pairs((1, "c")), 3)
    assert content(table.read()) == [(1, "c"), *latest_rows[1:]]


def test_read_ignores_orphan_files_from_killed_writer(spark, tmp_path, pairs):
    # Simulate the partial files left behind by a killed task and a killed job commit.
    for orphan_dir in (
        "_temporary/0/task_1_0001_m_000000/commit=000000000-adds-a",
        "commit=000000000-adds-b",
    ):
        Path(tmp_path, orphan_dir).mkdir(parents=True)
        Path(tmp_path, orphan_dir, "part-00000.parquet").write_text("PAR1 cut short")
    table = StoredTable(spark, tmp_path)
    table.add(pairs((1, "a")), 0)
    assert content(table.read()) == [(1, "a")]


def test_upserts_and_file_overwrites_work_on_viewfs(spark, tmp_path, pairs):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri()
    )
    table = StoredTable(
        spark, "viewfs://mounted/data/table", keys=("key",), partition_by=("key",)
    )
    for text in ("old", "new"):
        table.add(pairs((1, text), (2, text)))
        files.write_whole(spark, "viewfs://mounted/data/note.txt", text)
    assert content(table.read(within=[2])) == [(2, "new")]
    assert files.read_text(spark, "viewfs://mounted/data/note.txt") == "new"


def test_keyed_table_compacts_automatically(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr("fleetgrain.sources.stored.MAX_MERGED_COMMITS", 2)
    table = StoredTable(spark, tmp_path, keys=("key",))
    for batch_id in range(4):
        assert content(table.add(pairs((batch_id % 3, str(batch_id))), batch_id)) == [
            (batch_id % 3, str(batch_id))
        ]
    assert len(table.live_folders()) == 2
    assert content(table.read()) == [(0, "3"), (1, "1"), (2, "2")]


def test_short_lived_scratch_removes_only_dirs_created_in_scope(spark, pairs):
    def make_scratch_dir():
        return Path(create_scratch_dir(spark).removeprefix("file:"))

    outer_df = materialize(pairs((1, "a")))
    with short_lived_scratch():
        scoped_dirs = run_concurrently(spark, [lambda: make_scratch_dir()] * 2)
        assert all(path.is_dir() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert content(outer_df) == [(1, "a")] and make_scratch_dir().is_dir()


def test_intermediate_results_are_written_to_shared_dir(spark, pairs):
    assert all(
        get_shared_dir(spark).split(":")[-1] in path
        for path in materialize(pairs((1, "a"))).inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_daily_reload_overwrites_only_matching_partition(spark, tmp_path):
    def make_pings(*timestamps):
        return make_pings_df(
            spark, [{"driver_id": 1, "epoch_s": epoch_s} for epoch_s in timestamps]
        )

    store = DailyPingStore(spark, tmp_path)
    store.load(make_pings(None, 0, NOON, NOON + 1, NOON + 86400))
    for _ in range(2):
        store.load(make_pings(None, NOON + 5, NOON + 5))
        assert sorted(ping.epoch_s for ping in store.read().collect()) == [
            0,
            NOON + 5,
            NOON + 86400,
        ]
    assert Path(tmp_path, "pings", "dataset=train", "date_key=19700101").is_dir()
    assert len(store.read("train", 20240101).inputFiles()) == 1
    assert store.quarantine.read().count() == 1


def test_merge_is_restartable_idempotent_and_incremental(spark, tmp_path, monkeypatch):
    def make_pings(*rows):
        return make_pings_df(
            spark,
            [{"driver_id": 1, "seq": seq, "epoch_s": epoch_s} for seq, epoch_s in rows],
        )

    store = MergedPingStore(spark, tmp_path)
    store.merge(make_pings((8, NOON), (9, None)), "history")
    first_batch = make_pings((1, NOON), (2, 0), (3, 0), (9, None))
    with stopping_before(monkeypatch, "pings/_commits"), pytest.raises(Stopped):
        store.merge(first_batch, "feed")
    for batch in (first_batch, make_pings((4, 0), (5, NOON + 1)), first_batch):
        store.merge(batch, "feed")
    expected = [(0, "feed", 2), (NOON, "history", 8), (NOON + 1, "feed", 5)]
    assert content(store.read().select("epoch_s", "origin", "seq")) == expected
    assert content(store.quarantine.read().select("origin", "seq")) == [
        ("feed", 9),
        ("history", 9),
    ]


def test_refresh_is_restartable_idempotent_and_incremental(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = FeatureStore(tmp_path, read_pings(spark, odd_dir))
    feed = read_feed(spark, odd_dir)
    store.build()
    single_driver_feed = feed.filter("dataset = 'test' AND driver_id = 1")
    with stopping_before(monkeypatch, "features/_commits"), pytest.raises(Stopped):
        store.refresh(single_driver_feed)
    assert content(store.refresh(single_driver_feed).select("driver_id", "status")) == [
        (1, "refreshed")
    ]
    store.refresh(feed.filter(col("seq") > 300))
    store.refresh(feed.filter(col("seq") < 500))
    expected = run_sql(stores_sql.REFRESH_FEATURES_FROM_FEED, odd_dir)
    assert_same_rows(
        store.features.read().drop("feed_messages", "bucket").toArrow(), expected
    )


def test_small_refreshes_read_and_compact_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetgrain.sources.stored.MAX_MERGED_COMMITS", 2)
    store = FeatureStore(
        tmp_path,
        make_pings_df(spark, [{"driver_id": i, "epoch_s": NOON} for i in range(60)]),
    )
    store.build()
    with opened_partitions(tmp_path) as partitions_read:
        for i in range(1, 5):
            store.refresh(
                make_pings_df(
                    spark, [{"driver_id": 7, "seq": i, "epoch_s": NOON + 60 * i}]
                ),
                i,
            )
    assert (
        len(partitions_read) == 1 and len(list(tmp_path.glob("history/bucket=*"))) == 8
    )
    assert {
        commit_dir.parent.name for commit_dir in tmp_path.glob("*/*/commit=*-folds-*")
    } == partitions_read
    assert len(store.features.live_folders()) == 8
    assert content(store.features.read().select("driver_id", "dri_time")) == [
        (driver_id, 4 * (driver_id == 7)) for driver_id in range(60)
    ]


def test_feed_is_ordered_after_history_across_full_int64_seq_range(spark, tmp_path):
    def make_ping(seq, trip_id):
        return make_pings_df(
            spark, [{"driver_id": 1, "epoch_s": NOON, "seq": seq, "trip_id": trip_id}]
        )

    store = FeatureStore(tmp_path, make_ping(2**63 - 1, trip_id=3))
    store.build()
    assert store.refresh(make_ping(-(2**63), trip_id=9)).first().trip_max == 3
