"""Tests for reading and writing CSV. All malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from fleetgrain.jobs import ingest
from fleetgrain.sources import csv_files, csv_lines
from fleetgrain.sources.scratch import create_small_dataframe
from fleetgrain.sources.stored import StoredTable
from fleetgrain.sources.tables import read_all_rows, read_csv_lines
from tests.made_up import HEADER, EDGE_CASE_LINES, make_line_rows, write_tables
from tests.support import Stopped, stopping_before, with_settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 9000,
    "spark.sql.files.openCostInBytes": 10,
}


@pytest.fixture
def delivery(spark, tmp_path):
    return lambda **files: read_csv_lines(
        spark, write_tables(tmp_path / "data", ping_csv_lines=make_line_rows(files))
    )


def test_classifies_edge_case_lines(delivery):
    parsed = (
        csv_lines.parse_by_name(delivery(train_a=[HEADER, *EDGE_CASE_LINES]))
        .orderBy("seq")
        .collect()
    )
    assert [row.reason or row.status for row in parsed] == [
        "header",
        *EDGE_CASE_LINES.values(),
    ]
    assert tuple(parsed[2])[3:13] == (
        7,
        160,
        2,
        110.5,
        -0.3,
        1.0,
        0.5,
        None,
        None,
        None,
    )


def test_quarantine_preserves_raw_lines_and_line_numbers(delivery, tmp_path):
    lines = delivery(
        train_a=["TIME,TERMINALNO", "", " x ,1\r", "5,1"],
        test_b=["time,terminalno", "5,1"],
    )
    pings, quarantine_df = ingest.ingest_delivery(lines, tmp_path / "out")
    assert [(ping.driver_id, ping.epoch_s, ping.speed) for ping in pings.collect()] == [
        (1, 5, None)
    ]
    actual = sorted(tuple(row)[1:] for row in quarantine_df.collect())
    assert actual == [("test_b", 2, "key", "5,1"), ("train_a", 3, "number", " x ,1\r")]


def test_reports_files_with_missing_columns_or_rejected_lines(
    delivery, tmp_path, reports
):
    lines = delivery(
        train_a=["TERMINALNO,zeit", "1,2"], test_b=[HEADER, "1,2,3,4,5,6,7,8,9", "1,2"]
    )
    assert ingest.ingest_columns(lines, tmp_path / "out").count() == 2
    assert ingest.ingest_by_position(lines, tmp_path / "out").count() == 1
    assert reports()["files without a requested column"][0]["files"] == {
        "train_a": "TIME,TRIP_ID"
    }
    assert reports()["rejected lines per file"][0]["files"] == {
        "train_a": 1,
        "test_b": 1,
    }
    report = reports()["rejected lines per file"][0]
    assert (
        report["total"]
        == StoredTable(lines.sparkSession, report["table"]).read().count()
        == 2
    )


def test_interrupted_feature_run_leaves_no_partial_or_duplicate_output(
    spark, delivery, tmp_path, monkeypatch
):
    lines = delivery(train_a=[HEADER, *EDGE_CASE_LINES])
    table = StoredTable(spark, tmp_path / "out" / "features")
    with stopping_before(monkeypatch, "features/_commits"), pytest.raises(Stopped):
        ingest.delivery_to_features(lines, tmp_path / "out")
    assert not table.exists()
    ingest.delivery_to_features(lines, tmp_path / "out")
    assert sorted((row.driver_id, row.dri_time) for row in table.read().collect()) == [
        (-(2**63), 0),
        (7, 2),
    ]
    assert StoredTable(spark, tmp_path / "out" / "pings").read().count() == 4


def test_round_trip_preserves_values_and_order_across_splits(spark, odd_dir, tmp_path):
    source_df = read_all_rows(spark, odd_dir)
    paths = {name: tmp_path / name for name in ("train", "test")}
    with with_settings(spark, {"spark.sql.files.maxRecordsPerFile": 400}):
        for dataset, path in paths.items():
            csv_files.write_ping_files(source_df, dataset, path)
    with with_settings(spark, SMALL_SPLITS_CONF):
        loaded_df = csv_files.read_ping_files(spark, paths)
    columns = source_df.drop("seq").columns
    actual, expected = (
        df.orderBy("dataset", "seq").select(*columns).collect()
        for df in (loaded_df, source_df)
    )
    assert actual == expected
    assert (
        loaded_df.filter("reason = 'key'").count()
        == source_df.filter("driver_id IS NULL OR epoch_s IS NULL").count()
    )


def test_reads_columns_by_header_name_and_quarantines_invalid_rows(
    spark, tmp_path, reports
):
    train_path = tmp_path / "train.csv"
    test_path = tmp_path / "test.csv.gz"
    lines = [
        'Y,a.note,"TIME",TERMINALNO',
        '0.5,"a, ""b""", 10 ,1',
        "NA,,20,1",
        "x,,30,1",
        "1,,,1",
        "1,,40,1,9",
    ]
    train_path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    test_path.write_bytes(gzip.compress(b"TERMINALNO,TIME,SPEED,Y\n1,5,2.5,9\n\n1,6\n"))
    pings = ingest.load_pings(spark, train_path, test_path, tmp_path / "out").orderBy(
        "dataset", "seq"
    )
    actual = [
        (ping.dataset, ping.epoch_s, ping.speed, ping.y) for ping in pings.collect()
    ]
    assert actual == [
        ("test", 5, 2.5, None),
        ("train", 10, None, 0.5),
        ("train", 20, None, None),
    ]
    quarantine_df = (
        StoredTable(spark, tmp_path / "out" / "set_aside")
        .read()
        .orderBy("dataset", "seq")
    )
    expected = [
        ("shape", "1,6"),
        ("number", "x,,30,1"),
        ("key", "1,,,1"),
        ("shape", "1,,40,1,9"),
    ]
    assert [(row.reason, row.line) for row in quarantine_df.collect()] == expected
    assert reports()["input"][1] == {"dataset": "train", "pings": 2, "set_aside": 3}


def test_accepts_numeric_formats_exported_by_other_tools(spark, tmp_path):
    lines = ["9007199254740993.0,1,nan,nan", "1,2,N/A,-inf", "1,3,4.5,1", "1,4,1.5.0,1"]
    Path(tmp_path, "a.csv").write_text(
        "\n".join(["TERMINALNO,TIME,TRIP_ID,SPEED", *lines])
    )
    df = csv_files.read_ping_files(spark, {"test": tmp_path}).orderBy("seq")
    actual = list(
        map(tuple, df.select("driver_id", "trip_id", "speed", "reason").collect())
    )
    assert (
        actual
        == [(9007199254740993, None, None, None), (1, None, None, None)]
        + [(1, None, 1.0, "number")] * 2
    )


def test_rejects_file_without_key_columns(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text("terminalno,TIME\n1,2\n")
    with pytest.raises(ValueError, match="no column TERMINALNO"):
        csv_files.read_ping_files(spark, {"train": tmp_path})


def test_rejects_directory_with_mismatched_headers(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text("TERMINALNO,TIME\n1,2\n")
    Path(tmp_path, "b.csv").write_text("TIME,TERMINALNO\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_ping_files(spark, {"train": tmp_path})


def test_line_numbers_are_sequential_across_splits(spark, tmp_path, large):
    contents = {
        name: [f"{name},{number}\r" for number in range(size)]
        for name, size in zip("abc", (2, 5000, 700))
    }
    for name, lines in contents.items():
        Path(tmp_path, name).write_text("\n".join(lines), newline="")
    with with_settings(spark, SMALL_SPLITS_CONF):
        df = csv_files.read_lines(spark, {"test": tmp_path})
    assert sorted((row.seq, row.raw_line) for row in df.collect()) == list(
        enumerate(sum(contents.values(), []), 1)
    )


def test_write_scores_creates_and_overwrites_single_file(spark, tmp_path):
    def make_scores_df(rows):
        return create_small_dataframe(
            spark, rows, "driver_id bigint, pred double"
        ).repartition(3)

    path = tmp_path / "test.csv"
    score_rows = [(driver_id, driver_id / 7) for driver_id in range(50)]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        csv_files.write_scores(make_scores_df(score_rows), path)
    assert list(map(tuple, csv_files.read_scores(spark, path).collect())) == score_rows
    csv_files.write_scores(make_scores_df([(2**40, -0.5), (3, 0.25)]), path)
    assert path.read_text() == "Id,Pred\n3,0.25\n1099511627776,-0.5\n"
    assert list(tmp_path.iterdir()) == [path]
