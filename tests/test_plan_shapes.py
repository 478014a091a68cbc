"""Test physical plan guarantees: few shuffles, pruned scans, no cross joins and no Python UDFs."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fleetgrain.cli import get_named_queries
from fleetgrain.jobs.ingest import ingest_delivery
from fleetgrain.operators.behaviour import call_episodes
from fleetgrain.operators.distance import fill_positions
from fleetgrain.operators.features import FINAL
from fleetgrain.operators.ordered import HOT_ROWS_SETTING
from fleetgrain.operators.tracks import Tracks
from fleetgrain.operators.trips import driving_time
from fleetgrain.sources.csv_lines import parse_file_headers
from fleetgrain.sources.tables import read_csv_lines, read_train_pings
from tests.support import simulate_large_data, with_settings

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "features_explore",
        "features_v2",
        "dedup_pings",
        "planar_steps",
        "total_haversine_distance",
        "driving_time",
        "gap_trips",
        "call_episodes",
        "rolling_week_exposure",
        "fill_missing_positions",
    ],
)
def test_one_scan_per_dataset_and_one_shuffle_without_hot_keys(plan_of, name):
    plan = plan_of(name)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (2, 1)


def test_single_dataset_is_shuffled_once(spark, data_root, capsys):
    driving_time(read_train_pings(spark, data_root / "sf0.001")).explain("formatted")
    assert count("Exchange", capsys.readouterr().out) == 1


def test_feature_blocks_join_without_extra_shuffle(plan_of):
    assert count("Exchange", plan_of("features_final")) == 2


def test_hot_key_adds_no_extra_scan(spark, plan_of):
    with simulate_large_data(spark, 200):
        plan = plan_of("distance_breakdown")
    assert "_piece" in plan
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (2, 2)


@pytest.mark.parametrize("operator", [FINAL.build, fill_positions, call_episodes])
def test_pings_are_read_at_most_three_times_with_hot_key(spark, data_root, operator):
    pings = read_train_pings(spark, data_root / "sf0.001")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with with_settings(spark, {HOT_ROWS_SETTING: 200}):
        assert Tracks.of(pings).cuts.any_hot
        operator(pings.mapInArrow(count_rows, pings.schema)).collect()
    assert rows_read.value <= 3 * pings.count()


def test_header_parsing_avoids_sort_and_ingest_writes_pings_once(
    spark, data_root, tmp_path, capsys
):
    lines = read_csv_lines(spark, data_root / "sf0.001")
    parse_file_headers(lines).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        ingest_delivery(lines, tmp_path)
    assert (
        sum("speed" in call.args[0]._df.columns for call in write_spy.call_args_list)
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("driving_time")
    expected_schema = (
        "struct<seq:bigint,driver_id:bigint,epoch_s:bigint,trip_id:bigint>"
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {expected_schema}
    assert set(re.findall(r"PushedFilters: (.*)", plan)) == {
        "[IsNotNull(driver_id), IsNotNull(epoch_s)]"
    }


@pytest.mark.parametrize(
    "name",
    [
        "features_final",
        "planar_steps",
        "holdout_split",
        "csv_file_audit",
        "approx_heavy_drivers",
    ],
)
def test_skew_plans_have_no_cross_join_single_partition_or_python_udf(
    spark, plan_of, name
):
    with simulate_large_data(spark, 20):
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|EvalPython", plan_of(name)
        )
