"""Tests that splitting hot keys preserves results and spreads each hot key across multiple tasks."""

import random
import statistics
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median

from fleetgrain.operators import ordered
from fleetgrain.operators.features import FINAL
from fleetgrain.operators.joins import join_lookup
from fleetgrain.operators.ordered import PIECE, SplitPoints
from fleetgrain.operators.statistics import describe_groups
from fleetgrain.operators.tracks import Tracks
from fleetgrain.plans import features_sql
from fleetgrain.sources.scratch import create_small_dataframe
from fleetgrain.sources.tables import read_pings
from tests.support import simulate_large_data, assert_same_rows, run_sql

NO_SPLIT_THRESHOLD = 10**6


@pytest.fixture(scope="module")
def rows():
    """Generate sorted (key, time, seq, value) rows with tied timestamps and long runs of null values."""
    rng = random.Random(3)
    keys = rng.choices("abcdef", [40, 15, 3, 2, 1, 1], k=300) + ["lone"]
    values = [None] * 90 + list(range(-9, 9))
    return sorted(
        (key, rng.randrange(90), seq, rng.choice(values))
        for seq, key in enumerate(keys)
    )


def make_shuffled_df(spark, rows):
    return create_small_dataframe(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "key string, time int, seq int, value int",
    )


@pytest.mark.parametrize("hot_rows", [2, 30, NO_SPLIT_THRESHOLD])
def test_window_operations_match_brute_force(spark, rows, hot_rows):
    df = make_shuffled_df(spark, rows)
    order_cols = ["time", "seq"]
    value_col = col("value")
    with simulate_large_data(spark, hot_rows):
        split_points = SplitPoints.sample(df, ["key"], ["time"])
    assert split_points.any_hot == (hot_rows != NO_SPLIT_THRESHOLD)
    windowed = (
        split_points.pieces(df)
        .with_columns({"place": col("time") * 1000 + col("seq")})
        .previous(order_cols, ["value"])
        .numbered(order_cols, "number")
        .running_sum(order_cols, {"sum_ahead": value_col}, ahead=True)
        .running_max(order_cols, {"max_before": value_col})
        .nearest("place", {"before": value_col})
        .nearest("place", {"after": value_col}, ahead=True)
    )

    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [row[3] for row in group_rows]
        for i, row in enumerate(group_rows):
            preceding, following = (
                [x for x in part if x is not None]
                for part in (values[:i], values[i + 1 :])
            )
            neighbours = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            running_stats = i + 1, sum(following), max(preceding, default=None)
            expected.append(
                (*row, values[i - 1] if i else None, *running_stats, *neighbours)
            )
    assert sorted(map(tuple, windowed.rows.drop("place").collect())) == expected


@pytest.mark.parametrize("hot_rows", [2, 30, NO_SPLIT_THRESHOLD])
def test_removes_duplicates_across_chunks(spark, rows, hot_rows):
    df = make_shuffled_df(spark, rows)
    with simulate_large_data(spark, hot_rows):
        split_points = SplitPoints.sample(df, ["key"], ["time"])
        deduped = split_points.pieces_without_repeats(
            df, ["time", "value"], ["seq"]
        ).previous(["time", "seq"], ["seq"])
    assert split_points.has_hot_value == (hot_rows == 2)
    first_rows = sorted(
        {(row[0], row[1], row[3]): row for row in reversed(rows)}.values()
    )
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in zip([(None,), *first_rows], first_rows)
    ]
    assert sorted(map(tuple, deduped.rows.collect())) == expected


@pytest.mark.parametrize("hot_rows", [2, 30, NO_SPLIT_THRESHOLD])
def test_statistics_are_exact(spark, hot_rows):
    rng = random.Random(5)
    groups = {
        "odd": [rng.gauss(0, 9) for _ in range(201)],
        "even": [rng.gauss(1e6, 1) for _ in range(120)],
        "one heavy value": [0.1] * 150 + [rng.random() for _ in range(40)],
        "middle between two heaps": [1.0] * 45 + [4.0] * 45,
        "constant": [0.1] * 70,
        "pair": [-1.0, 2.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    with simulate_large_data(spark, hot_rows):
        stats_df = describe_groups(
            create_small_dataframe(spark, records, "key string, value double"),
            ["key"],
            "value",
        )
    actual = {row.key: tuple(row)[1:] for row in stats_df.collect()}
    agg_funcs = (len, min, max, statistics.mean, statistics.stdev, statistics.median)
    assert actual == {
        key: pytest.approx([func(values) for func in agg_funcs])
        for key, values in groups.items()
    }
    assert actual["constant"][4] == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(spark, rows, how):
    df = make_shuffled_df(spark, rows)
    lookup_df = create_small_dataframe(
        spark, zip("acdz", range(4)), "key string, found int"
    )
    expected = sorted(df.join(lookup_df, "key", how).collect())
    assert sorted(join_lookup(df, lookup_df, ["key"], how).collect()) == expected
    with simulate_large_data(spark, 30):
        assert sorted(join_lookup(df, lookup_df, ["key"], how).collect()) == expected


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["one driver", "one driver at one time"]
)
def test_default_settings_split_key_with_one_third_of_rows(spark, hot_time):
    pings = spark.range(600_000).selectExpr(
        "'train' AS dataset",
        "if(id % 3 = 0, -1, id div 100) AS driver_id",
        f"if(id % 3 = 0, {hot_time}, id) AS epoch_s",
        "id AS seq",
        "id / 1e6 AS longitude",
        "0d AS latitude",
    )
    chunk_sizes_df = (
        Tracks.of(pings).by_position().placed.groupBy("driver_id", PIECE).count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 60_000


def test_query_planning_succeeds_with_max_split_points(spark, rows, monkeypatch):
    df = make_shuffled_df(spark, rows)
    original_sample = SplitPoints.sample
    monkeypatch.setattr(
        SplitPoints,
        "sample",
        lambda *args: replace(original_sample(*args), most_cuts=ordered.MAX_CUTS),
    )
    with simulate_large_data(spark, 30):
        medians_df = describe_groups(df, ["key"], "time").select("key", "median")
        numbered_df = (
            SplitPoints.sample(df, ["key"], ["seq"])
            .pieces(df)
            .numbered(["seq"], "number")
            .rows
        )
    assert sorted(medians_df.collect()) == sorted(
        df.groupBy("key").agg(median("time")).collect()
    )
    assert sorted(numbered_df.groupBy("key").max("number").collect()) == sorted(
        df.groupBy("key").count().collect()
    )


def test_chunk_size_scales_to_bound_split_points_while_hot_key_threshold_is_capped(
    spark,
):
    table_rows = 5 * 10**12
    hot_rows, chunk_rows = ordered.compute_skew_limits(
        spark, table_rows, crowded_rows=table_rows
    )
    assert (
        table_rows / chunk_rows <= ordered.MAX_CUTS and hot_rows == ordered.MAX_HOT_ROWS
    )


def test_avoids_collect_set_when_hot_key_count_exceeds_limit(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 5)
    with simulate_large_data(spark, 4):
        features = FINAL.build(read_pings(spark, odd_dir))
    features.explain()
    assert "collect_set" not in capsys.readouterr().out
    assert_same_rows(features.toArrow(), run_sql(features_sql.FEATURES_FINAL, odd_dir))
