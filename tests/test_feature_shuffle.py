"""Tests that travel features and reading statistics share one shuffle on skewed data without changing results."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from fleetgrain.operators import ordered
from fleetgrain.operators.features import FINAL
from fleetgrain.operators.tracks import Tracks
from fleetgrain.sources.scratch import create_small_dataframe
from tests.support import simulate_large_data, assert_same_rows

HOT_KEY_ROWS = 200


@pytest.fixture(scope="module")
def pings(spark):
    """Generate pings skewed to one driver. Many share a timestamp and position but differ in trip and readings."""
    rng = random.Random(7)

    def make_ping(dataset, driver_id):
        position = rng.choice([110.0, 110.5, None]), rng.choice([30.0, 31.0])
        readings = [
            rng.choice([None, 0.0, rng.random(), rng.random()]) for _ in range(2)
        ]
        return (
            dataset,
            driver_id,
            15 * rng.randrange(60) ** 2,
            rng.randrange(10_000),
            *position,
            *readings,
        )

    drivers = (
        [("train", 1)] * 600 + [("train", 2)] * 90 + [("test", 1)] * 60 + [("test", 2)]
    )
    rows = [make_ping(*driver) for driver in rng.sample(drivers, len(drivers))] + [
        make_ping("test", 3)
    ] * 2
    schema = (
        "seq bigint, dataset string, driver_id bigint, epoch_s bigint, trip_id bigint, "
        "longitude double, latitude double, height double, speed double"
    )
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows)]
    return create_small_dataframe(spark, numbered_rows + numbered_rows[:20], schema)


def test_scans_pings_once_for_split_points_and_once_for_single_shuffle(
    spark, pings, capsys
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with (
        simulate_large_data(spark, HOT_KEY_ROWS),
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        features = FINAL.build(pings.mapInArrow(count_rows, pings.schema)).toArrow()
    assert_same_rows(features, FINAL.build(pings).toArrow())
    assert rows_read.value == 2 * pings.count()
    write_spy.call_args_list[0].args[0]._df.explain("formatted")
    assert re.findall(
        r"^\(\d+\) (MapInArrow|Exchange)", capsys.readouterr().out, re.M
    ) == ["MapInArrow", "Exchange"]


@pytest.mark.parametrize(
    ("max_cuts", "time"),
    [(2, "epoch_s"), (ordered.MAX_CUTS, "0L")],
    ids=["few cuts", "stuck clock"],
)
def test_chunk_above_hot_key_threshold_is_not_collected_into_arrays(
    spark, pings, monkeypatch, max_cuts, time
):
    pings = pings.withColumn("epoch_s", expr(f"if(driver_id = 1, {time}, epoch_s)"))
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    with (
        simulate_large_data(spark, HOT_KEY_ROWS),
        mock.patch.object(Tracks, "with_repeats", side_effect=AssertionError),
    ):
        assert Tracks.of(pings).cuts.any_hot
        features = FINAL.build(pings).toArrow()
    assert_same_rows(features, FINAL.build(pings).toArrow())
