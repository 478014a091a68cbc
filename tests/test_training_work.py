"""Tests for training optimisations that leave the fitted trees unchanged. All driver data is synthetic."""

from threading import Barrier
from unittest import mock

import pytest

from fleetgrain.jobs.feature_store import FeatureStore
from fleetgrain.models import boosting, explain
from fleetgrain.models.boosting import Boosting
from fleetgrain.models.training import train_by_role
from fleetgrain.models.trees import TreeSeries
from fleetgrain.plans import streams
from fleetgrain.sources.scratch import LoopCheckpointer
from tests.support import Stopped
from tests.test_models import (
    FEATURE_COLUMNS,
    IS_FIT,
    TARGET,
    brute_force_boosting,
    column,
    make_training_df,
)


def spy_on(cls, method_name):
    return mock.patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


def test_later_trees_skip_unused_depth_level(spark):
    config = Boosting(num_leaves=31, max_rounds=2)
    with spy_on(TreeSeries, "_branch") as branch_spy:
        training = train_by_role(make_training_df(spark), FEATURE_COLUMNS, config)
    assert [call.args[3] for call in branch_spy.call_args_list] == [9, 8]
    assert column(training.predictions(), "pred") == pytest.approx(
        brute_force_boosting(IS_FIT, config)[0][-1]
    )


def test_single_fit_grows_branches_concurrently(spark, monkeypatch):
    original_branch = TreeSeries._branch
    barrier = Barrier(2, timeout=60)
    barrier_arrivals = []

    def branch_with_barrier(trees, examples, path, *args):
        if len(path) == 1:
            barrier_arrivals.append(barrier.wait())
        return original_branch(trees, examples, path, *args)

    monkeypatch.setattr("fleetgrain.models.trees._SPARE_LEVELS", -1)
    monkeypatch.setattr(TreeSeries, "_branch", branch_with_barrier)
    config = Boosting(num_leaves=8, max_rounds=1, min_leaf_drivers=5)
    predictions = column(
        train_by_role(make_training_df(spark), FEATURE_COLUMNS, config).predictions(),
        "pred",
    )
    assert len(barrier_arrivals) == 2 and predictions == pytest.approx(
        brute_force_boosting(IS_FIT, config)[0][-1]
    )


def test_score_stream_builds_feature_store_and_trains_model_concurrently(
    spark, odd_dir, monkeypatch
):
    barrier = Barrier(2, timeout=60)

    def wait_and_raise(*_):
        barrier.wait()
        raise Stopped

    monkeypatch.setattr(streams, "train_model", wait_and_raise)
    monkeypatch.setattr(FeatureStore, "build", wait_and_raise)
    with pytest.raises(Stopped):
        streams.stream_driver_scores(spark, odd_dir)


def test_labelled_drivers_are_computed_once_for_training_and_prediction(spark):
    drivers_df = make_training_df(spark).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    training = train_by_role(
        drivers_df.mapInArrow(count_rows, drivers_df.schema),
        FEATURE_COLUMNS,
        Boosting(2, max_rounds=1),
    )
    assert len(training.predictions().collect()) == rows_read.value == len(TARGET)
    lift_df = explain.compute_decile_lift(
        training.validation_predictions().withColumnRenamed("target", "y")
    )
    assert sum(row.drivers for row in lift_df.collect()) == sum(
        ~IS_FIT
    ) and rows_read.value == len(TARGET)


def test_most_residual_updates_avoid_write_and_shuffle(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STORE", 1)
    config = Boosting(num_leaves=2, learning_rate=0.5, max_rounds=10)
    with spy_on(LoopCheckpointer, "store") as store_spy:
        training = train_by_role(make_training_df(spark), FEATURE_COLUMNS, config)
    assert store_spy.call_count == 1 and not spark.sparkContext._jsc.getPersistentRDDs()
    expected_by_round, _ = brute_force_boosting(IS_FIT, config)
    assert column(training.predictions(), "pred") == pytest.approx(
        expected_by_round[-1]
    )
    assert training.run.validation_mse == pytest.approx(
        ((expected_by_round - TARGET)[:, ~IS_FIT] ** 2).mean(axis=1)
    )
