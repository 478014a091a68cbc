"""Tests that the tasks and rows used to grow a deep branch scale with its size, without changing the tree."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fleetgrain.models import trees
from fleetgrain.models.boosting import Boosting
from fleetgrain.models.training import train_by_role
from tests.test_models import FEATURE_COLUMNS, column, generate_drivers

BOOSTING_PARAMS = Boosting(num_leaves=16, max_depth=16, max_rounds=1)
FIT_DRIVERS = 40_000


@pytest.fixture(scope="module")
def drivers(spark):
    """Generate drivers whose optimal tree is a single chain, with few rows reaching the deeper levels."""
    drivers_df = generate_drivers(
        spark,
        50_000,
        "pow(3, greatest(floor(strong * 64) - 50, 0)) / 1e6 + noise / 1e7",
    )
    binned_strong = expr("floor(strong * 64) / 64")
    return drivers_df.withColumns(
        {"strong": binned_strong, "target": expr("if(strong < 50 / 64, -9, target)")}
    )


@pytest.fixture(scope="module")
def by_branch(drivers):
    """Return a fit and per-branch metrics: input tasks, rows and weight, and the row count reaching the branch."""
    original_branch_examples = trees._branch_examples
    branches = []

    @contextmanager
    def record_branch(examples, path, rows, all_rows):
        with original_branch_examples(examples, path, rows, all_rows) as branch_df:
            metrics = (
                branch_df.selectExpr("count(*) AS rows", "sum(weight) AS weight")
                .first()
                .asDict()
            )
            branches.append(
                {**metrics, "tasks": branch_df.rdd.getNumPartitions(), "reaching": rows}
            )
            yield branch_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "_branch_examples", record_branch)
        return train_by_role(drivers, FEATURE_COLUMNS, BOOSTING_PARAMS), branches


def test_small_branch_uses_one_task_and_pruned_input_with_all_its_rows(
    spark, by_branch
):
    _, branches = by_branch
    assert {branch["tasks"] for branch in branches} == {1}
    assert all(
        branch["weight"] == branch["reaching"] and branch["rows"] < FIT_DRIVERS / 2
        for branch in branches
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_pruned_branch_input_produces_same_tree_as_full_input(
    drivers, by_branch, monkeypatch
):
    monkeypatch.setattr(trees, "_SPARE_LEVELS", 16)
    fits = by_branch[0], train_by_role(drivers, FEATURE_COLUMNS, BOOSTING_PARAMS)
    shapes = [
        [(depth, leaf.drivers) for depth, leaf in fit.model.roots[0].leaves()]
        for fit in fits
    ]
    assert shapes[0] == shapes[1]
    predictions = [
        column(fit.predictions().select("driver_id", "pred"), "pred") for fit in fits
    ]
    np.testing.assert_allclose(*predictions, rtol=0, atol=1e-12)
