"""Tests for the Box-Cox search (against brute force), min-max scaling edge cases, and holdout and k-fold splits."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from fleetgrain.operators.boxcox import BoxCoxTransform
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.operators.splits import holdout, with_folds
from fleetgrain.sources.scratch import create_small_dataframe
from tests.support import simulate_large_data


def labels(spark, values):
    rows = [("train", driver_id, y) for driver_id, y in enumerate(values)]
    return create_small_dataframe(
        spark, rows, "dataset string, driver_id bigint, y double"
    )


def log_likelihood(values, lam):
    """Compute the Box-Cox log-likelihood from its definition with 28-digit precision."""
    lam, log_values = Decimal(lam), [Decimal(y if y > 0 else 1e-5).ln() for y in values]
    transformed = [(lam * log_y).exp() / lam if lam else log_y for log_y in log_values]
    mean = sum(transformed) / len(transformed)
    return (lam - 1) * sum(log_values) - len(log_values) * (
        sum((x - mean) ** 2 for x in transformed) / len(transformed)
    ).ln() / 2


@pytest.mark.parametrize(
    "values",
    [
        [0.0, 0.0, 0.0, -0.05, 4e-6, 0.2, 0.7, 4.8],
        [random.Random(seed).gauss(100, 5) for seed in range(60)],
        [0.5, 1.0, 2.0],
        [0.0] * 200 + [0.00002],
        [7.0] * 300 + [1.0],
    ],
    ids=["mostly zero", "bell shaped", "exponent of 0", "far below 0", "far above 0"],
)
def test_boxcox_lambda_maximises_log_likelihood(spark, values):
    fitted = BoxCoxTransform.fit(labels(spark, values))
    max_log_likelihood = log_likelihood(values, fitted.lam)
    assert (
        log_likelihood(values, fitted.lam - 2e-7)
        < max_log_likelihood
        > log_likelihood(values, fitted.lam + 2e-7)
    )
    assert fitted.log_likelihood == pytest.approx(float(max_log_likelihood), abs=1e-7)
    targets = [
        row.target
        for row in fitted.transform(labels(spark, values))
        .orderBy("y_floored")
        .collect()
    ]
    assert targets == sorted(targets) and (targets[0], targets[-1]) == (0, 1)


@pytest.mark.parametrize("values", [[], [2.0], [0.0, -1.0, 0.00001]])
def test_boxcox_lambda_is_none_for_empty_or_constant_labels(spark, values):
    fitted = BoxCoxTransform.fit(labels(spark, values))
    assert (fitted.drivers, fitted.lam, fitted.log_likelihood) == (
        len(values),
        None,
        None,
    )
    assert all(
        row.target is None for row in fitted.transform(labels(spark, values)).collect()
    )


def test_scaling_uses_sentinel_for_unscalable_values_and_does_not_clip(spark):
    schema = "a int, constant double, empty double"
    scaler = MinMaxBounds.fit(
        create_small_dataframe(spark, [(2, 1.0, None), (10, 1.0, None)], schema),
        ["constant", "a", "empty"],
    )
    unseen_df = create_small_dataframe(
        spark, [(4, 1.0, 3.0), (18, 2.0, None), (None, None, None)], schema
    )
    assert list(map(tuple, scaler.model_inputs(unseen_df).collect())) == [
        (0.25, -1, -1),
        (2, -1, -1),
        (-1, -1, -1),
    ]
    restored = MinMaxBounds.from_frame(scaler.to_frame(spark).orderBy("feature"))
    assert list(restored.bounds.items()) == list(scaler.bounds.items())


def test_holdout_depends_only_on_ids_and_seed(spark):
    def get_validation_ids(drivers_df, seed=42):
        return {
            row.driver_id
            for row in holdout(drivers_df, seed).collect()
            if row.role == "validation"
        }

    validation_ids = get_validation_ids(labels(spark, [0.0] * 401))
    assert len(validation_ids) == 81
    assert 20 <= sum(driver_id < 200 for driver_id in validation_ids) <= 60
    assert get_validation_ids(labels(spark, [0.0] * 401), seed=7) != validation_ids
    with simulate_large_data(spark):
        assert (
            get_validation_ids(
                labels(spark, map(float, range(401))).repartition(5, "y")
            )
            == validation_ids
        )


@pytest.mark.parametrize(
    ("drivers", "sizes"), [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, drivers, sizes):
    folds = [
        row.fold
        for row in with_folds(labels(spark, [0.0] * drivers))
        .orderBy("driver_id")
        .collect()
    ]
    assert folds == sorted(folds) and list(Counter(folds).values()) == sizes
