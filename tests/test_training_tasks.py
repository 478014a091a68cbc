"""Tests for the task count of a boosting fit. Each task shuffles histograms and sends a result per tree level."""

from fleetgrain.models.held import held_for_training
from tests.test_models import FEATURE_COLUMNS, make_training_df


def get_training_tasks(spark, row_count, *concurrent_fits):
    with held_for_training(
        make_training_df(spark), FEATURE_COLUMNS, row_count, *concurrent_fits
    ) as training_data:
        return training_data.tasks


def test_task_count_increases_only_above_rows_per_task_threshold(spark):
    assert [
        get_training_tasks(spark, row_count)
        for row_count in (40_000, 400_000, 2_500_000, 25_000_000)
    ] == [4, 4, 10, 100]


def test_concurrent_fits_share_task_budget_up_to_max_rows_per_task(spark):
    assert [
        get_training_tasks(spark, row_count, 5) for row_count in (2_500_000, 25_000_000)
    ] == [4, 25]
