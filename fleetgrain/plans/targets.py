"""Queries on the loss label: extraction, target transformation and train/validation splits."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.jobs.scoring import write_design_matrix
from fleetgrain.models import design
from fleetgrain.operators.boxcox import BoxCoxTransform
from fleetgrain.operators.diagnostics import summarise_labels_by_exposure
from fleetgrain.operators.labels import get_label_status, get_labelled_drivers
from fleetgrain.operators.splits import holdout, with_folds
from fleetgrain.sources.scratch import (
    materialize,
    create_small_dataframe,
    create_scratch_dir,
)
from fleetgrain.sources.tables import read_pings, read_train_pings


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_labelled_drivers(read_train_pings(spark, data_dir)))


def driver_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per train driver, flagging missing or conflicting labels."""
    labels = get_label_status(read_train_pings(spark, data_dir))
    return labels.select("driver_id", "status", "n_labels", "y", "y_min", "y_max")


def boxcox_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-likelihood Box-Cox lambda for the driver labels as a single row."""
    transform = BoxCoxTransform.fit(_load_labels(spark, data_dir))
    row = transform.drivers, transform.floored, transform.lam, transform.log_likelihood
    return create_small_dataframe(
        spark,
        [row],
        "drivers bigint, floored bigint, lam double, log_likelihood double",
    )


def boxcox_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label at every stage of the target transformation: floored, Box-Cox transformed and scaled."""
    return design.boxcox_targets(read_train_pings(spark, data_dir)).rows.drop("dataset")


def minmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each raw label to [0, 1], producing the target for the ``v2`` features."""
    return design.build_minmax_targets(read_train_pings(spark, data_dir)).rows.drop(
        "dataset"
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's 22 scaled features, with the label and target where available."""
    return write_design_matrix(read_pings(spark, data_dir), create_scratch_dir(spark))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled drivers deterministically into 80% training and 20% validation."""
    return holdout(_load_labels(spark, data_dir)).select(
        "driver_id", "role", "y", "drivers", "validation_drivers"
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled drivers to the five cross-validation folds used by the grid search."""
    return with_folds(_load_labels(spark, data_dir)).select("driver_id", "fold", "y")


def label_by_exposure_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise driver labels by driving-time decile."""
    return summarise_labels_by_exposure(read_train_pings(spark, data_dir))
