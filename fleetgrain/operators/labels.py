"""Derive one loss label per train driver from the label values repeated on its pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from fleetgrain.operators.cleaning import dedup_pings
from fleetgrain.schema import DRIVER_KEY, TRAIN


def _filter_train(pings: DataFrame) -> DataFrame:
    return pings.filter(col("dataset") == TRAIN)


def get_label_status(pings: DataFrame) -> DataFrame:
    """Return each train driver's label status: ``ok``, ``missing`` or ``conflict``."""
    label_count = col("n_labels")
    return (
        _filter_train(pings)
        .groupBy(*DRIVER_KEY)
        .agg(
            count_distinct("y").alias("n_labels"),
            F.min("y").alias("y_min"),
            F.max("y").alias("y_max"),
        )
        .withColumn(
            "status",
            when(label_count == 1, "ok")
            .when(label_count == 0, "missing")
            .otherwise("conflict"),
        )
        .withColumn("y", when(label_count == 1, col("y_min")))
    )


def get_labelled_drivers(pings: DataFrame) -> DataFrame:
    """Return train drivers with exactly one distinct label ``y``. Drivers with conflicting labels are dropped."""
    bounds = (
        _filter_train(pings)
        .groupBy(*DRIVER_KEY)
        .agg(F.min("y").alias("y"), F.max("y").alias("y_max"))
    )
    return bounds.filter(col("y") == col("y_max")).drop("y_max")


def get_labels_after_dedup(pings: DataFrame) -> DataFrame:
    """Apply :func:`get_labelled_drivers` after keeping only the first ping for each driver and timestamp."""
    return get_labelled_drivers(dedup_pings(_filter_train(pings)))
