"""Exact, deterministic splits of the labelled drivers: holdout, cross-validation folds and deciles.

Each function scans its input more than once, so materialize expensive DataFrames first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, md5, when

from fleetgrain.functions.numbers import floor_div
from fleetgrain.operators.ordered import SplitPoints, compute_skew_limits

FIT = "fit"
VALIDATION = "validation"
SEED = 42
FOLDS = 5


def _rank_drivers(drivers: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return one dataset's drivers with a 1-based ``_rank``, and their count. Avoids a large single-task sort."""
    count = drivers.count()
    is_small = count < compute_skew_limits(drivers.sparkSession, count).hot_rows
    split_points = (
        SplitPoints(("dataset",), tuple(order_by))
        if is_small
        else SplitPoints.sample(drivers, ["dataset"], order_by)
    )
    return split_points.pieces(drivers).numbered(order_by, "_rank").rows, count


def holdout(drivers: DataFrame, seed: int = SEED, one_in: int = 5) -> DataFrame:
    """Assign the validation ``role`` to ``1 / one_in`` of drivers, rounded up, and add the total and validation counts.

    Drivers are ordered by a hash of the seed and driver ID, so nothing else affects the split.
    """
    hashed = drivers.withColumn(
        "_lot", md5(concat(lit(f"{seed}:"), col("driver_id").cast("string")))
    )
    ranked, count = _rank_drivers(hashed, ["_lot", "driver_id"])
    validation_count = -(-count // one_in)
    split_columns = {
        "role": when(col("_rank") <= validation_count, VALIDATION).otherwise(FIT),
        "drivers": lit(count).cast("bigint"),
        "validation_drivers": lit(validation_count).cast("bigint"),
    }
    return ranked.withColumns(split_columns).drop("_lot", "_rank")


def with_folds(drivers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, assigned in contiguous blocks by ``driver_id``. Any remainder is spread over the first folds."""
    ranked, count = _rank_drivers(drivers, ["driver_id"])
    fold_size, remainder = divmod(count, folds)
    fold_ends = [
        (fold + 1) * fold_size + min(fold + 1, remainder) for fold in range(folds)
    ]
    return ranked.withColumn(
        "fold", sum((col("_rank") > end).cast("int") for end in fold_ends)
    ).drop("_rank")


def with_deciles(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``decile`` (1 to 10) by ascending rank on ``order_by``, which must have no ties."""
    ranked, count = _rank_drivers(df, order_by)
    decile = floor_div(10 * (col("_rank") - 1), max(count, 1)) + 1
    return ranked.withColumn("decile", decile.cast("int")).drop("_rank")
