"""Row-level cleaning of pings: missing values, deduplication, and combining train with test."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from fleetgrain.functions.numbers import finite_or_null
from fleetgrain.schema import DRIVER_KEY, TRAIN

# Gap between the largest train id and the offset test ids.
ID_OFFSET_MARGIN = 10


def has_required_keys() -> Column:
    """Return whether a row has a non-null driver id and timestamp."""
    return col("driver_id").isNotNull() & col("epoch_s").isNotNull()


def is_on_call() -> Column:
    """Return whether a ping was recorded during a call of any kind."""
    return col("call_state") > 0


def is_off_call() -> Column:
    """Return whether a ping is known to be outside a call. Null and negative states are neither on nor off."""
    return col("call_state") == 0


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, so that aggregates skip them instead of propagating them."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def union_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by column name, filling missing columns with null."""
    return train_df.unionByName(test_df, allowMissingColumns=True)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so any number of duplicates is combined before
    the shuffle, and Catalyst prunes unused columns.
    """
    first_values = [
        min_by(name, order_by).alias(name)
        for name in df.columns
        if name not in (*keys, order_by)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min(order_by).alias(order_by), *first_values)
        .select(*df.columns)
    )


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate pings by driver and timestamp, keeping the first in file order."""
    return deduplicate_by_key(pings, (*DRIVER_KEY, "epoch_s"))


def get_first_pings(pings: DataFrame) -> DataFrame:
    """Return each driver's first ping in file order, which is not necessarily the earliest."""
    return deduplicate_by_key(pings, DRIVER_KEY)


def with_offset_keys(pings: DataFrame) -> DataFrame:
    """Add ``combined_id``, a numeric key across both datasets, and the ``id_offset`` used to derive it."""
    max_train_id = (
        pings.filter(col("dataset") == TRAIN).agg(F.max("driver_id")).first()[0] or 0
    )
    offset = (
        when(col("dataset") == TRAIN, 0)
        .otherwise(max_train_id + ID_OFFSET_MARGIN)
        .cast("bigint")
    )
    return pings.withColumns(
        {"combined_id": col("driver_id") + offset, "id_offset": offset}
    )


def restore_keys(df: DataFrame) -> DataFrame:
    """Reverse :func:`with_offset_keys`, recovering ``driver_id`` from the combined key and its offset."""
    restored_df = df.withColumn("driver_id", col("combined_id") - col("id_offset"))
    return restored_df.drop("combined_id", "id_offset")
