"""Joins between a large, possibly skewed table and a smaller table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, struct, to_json

from fleetgrain.operators.ordered import SplitPoints
from fleetgrain.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.fleetgrain.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, based on its size as JSON."""
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return size_bytes <= int(
        lookup_df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        or BROADCAST_BYTES
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is within the broadcast threshold."""
    lookup_df = materialize(lookup_df)
    return broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    read_often: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per key. Supports inner, left, semi and anti joins.

    The lookup is materialized, and broadcast if small enough. Otherwise a shuffle join handles all but the hot
    keys, whose few lookup rows are broadcast if they fit, so that no task receives all of a hot key's rows.
    Set ``read_often`` to materialize that result and avoid repeating the shuffle on every read.
    """
    lookup_df = materialize(lookup_df)
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    split_points = SplitPoints.sample(
        df.withColumn("_anywhere", lit(0)), keys, ["_anywhere"]
    )
    joined_df = split_points.ordinary(df).join(lookup_df, keys, how)
    if split_points.any_hot:
        joined_df = joined_df.unionByName(
            split_points.hot(df).join(
                broadcast_if_small(split_points.hot(lookup_df)), keys, how
            )
        )
    return materialize(joined_df) if read_often else joined_df


def filter_by_changed_keys(
    existing_df: DataFrame, changed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose keys appear in ``changed_df``. A small change set doesn't shuffle ``existing_df``."""
    return join_lookup(
        existing_df, changed_df.select(*keys).distinct(), keys, "left_semi"
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with new keys, avoiding a plain anti join's shuffle of the much larger ``existing_df``."""
    return incoming_df.join(
        filter_by_changed_keys(existing_df, incoming_df, keys), list(keys), "left_anti"
    ).select(*incoming_df.columns)
