"""Point-in-time feature snapshots at each month end, for backtesting without look-ahead bias.

Pings are pre-aggregated by month, and only those aggregates are accumulated: totals for distance
and time, and the distinct values themselves for medians, which are not additive.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    when,
)

from fleetgrain.functions.clock import month_key, utc_date
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators import readings
from fleetgrain.operators.features import (
    FINAL,
    compute_travel_totals,
    with_trip_averages,
)
from fleetgrain.operators.joins import join_lookup
from fleetgrain.operators.readings import DISTINCT_SERIES
from fleetgrain.operators.tracks import Tracks
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources.scratch import materialize

_SNAPSHOT_KEY = ("month_key", *DRIVER_KEY)


def build_monthly_snapshots(pings: DataFrame) -> DataFrame:
    """Compute the batch job's features for each driver and month with a ping, using all pings up to that month's end.

    Timestamps before the supported date range get month key 0, and those after it get 999999.
    """
    epoch_s = col("epoch_s")
    month = coalesce(
        month_key(utc_date(epoch_s)), when(epoch_s < 0, 0).otherwise(999999)
    )
    tracks = Tracks.of(pings.withColumn("month_key", month))
    merge_funcs = {"trip_max": F.max, "dis": F.sum, "driven_s": F.sum}
    monthly = compute_travel_totals(tracks.by_position().rows, _SNAPSHOT_KEY)
    cumulative = monthly.withColumns(
        {
            name: merge(name).over(_cumulative_month_window())
            for name, merge in merge_funcs.items()
        }
    )

    statistics = _compute_unskewed_statistics(tracks.cuts.ordinary(tracks.pings))
    if not tracks.cuts.ordinary_are_small:
        statistics = _compute_hot_key_statistics(tracks.pings)
    elif tracks.cuts.any_hot:
        statistics = statistics.unionByName(
            _compute_hot_key_statistics(tracks.cuts.hot(tracks.pings))
        )
    return (
        with_trip_averages(cumulative)
        .join(statistics, list(_SNAPSHOT_KEY))
        .select(*DRIVER_KEY, "month_key", *FINAL.inputs)
    )


def _cumulative_month_window() -> WindowSpec:
    return Window.partitionBy(*DRIVER_KEY).orderBy("month_key")


def _compute_unskewed_statistics(pings: DataFrame) -> DataFrame:
    cumulative_columns = {}
    for spec in DISTINCT_SERIES:
        values_col = f"{spec.prefix}_values"
        missing_col = f"{spec.prefix}_missing"
        cumulative_columns[values_col] = array_distinct(
            flatten(collect_list(values_col).over(_cumulative_month_window()))
        )
        cumulative_columns[missing_col] = bool_or(missing_col).over(
            _cumulative_month_window()
        )
    arrays = readings.collect_value_arrays(
        pings, _SNAPSHOT_KEY, DISTINCT_SERIES
    ).withColumns(cumulative_columns)
    return readings.summarise_value_arrays(arrays, DISTINCT_SERIES)


def _compute_hot_key_statistics(pings: DataFrame) -> DataFrame:
    """Compute statistics from value rows, including each distinct value in every snapshot from its first month on."""
    pings = materialize(
        pings.select(*_SNAPSHOT_KEY, *[spec.reading for spec in DISTINCT_SERIES])
    )
    first_seen = (
        readings.unpivot_readings(
            pings, _SNAPSHOT_KEY, dict(enumerate(DISTINCT_SERIES))
        )
        .groupBy(*DRIVER_KEY, "series", "value")
        .agg(F.min("month_key").alias("since"))
    )
    active_months = pings.groupBy(*DRIVER_KEY).agg(
        collect_set("month_key").alias("months")
    )
    values = (
        join_lookup(first_seen, active_months, DRIVER_KEY)
        .withColumn("month_key", explode("months"))
        .filter(col("month_key") >= col("since"))
        .select(*_SNAPSHOT_KEY, "series", zero_if_null("value").alias("value"))
    )
    return readings.summarise_value_rows(values, _SNAPSHOT_KEY, DISTINCT_SERIES)
