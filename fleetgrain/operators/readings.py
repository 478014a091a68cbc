"""Exact statistics of each driver's readings, over all rows or over distinct values.

A non-hot driver's values fit in sorted arrays, so all its statistics come from a single aggregation.
In the same pass, a hot driver's values are collected into fixed-size chunks, which are then exploded
back into rows. This keeps array sizes bounded as the table grows.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from fleetgrain.functions.arrays import array_stddev, array_mean, sorted_array_median
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators.ordered import SplitPoints, ChunkedGroups
from fleetgrain.operators.statistics import describe_groups
from fleetgrain.sources.scratch import materialize

# Feature name prefix for each reading.
PREFIXES = {"longitude": "lon", "latitude": "lat", "height": "heg", "speed": "sp"}
# In distinct-value statistics, nulls in these readings count as one extra 0, even if a real 0 is present.
ZERO_FILLED_READINGS = ("height", "speed")
# Maps each feature name suffix to its statistic.
SUFFIXES = {
    "count": "count",
    "max": "max",
    "min": "min",
    "mean": "mean",
    "50": "median",
    "std": "std",
}


class SeriesSpec(NamedTuple):
    """A series to summarise: its output column prefix, source reading and whether to use only distinct values."""

    prefix: str
    reading: str
    is_distinct: bool

    @property
    def counts_missing(self) -> bool:
        """Whether nulls contribute a 0 instead of being skipped."""
        return self.is_distinct and self.reading in ZERO_FILLED_READINGS


DISTINCT_SERIES = tuple(
    SeriesSpec(prefix, reading, is_distinct=True)
    for reading, prefix in PREFIXES.items()
)


def compute_reading_statistics(
    pings: DataFrame, splits: SplitPoints, specs: Sequence[SeriesSpec] = DISTINCT_SERIES
) -> DataFrame:
    """Return one row per group in ``splits``, with statistics such as ``sp_mean`` and ``lon_50`` for each series."""
    keys = splits.keys
    if not splits.ordinary_are_small:
        return summarise_value_rows(build_value_rows(pings, keys, specs), keys, specs)
    if not splits.any_hot:
        return summarise_value_arrays(collect_value_arrays(pings, keys, specs), specs)
    arrays = collect_value_arrays(
        splits.with_salt(pings, "lot", unique="seq"), ("lot", *keys), specs
    )
    return _summarise_chunked_arrays(arrays, keys, specs)


def compute_statistics_with_totals(
    chunks: ChunkedGroups,
    totals: Mapping[str, tuple[Column, Callable[[str], Column]]],
    specs: Sequence[SeriesSpec] = DISTINCT_SERIES,
) -> DataFrame:
    """Like :func:`compute_reading_statistics`, but reuse existing small chunks instead of salting.

    ``totals`` maps output names to (partial aggregate, merge function) pairs, computed in the same pass.
    """
    arrays = chunks.summaries(
        "lot",
        *_value_array_aggregates(specs),
        *[agg.alias(name) for name, (agg, _) in totals.items()],
    )
    merge_aggs = [merge(name).alias(name) for name, (_, merge) in totals.items()]
    return _summarise_chunked_arrays(arrays, chunks.keys, specs, *merge_aggs)


def _summarise_chunked_arrays(
    arrays: DataFrame,
    keys: Sequence[str],
    specs: Sequence[SeriesSpec],
    *merge_aggs: Column,
) -> DataFrame:
    """Reduce per-chunk (``lot``) value arrays to one row per group. ``merge_aggs`` combine a hot group's extra columns."""
    # Each materialized row holds either a non-hot group's statistics or the values of one chunk of a hot group.
    append_null_sql = (
        "if({0}_missing AND {1}, array_append({0}_values, double(NULL)), {0}_values)"
    )
    arrays_sql = ", ".join(
        append_null_sql.format(spec.prefix, spec.counts_missing) for spec in specs
    )
    arrays = arrays.withColumn(
        "listed", expr(f"if(lot IS NULL, NULL, array({arrays_sql}))")
    )
    summaries = materialize(summarise_value_arrays(arrays, specs))
    by_series = summaries.select(*keys, posexplode("listed").alias("series", "values"))
    stacked = by_series.select(*keys, "series", explode("values").alias("value"))
    hot_stats = summarise_value_rows(
        _deduplicate_distinct_series(stacked, specs), keys, specs
    )
    if merge_aggs:
        hot_stats = hot_stats.join(
            summaries.filter("lot IS NOT NULL").groupBy(*keys).agg(*merge_aggs),
            list(keys),
        )
    return summaries.filter("lot IS NULL").drop("lot", "listed").unionByName(hot_stats)


def collect_value_arrays(
    unskewed_pings: DataFrame, keys: Sequence[str], specs: Sequence[SeriesSpec]
) -> DataFrame:
    """Collect a ``<prefix>_values`` array and a null flag for each series, per group. Groups must not be hot."""
    return unskewed_pings.groupBy(*keys[::-1]).agg(*_value_array_aggregates(specs))


def _value_array_aggregates(specs: Sequence[SeriesSpec]) -> list[Column]:
    columns = []
    for prefix, reading, is_distinct in specs:
        # Adding 0 normalises -0.0 to 0.0; collect_set would otherwise treat them as distinct.
        collect_sql = (
            f"collect_set({reading} + 0d)"
            if is_distinct
            else f"collect_list({reading})"
        )
        columns += [
            expr(f"{collect_sql} AS {prefix}_values"),
            expr(f"bool_or({reading} IS NULL) AS {prefix}_missing"),
        ]
    return columns


def summarise_value_arrays(arrays: DataFrame, specs: Sequence[SeriesSpec]) -> DataFrame:
    """Replace the arrays from :func:`collect_value_arrays` with their statistics."""
    sorted_arrays, means, other_stats = {}, {}, {}
    for spec in specs:
        prefix = spec.prefix
        values_col = f"{spec.prefix}_values"
        append_zero_sql = (
            f"if({prefix}_missing, concat({values_col}, array(0d)), {values_col})"
        )
        sorted_arrays[values_col] = expr(
            f"sort_array({append_zero_sql if spec.counts_missing else values_col})"
        )
        means[f"{prefix}_mean"] = array_mean(values_col)
        other_stats[f"{prefix}_count"] = expr(f"bigint(size({values_col}))")
        other_stats[f"{prefix}_max"] = expr(f"try_element_at({values_col}, -1)")
        other_stats[f"{prefix}_min"] = expr(f"try_element_at({values_col}, 1)")
        other_stats[f"{prefix}_50"] = sorted_array_median(values_col)
        other_stats[f"{prefix}_std"] = array_stddev(values_col, f"{prefix}_mean")
    statistics = (
        arrays.withColumns(sorted_arrays).withColumns(means).withColumns(other_stats)
    )
    return statistics.drop(
        *sorted_arrays, *[f"{spec.prefix}_missing" for spec in specs]
    )


def unpivot_readings(
    pings: DataFrame, keys: Sequence[str], specs: Mapping[int, SeriesSpec]
) -> DataFrame:
    """Unpivot to one ``value`` row per ping and ``series`` index, keeping nulls only for series that count them."""
    stack_args = ", ".join(f"{index}, {spec.reading}" for index, spec in specs.items())
    zero_filled_indices = [
        index for index, spec in specs.items() if spec.counts_missing
    ]
    values = pings.selectExpr(
        *keys, f"stack({len(specs)}, {stack_args}) AS (series, value)"
    )
    return values.filter(
        col("value").isNotNull() | col("series").isin(zero_filled_indices)
    )


def build_value_rows(
    pings: DataFrame, keys: Sequence[str], specs: Sequence[SeriesSpec]
) -> DataFrame:
    """Return one row per ``value`` in each group and ``series``, where ``series`` is an index into ``specs``."""
    return _deduplicate_distinct_series(
        unpivot_readings(pings, keys, dict(enumerate(specs))), specs
    )


def _deduplicate_distinct_series(
    stacked: DataFrame, specs: Sequence[SeriesSpec]
) -> DataFrame:
    """Deduplicate the distinct series, then fill their nulls with 0. Other series pass through unchanged."""
    indices = [index for index, spec in enumerate(specs) if spec.is_distinct]
    deduped = (
        stacked.filter(col("series").isin(indices))
        .distinct()
        .withColumn("value", zero_if_null("value"))
    )
    return (
        deduped
        if len(indices) == len(specs)
        else deduped.unionByName(stacked.filter(~col("series").isin(indices)))
    )


def summarise_value_rows(
    values: DataFrame, keys: Sequence[str], specs: Sequence[SeriesSpec]
) -> DataFrame:
    """Aggregate the output of :func:`build_value_rows` into one row of statistics per group."""
    statistics = pivot_series(
        describe_groups(materialize(values), (*keys, "series"), "value"),
        keys,
        specs,
        SUFFIXES,
    )
    return statistics.fillna(0, [f"{spec.prefix}_count" for spec in specs])


def pivot_series(
    series_stats: DataFrame,
    keys: Sequence[str],
    specs: Sequence[SeriesSpec],
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Pivot one row per group and series into one row per group, with ``<prefix>_<suffix>`` columns."""
    columns = [
        expr(
            f"max({statistic}) FILTER (WHERE series = {index}) AS {spec.prefix}_{suffix}"
        )
        for index, spec in enumerate(specs)
        for suffix, statistic in suffixes.items()
    ]
    return series_stats.groupBy(*keys).agg(*columns)


def compare_row_and_distinct_statistics(
    pings: DataFrame, splits: SplitPoints, readings: Sequence[str]
) -> DataFrame:
    """Return count, mean, median and standard deviation per group and reading, over all rows and over distinct values."""
    modes = {"row": False, "distinct": True}
    specs = [
        SeriesSpec(f"{mode}_{reading}", reading, modes[mode])
        for reading in readings
        for mode in modes
    ]

    def build_stats(reading: str) -> Column:
        stat_columns = [
            col(f"{mode}_{reading}_{suffix}").alias(f"{mode}_{SUFFIXES[suffix]}")
            for mode in modes
            for suffix in ("count", "mean", "50", "std")
        ]
        return struct(lit(reading).alias("reading"), *stat_columns)

    return compute_reading_statistics(pings, splits, specs).select(
        *splits.keys, inline(array(*map(build_stats, readings)))
    )
