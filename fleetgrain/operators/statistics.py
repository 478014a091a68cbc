"""Exact descriptive statistics, including medians, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright, sqrt, try_divide, var_pop, when

from fleetgrain.operators.joins import broadcast_if_small
from fleetgrain.operators.ordered import PIECE, SplitPoints


def describe_groups(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean``, ``std`` and interpolated ``median`` per group with a non-null value.

    The first pass aggregates each chunk of a group, which yields everything but the median. The second sorts
    only the one or two chunks that contain the middle ranks. Scales to any number and size of groups.
    """
    df = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    df = SplitPoints.sample(df, keys, [value_col]).with_piece_number(df)
    median_chunks = (
        _summarise_chunks(df, keys, value_col)
        .filter(_contains_rank("lower") | _contains_rank("upper"))
        .drop("size")
    )
    offset_in_chunk = F.sum("size").over(
        Window.partitionBy(*keys, PIECE).orderBy(value_col)
    ) - col("size")
    lower, upper = (
        F.max(when(_contains_rank(rank_col), col(value_col)))
        for rank_col in ("lower", "upper")
    )
    return (
        df.join(broadcast_if_small(median_chunks), [*keys, PIECE])
        .groupBy(*median_chunks.columns, value_col)
        .agg(F.count("*").alias("size"))
        .withColumn("offset", col("offset") + offset_in_chunk)
        .groupBy(*keys, "count", "min", "max", "mean", "std")
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def _contains_rank(rank_col: str) -> Column:
    """Check whether the 0-based rank in ``rank_col`` falls within ``[offset, offset + size)``."""
    return (col("offset") <= col(rank_col)) & (
        col(rank_col) < col("offset") + col("size")
    )


def _summarise_chunks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each chunk's ``size`` and ``offset``, with its group's summary statistics and two middle ranks."""
    chunk_stats = df.groupBy(*keys, PIECE).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        avg(value_col).alias("centre"),
        var_pop(value_col).alias("spread"),
    )
    by_group = Window.partitionBy(*keys)
    size = col("size")
    count = col("count")
    group_stats = {
        "count": F.sum(size).over(by_group),
        "min": F.min("least").over(by_group),
        "max": F.max("greatest").over(by_group),
        "mean": F.sum(size * col("centre")).over(by_group) / F.sum(size).over(by_group),
    }
    sum_of_squares = F.sum(
        size * (col("spread") + (col("centre") - col("mean")) ** 2)
    ).over(by_group)
    # A constant group must have a standard deviation of exactly 0, despite floating-point error in its mean.
    sum_of_squares = when(col("min") == col("max"), 0.0).otherwise(sum_of_squares)
    return chunk_stats.withColumns(group_stats).select(
        *keys,
        PIECE,
        size,
        (F.sum(size).over(by_group.orderBy(PIECE)) - size).alias("offset"),
        shiftright(count - 1, 1).alias("lower"),
        shiftright(count, 1).alias("upper"),
        *group_stats,
        sqrt(try_divide(sum_of_squares, count - 1)).alias("std"),
    )


def with_histogram_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``median_part``, which sums to each group's median. Intended for histograms with few values per group."""
    by_group = Window.partitionBy(*keys)
    total = F.sum(count_col).over(by_group)
    running_count = F.sum(count_col).over(by_group.orderBy(value_col))
    middle_ranks = (shiftright(total - 1, 1), shiftright(total, 1))
    ranks_in_bin = sum(
        ((running_count - col(count_col) <= rank) & (rank < running_count)).cast("int")
        for rank in middle_ranks
    )
    return histogram.withColumn("median_part", col(value_col) * ranks_in_bin / 2)
