"""Queries on the raw pings: previews, profiling, deduplication, data quality, keys and time parts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgrain.functions.clock import time_parts
from fleetgrain.operators import cleaning, quality
from fleetgrain.schema import DRIVER_KEY, READING_COLUMNS, TEST, TRAIN
from fleetgrain.sources.tables import read_all_rows, read_dataset, read_feed, read_pings

TIME_ZONES = ("UTC", "Asia/Shanghai")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, non-null count, minimum and maximum for every column of both ping tables."""

    def profile_dataset(dataset: str) -> DataFrame:
        column_stats = quality.profile_columns(
            read_dataset(spark, data_dir, dataset).drop("dataset", "seq")
        )
        return column_stats.select(lit(dataset).alias("dataset"), "*")

    return cleaning.union_datasets(profile_dataset(TRAIN), profile_dataset(TEST))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each ping table in file order, including invalid rows."""
    return cleaning.union_datasets(
        *(
            quality.head(read_dataset(spark, data_dir, dataset))
            for dataset in (TRAIN, TEST)
        )
    )


def dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings by driver and timestamp, keeping the entire first row in file order."""
    return cleaning.dedup_pings(read_pings(spark, data_dir)).select(
        *DRIVER_KEY, "epoch_s", "seq", *READING_COLUMNS, "y"
    )


def duplicate_ping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pings by driver and timestamp, and report whether their readings conflict."""
    return quality.find_duplicate_conflicts(read_pings(spark, data_dir))


def ping_quality_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid positions, duplicates and out-of-order rows per driver."""
    return quality.count_quality_issues_by_driver(read_all_rows(spark, data_dir))


def union_with_offset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test pings with a numeric surrogate key, for tools that do not support composite keys."""
    keyed_pings = cleaning.with_offset_keys(read_pings(spark, data_dir))
    return keyed_pings.select(
        "dataset",
        "seq",
        "combined_id",
        "id_offset",
        "driver_id",
        "epoch_s",
        *READING_COLUMNS,
        "y"
    )


def ping_time_parts(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Return the minute key, date key, hour and minute, with one row per ping and time zone."""
    pings = read_pings(spark, data_dir)
    zone_dfs = [
        pings.select(
            "dataset", "seq", lit(zone).alias("zone_name"), "driver_id", "epoch_s"
        ).withColumns(time_parts(col("epoch_s"), zone))
        for zone in zones
    ]
    return reduce(DataFrame.unionByName, zone_dfs)


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise late and out-of-order pings in the feed, to help choose the allowed lateness."""
    return quality.summarise_feed_lateness(
        read_feed(spark, data_dir).filter(cleaning.has_required_keys())
    )
