"""Readers for the Parquet input tables: train and test pings, the live feed and raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetgrain.operators.cleaning import (
    has_required_keys,
    nullify_non_finite,
    union_datasets,
)
from fleetgrain.schema import (
    FEED_SCHEMA,
    FIELDS_BY_DATASET,
    LINES_SCHEMA,
    TEST,
    TRAIN,
    to_ddl,
)
from fleetgrain.sources import files


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read one ping table, add a ``dataset`` column and replace non-finite numbers with null."""
    reader = spark.read.schema(f"seq bigint, {to_ddl(FIELDS_BY_DATASET[dataset])}")
    df = reader.parquet(table_path(data_dir, f"{dataset}_pings"))
    return nullify_non_finite(df).select(lit(dataset).alias("dataset"), "*")


def read_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both ping tables, including rows with a missing driver ID or timestamp."""
    return union_datasets(
        read_dataset(spark, data_dir, TRAIN), read_dataset(spark, data_dir, TEST)
    )


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test pings that have a driver ID and a timestamp."""
    return read_all_rows(spark, data_dir).filter(has_required_keys())


def read_train_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train pings that have a driver ID and a timestamp."""
    return read_dataset(spark, data_dir, TRAIN).filter(has_required_keys())


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch-read feed messages from a Parquet file or directory, replacing non-finite numbers with null."""
    return nullify_non_finite(spark.read.schema(FEED_SCHEMA).parquet(str(path)))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the feed table in ``data_dir``."""
    return read_messages(spark, table_path(data_dir, "ping_feed"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw text lines from a delivery of ping CSV files."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        table_path(data_dir, "ping_csv_lines")
    )
