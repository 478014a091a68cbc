"""Streaming file sources with explicit schemas: the ping feed, tables of CSV lines, and raw CSV files."""

import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgrain.operators.cleaning import nullify_non_finite
from fleetgrain.schema import FEED_SCHEMA, LINES_SCHEMA
from fleetgrain.sources import files
from fleetgrain.sources.csv_files import file_metadata_columns


def _reader_options(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a brace glob.
        folder, name = posixpath.split(str(path))
        path = files.join(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .options(**_reader_options(files_per_batch))
        .parquet(str(path))
    )


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet files at ``path``, replacing non-finite numbers with null."""
    return nullify_non_finite(
        _read_parquet_stream(spark, path, FEED_SCHEMA, files_per_batch)
    )


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV lines from Parquet files at ``path``. All lines of a CSV file must arrive in the same batch."""
    return _read_parquet_stream(spark, path, LINES_SCHEMA, files_per_batch)


def read_csv_file_stream(
    spark: SparkSession, folders: Mapping[str, str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines, without sequence numbers, from the CSV files in each dataset's folder."""
    streams = [
        spark.readStream.options(**_reader_options(files_per_batch))
        .text(str(folder), lineSep="\n")
        .select(*file_metadata_columns(dataset), col("value").alias("raw_line"))
        for dataset, folder in folders.items()
    ]
    return reduce(DataFrame.unionByName, streams)
