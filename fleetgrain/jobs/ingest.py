"""Ingest pings from CSV files, passing valid rows downstream and quarantining the rest with a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fleetgrain.concurrency import run_concurrently
from fleetgrain.operators.features import FINAL
from fleetgrain.reporting import report
from fleetgrain.schema import PING_FIELDS, TEST, TRAIN, PingField
from fleetgrain.sources import csv_lines, files
from fleetgrain.sources.csv_files import read_ping_files
from fleetgrain.sources.scratch import materialize, short_lived_scratch
from fleetgrain.sources.stored import StoredTable, store

TRIP_FIELDS = PING_FIELDS[:3]


def load_pings(
    spark: SparkSession, train_path: str, test_path: str, output_dir: str
) -> DataFrame:
    """Load valid pings from the train and test CSV files, writing rejected rows to the ``set_aside`` table."""
    df = read_ping_files(spark, {TRAIN: train_path, TEST: test_path})
    is_valid = col("reason").isNull()
    rejected_df = df.filter(~is_valid).select(
        "dataset", "file_name", "seq", "reason", "line"
    )
    counts_df = df.groupBy("dataset").agg(
        count_if(is_valid).alias("pings"), count("reason").alias("set_aside")
    )
    _, dataset_counts = run_concurrently(
        spark, [lambda: store(rejected_df, output_dir, "set_aside"), counts_df.collect]
    )
    for row in sorted(dataset_counts):
        report("input", **row.asDict())
    return df.filter(is_valid).drop("file_name", "reason", "line")


@short_lived_scratch()
def ingest_delivery(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate every line of a CSV delivery, then write and return the ``pings`` and ``quarantine`` tables."""
    ping_table = StoredTable(
        lines.sparkSession, files.join(output_dir, "pings"), only=csv_lines.IS_ACCEPTED
    )
    parsed_df = ping_table.replace(csv_lines.parse_by_name(lines))
    return csv_lines.get_accepted_pings(parsed_df), store(
        csv_lines.rejected_lines(parsed_df), output_dir, "quarantine"
    )


def ingest_columns(
    lines: DataFrame, output_dir: str, fields: Sequence[PingField] = TRIP_FIELDS
) -> DataFrame:
    """Ingest only the requested columns. Files missing any of them are skipped and listed in ``skipped_files``."""
    headers = materialize(csv_lines.parse_file_headers(lines, fields))
    missing_columns_df = headers.select(
        "file_name", csv_lines.missing_columns(fields).alias("missing_columns")
    )
    skipped_df = store(
        missing_columns_df.filter(col("missing_columns") != ""),
        output_dir,
        "skipped_files",
    )
    _log_file_issues(
        "files without a requested column",
        skipped_df,
        files.join(output_dir, "skipped_files"),
    )
    return csv_lines.get_accepted_pings(
        csv_lines.parse_columns(lines, headers, fields)
    ).drop("file_name")


def ingest_by_position(lines: DataFrame, output_dir: str) -> DataFrame:
    """Ingest pings by column position, for files with unreliable headers.

    The number of rejected lines per file is written to the ``rejections`` table.
    """
    parsed_df = materialize(csv_lines.parse_by_position(lines))
    rejections = store(
        parsed_df.groupBy("file_name").agg(count("reason").alias("rejected_lines")),
        output_dir,
        "rejections",
    )
    _log_file_issues(
        "rejected lines per file",
        rejections.filter("rejected_lines > 0"),
        files.join(output_dir, "rejections"),
    )
    return csv_lines.get_accepted_pings(parsed_df)


@short_lived_scratch()
def delivery_to_features(lines: DataFrame, output_dir: str) -> DataFrame:
    """Ingest a CSV delivery, then write and return the per-driver ``features`` table."""
    pings, _ = ingest_delivery(lines, output_dir)
    return store(FINAL.build(pings), output_dir, "features")


def _log_file_issues(
    topic: str, issues: DataFrame, table_path: str, max_files: int = 100
) -> None:
    """Log the number of files with issues, the first ``max_files`` of them, and the path to the full table."""
    report(
        topic,
        total=issues.count(),
        table=table_path,
        files=dict(issues.orderBy("file_name").head(max_files)),
    )
