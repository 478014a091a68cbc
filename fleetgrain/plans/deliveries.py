"""Queries on a delivery of raw CSV files: three parsing modes, auditing and feature extraction."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.jobs import ingest
from fleetgrain.sources.csv_lines import audit_files
from fleetgrain.sources.scratch import create_scratch_dir
from fleetgrain.sources.tables import read_csv_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed pings, resolving columns by header name."""
    pings, _ = ingest.ingest_delivery(
        read_csv_lines(spark, data_dir), create_scratch_dir(spark)
    )
    return pings


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with their file, line number and rejection reason so they can be repaired."""
    _, quarantine = ingest.ingest_delivery(
        read_csv_lines(spark, data_dir), create_scratch_dir(spark)
    )
    return quarantine


def csv_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the driver ID, timestamp and trip ID of each line, without validating the other fields."""
    return ingest.ingest_columns(
        read_csv_lines(spark, data_dir), create_scratch_dir(spark)
    )


def csv_scan_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed pings, resolving columns by position and ignoring the header."""
    return ingest.ingest_by_position(
        read_csv_lines(spark, data_dir), create_scratch_dir(spark)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, accepted and rejected line counts, driver count and time range."""
    return audit_files(read_csv_lines(spark, data_dir))


def csv_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 22 unscaled features for each driver in the delivery."""
    return ingest.delivery_to_features(
        read_csv_lines(spark, data_dir), create_scratch_dir(spark)
    )
