"""Test helpers for comparing Spark results with DuckDB and exercising large-data code paths on small inputs."""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameReader

from fleetgrain.operators.joins import BROADCAST_BYTES_SETTING
from fleetgrain.operators.ordered import HOT_ROWS_SETTING
from fleetgrain.sources import files

TABLES = ("train_pings", "test_pings", "ping_feed", "ping_csv_lines")


@contextmanager
def with_settings(spark, settings):
    """Set Spark session config values and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def simulate_large_data(spark, hot_rows=60):
    """Lower the thresholds so that small groups are split as hot keys and no lookup table is broadcast."""
    return with_settings(
        spark, {HOT_ROWS_SETTING: hot_rows, BROADCAST_BYTES_SETTING: 2}
    )


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before(monkeypatch, *path_parts):
    """Simulate a crash between writing data and its marker, if the marker path contains any of ``path_parts``."""
    original_write = files.write_whole

    def write_or_raise(spark, path, *content):
        if any(part in str(path) for part in path_parts):
            raise Stopped(path)
        original_write(spark, path, *content)

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_whole", write_or_raise)
        yield


@contextmanager
def opened_partitions(base_dir):
    """Yield a set that records the partitions, such as ``day=3``, read under ``base_dir``."""
    partitions = set()
    original_read = DataFrameReader.parquet

    def record_read(reader, *paths):
        partitions.update(
            re.findall(
                r"(\w+=[^/]*)/commit=",
                "/".join(path for path in paths if str(base_dir) in path),
            )
        )
        return original_read(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", record_read):
        yield partitions


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Normalize Arrow schema differences between Spark and DuckDB, then sort the rows."""
    type_mapping = {pa.large_string(): pa.string(), pa.string_view(): pa.string()}
    table = table.cast(
        pa.schema(
            [
                (field.name, type_mapping.get(field.type, field.type))
                for field in table.schema
            ]
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles must match within ``tolerance`` and not be NaN."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema} isn't {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype == np.float64:
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
