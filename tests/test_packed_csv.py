"""Test compression of ping CSV files and of the typed Parquet copy materialized when they are read."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from fleetgrain.schema import TRAIN
from fleetgrain.sources.csv_files import read_ping_files, write_ping_files
from fleetgrain.sources.tables import read_dataset
from tests.support import with_settings


def test_gzip_reduces_file_size_and_preserves_rows_and_order(spark, odd_dir, tmp_path):
    pings = read_dataset(spark, odd_dir, TRAIN)
    dfs = {}
    sizes = {}
    for compression in ("none", "gzip"):
        with with_settings(spark, {"spark.sql.files.maxRecordsPerFile": 500}):
            write_ping_files(pings, TRAIN, tmp_path / compression, compression)
        sizes[compression] = sum(
            part.stat().st_size for part in (tmp_path / compression).glob("part-*")
        )
        dfs[compression] = (
            read_ping_files(spark, {TRAIN: tmp_path / compression})
            .drop("file_name")
            .orderBy("seq")
        )
    assert (
        dfs["gzip"].collect() == dfs["none"].collect()
        and dfs["gzip"].count() == pings.count()
    )
    assert sizes["gzip"] < sizes["none"] / 2


def test_materialized_parquet_copy_uses_zstd(spark, odd_dir, tmp_path):
    write_ping_files(read_dataset(spark, odd_dir, TRAIN), TRAIN, tmp_path / TRAIN)
    paths = read_ping_files(spark, {TRAIN: tmp_path / TRAIN}).inputFiles()
    footers = [pq.read_metadata(urlparse(path).path) for path in paths]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if "speed" in footer.schema.names
    } == {"ZSTD"}
