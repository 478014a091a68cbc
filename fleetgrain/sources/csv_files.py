"""Read ping CSV files while preserving line order, and write CSV job outputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetgrain.functions.csv_fields import (
    parse_lenient_number,
    is_invalid_lenient_number,
)
from fleetgrain.operators.cleaning import nullify_non_finite
from fleetgrain.operators.joins import join_lookup
from fleetgrain.schema import FIELDS_BY_DATASET, PING_FIELDS
from fleetgrain.sources import files
from fleetgrain.sources.csv_lines import rejection_reason
from fleetgrain.sources.scratch import materialize, create_scratch_dir

_SPLIT_KEY = ("dataset", "file_name", "_split_start")
_CORRUPT_RECORD_COLUMN = "_misshapen_line"


def file_metadata_columns(dataset: str) -> list[Column]:
    """Return the columns a scan must select for :func:`with_line_sequence`: dataset, file path and split offset."""
    return [
        lit(dataset).alias("dataset"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split_start"),
    ]


def with_line_sequence(scan_df: DataFrame, first_seq: int = 1) -> DataFrame:
    """Add ``seq`` to a file scan: a row number per dataset, ordered by file name and then by line.

    Spark reads large files as unordered splits and exposes no line numbers, but row IDs follow line
    order within a split. The scan is materialized with those IDs, and each split is then offset by
    the row count of the preceding splits. That window processes one row per split, not per line.
    """
    indexed_df = materialize(
        scan_df.withColumn("_row", monotonically_increasing_id()), compression="zstd"
    )
    splits = indexed_df.groupBy(*_SPLIT_KEY).agg(
        F.min("_row").alias("_first"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy("dataset").orderBy(*_SPLIT_KEY)
    ) - col("_rows")
    offsets = splits.select(
        *_SPLIT_KEY, (first_seq + preceding_rows - col("_first")).alias("_shift")
    )
    joined_df = join_lookup(indexed_df, offsets, _SPLIT_KEY, read_often=True)
    return joined_df.select(
        (col("_row") + col("_shift")).alias("seq"),
        *scan_df.drop("_split_start").columns,
    )


def read_ping_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read a file or directory per dataset into typed rows with ``seq`` and a rejection ``reason`` (null if valid).

    Columns are resolved by header name, and non-finite numbers become null. All files in a directory must
    have the same header; use :func:`read_lines` for a delivery with differing headers.
    """
    scans = [_scan_pings(spark, str(path), dataset) for dataset, path in paths.items()]
    return with_line_sequence(reduce(DataFrame.unionByName, scans))


def _scan_pings(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
    }
    header_names = spark.read.csv(path, **options).columns
    missing_keys = [
        field.header for field in PING_FIELDS[:2] if field.header not in header_names
    ]
    if missing_keys:
        raise ValueError(f"{path} has no column {' or '.join(missing_keys)}")

    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*header_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    scan_df = spark.read.csv(
        path,
        string_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **options,
    )
    # Alias by position first: Spark resolves names case-insensitively, so SPEED would collide with speed.
    aliased_columns = [
        col("`" + name.replace("`", "``") + "`").alias(f"_{index}")
        for index, name in enumerate(header_names)
    ]
    scan_df = scan_df.select(
        *file_metadata_columns(dataset), _CORRUPT_RECORD_COLUMN, *aliased_columns
    )
    text_columns = {
        field: col(f"_{header_names.index(field.header)}")
        for field in FIELDS_BY_DATASET[dataset]
        if field.header in header_names
    }
    typed_columns = {field.name: lit(None).cast(field.type) for field in PING_FIELDS}
    typed_columns |= {
        field.name: parse_lenient_number(text, field.type)
        for field, text in text_columns.items()
    }
    invalid_number_flags = [
        is_invalid_lenient_number(text, col(field.name))
        for field, text in text_columns.items()
    ]
    reason = rejection_reason(
        col(_CORRUPT_RECORD_COLUMN).isNotNull(), invalid_number_flags
    )
    typed_df = nullify_non_finite(
        scan_df.withColumns(typed_columns).withColumn("reason", reason)
    )

    reconstructed_line = concat_ws(
        ",", *[coalesce(f"_{index}", lit("")) for index in range(len(header_names))]
    )
    line = when(
        col("reason").isNotNull(), coalesce(_CORRUPT_RECORD_COLUMN, reconstructed_line)
    ).alias("line")
    return typed_df.select(
        *_SPLIT_KEY, *[field.name for field in PING_FIELDS], "reason", line
    )


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read raw text lines from a file or directory per dataset, in the schema that ``csv_lines`` expects."""
    scans = [
        spark.read.text(str(path), lineSep="\n").select(
            *file_metadata_columns(dataset), col("value").alias("raw_line")
        )
        for dataset, path in paths.items()
    ]
    return with_line_sequence(reduce(DataFrame.unionByName, scans)).select(
        "seq", "file_name", "dataset", "raw_line"
    )


def write_ping_files(
    pings: DataFrame, dataset: str, output_dir: str, compression: str | None = None
) -> None:
    """Export one dataset to a new directory of CSV files, ordered by ``seq`` within and across files.

    ``compression`` sets a codec such as ``gzip``; :func:`read_ping_files` reads compressed files directly.
    """
    columns = [
        col(field.name).alias(field.header) for field in FIELDS_BY_DATASET[dataset]
    ]
    export_df = pings.filter(col("dataset") == dataset).orderBy("seq").select(*columns)
    export_df.write.csv(str(output_dir), header=True, compression=compression)


def write_scores(scores: DataFrame, path: str) -> None:
    """Write ``driver_id`` and ``pred`` to a single CSV file with the header ``Id,Pred``, overwriting it atomically.

    The executors sort and format the rows; the Spark driver only concatenates the part files.
    """
    spark = scores.sparkSession
    parts_dir = files.join(create_scratch_dir(spark), "parts")
    scores.select("driver_id", "pred").orderBy("driver_id").write.csv(
        parts_dir, compression="none"
    )
    sorted_parts = [
        files.join(parts_dir, name)
        for name in files.find_paths(spark, parts_dir, "part-*")
    ]
    files.write_whole(spark, path, "Id,Pred\n", sorted_parts)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by :func:`write_scores`."""
    return spark.read.csv(
        str(path), "id bigint, pred double", header=True, mode="FAILFAST"
    )
