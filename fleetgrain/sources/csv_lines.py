"""Parse and validate a delivery of dirty ping CSV files, given as a table with one row per text line.

Spark's CSV reader applies one schema to all files, but here each file has its own header. The
headers are therefore parsed into a small lookup table of column positions and joined to the lines.
The lines are parsed without a shuffle, regardless of skew in file sizes.

Every line gets a ``status``: header, blank, accepted or rejected. A rejected line keeps its
``raw_line`` and gets the first ``reason`` that applies:

``shape``   unbalanced quotes, or the wrong number of fields
``number``  a field that is neither missing nor a finite number of its column's type
``key``     missing driver ID or timestamp
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lit,
    nullif,
    struct,
    transform,
    trim,
    when,
)

from fleetgrain.functions.csv_fields import (
    field_text,
    is_invalid_strict_number,
    clean_line,
    split_fields,
    parse_strict_number,
)
from fleetgrain.operators.cleaning import has_required_keys
from fleetgrain.operators.joins import broadcast_if_small, join_lookup
from fleetgrain.operators.ordered import SplitPoints
from fleetgrain.schema import PING_FIELDS, TRAIN, UNLABELLED_FIELDS, PingField
from fleetgrain.sources.scratch import materialize

HEADER = "header"
BLANK = "blank"
ACCEPTED = "accepted"
REJECTED = "rejected"
IS_ACCEPTED = f"status = '{ACCEPTED}'"

_LINE_METADATA_COLUMNS = ("seq", "file_name", "dataset")


def parse_file_headers(
    lines: DataFrame, fields: Sequence[PingField] = PING_FIELDS
) -> DataFrame:
    """Return one row per file with ``header_seq``, ``width`` and each field's index, ``<field>_at`` (null if missing)."""
    header_names = col("names")
    positions = [
        (nullif(array_position(header_names, field.header), lit(0)) - 1)
        .cast("int")
        .alias(f"{field.name}_at")
        for field in fields
    ]
    header_seqs = (
        lines.groupBy("file_name").agg(F.min("seq").alias("seq")).select("seq")
    )
    return (
        lines.join(broadcast_if_small(header_seqs), "seq", "left_semi")
        .distinct()
        .withColumn(
            "names", transform(split_fields(clean_line(col("raw_line"))), field_text)
        )
        .select(
            "file_name",
            "dataset",
            col("seq").alias("header_seq"),
            array_size(header_names).alias("width"),
            *positions,
        )
    )


def missing_columns(fields: Sequence[PingField] = PING_FIELDS) -> Column:
    """Return the comma-separated names missing from a :func:`parse_file_headers` row. Only train files require Y."""
    is_train = col("dataset") == TRAIN
    missing_names = [
        when(
            col(f"{field.name}_at").isNull()
            & (is_train | lit(field in UNLABELLED_FIELDS)),
            field.header,
        )
        for field in fields
    ]
    return concat_ws(",", *missing_names)


def parse_by_name(lines: DataFrame) -> DataFrame:
    """Parse and validate every line against its file's header. Ping columns missing from the header are null."""
    return _parse_with_headers(
        lines, parse_file_headers(lines), PING_FIELDS, col("width")
    )


def parse_columns(
    lines: DataFrame, headers: DataFrame, fields: Sequence[PingField]
) -> DataFrame:
    """Parse only ``fields``, from files whose ``headers`` contain all of them. Other fields are not validated."""
    return _parse_with_headers(
        lines, headers.filter(missing_columns(fields) == ""), fields, None
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse and validate every line against the default column order, ignoring header names."""
    headers = lines.groupBy("file_name").agg(F.min("seq").alias("header_seq"))
    expected_width = when(col("dataset") == TRAIN, len(PING_FIELDS)).otherwise(
        len(UNLABELLED_FIELDS)
    )
    positions = {field: lit(index) for index, field in enumerate(PING_FIELDS)}
    return _parse(join_lookup(lines, headers, ["file_name"]), positions, expected_width)


def _parse_with_headers(
    lines: DataFrame,
    headers: DataFrame,
    fields: Sequence[PingField],
    expected_width: Column | None,
) -> DataFrame:
    positions = {field: col(f"{field.name}_at") for field in fields}
    return _parse(
        join_lookup(lines, headers.drop("dataset"), ["file_name"]),
        positions,
        expected_width,
    )


def _parse(
    lines: DataFrame,
    positions: Mapping[PingField, Column],
    expected_width: Column | None,
) -> DataFrame:
    fields = col("fields")
    content = col("content")
    tokenized_df = lines.withColumn("content", clean_line(col("raw_line"))).withColumn(
        "fields", split_fields(content)
    )
    is_malformed = (
        fields.isNull()
        if expected_width is None
        else fields.isNull() | ~array_size(fields).eqNullSafe(expected_width)
    )
    skip_status = when(col("seq") == col("header_seq"), HEADER).when(
        trim(content) == "", BLANK
    )
    field_exprs = [
        field_text(get(fields, index)).alias(f"{field.name}_text")
        for field, index in positions.items()
    ]
    extracted_df = _select_with_pushdown_barrier(
        tokenized_df,
        *_LINE_METADATA_COLUMNS,
        "raw_line",
        skip_status.alias("status"),
        is_malformed.alias("misshapen"),
        *field_exprs,
    )

    text_columns = {field: col(f"{field.name}_text") for field in positions}
    invalid_number_flags = [
        is_invalid_strict_number(text, col(field.name))
        for field, text in text_columns.items()
    ]
    validated_df = (
        extracted_df.withColumns(
            {
                field.name: parse_strict_number(text, field.type)
                for field, text in text_columns.items()
            }
        )
        .withColumn("reason", rejection_reason(col("misshapen"), invalid_number_flags))
        .withColumn(
            "status",
            coalesce(
                "status", when(col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
            ),
        )
    )
    rejection_columns = [
        when(col("status") == REJECTED, col(name)).alias(name)
        for name in ("reason", "raw_line")
    ]
    return _select_with_pushdown_barrier(
        validated_df,
        *_LINE_METADATA_COLUMNS,
        *[field.name for field in positions],
        "status",
        *rejection_columns,
    )


def _select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns through a single-row generator to block predicate pushdown.

    This stops filters from repeating the parsing in each predicate. It also splits the generated method,
    which for ten fields would be too large for the JVM to JIT-compile and would run many times slower.
    """
    projected_df = df.select(*columns)
    return projected_df.select(inline(array(struct(*projected_df.columns))))


def rejection_reason(
    is_malformed: Column, invalid_number_flags: Sequence[Column]
) -> Column:
    """Return the first applicable rejection reason for a typed ping row, or null if the row is valid."""
    return (
        when(is_malformed, "shape")
        .when(reduce(or_, invalid_number_flags), "number")
        .when(~has_required_keys(), "key")
    )


def get_accepted_pings(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed pings, without the validation columns."""
    return parsed_df.filter(IS_ACCEPTED).drop("status", "reason", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines of a materialized ``parsed_df``, each with its ``line_no`` within its file.

    Only the rejected lines are shuffled. Line numbers are derived from bitmaps that record which ``seq`` values
    belong to a file, with one bitmap per block of 64 consecutive values.
    """
    block = expr("shiftright(seq, 6) AS block")
    bit_index = "int(seq & 63)"
    bitmaps = materialize(
        parsed_df.groupBy("file_name", block).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS held")
        )
    )
    chunks = SplitPoints.sample(bitmaps, ["file_name"], ["block"]).pieces(bitmaps)
    block_offsets = chunks.running_sum(
        ["block"], {"lines_before": bit_count("held")}
    ).rows
    line_no = expr(
        f"lines_before + bit_count(shiftleft(held, 63 - {bit_index})) AS line_no"
    )
    rejected_df = (
        parsed_df.filter(col("reason").isNotNull())
        .select("*", block)
        .join(block_offsets, ["file_name", "block"])
    )
    return rejected_df.select("seq", "file_name", line_no, "reason", "raw_line")


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file: missing columns, line counts by status, distinct driver count and time range."""
    status = col("status")
    count_conditions = {"data_lines": status != HEADER}
    count_conditions |= {
        f"{status_name}_lines": status == status_name
        for status_name in (BLANK, ACCEPTED, REJECTED)
    }
    driver_id, epoch_s = (
        when(status == ACCEPTED, col(name)) for name in ("driver_id", "epoch_s")
    )
    file_stats = (
        parse_by_name(lines)
        .groupBy("file_name")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            count_distinct(driver_id).alias("drivers"),
            F.min(epoch_s).alias("first_s"),
            F.max(epoch_s).alias("last_s"),
        )
    )
    headers = parse_file_headers(lines).select(
        "file_name", "dataset", missing_columns().alias("missing_columns")
    )
    return headers.join(file_stats, "file_name")
