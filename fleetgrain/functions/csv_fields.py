"""Expressions for splitting CSV lines into fields and parsing fields as numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Missing-value markers in a CSV delivery (case-sensitive).
MISSING_VALUES = ("", "NA", "NULL", "NaN")
# Missing-value markers in files exported by other tools (case-insensitive).
EXPORTED_MISSING_VALUES = ("", "na", "n/a", "nan", "none", "null")

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def clean_line(raw_line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    bom_length = raw_line.startswith(BYTE_ORDER_MARK).cast("int")
    cr_length = raw_line.endswith("\r").cast("int")
    stripped = raw_line.substr(
        bom_length + 1, length(raw_line) - bom_length - cr_length
    )
    return when(bom_length + cr_length == 0, raw_line).otherwise(stripped)


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, returning null if its quotes are unbalanced."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, quoted_fields
    )


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and trim the spaces around its value."""
    unquoted = regexp_replace(trim(field), r'(?s)\A"(.*)"\z', "$1")
    return trim(when(field.contains('"'), unquoted).otherwise(field))


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Parse text in decimal notation as the Spark type ``data_type``, returning null for anything else."""
    return when(
        text.rlike(_DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN),
        text.try_cast(data_type),
    )


def is_invalid_strict_number(text: Column, parsed: Column) -> Column:
    """Check whether :func:`parse_strict_number` gave no finite value for text that isn't a missing-value marker."""
    is_finite = (F.abs(parsed.cast("double")) < float("inf")).eqNullSafe(True)
    return ~is_finite & ~text.isin(*MISSING_VALUES)


def parse_lenient_number(text: Column, data_type: str) -> Column:
    """Parse a number, accepting formats that other tools export, such as ``inf``, or ``4.0`` for an integer."""
    if data_type != "double":
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return text.try_cast(data_type)


def is_invalid_lenient_number(text: Column, parsed: Column) -> Column:
    """Check whether :func:`parse_lenient_number` returned null for text that isn't a missing-value marker."""
    return parsed.isNull() & ~lower(trim(text)).isin(*EXPORTED_MISSING_VALUES)
