"""Numeric expressions that represent missing or undefined values as null, never as NaN, infinity or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, stddev_samp, when


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs(`{col_name}`) < double('infinity'), `{col_name}`, NULL)")


def null_if_negative(reading: Column) -> Column:
    """Replace a negative speed or direction with null. Devices use negative values to mean 'unknown'."""
    return when(reading >= 0, reading)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Apply integer floor division. Exact for all 64-bit values, given a positive divisor."""
    divisor = lit(divisor)
    return call_function("div", value, divisor) - (value % divisor < 0).cast("bigint")


def sample_stddev(value: Column | str) -> Column:
    """Return a group's sample standard deviation, exactly 0 for identical values regardless of merge order."""
    stddev = stddev_samp(value)
    return when(F.min(value) == F.max(value), stddev * 0).otherwise(stddev)
