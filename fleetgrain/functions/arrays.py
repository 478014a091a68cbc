"""Statistics over an array column, passed by name. Each returns null if the array has too few values.

These use SQL strings because a feature table needs dozens of them, and each string takes only one JVM call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def array_mean(array_col: str) -> Column:
    """Return the mean of the array."""
    return expr(
        f"try_divide(aggregate({array_col}, 0d, (total, each) -> total + each), size({array_col}))"
    )


def array_stddev(array_col: str, mean_col: str) -> Column:
    """Return the sample standard deviation of the array, using the precomputed mean in ``mean_col``."""
    sum_of_squares = f"aggregate({array_col}, 0d, (total, each) -> total + (each - {mean_col}) * (each - {mean_col}))"
    return expr(
        f"if(size({array_col}) > 1, sqrt({sum_of_squares} / (size({array_col}) - 1)), NULL)"
    )


def sorted_array_median(array_col: str) -> Column:
    """Return the interpolated median of an already sorted array."""
    return expr(
        f"get({array_col}, (size({array_col}) - 1) >> 1) / 2 + get({array_col}, size({array_col}) >> 1) / 2"
    )
