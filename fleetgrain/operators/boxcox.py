"""The Box-Cox transform (Box and Cox, 1964), which makes the long-tailed loss label a usable target.

With u the mean-centred log labels, the log-likelihood of an exponent L (lambda) is
``-sum(ln v) - n/2 * ln var((exp(L u) - 1) / L)``. It is concave, so the optimal lambda is the unique root
of its derivative. Each pass over the labels evaluates that derivative on a grid of lambdas in a single
aggregation, and the next pass refines the interval in which the sign changed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    lit,
    log,
    when,
)

# Replaces non-positive labels, since the transform requires positive values.
LABEL_FLOOR = 0.00001
GRID_POINTS = 64
# Enough to narrow any interval down to double precision.
MAX_PASSES = 10
# Convergence threshold on the interpolation error, roughly the squared interval width times the span of u.
TOLERANCE = 1e-8
# Search bound on L * u: far beyond any optimum, far below overflow.
MAX_POWER = 100.0


def floor_label(y: Column) -> Column:
    """Replace non-positive labels with ``LABEL_FLOOR``. Positive labels below the floor are unchanged."""
    return when(y <= 0, LABEL_FLOOR).otherwise(y)


@dataclass(frozen=True)
class BoxCoxTransform:
    """A Box-Cox transform fitted to a set of labels. ``lam`` is None if all floored labels are equal."""

    drivers: int
    floored: int
    lam: float | None = None
    log_likelihood: float | None = None
    least_log: float | None = None
    greatest_log: float | None = None

    @classmethod
    def fit(cls, labels: DataFrame) -> BoxCoxTransform:
        """Estimate lambda for ``y`` by maximum likelihood. Scans the labels about four times."""
        log_y = log(floor_label(col("y")))
        driver_count, floored_count, mean_log, min_log, max_log = labels.agg(
            count("y"), count_if(col("y") <= 0), avg(log_y), F.min(log_y), F.max(log_y)
        ).first()
        if min_log == max_log:
            return cls(driver_count, floored_count)

        centred_df = labels.groupBy((log_y - mean_log).alias("u")).agg(
            count("y").alias("weight")
        )
        span = max_log - min_log
        # Both extremes are at least span / driver_count from the mean; clamp to guard against rounding error.
        bounds = [
            MAX_POWER * span / max(distance, span / driver_count)
            for distance in (mean_log - min_log, max_log - mean_log)
        ]
        grid = (
            np.sinh(
                np.linspace(-math.asinh(bounds[0]), math.asinh(bounds[1]), GRID_POINTS)
            )
            / span
        )
        for _ in range(MAX_PASSES):
            lower, upper = _bracket_minimum(_compute_variance_grid(centred_df, grid))
            if (upper.lam - lower.lam) ** 2 * span <= TOLERANCE:
                break
            grid = np.linspace(lower.lam, upper.lam, GRID_POINTS)
        # Round so that the targets don't depend on the merge order of partial sums.
        lam = round(
            float(np.interp(0.0, [lower.slope, upper.slope], [lower.lam, upper.lam])),
            10,
        )
        log_likelihood = -driver_count * (
            mean_log + _extrapolate_log_variance(lam, lower) / 2
        )
        return cls(driver_count, floored_count, lam, log_likelihood, min_log, max_log)

    def transform(self, labels: DataFrame) -> DataFrame:
        """Add ``y_floored``, ``lam``, ``y_boxcox`` and ``target``, which is ``y_boxcox`` scaled to [0, 1]."""
        y_floored = floor_label(col("y"))
        y_boxcox, target = self._expressions(log(y_floored))
        lam = lit(self.lam).cast("double")
        return labels.withColumns(
            {"y_floored": y_floored, "lam": lam, "y_boxcox": y_boxcox, "target": target}
        )

    def _expressions(self, log_y: Column) -> tuple[Column, Column]:
        if self.lam is None:
            return lit(None).cast("double"), lit(None).cast("double")
        if self.lam == 0:
            return log_y, (log_y - self.least_log) / (
                self.greatest_log - self.least_log
            )
        # Scale relative to the endpoint with the largest power to avoid overflow in the target.
        ref_log, other_log = (
            (self.least_log, self.greatest_log)
            if self.lam < 0
            else (self.greatest_log, self.least_log)
        )
        fraction = F.abs(
            expm1(self.lam * (log_y - ref_log))
            / expm1(lit(self.lam * (other_log - ref_log)))
        )
        return expm1(self.lam * log_y) / self.lam, (
            fraction if self.lam < 0 else 1 - fraction
        )


def _compute_variance_grid(centred_df: DataFrame, grid: np.ndarray) -> list[Row]:
    """Compute the variance of the transformed labels and the slope of the log variance for each lambda."""
    lam = col("lam")
    u = col("u")
    weight = col("weight")
    power = lam * u
    is_near_zero = F.abs(power) < 1e-5
    transformed = when(is_near_zero, u * (1 + power / 2)).otherwise(expm1(power) / lam)
    derivative = when(is_near_zero, u * u * (0.5 + power / 3)).otherwise(
        (u * exp(power) - col("t")) / lam
    )

    def weighted_mean(values: Column) -> Column:
        return F.sum(values * weight) / F.sum(weight)

    t, dt = col("t"), col("dt")
    variance = weighted_mean(t * t) - weighted_mean(t) * weighted_mean(t)
    covariance = weighted_mean(t * dt) - weighted_mean(t) * weighted_mean(dt)
    variance_df = (
        centred_df.withColumn("lam", explode(lit(grid)))
        .withColumn("t", transformed)
        .withColumn("dt", derivative)
        .groupBy("lam")
        .agg(variance.alias("variance"), (2 * covariance / variance).alias("slope"))
    )
    return sorted(variance_df.collect())


def _bracket_minimum(grid_rows: list[Row]) -> tuple[Row, Row]:
    """Return the two adjacent grid points that bracket the minimum variance."""
    upper_index = next(
        (i for i, row in enumerate(grid_rows) if i and row.slope >= 0),
        len(grid_rows) - 1,
    )
    return grid_rows[upper_index - 1], grid_rows[upper_index]


def _extrapolate_log_variance(optimal_lam: float, grid_row: Row) -> float:
    """Extrapolate the log variance from a nearby grid point to the optimum, where the slope is 0."""
    return (
        math.log(grid_row.variance) + grid_row.slope * (optimal_lam - grid_row.lam) / 2
    )
