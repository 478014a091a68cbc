"""Minimum covariance determinant (MCD) estimation for many groups at once, using Spark expressions.

The MCD estimate is the mean and covariance of the half of a group with the smallest covariance determinant,
which makes it robust to up to 50% outliers. It is computed with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999): select the half closest to the current estimate, then refit.
Their random initialization is replaced by two deterministic ones: the classical estimate and a spherical
estimate around the median. A variance floor regularizes the result (Boudt et al., 2020), since most clean
texts have identical values for some statistics.

A step never sorts a group's points or moves them to a single partition. Points are pre-aggregated into narrow
distance buckets before the shuffle, and the closest half is computed from the bucket sums.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    rint,
    struct,
    when,
)

from fleetgrain.llm.frames import join_aggregates
from fleetgrain.sources.scratch import LoopCheckpointer

MAX_STEPS = 30
# Convergence threshold: stop once no log-determinant decreases by more than this.
TOLERANCE = 0.01
_SHELLS_PER_OCTAVE = 16
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection. The result is capped at 400."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from the estimate in ``centre`` and ``precision``."""
    offsets = [f"(point[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = [
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    ]
    return expr(" + ".join(terms))


def fit_robust_covariance(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Fit a robust ``centre`` and ``precision`` to the ``point`` vectors of each ``scope``.

    Materialize ``points`` first, as it is read repeatedly. The precision matrix is the row-major inverse of the
    covariance after adding the squares of ``std_floors``, which must be positive, to its diagonal. The standard
    final reweighting step refits on all inliers.
    """
    n_dims = len(std_floors)
    checkpointer = LoopCheckpointer()
    (estimates,) = checkpointer.store([_starts(points, std_floors)])
    for _ in range(MAX_STEPS):
        (estimates,) = checkpointer.store(
            [_run_concentration_step(points, estimates, std_floors)]
        )
        if (
            estimates.filter(
                isnull("before") | (col("before") - col("log_determinant") > TOLERANCE)
            ).count()
            == 0
        ):
            break

    best_fit = min_by(struct("centre", "precision"), struct("log_determinant", "start"))
    best_estimates = (
        estimates.groupBy("scope").agg(best_fit.alias("best")).select("scope", "best.*")
    )
    is_inlier = squared_mahalanobis_distance(n_dims) <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, n_dims
    )
    moments = (
        join_aggregates(points, best_estimates, "scope")
        .filter(is_inlier)
        .groupBy("scope")
        .agg(*_moment_sums(n_dims))
    )
    return checkpointer.store(
        [
            _estimate_from_moments(
                moments,
                ["scope"],
                std_floors,
                _consistency_factor(_REWEIGHTING_QUANTILE, n_dims),
            )
        ]
    )[0]


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i, n_dims)]


def _moment_terms(n_dims: int) -> dict[str, str]:
    first_order = {f"s{i}": f"point[{i}]" for i in range(n_dims)}
    return (
        {"n": "1D"}
        | first_order
        | {
            f"s{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _upper_triangle_indices(n_dims)
        }
    )


def _moment_sums(n_dims: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}") for name, term in _moment_terms(n_dims).items()
    ]


def _consistency_factor(support_fraction: float, n_dims: int) -> float:
    """Return the covariance correction factor for the central ``support_fraction`` of a normal distribution."""
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )


def _starts(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    classical_estimate = _estimate_from_moments(
        points.groupBy("scope").agg(*_moment_sums(len(std_floors))),
        ["scope"],
        std_floors,
        1.0,
    )

    # Approximate medians from a histogram with bins 1/8 of the floor wide, which keeps window partitions small.
    bin_width = lit([floor / 8 for floor in std_floors])[col("axis")]
    coordinates = points.select("scope", posexplode("point").alias("axis", "value"))
    histogram = coordinates.groupBy(
        "scope", "axis", (rint(col("value") / bin_width) * bin_width).alias("value")
    ).count()
    axis_window = Window.partitionBy("scope", "axis")
    reached_median = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    medians = [
        F.min(when(col("axis") == i, col("value"))) for i in range(len(std_floors))
    ]
    upper_bins = (
        histogram.repartition("scope")
        .withColumn("reached", reached_median)
        .filter("reached")
    )
    diagonal_precision = [
        (i == j) / floor**2
        for i, floor in enumerate(std_floors)
        for j in range(len(std_floors))
    ]
    median_estimate = upper_bins.groupBy("scope").agg(
        array(*medians).alias("centre"), lit(diagonal_precision).alias("precision")
    )

    initial_estimates = [
        estimate.select("scope", lit(start_id).alias("start"), "centre", "precision")
        for start_id, estimate in enumerate((median_estimate, classical_estimate))
    ]
    return (
        initial_estimates[0]
        .union(initial_estimates[1])
        .withColumn("log_determinant", lit(None).cast("double"))
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Refit on the closest half of the points, weighting the bucket at the cutoff proportionally."""
    n_dims = len(std_floors)
    keys = ["scope", "start", "before"]
    distance_bucket = F.floor(
        log2(squared_mahalanobis_distance(n_dims) + 0.001) * _SHELLS_PER_OCTAVE
    )
    joined = points.join(
        estimates.drop("before").withColumnRenamed("log_determinant", "before"), "scope"
    )
    bucket_moments = joined.groupBy(*keys, distance_bucket.alias("shell")).agg(
        *_moment_sums(n_dims)
    )

    window = Window.partitionBy("scope", "start")
    n = col("n")
    support_size = F.floor((F.sum(n).over(window) + n_dims + 1) / 2)
    n_closer = F.sum(n).over(window.orderBy("shell")) - n
    support_buckets = bucket_moments.withColumn(
        "share", least((support_size - n_closer) / n, lit(1.0))
    ).filter("share > 0")
    moments = support_buckets.groupBy(*keys).agg(
        *[expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(n_dims)]
    )
    return _estimate_from_moments(
        moments, keys, std_floors, _consistency_factor(0.5, n_dims)
    )


def _estimate_from_moments(
    moments: DataFrame,
    keys: Sequence[str],
    std_floors: Sequence[float],
    correction: float,
) -> DataFrame:
    n_dims = len(std_floors)
    covariance = ", ".join(
        f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {std_floors[i] ** 2 * (i == j)}D"
        for i in range(n_dims)
        for j in range(n_dims)
    )
    # In-place Gauss-Jordan elimination. The matrix is positive definite, so no pivot is zero.
    pivot = f"m.a[k * {n_dims + 1}]"
    row_entry = f"m.a[k * {n_dims} + c % {n_dims}]"
    col_entry = f"m.a[c - c % {n_dims} + k]"
    inverse_expr = f"""
        aggregate(sequence(0, {n_dims - 1}), named_struct('a', array({covariance}), 'log_determinant', 0D), (m, k) ->
            named_struct(
                'a', transform(m.a, (entry, c) -> CASE
                    WHEN c = k * {n_dims + 1} THEN 1 / entry
                    WHEN c div {n_dims} = k THEN entry / {pivot}
                    WHEN c % {n_dims} = k THEN -entry / {pivot}
                    ELSE entry - {col_entry} * {row_entry} / {pivot} END),
                'log_determinant', m.log_determinant + ln({pivot})))"""
    centre = ", ".join(f"s{i} / n" for i in range(n_dims))
    estimates = moments.selectExpr(
        *keys, f"array({centre}) AS centre", f"{inverse_expr} AS inverted"
    )
    return estimates.selectExpr(
        *keys, "centre", "inverted.a AS precision", "inverted.log_determinant"
    )
