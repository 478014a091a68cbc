"""Approximate fleet-wide metrics from bounded-size sketches, for when exact results are not required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from fleetgrain.functions.clock import ping_date_key, utc_hour
from fleetgrain.functions.numbers import floor_div
from fleetgrain.operators.readings import (
    DISTINCT_SERIES,
    build_value_rows,
    pivot_series,
)
from fleetgrain.schema import DRIVER_KEY

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_ONE_IN = 1000


def estimate_driver_medians(pings: DataFrame) -> DataFrame:
    """Estimate the medians of each driver's distinct readings, using a bounded-size sketch for every driver."""
    grouped = build_value_rows(pings, DRIVER_KEY, DISTINCT_SERIES).groupBy(
        *DRIVER_KEY, "series"
    )
    medians = grouped.agg(
        percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median")
    )
    return pivot_series(medians, DRIVER_KEY, DISTINCT_SERIES, {"50": "median"})


def estimate_speed_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of speed per dataset and UTC hour of day."""
    hour = utc_hour(col("epoch_s"))
    estimates = percentile_approx(
        "speed", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)
    ]
    hourly_groups = pings.filter(col("speed") >= 0).groupBy(
        "dataset", hour.alias("hour_of_day")
    )
    return hourly_groups.agg(count("*").alias("readings"), *quantiles)


def build_daily_driver_sketches(pings: DataFrame) -> DataFrame:
    """Return the exact ping count and a mergeable HyperLogLog sketch of driver IDs per dataset and UTC day."""
    driver_days = pings.groupBy(*DRIVER_KEY, ping_date_key().alias("date_key")).count()
    sketch = hll_sketch_agg("driver_id", SKETCH_BITS).alias("sketch")
    return driver_days.groupBy("date_key", "dataset").agg(
        F.sum("count").alias("pings"), sketch
    )


def estimate_active_drivers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into ping counts and estimated distinct drivers per day, per month and overall."""
    day = col("date_key")
    periods = {"day": day, "month": floor_div(day, 100).cast("int"), "all": lit(0)}
    grains = [
        struct(lit(name).alias("grain"), key.alias("period_key"))
        for name, key in periods.items()
    ]
    merged = hll_union_agg("sketch")
    # Union the sketch with itself: the estimate of a sketch that was never merged depends on input order.
    driver_count = hll_sketch_estimate(hll_union(merged, merged))
    return (
        daily_sketches.select("dataset", inline(array(*grains)), "pings", "sketch")
        .groupBy("dataset", "grain", "period_key")
        .agg(F.sum("pings").alias("pings"), driver_count.alias("drivers"))
    )


def find_heavy_hitters(
    pings: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the drivers that account for at least ``1 / one_in`` of their dataset's pings.

    Counts are exact, because partial aggregation makes them as cheap as a sketch.
    """
    counts = pings.groupBy(*DRIVER_KEY).agg(count("*").alias("pings"))
    dataset_totals = counts.groupBy("dataset").agg(
        F.sum("pings").alias("dataset_pings")
    )
    counts_with_totals = counts.join(broadcast(dataset_totals), "dataset")
    return counts_with_totals.filter(col("pings") * one_in >= col("dataset_pings"))
