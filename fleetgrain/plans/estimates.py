"""Queries that trade exactness for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.operators import sketches
from fleetgrain.sources.scratch import create_scratch_dir
from fleetgrain.sources.stored import store
from fleetgrain.sources.tables import read_pings


def approx_driver_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's four distinct-value medians, approximating when the history is too large for one task."""
    return sketches.estimate_driver_medians(read_pings(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's median and upper speed quantiles by hour of day, as baselines for individual drivers."""
    return sketches.estimate_speed_quantiles(read_pings(spark, data_dir))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall active driver counts from persisted daily sketches."""
    daily_sketches = sketches.build_daily_driver_sketches(read_pings(spark, data_dir))
    return sketches.estimate_active_drivers(
        store(daily_sketches, create_scratch_dir(spark), "daily_drivers")
    )


def approx_heavy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: driver IDs that account for at least 0.1% of their dataset's pings."""
    return sketches.find_heavy_hitters(read_pings(spark, data_dir))
