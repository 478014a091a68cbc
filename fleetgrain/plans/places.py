"""Geospatial queries: area exposure, stop areas, regional risk and recurring routes."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.operators import areas, routes
from fleetgrain.sources.tables import read_pings


def area_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pings, drivers, speed and phone use per 0.1-degree grid cell."""
    return areas.area_exposure(read_pings(spark, data_dir))


def home_area_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional risk as the leave-one-out mean label of drivers with the same home grid cell."""
    return areas.home_area_label_rate(read_pings(spark, data_dir))


def stop_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas where trips start and end, such as neighbourhoods and depots."""
    return areas.stop_areas(read_pings(spark, data_dir))


def recurring_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each driver's trips into routes by shape and compute the share of driving on recurring routes."""
    return routes.recurring_routes(read_pings(spark, data_dir))
