"""Queries on each driver's track: distance, driving time, trips and driving behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgrain.functions.clock import seconds_to_minutes
from fleetgrain.operators import behaviour, distance, trips
from fleetgrain.sources.tables import read_pings


def planar_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gap, coordinate deltas and planar distance between each driver's consecutive points."""
    return distance.planar_steps(read_pings(spark, data_dir))


def haversine_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ping's great-circle distance from the driver's previous ping on the same day."""
    return distance.haversine_steps(read_pings(spark, data_dir))


def daily_haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in kilometres per driver and day."""
    return distance.compute_daily_distance(read_pings(spark, data_dir))


def total_haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's daily distances into a total in kilometres."""
    return distance.compute_total_distance(read_pings(spark, data_dir))


def distance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each driver's distance feature into contributions from driving, data errors and gaps between trips."""
    return distance.distance_breakdown(read_pings(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps with an implausible implied speed, which indicate bad GPS fixes or shared terminal IDs."""
    return distance.detect_position_jumps(read_pings(spark, data_dir))


def fill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings with a missing position, interpolating coordinates from neighbouring pings where possible."""
    return distance.fill_positions(read_pings(spark, data_dir))


def driving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's total, average per-trip and longest-trip driving time."""
    return trips.driving_time(read_pings(spark, data_dir))


def trip_driving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driving time of each device-reported trip."""
    device_trips = trips.summarise_device_trips(read_pings(spark, data_dir))
    return device_trips.withColumn(
        "driving_minutes", seconds_to_minutes(col("driven_s"))
    ).drop("reported_id", "driven_s")


def gap_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pings into trips using a 20-minute gap, since device-reported trip IDs are unreliable."""
    return trips.gap_trips(read_pings(spark, data_dir))


def trip_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between each driver's reported trip IDs and gap-based trip boundaries."""
    return trips.audit_trip_ids(read_pings(spark, data_dir))


def gap_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts and driving time across gap cutoffs."""
    return trips.sweep_cutoffs(read_pings(spark, data_dir))


def call_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's ratios of pings without and with a call, imputing missing ratios with the fleet mean."""
    return behaviour.call_ratios(read_pings(spark, data_dir))


def call_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of phone use while driving, with their duration and speed."""
    return behaviour.call_episodes(read_pings(spark, data_dir))


def manoeuvre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's acceleration, braking, turning and elevation gain features."""
    return behaviour.manoeuvre_features(read_pings(spark, data_dir))


def hourly_driving_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's activity by UTC hour of day."""
    return behaviour.hourly_profile(read_pings(spark, data_dir))


def rolling_week_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's driving time and distance per day and over a trailing seven-day window."""
    return behaviour.compute_rolling_exposure(read_pings(spark, data_dir))
