"""Queries that run a streaming job over all available input in a scratch directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.concurrency import run_concurrently
from fleetgrain.jobs.scoring import train_model
from fleetgrain.plans.models import FAST_BATCH_BOOSTING
from fleetgrain.sources.scratch import create_scratch_dir
from fleetgrain.sources.tables import read_pings, table_path
from fleetgrain.streaming import feed
from fleetgrain.streaming.csv_ingest import LineIngest
from fleetgrain.streaming.scores import DriverScores, build_history_store
from fleetgrain.streaming.sources import read_feed_stream, read_lines_stream


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "ping_feed"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the available CSV files and return their valid lines as typed pings."""
    lines = read_lines_stream(spark, table_path(data_dir, "ping_csv_lines"))
    return LineIngest(spark, create_scratch_dir(spark)).catch_up(lines)


def stream_dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by driver and timestamp, keeping the first ping."""
    return feed.KeptPings(spark, create_scratch_dir(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_driver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's exploration features from the feed."""
    return feed.DriverStatistics(spark, create_scratch_dir(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's daily distance in kilometres from the feed, including late pings."""
    return feed.DailyDistance(spark, create_scratch_dir(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_gap_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the feed into trips using a 20-minute inactivity gap, accepting pings up to one day late."""
    return feed.GapTrips(spark, create_scratch_dir(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's pings, drivers, speed and phone use by hour, accepting pings up to one day late."""
    return feed.HourlyActivity(spark, create_scratch_dir(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test driver before and after processing the feed, using a model saved before the stream starts."""
    history = read_pings(spark, data_dir)
    model_dir = create_scratch_dir(spark)
    job_dir = create_scratch_dir(spark)
    store = build_history_store(history, job_dir)
    run_concurrently(
        spark,
        [lambda: train_model(history, model_dir, FAST_BATCH_BOOSTING), store.build],
    )
    return DriverScores(history, model_dir, job_dir).catch_up(
        _read_feed_stream(spark, data_dir)
    )
