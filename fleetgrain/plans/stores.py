"""Queries that build a table in a scratch directory, update it and return its contents."""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.jobs.feature_store import FeatureStore
from fleetgrain.jobs.ping_store import DailyPingStore, MergedPingStore
from fleetgrain.sources.scratch import create_scratch_dir
from fleetgrain.sources.tables import read_all_rows, read_feed, read_pings


def ping_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned pings partitioned by dataset and date, and summarise each partition."""
    store = DailyPingStore(spark, create_scratch_dir(spark))
    store.load(read_all_rows(spark, data_dir))
    return store.summary()


def merge_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history and return all pings, keeping the historical row on a key conflict."""
    store = MergedPingStore(spark, create_scratch_dir(spark))
    store.merge(read_all_rows(spark, data_dir), "history")
    store.merge(read_feed(spark, data_dir), "feed")
    return store.read()


def refresh_features_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh features for the drivers in the feed and return the full feature table."""
    store = FeatureStore(create_scratch_dir(spark), read_pings(spark, data_dir))
    store.build()
    store.refresh(read_feed(spark, data_dir))
    return store.features.read().drop("feed_messages", "bucket")
