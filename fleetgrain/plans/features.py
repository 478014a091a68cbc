"""Queries on driver features: the five feature tables, scaling, monthly snapshots and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgrain.jobs import scoring
from fleetgrain.operators import diagnostics, snapshots
from fleetgrain.operators.features import EXPLORE, FINAL, V2, V3, V4, enrich_first_pings
from fleetgrain.operators.labels import get_labelled_drivers
from fleetgrain.operators.readings import compare_row_and_distinct_statistics
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.operators.tracks import Tracks
from fleetgrain.schema import DRIVER_KEY, TEST
from fleetgrain.sources.scratch import materialize, create_scratch_dir
from fleetgrain.sources.tables import read_pings, read_train_pings


def features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch job's 22 unscaled features per driver: trips, location, height, speed, distance and time."""
    return FINAL.build(read_pings(spark, data_dir))


def features_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's bounding box, activity volume, speed and call ratio features from raw rows."""
    return EXPLORE.build(read_pings(spark, data_dir))


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 17 range, distance and time features per driver from pings deduplicated by timestamp."""
    return V2.build(read_pings(spark, data_dir))


def features_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 19 features per driver, including distinct-value medians and the longest trip duration."""
    return V3.build(read_pings(spark, data_dir))


def features_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tuning job's 18 features per driver: the batch job's features without the standard deviations."""
    return V4.build(read_pings(spark, data_dir))


def enrich_first_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's first ping in file order, enriched with the exploration features."""
    return enrich_first_pings(read_pings(spark, data_dir))


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's 22 features as of the end of each month in which the driver was active."""
    return snapshots.build_monthly_snapshots(read_pings(spark, data_dir))


def distinct_versus_row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare height and speed statistics over rows and over distinct values; feature sets differ in which they use."""
    pings = read_pings(spark, data_dir)
    return compare_row_and_distinct_statistics(
        pings, Tracks.of(pings).cuts, ("height", "speed")
    )


def minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each driver's features to [0, 1], with bounds fitted on train and test drivers combined."""
    features = materialize(features_final(spark, data_dir))
    return MinMaxBounds.fit(features, FINAL.inputs).itemize(features, DRIVER_KEY)


def minmax_saved_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each test driver's features, with saved bounds fitted on train drivers only."""
    bounds_dir = create_scratch_dir(spark)
    scoring.fit_bounds(read_train_pings(spark, data_dir), bounds_dir)
    return scoring.apply_bounds(
        read_pings(spark, data_dir).filter(col("dataset") == TEST), bounds_dir
    ).drop("dataset")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 22 features and the label, over the labelled drivers."""
    pings = read_train_pings(spark, data_dir)
    labelled_features = FINAL.build(pings).join(
        get_labelled_drivers(pings), list(DRIVER_KEY)
    )
    return diagnostics.compute_correlations(labelled_features, (*FINAL.inputs, "y"))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's train and test distributions to check for drift before relying on the scores."""
    return diagnostics.compute_feature_drift(
        features_final(spark, data_dir), FINAL.inputs
    )
