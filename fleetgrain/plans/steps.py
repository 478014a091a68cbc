"""Queries exposing each intermediate step of the feature pipeline, for tracing a value back to its source rows.

Most select a few columns from an operator's output. Catalyst prunes the unused columns down to the scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from fleetgrain.functions.clock import driven_seconds, seconds_to_minutes, time_parts
from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.models.design import boxcox_targets
from fleetgrain.operators import cleaning, distance, features, readings, trips
from fleetgrain.operators.boxcox import floor_label
from fleetgrain.operators.labels import get_labelled_drivers
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.operators.tracks import Tracks, compute_steps_within_days
from fleetgrain.schema import (
    DRIVER_KEY,
    PING_FIELDS,
    POSITION_COLUMNS,
    READING_COLUMNS,
    TIME_ORDER,
    TRAIN,
)
from fleetgrain.sources.tables import read_all_rows, read_pings, read_train_pings

_PING_KEY = (*DRIVER_KEY, "seq", "epoch_s")


def union_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all train and test rows, including invalid ones. Test rows have no label."""
    return read_all_rows(spark, data_dir)


def under_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ping columns to their CSV header names."""
    aliased_columns = [col(field.name).alias(field.header) for field in PING_FIELDS]
    return read_pings(spark, data_dir).select("dataset", "seq", *aliased_columns)


def known_call_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings used in the call ratios (those with a known call state), with an ``is_on_call`` flag."""
    known_state_pings = read_pings(spark, data_dir).filter(
        cleaning.is_on_call() | cleaning.is_off_call()
    )
    return known_state_pings.select(
        *_PING_KEY, "call_state", cleaning.is_on_call().alias("is_on_call")
    )


def zero_filled_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings with null readings filled with 0."""
    return read_pings(spark, data_dir).select(
        *_PING_KEY, *[zero_if_null(name).alias(name) for name in READING_COLUMNS]
    )


def offset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's surrogate key, which is unique across train and test."""
    return cleaning.with_offset_keys(
        read_pings(spark, data_dir).select(*DRIVER_KEY)
    ).distinct()


def restored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings by surrogate key, then restore the original driver IDs."""
    grouped_pings = cleaning.with_offset_keys(read_pings(spark, data_dir)).groupBy(
        "dataset", "combined_id", "id_offset"
    )
    return cleaning.restore_keys(grouped_pings.agg(count("*").alias("pings"))).select(
        *DRIVER_KEY, "pings"
    )


def first_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's first ping in file order."""
    return cleaning.get_first_pings(read_pings(spark, data_dir)).select(
        *_PING_KEY, *READING_COLUMNS, "y"
    )


def _select_time_part(spark: SparkSession, data_dir: str, part_name: str) -> DataFrame:
    return read_pings(spark, data_dir).select(
        *_PING_KEY, time_parts(col("epoch_s"))[part_name].alias(part_name)
    )


def minute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's UTC minute as a yyyyMMddHHmm integer."""
    return _select_time_part(spark, data_dir, "minute_key")


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's UTC date as a yyyyMMdd integer."""
    return _select_time_part(spark, data_dir, "date_key")


def hours_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's UTC hour."""
    return _select_time_part(spark, data_dir, "hour_of_day")


def minutes_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's minute of the hour."""
    return _select_time_part(spark, data_dir, "minute_of_hour")


def ordered_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each driver's deduplicated pings in time order."""
    deduped_tracks = Tracks.of(read_pings(spark, data_dir)).kept()
    return deduped_tracks.numbered(TIME_ORDER, "point_no").rows.select(
        *_PING_KEY, "point_no"
    )


def _select_gaps(
    spark: SparkSession, data_dir: str, *derived_columns: Column
) -> DataFrame:
    deduped_pings = Tracks.of(read_pings(spark, data_dir)).by_time().rows
    return deduped_pings.select(
        *_PING_KEY, zero_if_null("gap_s").alias("gap_s")
    ).select("*", *derived_columns)


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds between each driver's consecutive deduplicated pings, with 0 for the first ping."""
    return _select_gaps(spark, data_dir)


def gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time gap in fractional minutes."""
    return _select_gaps(
        spark, data_dir, seconds_to_minutes(col("gap_s")).alias("gap_minutes")
    )


def driven_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driving seconds for each gap: the full gap if under 20 minutes, otherwise 0."""
    return _select_gaps(spark, data_dir, driven_seconds(col("gap_s")).alias("driven_s"))


def _select_distinct_points(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        Tracks.of(read_pings(spark, data_dir))
        .by_position()
        .rows.select(*_PING_KEY, *columns)
    )


def coordinate_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinate deltas between each driver's consecutive distinct points."""
    return _select_distinct_points(spark, data_dir, "difflon", "difflat")


def step_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planar distance in degrees between each driver's consecutive distinct points."""
    return _select_distinct_points(spark, data_dir, "step")


def previous_points_in_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's position and the driver's previous position on the same day."""
    steps = compute_steps_within_days(read_pings(spark, data_dir))
    return steps.select(
        *_PING_KEY, *POSITION_COLUMNS, "prev_seq", "prev_longitude", "prev_latitude"
    )


def step_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the haversine distance in kilometres from the driver's previous ping on the same day."""
    return distance.haversine_steps(read_pings(spark, data_dir)).select(
        *_PING_KEY, "step_km"
    )


def step_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the haversine distance in metres from the driver's previous ping on the same day."""
    return distance.haversine_steps(read_pings(spark, data_dir)).select(
        *_PING_KEY, "step_m"
    )


def _select_row_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.raw_row_features(read_pings(spark, data_dir)).select(
        *DRIVER_KEY, *columns
    )


def row_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's minima, maxima, sums and counts in a single aggregation."""
    return features.summarise_rows(read_pings(spark, data_dir))


def maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's maximum longitude, latitude, height and speed."""
    return _select_row_features(
        spark, data_dir, "lon_max", "lat_max", "heg_max", "sp_max"
    )


def minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's minimum longitude, latitude and height."""
    return _select_row_features(spark, data_dir, "lon_min", "lat_min", "heg_min")


def row_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean height and speed over each driver's rows."""
    return _select_row_features(spark, data_dir, "heg_mean", "sp_mean")


def call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's off-call and on-call rows."""
    return _select_row_features(spark, data_dir, "call0", "call1")


def activity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of each driver's bounding box."""
    return _select_row_features(spark, data_dir, "lon", "lat", "heg")


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume of each driver's bounding box."""
    return _select_row_features(spark, data_dir, "vol")


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's distinct readings, the input to the distinct-value statistics."""
    values = readings.build_value_rows(
        read_pings(spark, data_dir), DRIVER_KEY, readings.DISTINCT_SERIES
    )
    reading_names = lit([series.reading for series in readings.DISTINCT_SERIES])
    return values.select(
        *DRIVER_KEY, reading_names[col("series")].alias("reading"), "value"
    )


def _select_distinct_statistics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    pings = read_pings(spark, data_dir)
    required_series = [
        series
        for series in readings.DISTINCT_SERIES
        if any(name.startswith(series.prefix) for name in columns)
    ]
    return readings.compute_reading_statistics(
        pings, Tracks.of(pings).cuts, required_series
    ).select(*DRIVER_KEY, *columns)


def distinct_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of each driver's distinct heights and speeds."""
    return _select_distinct_statistics(spark, data_dir, "heg_mean", "sp_mean")


def distinct_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact medians of each driver's distinct readings."""
    return _select_distinct_statistics(
        spark, data_dir, "lon_50", "lat_50", "heg_50", "sp_50"
    )


def distinct_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviations of each driver's distinct readings."""
    return _select_distinct_statistics(
        spark, data_dir, "lon_std", "lat_std", "heg_std", "sp_std"
    )


def largest_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's maximum trip ID after deduplication, as a proxy for the trip count."""
    return features.summarise_rows(
        cleaning.dedup_pings(read_pings(spark, data_dir))
    ).select(*DRIVER_KEY, "trip_max")


def path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total planar distance."""
    return features.compute_travel_features(
        Tracks.of(read_pings(spark, data_dir))
    ).select(*DRIVER_KEY, "dis")


def distance_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's path length divided by their maximum trip ID."""
    travel_features = features.compute_travel_features(
        Tracks.of(read_pings(spark, data_dir))
    )
    return travel_features.select(*DRIVER_KEY, "dis", "trip_max", "avg_dis")


def time_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's driving time divided by their maximum trip ID."""
    return trips.driving_time(read_pings(spark, data_dir)).select(
        *DRIVER_KEY, "dri_time", "trip_max", "ave_dri_time"
    )


def longest_trip_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driving time of each driver's longest trip."""
    return trips.driving_time(read_pings(spark, data_dir)).select(
        *DRIVER_KEY, "dri_time_trip_max"
    )


def joined_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join distance and driving time to the exploration features on the driver key."""
    pings = read_pings(spark, data_dir)
    travel_features = features.compute_travel_features(Tracks.of(pings)).select(
        *DRIVER_KEY, "dis", "dri_time"
    )
    return features.EXPLORE.build(pings).join(travel_features, list(DRIVER_KEY), "left")


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min-max scaling bounds of the 22 features, fitted on all drivers."""
    return MinMaxBounds.fit(
        features.FINAL.build(read_pings(spark, data_dir)), features.FINAL.inputs
    ).to_frame(spark)


def features_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's 22 unscaled features, with the label where available."""
    pings = read_pings(spark, data_dir)
    return features.FINAL.build(pings).join(
        get_labelled_drivers(pings), list(DRIVER_KEY), "left"
    )


def driver_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each driver as ``train``, ``score`` (test drivers) or ``left_out`` (train drivers with no valid label)."""
    pings = read_pings(spark, data_dir)
    usage = (
        when(col("dataset") != TRAIN, "score")
        .when(col("y").isNull(), "left_out")
        .otherwise("train")
    )
    drivers = (
        pings.select(*DRIVER_KEY)
        .distinct()
        .join(get_labelled_drivers(pings), list(DRIVER_KEY), "left")
    )
    return drivers.withColumn("used_to", usage)


def floored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a positive floor to the labels, as the Box-Cox transform requires."""
    labels = get_labelled_drivers(read_train_pings(spark, data_dir))
    return labels.select("driver_id", "y", floor_label(col("y")).alias("y_floored"))


def boxcox_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Box-Cox transformed labels before scaling."""
    return boxcox_targets(read_train_pings(spark, data_dir)).rows.select(
        "driver_id", "y", "y_boxcox"
    )
