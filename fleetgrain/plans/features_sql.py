"""Reference SQL for the queries in :mod:`fleetgrain.plans.features`."""

from fleetgrain.operators.features import EXPLORE, FINAL, V2, V3, V4, FeatureSet
from fleetgrain.operators.readings import ZERO_FILLED_READINGS, PREFIXES
from fleetgrain.plans.common_sql import (
    DRIVEN_S,
    DEDUPED_PINGS,
    LABELS,
    PINGS,
    READINGS,
    date_key,
    deduplicate_sql,
    points,
    with_lag_columns,
)


def columns(feature_set: FeatureSet) -> str:
    """Return a feature set's column names as a comma-separated list."""
    return ", ".join(feature_set.columns)


def row_features_sql(pings: str) -> str:
    """Build a subquery of each driver's ranges, means and call ratios over the given rows."""
    return f"""(
        SELECT dataset, driver_id, max(trip_id) AS trip_max,
            max(longitude) AS lon_max, min(longitude) AS lon_min, lon_max - lon_min AS lon,
            max(latitude) AS lat_max, min(latitude) AS lat_min, lat_max - lat_min AS lat,
            max(height) AS heg_max, min(height) AS heg_min, avg(height) AS heg_mean, heg_max - heg_min AS heg,
            lon * lat * heg AS vol, max(speed) AS sp_max, avg(speed) AS sp_mean,
            count(*) FILTER (call_state = 0) AS call0, count(*) FILTER (call_state > 0) AS call1,
            call0 / nullif(call0 + call1, 0) AS call_ratio_0, call1 / nullif(call0 + call1, 0) AS call_ratio_1
        FROM {pings} GROUP BY dataset, driver_id)"""


def time_features_sql(pings: str) -> str:
    """Build a subquery of each driver's maximum trip ID and driving times."""
    return f"""(
        SELECT dataset, driver_id, max(reported) AS trip_max, sum(driven_s) / 60 AS dri_time,
            dri_time / nullif(trip_max, 0) AS ave_dri_time, max(driven_s) / 60 AS dri_time_trip_max
        FROM (SELECT dataset, driver_id, max(trip_id) AS reported, sum({DRIVEN_S}) AS driven_s
              FROM {with_lag_columns(deduplicate_sql(pings))} GROUP BY dataset, driver_id, coalesce(trip_id, 0))
        GROUP BY dataset, driver_id)"""


def distinct_values_sql(pings: str, reading: str) -> str:
    """Build a subquery of a reading's distinct values per driver; null then becomes 0 for ``ZERO_FILLED_READINGS``."""
    value_expr = (
        f"coalesce({reading}, 0)" if reading in ZERO_FILLED_READINGS else reading
    )
    return f"""(
        SELECT dataset, driver_id, {value_expr} AS value
        FROM (SELECT DISTINCT dataset, driver_id, {reading} FROM {pings}))"""


def distinct_features_sql(pings: str) -> str:
    """Build a subquery of each driver's distinct-value statistics, distance and driving times."""
    statistics_joins = "".join(
        f"""
        JOIN (SELECT dataset, driver_id, max(value) AS {prefix}_max, min(value) AS {prefix}_min,
                  avg(value) AS {prefix}_mean, quantile_cont(value, 0.5) AS {prefix}_50,
                  stddev_samp(value) AS {prefix}_std
              FROM {distinct_values_sql("given", reading)} GROUP BY ALL) USING (dataset, driver_id)"""
        for reading, prefix in PREFIXES.items()
    )
    return f"""(
        WITH given AS MATERIALIZED (FROM {pings})
        SELECT *, dis / nullif(trip_max, 0) AS avg_dis
        FROM {time_features_sql("given")}
        JOIN (SELECT dataset, driver_id, sum(step) AS dis FROM {points("given")} GROUP BY ALL)
            USING (dataset, driver_id) {statistics_joins})"""


INPUTS = ", ".join(FINAL.inputs)

FEATURES_FINAL = f"SELECT {columns(FINAL)} FROM {distinct_features_sql(PINGS)}"
FEATURES_V3 = f"SELECT {columns(V3)} FROM {distinct_features_sql(PINGS)}"
FEATURES_V4 = f"SELECT {columns(V4)} FROM {distinct_features_sql(PINGS)}"
FEATURES_EXPLORE = f"SELECT {columns(EXPLORE)} FROM {row_features_sql(PINGS)}"

FEATURES_V2 = f"""
SELECT {columns(V2)}
FROM {row_features_sql(DEDUPED_PINGS)}
JOIN (SELECT * EXCLUDE (trip_max) FROM {time_features_sql(PINGS)}) USING (dataset, driver_id)
JOIN (SELECT dataset, driver_id,
          sum(sqrt(pow(coalesce(longitude - prev_lon, 0), 2) + pow(coalesce(latitude - prev_lat, 0), 2))) AS dis
      FROM {with_lag_columns(DEDUPED_PINGS, "floor(epoch_s / 60), seq")} GROUP BY ALL) USING (dataset, driver_id)"""

FIRST_IN_FILE = f"""(
    SELECT dataset, driver_id, seq, epoch_s, {READINGS}, y
    FROM {PINGS} QUALIFY row_number() OVER (PARTITION BY dataset, driver_id ORDER BY seq) = 1)"""

ENRICH_FIRST_PING = f"SELECT * FROM {FIRST_IN_FILE} JOIN ({FEATURES_EXPLORE}) USING (dataset, driver_id)"

# Append the month key to the dataset name so that each snapshot is aggregated as a separate dataset.
_MONTH = date_key(pattern="%Y%m")
_CUMULATIVE_MONTHLY_PINGS = f"""(
    SELECT pings.* REPLACE (dataset || ' ' || month_key AS dataset)
    FROM {PINGS} AS pings
    JOIN (SELECT DISTINCT dataset, driver_id, {_MONTH} AS month_key FROM {PINGS}) USING (dataset, driver_id)
    WHERE {_MONTH} <= month_key)"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
SELECT split_part(snapshots.dataset, ' ', 1) AS dataset, driver_id,
    CAST(split_part(snapshots.dataset, ' ', 2) AS INTEGER) AS month_key, {INPUTS}
FROM {distinct_features_sql(_CUMULATIVE_MONTHLY_PINGS)} AS snapshots"""

DISTINCT_VERSUS_ROW_STATISTICS = " UNION ALL ".join(
    f"""SELECT *
    FROM (SELECT dataset, driver_id, '{reading}' AS reading, count({reading}) AS row_count, avg({reading}) AS row_mean,
              quantile_cont({reading}, 0.5) AS row_median, stddev_samp({reading}) AS row_std
          FROM {PINGS} GROUP BY ALL)
    JOIN (SELECT dataset, driver_id, count(*) AS distinct_count, avg(value) AS distinct_mean,
              quantile_cont(value, 0.5) AS distinct_median, stddev_samp(value) AS distinct_std
          FROM {distinct_values_sql(PINGS, reading)} GROUP BY ALL) USING (dataset, driver_id)"""
    for reading in ("height", "speed")
)

_AS_DOUBLES = f"""(
    SELECT dataset, driver_id, CAST(COLUMNS(* EXCLUDE (dataset, driver_id)) AS DOUBLE) FROM ({FEATURES_FINAL}))"""
_FEATURE_VALUES = (
    f"(FROM {_AS_DOUBLES} UNPIVOT INCLUDE NULLS (raw_value FOR feature IN ({INPUTS})))"
)

MINMAX_FEATURES = f"""
SELECT *, min(raw_value) OVER same AS low, max(raw_value) OVER same AS high,
    (raw_value - low) / nullif(high - low, 0) AS scaled
FROM {_FEATURE_VALUES} WINDOW same AS (PARTITION BY feature)"""

MINMAX_SAVED_BOUNDS = f"""
SELECT driver_id, feature, raw_value, min(raw_value) FILTER (dataset = 'train') OVER same AS low,
    max(raw_value) FILTER (dataset = 'train') OVER same AS high, (raw_value - low) / nullif(high - low, 0) AS scaled
FROM {_FEATURE_VALUES} WINDOW same AS (PARTITION BY feature) QUALIFY dataset = 'test'"""

FEATURE_CORRELATIONS = f"""
WITH variables AS MATERIALIZED (
    SELECT driver_id, feature AS name, raw_value AS value
    FROM {_FEATURE_VALUES} JOIN {LABELS} USING (dataset, driver_id)
    UNION ALL SELECT driver_id, 'y', y FROM {LABELS}),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, a.value + 0 * b.value AS a, b.value + 0 * a.value AS b
    FROM variables AS a JOIN variables AS b ON a.driver_id = b.driver_id AND a.name < b.name)
SELECT name_a, name_b, count(a) AS drivers,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs GROUP BY name_a, name_b"""

_TRAIN_TEST_AGGREGATES = ", ".join(
    f"""count(raw_value) FILTER (dataset = '{dataset}') AS {dataset}_drivers,
    count(*) FILTER (dataset = '{dataset}' AND raw_value IS NULL) AS {dataset}_missing,
    avg(raw_value) FILTER (dataset = '{dataset}') AS {dataset}_mean,
    quantile_cont(raw_value, 0.5) FILTER (dataset = '{dataset}') AS {dataset}_median,
    stddev_samp(raw_value) FILTER (dataset = '{dataset}') AS {dataset}_std"""
    for dataset in ("train", "test")
)

TRAIN_TEST_DRIFT = f"""
SELECT feature, {_TRAIN_TEST_AGGREGATES}, (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM {_FEATURE_VALUES} GROUP BY feature"""
