"""Plain SQL for the queries in :mod:`fleetgrain.plans.streams`."""

from fleetgrain.operators.features import EXPLORE
from fleetgrain.plans.common_sql import (
    MESSAGES,
    READINGS,
    date_key,
    deduplicate_sql,
    haversine_km,
    with_lag_columns,
)
from fleetgrain.plans.deliveries_sql import CSV_SCAN
from fleetgrain.plans.features_sql import columns, row_features_sql

_DEDUPED_ON_TIME_MESSAGES = deduplicate_sql(
    f"(FROM {MESSAGES} WHERE received_s - epoch_s <= 86400)"
)
_MESSAGES_WITH_DATE_KEY = f"(SELECT *, {date_key()} AS date_key FROM {MESSAGES})"

STREAM_CSV_INGEST = CSV_SCAN
STREAM_DEDUP_PINGS = f"SELECT dataset, driver_id, epoch_s, seq, {READINGS} FROM {deduplicate_sql(MESSAGES)}"
STREAM_DRIVER_STATISTICS = (
    f"SELECT {columns(EXPLORE)} FROM {row_features_sql(MESSAGES)}"
)

STREAM_DAILY_DISTANCE = f"""
SELECT dataset, driver_id, date_key, count(*) AS pings, coalesce(sum({haversine_km()}), 0) AS km
FROM {with_lag_columns(_MESSAGES_WITH_DATE_KEY, within="dataset, driver_id, date_key")} GROUP BY 1, 2, 3"""

STREAM_GAP_TRIPS = f"""
SELECT dataset, driver_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS pings,
    (end_s - start_s) / 60 AS driving_minutes, max(speed) AS sp_max
FROM (SELECT *, count(*) FILTER (gap_s >= 1200) OVER (PARTITION BY dataset, driver_id ORDER BY epoch_s) AS trip
      FROM {with_lag_columns(_DEDUPED_ON_TIME_MESSAGES)})
GROUP BY dataset, driver_id, trip"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT dataset, CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 AS hour_start_s, count(*) AS pings,
    count(DISTINCT driver_id) AS drivers, count(*) FILTER (call_state > 0) AS call_pings,
    avg(speed) FILTER (speed >= 0) AS sp_mean, max(speed) FILTER (speed >= 0) AS sp_max
FROM {_DEDUPED_ON_TIME_MESSAGES} GROUP BY 1, 2"""
