"""Plain SQL for the queries in :mod:`fleetgrain.plans.stores`."""

from fleetgrain.plans.common_sql import (
    DEDUPED_PINGS,
    MESSAGES,
    PINGS,
    READINGS,
    date_key,
)
from fleetgrain.plans.features_sql import INPUTS, distinct_features_sql

_HISTORY_AND_FEED = f"""(
    SELECT dataset, driver_id, epoch_s, 'history' AS origin, seq, {READINGS} FROM {PINGS}
    UNION ALL SELECT dataset, driver_id, epoch_s, 'feed', seq, {READINGS} FROM {MESSAGES})"""
_RESEQUENCED_PINGS = f"(SELECT * REPLACE (row_number() OVER (ORDER BY origin = 'feed', seq) AS seq) FROM {_HISTORY_AND_FEED})"

PING_STORE_BY_DAY = f"""
SELECT dataset, {date_key()} AS date_key, count(*) AS pings, count(DISTINCT driver_id) AS drivers,
    count(longitude + latitude) AS located_pings, min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM {DEDUPED_PINGS} GROUP BY ALL"""

MERGE_FEED_INTO_STORE = f"""
SELECT * FROM {_HISTORY_AND_FEED}
QUALIFY row_number() OVER (PARTITION BY dataset, driver_id, epoch_s ORDER BY origin = 'feed', seq) = 1"""

REFRESH_FEATURES_FROM_FEED = f"""
SELECT dataset, driver_id, status, {INPUTS}
FROM {distinct_features_sql(_RESEQUENCED_PINGS)}
JOIN (SELECT dataset, driver_id, CASE WHEN bool_and(origin = 'feed') THEN 'new'
          WHEN bool_or(origin = 'feed') THEN 'refreshed' ELSE 'untouched' END AS status
      FROM {_HISTORY_AND_FEED} GROUP BY dataset, driver_id) USING (dataset, driver_id)"""
