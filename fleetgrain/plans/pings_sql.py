"""Plain SQL for the queries in :mod:`fleetgrain.plans.pings`."""

from fleetgrain.plans.common_sql import (
    ALL_ROWS,
    DEDUPED_PINGS,
    MESSAGES,
    PINGS,
    READINGS,
    VALID_POSITION,
    date_key,
)
from fleetgrain.schema import FIELDS_BY_DATASET

_RUNNING_MAX_EPOCH = """max(epoch_s) OVER (
    PARTITION BY dataset, driver_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{field.name}' AS column_name, count(*) AS n_rows,
        count({field.name}) AS non_null,
        CAST(min({field.name}) AS DOUBLE) AS min_value, CAST(max({field.name}) AS DOUBLE) AS max_value
    FROM {ALL_ROWS} WHERE dataset = '{dataset}'"""
    for dataset, fields in FIELDS_BY_DATASET.items()
    for field in fields
)

HEAD_ROWS = f"""
SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY seq) AS INTEGER) AS place,
    seq, driver_id, epoch_s, {READINGS}, y
FROM {ALL_ROWS} QUALIFY place <= 5"""

DEDUP_PINGS = (
    f"SELECT dataset, driver_id, epoch_s, seq, {READINGS}, y FROM {DEDUPED_PINGS}"
)

DUPLICATE_PING_CONFLICTS = f"""
SELECT dataset, driver_id, epoch_s, count(*) AS copies, min(seq) AS kept_seq, max(seq) AS last_seq,
    count(DISTINCT row({READINGS})) AS versions, count(DISTINCT row(longitude, latitude)) AS positions,
    count(DISTINCT row(trip_id)) AS trip_ids
FROM {PINGS} GROUP BY ALL HAVING count(*) > 1"""

PING_QUALITY_BY_DRIVER = f"""
SELECT dataset, driver_id, count(*) AS pings, count(*) FILTER (epoch_s IS NULL) AS no_time,
    count(*) FILTER (longitude IS NULL OR latitude IS NULL) AS no_position,
    count(*) FILTER (longitude IS NOT NULL AND latitude IS NOT NULL AND NOT {VALID_POSITION}) AS bad_position,
    count(*) FILTER (height IS NULL) AS no_height, count(*) FILTER (speed IS NULL) AS no_speed,
    count(*) FILTER (copy_no > 1 AND epoch_s IS NOT NULL) AS repeated,
    count(*) FILTER (epoch_s < latest_s) AS out_of_order
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, driver_id, epoch_s ORDER BY seq) AS copy_no,
          {_RUNNING_MAX_EPOCH} AS latest_s
      FROM {ALL_ROWS} WHERE driver_id IS NOT NULL)
GROUP BY ALL"""

UNION_WITH_OFFSET_KEYS = f"""
SELECT dataset, seq, driver_id + id_offset AS combined_id, id_offset, driver_id, epoch_s, {READINGS}, y
FROM (SELECT *, CASE WHEN dataset = 'train' THEN 0
                ELSE coalesce(max(driver_id) FILTER (dataset = 'train') OVER (), 0) + 10 END AS id_offset
      FROM {PINGS})"""

PING_TIME_PARTS = f"""
SELECT dataset, seq, zone_name, driver_id, epoch_s,
    CAST(strftime(moment, '%Y%m%d%H%M') AS BIGINT) AS minute_key,
    CAST(strftime(moment, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(hour(moment) AS INTEGER) AS hour_of_day, CAST(minute(moment) AS INTEGER) AS minute_of_hour
FROM (SELECT *, timezone(zone_name, to_timestamp(epoch_s)) AS moment
      FROM (SELECT *, unnest(['UTC', 'Asia/Shanghai']) AS zone_name FROM {PINGS}))"""

FEED_LATENESS_REPORT = f"""
SELECT dataset, {date_key("received_s")} AS date_key, count(*) AS messages, count(*) FILTER (delay_s < 0) AS early,
    count(*) FILTER (delay_s > 3600) AS over_hour, count(*) FILTER (delay_s > 86400) AS over_day,
    count(*) FILTER (epoch_s < latest_s) AS out_of_order,
    quantile_cont(delay_s, 0.5) AS median_delay_s, max(delay_s) AS max_delay_s
FROM (SELECT *, received_s - epoch_s AS delay_s, {_RUNNING_MAX_EPOCH} AS latest_s FROM {MESSAGES})
GROUP BY ALL"""
