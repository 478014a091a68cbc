"""Reference SQL for the queries in :mod:`fleetgrain.plans.driving`."""

from fleetgrain.plans.common_sql import (
    DRIVEN_KM,
    DRIVEN_S,
    DEDUPED_PINGS,
    DEDUPED_STEPS,
    PINGS,
    date_key,
    haversine_km,
    points,
    with_lag_columns,
)
from fleetgrain.plans.features_sql import row_features_sql, time_features_sql

_HAS_POSITION = "(longitude IS NOT NULL AND latitude IS NOT NULL)"
_DRIVER_TIME_WINDOW = "PARTITION BY dataset, driver_id ORDER BY epoch_s"

DAY_STEPS = with_lag_columns(
    f"(SELECT *, {date_key()} AS date_key FROM {PINGS})",
    within="dataset, driver_id, date_key",
)
TRIP_PINGS = f"""(
    SELECT *, count(*) FILTER (gap_s IS NULL OR gap_s >= 1200) OVER ({_DRIVER_TIME_WINDOW}) AS trip_no FROM {DEDUPED_STEPS})"""

PLANAR_STEPS = f"""
SELECT dataset, driver_id, point_no, seq, epoch_s, coalesce(gap_s, 0) AS gap_s, difflon, difflat, step
FROM {points(PINGS)}"""

HAVERSINE_STEPS = f"""
SELECT dataset, seq, driver_id, date_key, epoch_s, prev_seq, {haversine_km()} AS step_km, step_km * 1000 AS step_m
FROM {DAY_STEPS}"""

DAILY_HAVERSINE_DISTANCE = f"""
SELECT dataset, driver_id, date_key, count(*) AS pings, coalesce(sum(step_km), 0) AS km
FROM ({HAVERSINE_STEPS}) GROUP BY ALL"""

TOTAL_HAVERSINE_DISTANCE = f"""
SELECT dataset, driver_id, count(*) AS active_days, sum(km) AS total_km, max(km) AS longest_day_km
FROM ({DAILY_HAVERSINE_DISTANCE}) GROUP BY ALL"""

DISTANCE_BREAKDOWN = f"""
SELECT dataset, driver_id, sum(step) AS dis,
    sum(if(cause = 'missing', step, 0)) AS dis_missing, sum(if(cause = 'same time', step, 0)) AS dis_same_time,
    sum(if(cause = 'break', step, 0)) AS dis_breaks, sum(if(cause = 'driving', step, 0)) AS dis_driving
FROM (SELECT *, CASE WHEN longitude + latitude + prev_lon + prev_lat IS NULL THEN 'missing'
                     WHEN gap_s = 0 THEN 'same time' WHEN gap_s >= 1200 THEN 'break' ELSE 'driving' END AS cause
      FROM {points(PINGS)})
GROUP BY ALL"""

POSITION_JUMPS = f"""
SELECT dataset, driver_id, epoch_s, seq, longitude, latitude, gap_s, {haversine_km()} AS step_km,
    3600 * step_km / gap_s AS implied_kmh
FROM {with_lag_columns(f"(FROM {DEDUPED_PINGS} WHERE {_HAS_POSITION})")} WHERE implied_kmh > 300"""

FILL_MISSING_POSITIONS = f"""
WITH fixes AS (
    SELECT dataset, driver_id, epoch_s AS fix_s, longitude AS lon, latitude AS lat FROM {DEDUPED_PINGS} WHERE {_HAS_POSITION})
SELECT gaps.dataset, gaps.driver_id, epoch_s,
    if(epoch_s - earlier.fix_s < 1200, earlier.fix_s, NULL) AS before_s,
    if(later.fix_s - epoch_s < 1200, later.fix_s, NULL) AS after_s,
    before_s IS NOT NULL AND after_s IS NOT NULL AS is_filled,
    coalesce(longitude, earlier.lon + (later.lon - earlier.lon) * (epoch_s - before_s) / (after_s - before_s))
        AS longitude,
    coalesce(latitude, earlier.lat + (later.lat - earlier.lat) * (epoch_s - before_s) / (after_s - before_s))
        AS latitude
FROM (FROM {DEDUPED_PINGS} WHERE NOT {_HAS_POSITION}) AS gaps
ASOF LEFT JOIN fixes AS earlier
    ON gaps.dataset = earlier.dataset AND gaps.driver_id = earlier.driver_id AND epoch_s > earlier.fix_s
ASOF LEFT JOIN fixes AS later
    ON gaps.dataset = later.dataset AND gaps.driver_id = later.driver_id AND epoch_s < later.fix_s"""

DRIVING_TIME = f"SELECT * FROM {time_features_sql(PINGS)}"

TRIP_DRIVING_TIME = f"""
SELECT dataset, driver_id, coalesce(trip_id, 0) AS trip_id, count(*) AS pings, min(epoch_s) AS start_s,
    max(epoch_s) AS end_s, sum({DRIVEN_S}) / 60 AS driving_minutes
FROM {DEDUPED_STEPS} GROUP BY 1, 2, 3"""

GAP_TRIPS = f"""
SELECT dataset, driver_id, trip_no, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS pings,
    (end_s - start_s) / 60 AS driving_minutes, sum({DRIVEN_KM}) AS km, max(speed) AS sp_max
FROM {TRIP_PINGS} GROUP BY 1, 2, 3"""

TRIP_ID_AUDIT = f"""
SELECT dataset, driver_id, max(trip_id) AS trip_max, count(DISTINCT trip_id) AS reported_trips,
    1 + count(*) FILTER (gap_s >= 1200) AS gap_trips,
    count(*) FILTER (gap_s < 1200 AND trip_id <> prev_trip) AS false_splits,
    count(*) FILTER (gap_s >= 1200 AND trip_id = prev_trip) AS missed_splits
FROM {DEDUPED_STEPS} GROUP BY 1, 2"""

GAP_CUTOFF_SWEEP = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (gap_s >= cutoff_s)
        OVER (PARTITION BY dataset, driver_id, cutoff_s ORDER BY epoch_s) AS trip
    FROM (SELECT *, unnest([20, 120, 300, 600, 1200, 1800, 3600]) AS cutoff_s FROM {DEDUPED_STEPS}))
SELECT dataset, cutoff_s, count(*) AS trips, count(*) FILTER (pings = 1) AS lone_pings, sum(length) AS driving_minutes,
    quantile_cont(length, 0.5) AS median_minutes, max(length) AS longest_minutes
FROM (SELECT dataset, cutoff_s, count(*) AS pings, (max(epoch_s) - min(epoch_s)) / 60 AS length
      FROM numbered GROUP BY dataset, cutoff_s, driver_id, trip)
GROUP BY ALL"""

CALL_RATIOS = f"""
SELECT dataset, driver_id, call0, call1, coalesce(own.call_ratio_0, avg(own.call_ratio_0) OVER ()) AS call_ratio_0,
    coalesce(own.call_ratio_1, avg(own.call_ratio_1) OVER ()) AS call_ratio_1, call0 + call1 = 0 AS is_imputed
FROM {row_features_sql(DEDUPED_PINGS)} AS own"""

CALL_EPISODES = f"""
SELECT dataset, driver_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS pings,
    max(speed) FILTER (speed >= 0) AS sp_max, avg(speed) FILTER (speed >= 0) AS sp_mean
FROM (SELECT *, count(*) FILTER (gap_s >= 1200 OR coalesce(call_state, 0) <= 0) OVER ({_DRIVER_TIME_WINDOW}) AS episode
      FROM {DEDUPED_STEPS})
WHERE call_state > 0 GROUP BY dataset, driver_id, episode"""

MANOEUVRE_FEATURES = f"""
SELECT dataset, driver_id, count(*) FILTER (gap_s < 1200) AS pairs,
    max(greatest(speed - prev_speed, 0) / gap_s) FILTER (has_speeds) AS max_acceleration,
    max(greatest(prev_speed - speed, 0) / gap_s) FILTER (has_speeds) AS max_braking,
    avg(least(turn, 360 - turn)) FILTER (gap_s < 1200 AND direction >= 0 AND prev_direction >= 0) AS mean_turn,
    sum(greatest(height - prev_height, 0)) FILTER (gap_s < 1200 AND height + prev_height IS NOT NULL) AS climb
FROM (SELECT *, gap_s < 1200 AND speed >= 0 AND prev_speed >= 0 AS has_speeds,
          abs(direction - prev_direction) % 360 AS turn
      FROM {DEDUPED_STEPS})
GROUP BY ALL"""

HOURLY_DRIVING_PROFILE = f"""
SELECT dataset, driver_id, hour_of_day, pings, driving_minutes,
    driving_minutes / nullif(sum(driving_minutes) OVER (PARTITION BY dataset, driver_id), 0) AS time_share, sp_mean
FROM (SELECT dataset, driver_id, {date_key(pattern="%H")} AS hour_of_day, count(*) AS pings,
          sum({DRIVEN_S}) / 60 AS driving_minutes, avg(speed) FILTER (speed >= 0) AS sp_mean
      FROM {DEDUPED_STEPS} GROUP BY 1, 2, 3)"""

ROLLING_WEEK_EXPOSURE = f"""
SELECT dataset, driver_id, date_key, day_minutes, day_km, sum(day_minutes) OVER trailing_week AS week_minutes,
    sum(day_km) OVER trailing_week AS week_km, CAST(count(*) OVER trailing_week AS INTEGER) AS week_days
FROM (SELECT dataset, driver_id, {date_key()} AS date_key, floor(epoch_s / 86400) AS day_no,
          sum({DRIVEN_S}) / 60 AS day_minutes, sum({DRIVEN_KM}) AS day_km
      FROM {DEDUPED_STEPS} GROUP BY 1, 2, 3, 4)
WINDOW trailing_week AS (PARTITION BY dataset, driver_id ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""
