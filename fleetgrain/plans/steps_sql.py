"""Plain SQL for the queries in :mod:`fleetgrain.plans.steps`."""

from fleetgrain.operators.features import FINAL
from fleetgrain.operators.readings import PREFIXES
from fleetgrain.plans.common_sql import (
    ALL_ROWS,
    DRIVEN_S,
    DEDUPED_STEPS,
    LABELS,
    PINGS,
    points,
)
from fleetgrain.plans.driving_sql import DAY_STEPS, DRIVING_TIME, HAVERSINE_STEPS
from fleetgrain.plans.features_sql import (
    FEATURES_EXPLORE,
    FEATURES_FINAL,
    FIRST_IN_FILE,
    MINMAX_FEATURES,
    distinct_values_sql,
)
from fleetgrain.plans.pings_sql import PING_TIME_PARTS, UNION_WITH_OFFSET_KEYS
from fleetgrain.plans.targets_sql import BOXCOX_TARGETS, FLOORED
from fleetgrain.schema import PING_FIELDS, READING_COLUMNS


def _select_per_ping(columns: str, source: str) -> str:
    return f"SELECT dataset, driver_id, seq, epoch_s, {columns} FROM ({source})"


def _select_per_driver(columns: str, source: str) -> str:
    return f"SELECT dataset, driver_id, {columns} FROM ({source})"


_UTC_TIME_PARTS = f"FROM ({PING_TIME_PARTS}) WHERE zone_name = 'UTC'"
_HEADER_NAMES = ", ".join(f'{field.name} AS "{field.header}"' for field in PING_FIELDS)

UNION_DATASETS = f"SELECT * FROM {ALL_ROWS}"
UNDER_HEADER_NAMES = f"SELECT dataset, seq, {_HEADER_NAMES} FROM {PINGS}"
KNOWN_CALL_STATES = _select_per_ping(
    "call_state, call_state > 0 AS is_on_call", f"FROM {PINGS} WHERE call_state >= 0"
)
ZERO_FILLED_PINGS = _select_per_ping(
    ", ".join(f"coalesce({name}, 0) AS {name}" for name in READING_COLUMNS), PINGS
)
OFFSET_KEYS = f"SELECT DISTINCT dataset, driver_id, combined_id, id_offset FROM ({UNION_WITH_OFFSET_KEYS})"
RESTORED_KEYS = (
    f"SELECT dataset, driver_id, count(*) AS pings FROM {PINGS} GROUP BY ALL"
)
FIRST_PINGS = f"SELECT * FROM {FIRST_IN_FILE}"

MINUTE_KEYS = _select_per_ping("minute_key", _UTC_TIME_PARTS)
DATE_KEYS = _select_per_ping("date_key", _UTC_TIME_PARTS)
HOURS_OF_DAY = _select_per_ping("hour_of_day", _UTC_TIME_PARTS)
MINUTES_OF_HOUR = _select_per_ping("minute_of_hour", _UTC_TIME_PARTS)

ORDERED_TRACKS = _select_per_ping("point_no", DEDUPED_STEPS)
TIME_GAPS = _select_per_ping("coalesce(gap_s, 0) AS gap_s", DEDUPED_STEPS)
GAP_MINUTES = _select_per_ping("gap_s, gap_s / 60 AS gap_minutes", TIME_GAPS)
DRIVEN_GAPS = _select_per_ping(f"gap_s, {DRIVEN_S} AS driven_s", TIME_GAPS)
COORDINATE_DELTAS = _select_per_ping("difflon, difflat", points(PINGS))
STEP_DEGREES = _select_per_ping("step", points(PINGS))
PREVIOUS_POINTS_IN_DAY = _select_per_ping(
    "longitude, latitude, prev_seq, prev_lon AS prev_longitude, prev_lat AS prev_latitude",
    DAY_STEPS,
)
STEP_KILOMETRES = _select_per_ping("step_km", HAVERSINE_STEPS)
STEP_METRES = _select_per_ping("step_m", HAVERSINE_STEPS)

ROW_SUMMARIES = f"""
SELECT dataset, driver_id, max(trip_id) AS trip_max, max(longitude) AS lon_max, min(longitude) AS lon_min,
    max(latitude) AS lat_max, min(latitude) AS lat_min, max(height) AS heg_max, min(height) AS heg_min,
    sum(height) AS heg_sum, count(height) AS heg_count, max(speed) AS sp_max, sum(speed) AS sp_sum,
    count(speed) AS sp_count, count(*) FILTER (call_state = 0) AS call0, count(*) FILTER (call_state > 0) AS call1
FROM {PINGS} GROUP BY ALL"""
MAXIMA = _select_per_driver("lon_max, lat_max, heg_max, sp_max", FEATURES_EXPLORE)
MINIMA = _select_per_driver("lon_min, lat_min, heg_min", FEATURES_EXPLORE)
ROW_MEANS = _select_per_driver("heg_mean, sp_mean", FEATURES_EXPLORE)
CALL_COUNTS = _select_per_driver("call0, call1", FEATURES_EXPLORE)
ACTIVITY_RANGES = _select_per_driver("lon, lat, heg", FEATURES_EXPLORE)
ACTIVITY_VOLUME = _select_per_driver("vol", FEATURES_EXPLORE)

DISTINCT_READINGS = " UNION ALL ".join(
    _select_per_driver(
        f"'{reading}' AS reading, value",
        f"FROM {distinct_values_sql(PINGS, reading)} WHERE value IS NOT NULL",
    )
    for reading in PREFIXES
)
DISTINCT_MEANS = _select_per_driver("heg_mean, sp_mean", FEATURES_FINAL)
DISTINCT_MEDIANS = _select_per_driver("lon_50, lat_50, heg_50, sp_50", FEATURES_FINAL)
DISTINCT_DEVIATIONS = _select_per_driver(
    "lon_std, lat_std, heg_std, sp_std", FEATURES_FINAL
)

LARGEST_TRIP_ID = _select_per_driver("trip_max", DRIVING_TIME)
PATH_LENGTH = _select_per_driver("dis", FEATURES_FINAL)
DISTANCE_PER_TRIP = _select_per_driver("dis, trip_max, avg_dis", FEATURES_FINAL)
TIME_PER_TRIP = _select_per_driver("dri_time, trip_max, ave_dri_time", DRIVING_TIME)
LONGEST_TRIP_TIME = _select_per_driver("dri_time_trip_max", DRIVING_TIME)

JOINED_FEATURE_BLOCKS = f"""
SELECT * FROM ({FEATURES_EXPLORE})
LEFT JOIN ({_select_per_driver("dis, dri_time", FEATURES_FINAL)}) USING (dataset, driver_id)"""
FEATURE_BOUNDS = f"""
SELECT DISTINCT list_position({list(FINAL.inputs)}, feature) AS place, feature, low, high FROM ({MINMAX_FEATURES})"""
FEATURES_WITH_LABELS = (
    f"SELECT * FROM ({FEATURES_FINAL}) LEFT JOIN {LABELS} USING (dataset, driver_id)"
)
DRIVER_USES = _select_per_driver(
    "y, CASE WHEN dataset = 'test' THEN 'score' WHEN y IS NULL THEN 'left_out' ELSE 'train' END AS used_to",
    FEATURES_WITH_LABELS,
)
FLOORED_LABELS = f"SELECT * FROM {FLOORED}"
BOXCOX_LABELS = f"SELECT driver_id, y, y_boxcox FROM ({BOXCOX_TARGETS})"
