"""Shared fragments for the reference SQL. Each table expression is a parenthesised subquery."""


def nullify_non_finite_sql(*columns: str) -> str:
    """Build a ``REPLACE`` list that converts NaN and infinity to null in the given columns."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def date_key(epoch_s: str = "epoch_s", pattern: str = "%Y%m%d") -> str:
    """Build an expression that converts Unix seconds to an integer UTC date key."""
    return (
        f"CAST(strftime(make_timestamp({epoch_s} * 1000000), '{pattern}') AS INTEGER)"
    )


def haversine_km(lon: str = "prev_lon", lat: str = "prev_lat") -> str:
    """Build an expression for the great-circle distance in km from ``(lon, lat)`` to the current row's position."""
    haversine = (
        f"(pow(sin((radians(latitude) - radians({lat})) / 2), 2) + cos(radians({lat})) * cos(radians(latitude))"
        f" * pow(sin((radians(longitude) - radians({lon})) / 2), 2))"
    )
    return f"(2 * 6371 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 WHEN {haversine} < 0 THEN 0 ELSE {haversine} END)))"


def deduplicate_sql(pings: str, columns: str = "epoch_s") -> str:
    """Build a subquery that deduplicates each driver's rows on ``columns``, keeping the first in file order."""
    return f"(FROM {pings} QUALIFY row_number() OVER (PARTITION BY dataset, driver_id, {columns} ORDER BY seq) = 1)"


def with_lag_columns(
    pings: str, order_by: str = "epoch_s, seq", within: str = "dataset, driver_id"
) -> str:
    """Build a subquery that adds ``gap_s``, ``point_no`` and the previous row's readings."""
    return f"""(
        SELECT *, epoch_s - lag(epoch_s) OVER track AS gap_s, lag(seq) OVER track AS prev_seq,
            lag(longitude) OVER track AS prev_lon, lag(latitude) OVER track AS prev_lat,
            lag(trip_id) OVER track AS prev_trip, lag(call_state) OVER track AS prev_call,
            lag(speed) OVER track AS prev_speed, lag(direction) OVER track AS prev_direction,
            lag(height) OVER track AS prev_height, row_number() OVER track AS point_no
        FROM {pings} WINDOW track AS (PARTITION BY {within} ORDER BY {order_by}))"""


def points(pings: str) -> str:
    """Build a subquery of each driver's distinct points with the planar distance from the previous point."""
    return f"""(
        SELECT *,
            CASE WHEN point_no = 1 THEN 0 ELSE coalesce(longitude, 0) - coalesce(prev_lon, 0) END AS difflon,
            CASE WHEN point_no = 1 THEN 0 ELSE coalesce(latitude, 0) - coalesce(prev_lat, 0) END AS difflat,
            sqrt(difflon * difflon + difflat * difflat) AS step
        FROM {with_lag_columns(deduplicate_sql(pings, "epoch_s, longitude, latitude"))})"""


READINGS = "trip_id, longitude, latitude, direction, height, speed, call_state"
_FINITE_READINGS = nullify_non_finite_sql(
    "longitude", "latitude", "direction", "height", "speed"
)
_HAS_REQUIRED_KEYS = "driver_id IS NOT NULL AND epoch_s IS NOT NULL"

DRIVEN_S = "CASE WHEN gap_s < 1200 THEN gap_s ELSE 0 END"
DRIVEN_KM = f"coalesce(CASE WHEN gap_s < 1200 THEN {haversine_km()} END, 0)"
VALID_POSITION = "(abs(longitude) <= 180 AND abs(latitude) <= 90 AND NOT (longitude = 0 AND latitude = 0))"

ALL_ROWS = f"""(
    SELECT * REPLACE ({_FINITE_READINGS}, {nullify_non_finite_sql("y")})
    FROM (SELECT 'train' AS dataset, * FROM train_pings
          UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_pings))"""
PINGS = f"(FROM {ALL_ROWS} WHERE {_HAS_REQUIRED_KEYS})"
DEDUPED_PINGS = deduplicate_sql(PINGS)
DEDUPED_STEPS = with_lag_columns(DEDUPED_PINGS)
MESSAGES = f"""(
    SELECT DISTINCT * REPLACE ({_FINITE_READINGS}), CAST(floor(epoch(received_at)) AS BIGINT) AS received_s
    FROM ping_feed WHERE {_HAS_REQUIRED_KEYS})"""
LABELS = f"(SELECT dataset, driver_id, min(y) AS y FROM {PINGS} GROUP BY ALL HAVING count(DISTINCT y) = 1)"
