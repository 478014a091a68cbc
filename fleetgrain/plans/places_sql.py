"""Plain SQL for the queries in :mod:`fleetgrain.plans.places`."""

from fleetgrain.plans.common_sql import DEDUPED_PINGS, LABELS, VALID_POSITION
from fleetgrain.plans.driving_sql import TRIP_PINGS


def _with_grid_cells(pings: str, cells_per_degree: int) -> str:
    return f"""(
        SELECT *, CAST(floor(longitude * {cells_per_degree}) AS INTEGER) AS cell_x,
            CAST(floor(latitude * {cells_per_degree}) AS INTEGER) AS cell_y
        FROM {pings} WHERE {VALID_POSITION})"""


AREA_EXPOSURE = f"""
SELECT cell_x, cell_y, count(*) AS pings, count(DISTINCT row(dataset, driver_id)) AS drivers,
    count(*) FILTER (call_state > 0) AS call_pings, avg(speed) FILTER (speed >= 0) AS sp_mean
FROM {_with_grid_cells(DEDUPED_PINGS, 10)} GROUP BY ALL"""

HOME_AREA_LABEL_RATE = f"""
WITH homes AS (
    SELECT dataset, driver_id, cell_x, cell_y, count(*) AS home_pings
    FROM {_with_grid_cells(DEDUPED_PINGS, 10)} GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY dataset, driver_id ORDER BY home_pings DESC, cell_x, cell_y) = 1)
SELECT homes.*, count(y) OVER others AS peers, avg(y) OVER others AS peer_mean_y
FROM homes LEFT JOIN {LABELS} USING (dataset, driver_id)
WINDOW others AS (
    PARTITION BY cell_x, cell_y ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

_TRIP_ENDPOINTS = f"""(
    FROM {TRIP_PINGS} WINDOW trip AS (PARTITION BY dataset, driver_id, trip_no)
    QUALIFY epoch_s IN (min(epoch_s) OVER trip, max(epoch_s) OVER trip))"""

STOP_AREAS = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT cell_x, cell_y, count(*) AS stops FROM {_with_grid_cells(_TRIP_ENDPOINTS, 100)} GROUP BY ALL HAVING count(*) >= 3),
reaches(cell_x, cell_y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] FROM busy
    UNION
    SELECT busy.cell_x, busy.cell_y, origin
    FROM reaches JOIN busy ON busy.cell_x BETWEEN reaches.cell_x - 1 AND reaches.cell_x + 1
        AND busy.cell_y BETWEEN reaches.cell_y - 1 AND reaches.cell_y + 1)
SELECT cell_x, cell_y, stops, area[1] AS area_x, area[2] AS area_y, count(*) OVER (PARTITION BY area) AS area_cells,
    CAST(sum(stops) OVER (PARTITION BY area) AS BIGINT) AS area_stops
FROM busy JOIN (SELECT cell_x, cell_y, min(origin) AS area FROM reaches GROUP BY ALL) USING (cell_x, cell_y)"""
