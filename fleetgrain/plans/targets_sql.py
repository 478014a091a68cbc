"""SQL equivalents of the queries in :mod:`fleetgrain.plans.targets`."""

from fleetgrain.operators.features import FINAL
from fleetgrain.plans.common_sql import (
    DRIVEN_S,
    DEDUPED_PINGS,
    DEDUPED_STEPS,
    LABELS,
    PINGS,
)
from fleetgrain.plans.features_sql import FEATURES_FINAL


def _log_likelihood(lam: str) -> str:
    return f"(({lam} - 1) * sum(ln(y_floored)) - count(*) / 2 * ln(var_pop((pow(y_floored, {lam}) - 1) / {lam})))"


FLOORED = f"(SELECT driver_id, y, CASE WHEN y <= 0 THEN 1e-5 ELSE y END AS y_floored FROM {LABELS})"

# Ternary search over [-5, 6] for the Box-Cox lambda that maximizes the log-likelihood.
_OPTIMAL_LAMBDA = f"""(
    WITH RECURSIVE floored AS MATERIALIZED (FROM {FLOORED}),
    search(step, low, high) AS (
        SELECT 0, -5e0, 6e0
        UNION ALL
        SELECT step + 1, if(rises, a, low), if(rises, high, b)
        FROM (SELECT step, low, high, a, b, {_log_likelihood("a")} < {_log_likelihood("b")} AS rises
              FROM (SELECT *, (2 * low + high) / 3 AS a, (low + 2 * high) / 3 AS b FROM search WHERE step < 60), floored
              GROUP BY step, low, high, a, b))
    SELECT (low + high) / 2 FROM search WHERE step = 60)"""
_LABELS_WITH_LAMBDA = f"(SELECT *, {_OPTIMAL_LAMBDA} AS lam FROM {FLOORED})"

DRIVER_LABELS = f"""
SELECT driver_id, CASE n_labels WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status, n_labels,
    if(n_labels = 1, y_min, NULL) AS y, y_min, y_max
FROM (SELECT driver_id, count(DISTINCT y) AS n_labels, min(y) AS y_min, max(y) AS y_max
      FROM {PINGS} WHERE dataset = 'train' GROUP BY ALL)"""

BOXCOX_LAMBDA = f"""
SELECT count(*) AS drivers, count(*) FILTER (y <= 0) AS floored, lam, {_log_likelihood("lam")} AS log_likelihood
FROM {_LABELS_WITH_LAMBDA} GROUP BY lam"""

BOXCOX_TARGETS = f"""
SELECT *, (y_boxcox - min(y_boxcox) OVER ()) / (max(y_boxcox) OVER () - min(y_boxcox) OVER ()) AS target
FROM (SELECT *, (pow(y_floored, lam) - 1) / lam AS y_boxcox FROM {_LABELS_WITH_LAMBDA})"""

MINMAX_LABEL = f"""
SELECT *, (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS target
FROM (SELECT driver_id, min(y) AS y FROM {DEDUPED_PINGS} WHERE dataset = 'train' GROUP BY ALL HAVING count(DISTINCT y) = 1)"""

_MODEL_INPUTS = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0), -1) AS {name}"
    for name in FINAL.inputs
)

DESIGN_MATRIX = f"""
SELECT dataset, driver_id, {_MODEL_INPUTS}, y, target
FROM ({FEATURES_FINAL}) LEFT JOIN (SELECT 'train' AS dataset, * FROM ({BOXCOX_TARGETS})) USING (dataset, driver_id)"""

HOLDOUT_SPLIT = f"""
SELECT driver_id, if(lot <= validation_drivers, 'validation', 'fit') AS role, y, drivers, validation_drivers
FROM (SELECT *, row_number() OVER (ORDER BY md5('42:' || driver_id)) AS lot, count(*) OVER () AS drivers,
          CAST(ceil(drivers / 5) AS BIGINT) AS validation_drivers
      FROM {LABELS})"""

CV_FOLDS = f"SELECT driver_id, CAST(ntile(5) OVER (ORDER BY driver_id) - 1 AS INTEGER) AS fold, y FROM {LABELS}"

LABEL_BY_EXPOSURE_DECILE = f"""
SELECT decile, count(*) AS drivers, count(*) FILTER (y > 0) AS positives, min(driven_s) / 60 AS min_minutes,
    max(driven_s) / 60 AS max_minutes, avg(y) AS mean_y
FROM (SELECT *, row_number() OVER (ORDER BY driven_s, driver_id) AS place,
          CAST(10 * (place - 1) // count(*) OVER () + 1 AS INTEGER) AS decile
      FROM (SELECT dataset, driver_id, sum({DRIVEN_S}) AS driven_s FROM {DEDUPED_STEPS} GROUP BY ALL)
      JOIN {LABELS} USING (dataset, driver_id))
GROUP BY decile"""
