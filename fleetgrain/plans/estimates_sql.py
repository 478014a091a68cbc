"""Reference SQL for the only exact query in :mod:`fleetgrain.plans.estimates`."""

from fleetgrain.plans.common_sql import PINGS

APPROX_HEAVY_DRIVERS = f"""
SELECT dataset, driver_id, count(*) AS pings, CAST(sum(count(*)) OVER (PARTITION BY dataset) AS BIGINT) AS dataset_pings
FROM {PINGS} GROUP BY dataset, driver_id QUALIFY pings * 1000 >= dataset_pings"""
