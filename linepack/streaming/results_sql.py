"""DuckDB SQL for the expected results of the streaming jobs after processing a full table.

The vessel counts and the outlook index must match their batch queries.
"""

from linepack.plans import common_sql as sql
from linepack.plans.flow_features_sql import DENSE_FLOWS, WINDOW
from linepack.plans.fuel_sql import ENERGY_BY_FUEL
from linepack.plans.vessels_sql import DAILY_COUNTS, TIMED_EVENTS

DISTINCT_EVENTS = f"""
SELECT DISTINCT terminal_id, vessel_id, event_time, event_type FROM {TIMED_EVENTS}"""

DEPARTURE_WINDOWS = f"""
SELECT terminal_id, date, departures,
       (sum(departures) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS dep_7d,
       (sum(departures) OVER (w RANGE INTERVAL 13 DAYS PRECEDING))::BIGINT AS dep_14d
FROM ({DAILY_COUNTS}) WHERE terminal_id IS NOT NULL AND departures > 0 {WINDOW}"""

ZONE_ENERGY = f"SELECT zone_id, date, {ENERGY_BY_FUEL} GROUP BY ALL"

CURRENT_PRICES = f"""
SELECT hub_id, obs_date AS date, {sql.finite("price")} AS price, row_id, received_at
FROM hub_prices WHERE obs_date IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY hub_id, obs_date)"""

LATEST_FEATURES = f"""
SELECT *, {sql.lags_and_means("y", 1, 2, 7, 14)}
FROM (SELECT terminal_id, date, coalesce(feedgas_bcf_d, 0) AS y FROM ({DENSE_FLOWS}))
{WINDOW} QUALIFY date = max(date) OVER (PARTITION BY terminal_id)"""
