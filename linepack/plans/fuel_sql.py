"""The fuel queries in DuckDB SQL."""

from linepack.plans.common_sql import finite

READINGS = f"""(
SELECT zone_id, lower(trim(fuel, ' ')) AS fuel, hour_start::DATE AS date,
       hour(hour_start) AS hour, {finite("mw")} AS mw
FROM (SELECT DISTINCT * FROM fuel_generation) WHERE hour_start IS NOT NULL AND fuel IS NOT NULL)"""

ENERGY_BY_FUEL = f"""
sum(mw) FILTER (fuel = 'wind') AS wind_mwh, sum(mw) FILTER (fuel = 'solar') AS solar_mwh,
sum(mw) FILTER (fuel = 'gas') AS gas_mwh
FROM {READINGS} WHERE mw IS NOT NULL AND fuel IN ('wind', 'solar', 'gas')"""

DAILY_ENERGY = f"""
SELECT date, {ENERGY_BY_FUEL} AND date BETWEEN DATE '2017-01-01' AND DATE '2025-12-01'
GROUP BY ALL"""

INCOMPLETE_DAYS = f"""
SELECT zone_id, fuel, date, (24 - count(DISTINCT hour) FILTER (readings > 0))::INT AS missing_hours,
       (count(DISTINCT hour) FILTER (readings > 1))::INT AS repeated_hours, sum(mw) AS mwh
FROM (SELECT *, count(mw) OVER (PARTITION BY zone_id, fuel, date, hour) AS readings FROM {READINGS})
GROUP BY ALL HAVING missing_hours > 0 OR repeated_hours > 0"""
