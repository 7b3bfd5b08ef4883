"""The price feature queries in DuckDB SQL."""

from linepack.plans import common_sql as sql
from linepack.plans.fuel_sql import DAILY_ENERGY
from linepack.plans.outlook_sql import WEIGHTED_INDEX
from linepack.plans.storage_sql import PAGE_LEVELS

QUOTES = sql.latest_revisions("hub_prices", "hub_id,", "price")
_DENSE_QUOTES = (
    f"{sql.date_spine(QUOTES, 'hub_id,')} LEFT JOIN {QUOTES} USING (hub_id, date)"
)
_WINDOW = "WINDOW w AS (PARTITION BY hub_id ORDER BY date)"


def _outlook_index(product: str) -> str:
    return f"""(SELECT date, index_value AS outlook_{product}_idx FROM ({WEIGHTED_INDEX})
                WHERE product = '{product}')"""


PRICE_FEATURES = f"""
WITH inputs AS (
    SELECT hub_id, date, coalesce(price, 0) AS price,
           {sql.fill_columns("wind_mwh", "solar_mwh", "gas_mwh", "level_pct")},
           {sql.fill_columns("outlook_610_idx", "outlook_814_idx")}
    FROM {_DENSE_QUOTES}
    LEFT JOIN ({DAILY_ENERGY}) USING (date)
    LEFT JOIN (SELECT date, avg(level_pct) AS level_pct FROM ({PAGE_LEVELS})
               WHERE area_code = 'ALL' GROUP BY ALL) USING (date)
    LEFT JOIN {_outlook_index("610")} USING (date)
    LEFT JOIN {_outlook_index("814")} USING (date)
    {_WINDOW})
SELECT *, {sql.CALENDAR_COLUMNS}, {sql.lags_and_means("price", 1, 7, 14)}, {sql.lead_targets("price")}
FROM inputs {_WINDOW} QUALIFY target_t30 IS NOT NULL"""

FORWARD_FILLED_PRICE_FEATURES = f"""
SELECT *, {sql.lags_and_means("price", 1, 7, 14)}, {sql.lead_targets("price")}
FROM (SELECT hub_id, date, {sql.forward_fill("price")} AS price, price IS NULL AS is_carried
      FROM {_DENSE_QUOTES} {_WINDOW})
WHERE price IS NOT NULL {_WINDOW} QUALIFY target_t30 IS NOT NULL"""
