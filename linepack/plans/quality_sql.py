"""The data-quality queries in DuckDB SQL."""

from linepack.plans.common_sql import date_spine, finite
from linepack.plans.flow_features_sql import ALIGNED_INPUTS, FLOWS, INPUT_COLUMNS
from linepack.plans.price_features_sql import QUOTES


def _duplicates_query(table: str, key: str, *measures: str) -> str:
    return f"""
        SELECT '{table}' AS source, {key}::BIGINT AS series_id, obs_date AS date,
               count(*) AS row_count, max(row_id) AS kept_row_id,
               count(DISTINCT [{", ".join(map(finite, measures))}]) > 1 AS is_conflict
        FROM {table} WHERE obs_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


DUPLICATE_DATES = f"""
{_duplicates_query("hub_prices", "hub_id", "price")}
UNION ALL {_duplicates_query("terminal_flows", "terminal_id", "feedgas_bcf_d", "exports_bcf_d")}
UNION ALL {_duplicates_query("terminal_outages", "terminal_id", "outage_flag", "outage_pct")}
UNION ALL {_duplicates_query("weather_daily", "NULL", "hdd", "cdd", "temp_f")}"""


def _coverage_query(table: str, daily_query: str, key: str, value_column: str) -> str:
    return f"""
        SELECT '{table}' AS source, {key} AS series_id, min(date) AS first_date,
               max(date) AS last_date, count(*) AS calendar_days, count(reported) AS reported_days,
               count({value_column}) AS valued_days, max(gap) AS longest_gap,
               greatest(count(*) - 30, 0) AS feature_rows
        FROM (SELECT *, count(*) FILTER ({value_column} IS NULL) OVER (PARTITION BY {key}, run) AS gap
              FROM (SELECT *, daily.date AS reported,
                           count({value_column}) OVER (PARTITION BY {key} ORDER BY date) AS run
                    FROM {date_spine(daily_query, key + ",")} LEFT JOIN {daily_query} daily USING ({key}, date)))
        GROUP BY ALL"""


COVERAGE = f"""
{_coverage_query("hub_prices", QUOTES, "hub_id", "price")}
UNION ALL {_coverage_query("terminal_flows", FLOWS, "terminal_id", "feedgas_bcf_d")}"""

FILL_SOURCES = f"""
WITH cells AS (
    SELECT terminal_id, date, unnest({list(INPUT_COLUMNS)}) AS feature,
           unnest([{", ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS)}]) AS observed
    FROM {ALIGNED_INPUTS}),
traced AS (
    SELECT *, max(date) FILTER (observed) OVER (w ORDER BY date) AS origin,
           bool_or(observed) OVER w AS has_value
    FROM cells WINDOW w AS (PARTITION BY terminal_id, feature))
SELECT terminal_id, feature, count(*) FILTER (observed) AS observed_days,
       count(*) FILTER (origin < date) AS carried_days,
       count(*) FILTER (origin IS NULL AND has_value) AS backfilled_days,
       count(*) FILTER (NOT has_value) AS zeroed_days,
       coalesce(max(date - origin), 0) AS longest_carry
FROM traced GROUP BY ALL"""
