"""The series queries in DuckDB SQL."""

from linepack.plans.common_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    TIMEZONE_PATTERN,
    parse_iso_date,
    json_object,
    parse_number,
)

_PERIOD = rf"""CASE
    WHEN regexp_full_match(period, '{DATE_PATTERN}({TIME_PATTERN})?{TIMEZONE_PATTERN}?') THEN TRY_CAST(period[:10] AS DATE)
    WHEN regexp_full_match(period, '\d\d\d\d-\d\d') THEN TRY_CAST(period || '-01' AS DATE)
    WHEN regexp_full_match(period, '\d\d\d\d') THEN TRY_CAST(period || '-01-01' AS DATE)
    WHEN regexp_full_match(period, '\d\d\d\d-Q[1-4]')
    THEN make_date(period[:4]::INT, period[7]::INT * 3 - 2, 1) END"""

_RECORDS = f"""(
SELECT * EXCLUDE (text), {_PERIOD} AS date, {parse_number("text")} AS value
FROM (SELECT * EXCLUDE (record), record ->> 'period' AS period, record ->> 'value' AS text
      FROM (SELECT response_id, route, series_code, frequency,
                   unnest(items) AS record, generate_subscripts(items, 1) AS place
            FROM (SELECT *, json_extract({json_object("body")}, '$.response.data[*]') AS items
                  FROM series_responses))))"""

_ACCEPTED = f"""(
SELECT * FROM {_RECORDS}
QUALIFY bool_and(date IS NOT NULL) OVER (PARTITION BY response_id) AND date >= DATE '2017-01-01')"""

_PRICES = f"""(
SELECT *, value AS price FROM {_RECORDS}
WHERE route = 'gas/prices' AND frequency = 'daily'
  AND {parse_iso_date("period")} >= DATE '2017-01-01' AND value IS NOT NULL)"""

DAILY_PRICES = f"SELECT response_id, series_code, date, price FROM {_PRICES}"

LATEST_PRICES = f"""
SELECT series_code, date, last(price ORDER BY response_id, place) AS price
FROM {_PRICES} GROUP BY ALL"""

SERIES_VALUES = (
    f"SELECT response_id, route, series_code, frequency, date, value FROM {_ACCEPTED}"
)

CURRENT_VALUES = f"""
SELECT route, series_code, frequency, date, value, response_id FROM {_ACCEPTED}
QUALIFY row_number() OVER (PARTITION BY route, series_code, frequency, date
                           ORDER BY response_id DESC, place DESC) = 1"""

FEEDGAS_EXTRACT = f"""
SELECT series_code, date, value FROM ({CURRENT_VALUES})
WHERE route = 'gas/feedgas' AND frequency = 'daily' AND date <= DATE '2018-12-31'"""

REVISIONS = f"""
WITH published AS (
    SELECT * FROM {_ACCEPTED}
    QUALIFY row_number() OVER (PARTITION BY response_id, date ORDER BY place DESC) = 1),
compared AS (
    SELECT *, lag(response_id) OVER w AS previous_response_id, lag(value) OVER w AS old_value
    FROM published
    WINDOW w AS (PARTITION BY route, series_code, frequency, date ORDER BY response_id))
SELECT route, series_code, frequency, date, (row_number() OVER w)::INT AS revision_no,
       previous_response_id, response_id, old_value, value AS new_value
FROM compared WHERE previous_response_id IS NOT NULL AND old_value IS DISTINCT FROM value
WINDOW w AS (PARTITION BY route, series_code, frequency, date ORDER BY response_id)"""

RESPONSE_STATUS = f"""
SELECT response_id,
       CASE WHEN {json_object("body")} IS NULL THEN 'unreadable'
            WHEN total IS NULL THEN 'no_records'
            WHEN dated < total THEN 'bad_period' ELSE 'ok' END AS status,
       coalesce(total, 0) AS records, coalesce(total - dated, 0) AS bad_periods,
       coalesce(total - valued, 0) AS null_values, first_date, last_date
FROM series_responses LEFT JOIN (
    SELECT response_id, count(*) AS total, count(date) AS dated, count(value) AS valued,
           min(date) AS first_date, max(date) AS last_date
    FROM {_RECORDS} GROUP BY ALL) USING (response_id)"""
