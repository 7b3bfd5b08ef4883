"""The vessel queries in DuckDB SQL."""

from linepack.plans.common_sql import parse_local_timestamp

TIMED_EVENTS = f"""(
SELECT *, event_time::DATE AS date,
       coalesce(upper(event_type) LIKE '%DEP%', false) AS is_departure,
       coalesce(upper(event_type) LIKE '%ARR%', false) AS is_arrival
FROM (SELECT * REPLACE ({parse_local_timestamp("event_time")} AS event_time) FROM vessel_events)
WHERE event_time IS NOT NULL)"""

_COUNT_AGGREGATES = """count(*) FILTER (is_departure) AS departures, count(*) FILTER (is_arrival) AS arrivals,
    count(DISTINCT vessel_id) AS unique_vessels"""

TYPED_EVENTS = f"""
SELECT download_id, terminal_id, vessel_id, event_time, date, is_departure, is_arrival
FROM {TIMED_EVENTS}"""

DAILY_COUNTS = (
    f"SELECT terminal_id, date, {_COUNT_AGGREGATES} FROM {TIMED_EVENTS} GROUP BY ALL"
)

NATIONAL_COUNTS = f"SELECT date, count(*) AS events, {_COUNT_AGGREGATES} FROM {TIMED_EVENTS} GROUP BY ALL"

STORED_COUNTS = f"""
SELECT terminal_id, date, {_COUNT_AGGREGATES}, max(download_id) AS last_download_id
FROM {TIMED_EVENTS} GROUP BY ALL"""

MAJORITY_TERMINALS = """
WITH placed AS (
    SELECT upper(trim(destination, ' ')) AS place, terminal_id
    FROM vessel_events WHERE place != ''),
totals AS (
    SELECT place, count(*) - count(terminal_id) AS unassigned_events,
           count(terminal_id) AS known_events
    FROM placed GROUP BY ALL),
votes AS (SELECT place, terminal_id, count(terminal_id) AS events FROM placed GROUP BY ALL)
SELECT totals.place, terminal_id, unassigned_events, known_events
FROM totals LEFT JOIN votes ON votes.place = totals.place AND 2 * events > known_events
WHERE unassigned_events > 0"""

ASSIGNED_COUNTS = f"""
SELECT coalesce(events.terminal_id, places.terminal_id) AS terminal_id, date, {_COUNT_AGGREGATES}
FROM {TIMED_EVENTS} AS events
LEFT JOIN ({MAJORITY_TERMINALS}) AS places ON place = upper(trim(destination, ' ')) GROUP BY ALL"""
