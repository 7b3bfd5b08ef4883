"""DuckDB SQL reference queries for manually delivered CSV files."""

from linepack.plans.common_sql import (
    parse_local_date,
    parse_number,
    parse_local_timestamp,
)

_CELL_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'

PARSED_FILES = rf"""(
SELECT * EXCLUDE (parsed), coalesce(parsed[1], []) AS header, parsed[2:] AS lines
FROM (SELECT * EXCLUDE (csv_text), [
          [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
           FOR cell IN regexp_extract_all(',' || line, ',({_CELL_PATTERN})', 1)]
          FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*')
          IF regexp_matches(line, '[^ \t]')] AS parsed
      FROM csv_drops))"""


def cell_by_name(name: str) -> str:
    """Return SQL that looks up a value in the ``cells`` list by header name."""
    return f"nullif(cells[list_position(header, {name})], '')"


def _resolve_alias(names: str, *candidates: str) -> str:
    return f"[name FOR name IN {list(candidates)} IF list_contains({names}, name)][1]"


_TIME_COLUMN = _resolve_alias(
    "header", "timestamp", "time", "datetime", "ts", "Timestamp", "DateTime"
)
_OTHER_COLUMNS = "[name FOR name IN header IF name != 'date']"
_VALUE_COLUMN = f"""CASE WHEN list_contains(header, 'feedgas_bcf_d') THEN 'feedgas_bcf_d'
                         WHEN len({_OTHER_COLUMNS}) = 1 THEN {_OTHER_COLUMNS}[1] END"""

_VESSEL_LINES = f"""(
WITH timed AS (
    SELECT *, {_TIME_COLUMN} AS time_column FROM {PARSED_FILES}
    WHERE folder = 'vessel' AND terminal_id IS NOT NULL AND time_column IS NOT NULL),
terminals AS (
    SELECT terminal_id, list_contains(names, 'event_type') AS has_types,
           {_resolve_alias("names", "vessel_id", "mmsi", "MMSI", "imo", "IMO")} AS vessel_column
    FROM (SELECT terminal_id, flatten(list(header)) AS names FROM timed GROUP BY ALL))
SELECT terminal_id, file_id, time_column, {parse_local_timestamp(cell_by_name("time_column"))} AS event_time,
       {cell_by_name("'event_type'")} AS event_type, vessel_column, {cell_by_name("vessel_column")} AS vessel_id,
       has_types
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS cells FROM timed)
JOIN terminals USING (terminal_id)
WHERE event_time IS NOT NULL)"""

VESSEL_FILE_EVENTS = f"SELECT * EXCLUDE (has_types) FROM {_VESSEL_LINES}"

VESSEL_FILE_COUNTS = f"""
SELECT terminal_id, event_time::DATE AS date,
       count(*) FILTER (NOT has_types OR upper(event_type) LIKE '%DEP%') AS departures,
       if(bool_or(has_types), count(*) FILTER (upper(event_type) LIKE '%ARR%'), NULL) AS arrivals,
       if(count(vessel_column) > 0, count(DISTINCT vessel_id), NULL) AS unique_vessels
FROM {_VESSEL_LINES} GROUP BY ALL"""

FEEDGAS_FILE_VALUES = f"""
WITH newest AS (
    SELECT * FROM {PARSED_FILES} WHERE folder = 'feedgas' AND terminal_id IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY terminal_id)),
parsed AS (
    SELECT terminal_id, {parse_local_date(cell_by_name("'date'"))} AS date, value_column,
           {parse_number(cell_by_name("value_column"))} AS feedgas_bcf_d
    FROM (SELECT terminal_id, header, {_VALUE_COLUMN} AS value_column, unnest(lines) AS cells
          FROM newest))
SELECT * FROM parsed WHERE value_column IS NOT NULL AND terminal_id IN (
    SELECT terminal_id FROM parsed GROUP BY ALL HAVING count(DISTINCT date) = count(*))"""

FILE_CELLS = f"""
SELECT file_id, line_no::INT AS line_no, column_no::INT AS column_no, column_name, date,
       nullif(cells[column_no], '') AS raw_text, {parse_number("cells[column_no]")} AS value
FROM (SELECT *, {parse_local_date(cell_by_name("'date'"))} AS date,
             unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
      FROM (SELECT file_id, header, unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no
            FROM {PARSED_FILES} WHERE folder IN ('feedgas', 'storage')))
WHERE column_name != 'date'"""

FILE_STATUS = f"""
WITH known AS (
    SELECT *, if(folder = 'vessel', {_TIME_COLUMN}, {_resolve_alias("header", "date")}) AS time_column
    FROM {PARSED_FILES} WHERE folder IN ('vessel', 'feedgas', 'storage')),
counted AS (
    SELECT file_id, count(date) AS dated, count(DISTINCT date) AS days
    FROM (SELECT file_id, {parse_local_date(cell_by_name("time_column"))} AS date
          FROM (SELECT file_id, header, time_column, unnest(lines) AS cells FROM known))
    GROUP BY ALL)
SELECT file_id, folder, time_column, len(lines) AS data_lines,
       if(time_column IS NULL, NULL, len(lines) - coalesce(dated, 0)) AS bad_times,
       CASE WHEN time_column IS NULL THEN 'no_time_column'
            WHEN folder = 'storage' AND NOT list_contains(header, 'level_pct')
              OR folder = 'feedgas' AND {_VALUE_COLUMN} IS NULL THEN 'no_value_column'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN dated < len(lines) THEN 'bad_times'
            WHEN folder != 'vessel' AND days < dated THEN 'repeated_dates' ELSE 'ok' END AS status
FROM known LEFT JOIN counted USING (file_id)"""
