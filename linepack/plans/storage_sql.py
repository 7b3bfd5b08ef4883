"""The storage queries in DuckDB SQL."""

from linepack.plans.common_sql import (
    finite,
    parse_iso_date,
    json_object,
    parse_number,
    parse_zoned_date,
)
from linepack.plans.deliveries_sql import PARSED_FILES, cell_by_name

_PAGES = f"""(
WITH newest AS (
    SELECT area_code, page_no, {json_object("body")} AS page,
           count(*) OVER (PARTITION BY area_code, page_no) AS tries
    FROM storage_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY area_code, page_no)),
parsed AS (
    SELECT *, {parse_number("(page ->> 'last_page')")} AS announced,
           if(json_type(page, '$.data') = 'ARRAY', json_extract(page, '$.data[*]'), NULL) AS items
    FROM newest)
SELECT *, coalesce(max(if(page_no = 1 AND items IS NOT NULL AND announced >= 1
                          AND announced = floor(announced), TRY_CAST(announced AS INT), NULL))
                   OVER (PARTITION BY area_code), 1) AS last_page
FROM parsed)"""


def _numeric_field(name: str) -> str:
    return parse_number(f"(record ->> '{name}')")


PAGE_LEVELS = f"""
WITH records AS (
    SELECT area_code, unnest(items) AS record FROM {_PAGES} WHERE page_no BETWEEN 1 AND last_page),
areas AS (
    SELECT area_code, list_distinct(flatten(list(json_keys(record)))) AS fields,
           max({_numeric_field("full")}) AS greatest_full
    FROM records GROUP BY ALL),
chosen AS (
    SELECT *, [name FOR name IN ['gasDayStart', 'gasDay', 'date', 'day', 'period', 'time']
               IF list_contains(fields, name)][1] AS date_field FROM areas),
levels AS (
    SELECT area_code, {parse_zoned_date("(record ->> date_field)")} AS date,
           CASE WHEN list_contains(fields, 'full')
                THEN {_numeric_field("full")} * if(greatest_full <= 1.5, 100, 1)
                WHEN list_contains(fields, 'level') THEN {_numeric_field("level")}
                ELSE 100 * {_numeric_field("gasInStorage")} / {_numeric_field("workingGasVolume")} END AS level_pct
    FROM records JOIN chosen USING (area_code))
SELECT * FROM levels WHERE date IS NOT NULL AND {finite("level_pct")} IS NOT NULL"""

LEVELS_WITH_FALLBACK = f"""
WITH newest AS (
    SELECT * FROM {PARSED_FILES} WHERE folder = 'storage' AND area_code IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY area_code))
SELECT area_code, 'pages' AS source, date, level_pct FROM ({PAGE_LEVELS})
UNION ALL
SELECT area_code, 'fallback', {parse_iso_date(cell_by_name("'date'"))}, {parse_number(cell_by_name("'level_pct'"))}
FROM (SELECT area_code, header, unnest(lines) AS cells FROM newest
      WHERE list_has_all(header, ['date', 'level_pct'])
        AND area_code NOT IN (SELECT area_code FROM storage_pages))"""

FETCH_COMPLETENESS = f"""
SELECT *, missing_pages = 0 AND unreadable_pages = 0 AND records > 0 AS is_complete
FROM (SELECT area_code, last_page, sum(tries - 1)::BIGINT AS retries,
             last_page - count(*) FILTER (wanted) AS missing_pages,
             count(*) FILTER (wanted AND items IS NULL) AS unreadable_pages,
             count(*) FILTER (wanted AND len(items) = 0) AS empty_pages,
             count(*) FILTER (NOT wanted) AS extra_pages,
             coalesce(sum(len(items)) FILTER (wanted), 0)::BIGINT AS records
      FROM (SELECT *, page_no BETWEEN 1 AND last_page AS wanted FROM {_PAGES})
      GROUP BY area_code, last_page)"""
