"""The flow feature queries in DuckDB SQL."""

from linepack.plans import common_sql as sql
from linepack.plans.deliveries_sql import FEEDGAS_FILE_VALUES, VESSEL_FILE_COUNTS
from linepack.plans.vessels_sql import DAILY_COUNTS, NATIONAL_COUNTS

_COUNT_COLUMNS = ("departures", "arrivals", "unique_vessels")
_WEATHER_COLUMNS = ("hdd", "cdd", "temp_f")
_OUTAGE_COLUMNS = ("outage_flag", "outage_pct")
INPUT_COLUMNS = (
    "y",
    *_COUNT_COLUMNS,
    *_OUTAGE_COLUMNS,
    *_WEATHER_COLUMNS,
    "exports_bcf_d",
)

FLOWS = sql.latest_revisions(
    "terminal_flows", "terminal_id,", "feedgas_bcf_d", "exports_bcf_d"
)
DATE_SPINE = sql.date_spine(FLOWS, "terminal_id,")
WINDOW = "WINDOW w AS (PARTITION BY terminal_id ORDER BY date)"


def _align_inputs(target_query: str) -> str:
    return f"""{sql.date_spine(target_query, "terminal_id,")}
        LEFT JOIN {target_query} USING (terminal_id, date)
        LEFT JOIN ({DAILY_COUNTS}) USING (terminal_id, date)
        LEFT JOIN {sql.latest_revisions("terminal_outages", "terminal_id,", *_OUTAGE_COLUMNS)}
        USING (terminal_id, date)
        LEFT JOIN {sql.latest_revisions("weather_daily", "", *_WEATHER_COLUMNS)} USING (date)"""


def _derive_features(input_query: str, window: str = WINDOW) -> str:
    return f"""
        SELECT *, {sql.CALENDAR_COLUMNS}, {sql.lags_and_means("y", 1, 2, 7, 14)},
               (sum(departures) OVER (w ROWS 6 PRECEDING))::BIGINT AS dep_7d,
               (sum(departures) OVER (w ROWS 13 PRECEDING))::BIGINT AS dep_14d, {sql.lead_targets("y")}
        FROM ({input_query} {window}) {window}"""


_LABELLED_FILTER = " QUALIFY target_t30 IS NOT NULL"
_EXPORTS = (
    f"(SELECT terminal_id, date, exports_bcf_d AS y FROM {FLOWS} WHERE y IS NOT NULL)"
)
ALIGNED_INPUTS = _align_inputs(f"(SELECT *, feedgas_bcf_d AS y FROM {FLOWS})")

UNFILTERED_FEATURES = _derive_features(
    f"SELECT terminal_id, date, {sql.fill_columns(*INPUT_COLUMNS)} FROM {ALIGNED_INPUTS}"
)
FLOW_FEATURES = UNFILTERED_FEATURES + _LABELLED_FILTER

EXPORT_FEATURES = (
    _derive_features(
        f"SELECT terminal_id, date, {sql.fill_columns(*INPUT_COLUMNS[:-1])} FROM {_align_inputs(_EXPORTS)}"
    )
    + _LABELLED_FILTER
)

_CAUSAL_INPUTS = ", ".join(
    (
        f"coalesce({name}, 0) AS {name}"
        if name in _COUNT_COLUMNS
        else f"{sql.forward_fill(name)} AS {name}"
    )
    for name in INPUT_COLUMNS
)
CAUSAL_FEATURES = _derive_features(
    f"SELECT terminal_id, date, {_CAUSAL_INPUTS} FROM {ALIGNED_INPUTS}"
)

DENSE_FLOWS = f"""
SELECT terminal_id, date, {sql.forward_backward_fill("feedgas_bcf_d")} AS feedgas_bcf_d,
       {sql.forward_backward_fill("exports_bcf_d")} AS exports_bcf_d, flows.date IS NOT NULL AS is_reported
FROM {DATE_SPINE} LEFT JOIN {FLOWS} AS flows USING (terminal_id, date) {WINDOW}"""

_NATIONAL_TOTAL = (
    f"(SELECT date, sum(feedgas_bcf_d) AS y FROM ({DENSE_FLOWS}) GROUP BY ALL)"
)
_NATIONAL_INPUTS = f"""
SELECT date, {sql.fill_columns("y", *_COUNT_COLUMNS, *_WEATHER_COLUMNS)}
FROM {sql.date_spine(_NATIONAL_TOTAL, "")} LEFT JOIN {_NATIONAL_TOTAL} USING (date)
LEFT JOIN ({NATIONAL_COUNTS}) USING (date)
LEFT JOIN {sql.latest_revisions("weather_daily", "", *_WEATHER_COLUMNS)} USING (date)"""
NATIONAL_FEATURES = (
    _derive_features(_NATIONAL_INPUTS, "WINDOW w AS (ORDER BY date)") + _LABELLED_FILTER
)

_FILE_INPUTS = f"""
SELECT terminal_id, date, {sql.fill_columns("y", *_COUNT_COLUMNS, *_WEATHER_COLUMNS)}
FROM {sql.date_spine(f"({FEEDGAS_FILE_VALUES})", "terminal_id,")}
LEFT JOIN (SELECT *, feedgas_bcf_d AS y FROM ({FEEDGAS_FILE_VALUES})) USING (terminal_id, date)
LEFT JOIN ({VESSEL_FILE_COUNTS}) USING (terminal_id, date)
LEFT JOIN {sql.latest_revisions("weather_daily", "", *_WEATHER_COLUMNS)} USING (date)"""
FILE_FEATURES = _derive_features(_FILE_INPUTS) + _LABELLED_FILTER

_FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (terminal_id, date, target_t7, target_t30))"
DESIGN_MATRIX = rf"""
SELECT terminal_id, date,
       coalesce({_FEATURE_COLUMNS}::DOUBLE, median({_FEATURE_COLUMNS}::DOUBLE) OVER (PARTITION BY terminal_id))
       AS "\0", target_t7 AS label
FROM ({FLOW_FEATURES})"""


def _point_in_time_values(table: str, value_column: str, date_column: str) -> str:
    return f"""(
        SELECT terminal_id, date, {value_column}, obs_date AS {date_column}
        FROM {DATE_SPINE} JOIN {table} USING (terminal_id)
        WHERE isfinite({value_column}) AND obs_date <= date AND received_at::DATE <= date
        QUALIFY row_number() OVER (PARTITION BY terminal_id, date
                                   ORDER BY obs_date DESC, row_id DESC) = 1)"""


POINT_IN_TIME_INPUTS = f"""
SELECT * FROM {DATE_SPINE}
LEFT JOIN {_point_in_time_values("terminal_flows", "feedgas_bcf_d", "feedgas_date")} USING (terminal_id, date)
LEFT JOIN {_point_in_time_values("terminal_outages", "outage_pct", "outage_date")} USING (terminal_id, date)"""
