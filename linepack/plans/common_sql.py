"""DuckDB SQL fragments shared by the reference queries."""

TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = finite(f"TRY_CAST(trim({text}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def parse_iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}') THEN TRY_CAST({text} AS DATE) END"


def parse_local_timestamp(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *{DATE_PATTERN}({TIME_PATTERN}{TIMEZONE_PATTERN}?)? *')
               THEN TRY_CAST(regexp_extract({text}, '{DATE_PATTERN}({TIME_PATTERN})?') AS TIMESTAMP) END"""


def parse_local_date(text: str) -> str:
    return f"CAST({parse_local_timestamp(text)} AS DATE)"


def parse_zoned_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *{DATE_PATTERN}({TIME_PATTERN})?{TIMEZONE_PATTERN}? *')
               THEN TRY_CAST(regexp_extract({text}, '{DATE_PATTERN}') AS DATE) END"""


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def latest_revisions(table: str, keys: str, *measures: str) -> str:
    """Select the latest revision per key and date. ``keys`` must be empty or end with a comma."""
    values = ", ".join(f"{finite(name)} AS {name}" for name in measures)
    return f"""(SELECT {keys} obs_date AS date, {values} FROM {table} WHERE obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} obs_date ORDER BY row_id DESC) = 1)"""


def date_spine(table: str, keys: str) -> str:
    return f"""(SELECT {keys} unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date
        FROM (SELECT {keys} min(date) AS lo, max(date) AS hi FROM {table} GROUP BY ALL))"""


def forward_fill(column: str) -> str:
    """Return SQL for the last non-null value up to the current row of window ``w``."""
    return f"last_value({column} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING)"


def forward_backward_fill(column: str) -> str:
    bfill_window = "OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"coalesce({forward_fill(column)}, first_value({column} IGNORE NULLS) {bfill_window})"


def fill_columns(*columns: str) -> str:
    return ", ".join(
        f"coalesce({forward_backward_fill(column)}, 0) AS {column}"
        for column in columns
    )


def lags_and_means(value: str, *lags: int) -> str:
    columns = [f"lag({value}, {lag}) OVER w AS {value}_lag{lag}" for lag in lags]
    columns += [
        f"avg({value}) OVER (w ROWS {n - 1} PRECEDING) AS {value}_ma{n}"
        for n in (7, 30)
    ]
    return ", ".join(columns)


def lead_targets(value: str) -> str:
    return (
        f"lead({value}, 7) OVER w AS target_t7, lead({value}, 30) OVER w AS target_t30"
    )


CALENDAR_COLUMNS = """(isodow(date) - 1)::INT AS dow, month(date)::INT AS month,
    (isodow(date) >= 6)::INT AS is_wknd"""
