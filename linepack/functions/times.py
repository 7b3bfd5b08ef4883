"""Date and time expressions that preserve source local time: offsets are dropped, never applied.

A regex validates the format and a cast validates the calendar date. The cast alone is too
lenient: it accepts '2018' and '2018-1-5 whenever' as dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    expr,
    lit,
    ltrim,
    month,
    raise_error,
    regexp_extract,
    substring,
    timestamp_add,
    to_date,
    trim,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

_YEAR = r"(?!0000)\d\d\d\d"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?+)?+"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

ISO_DATE = rf"^{_DAY}\z"
ISO_TIME = rf"^ *+{_DAY}(?:{_TIME_OF_DAY}{_ZONE}?+)?+ *+\z"


def parse_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def _parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of a string matching ``ISO_TIME``, or return null if it is invalid."""
    return substring(ltrim(text), 1, 10).try_cast("date")


def parse_day(text: Column) -> Column:
    """Parse the date from an ISO string with optional time and offset; return null if invalid."""
    return when(text.rlike(ISO_TIME), _parse_date_prefix(text))


def parse_zoned_day(text: Column) -> Column:
    """Parse a date like ``parse_day``, but also accept an offset on a date without a time."""
    return when(
        text.rlike(rf"^ *+{_DAY}(?:{_TIME_OF_DAY})?+{_ZONE}?+ *+\z"),
        _parse_date_prefix(text),
    )


def parse_timestamp(
    text: Column, formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse a wall-clock timestamp in ISO format or any of the timezone-naive ``formats``.

    Date-only values parse as midnight. Invalid input returns null, or fails the job if ``strict``.
    """
    local_text = regexp_extract(text, rf"{_DAY}(?:{_TIME_OF_DAY})?", 0)
    parsed = when(text.rlike(ISO_TIME), local_text.try_cast("timestamp_ntz"))
    for pattern in formats:
        parsed = coalesce(parsed, _parse_formatted(text, pattern))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a date or time: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def _parse_formatted(text: Column, pattern: str) -> Column:
    """Parse as UTC so that DST transitions in the session time zone cannot shift the result."""
    instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def parse_period(text: Column) -> Column:
    """Return the start date of a period given as a date, ``yyyy-MM``, ``yyyy-Qn`` or ``yyyy``."""
    year_start = substring(text, 1, 4).try_cast("date")
    quarter = substring(text, 7, 1).try_cast("int")
    return (
        when(
            text.rlike(rf"^{_DAY}(?:{_TIME_OF_DAY})?{_ZONE}?\z"),
            _parse_date_prefix(text),
        )
        .when(text.rlike(rf"^{_YEAR}(?:-\d\d)?\z"), text.try_cast("date"))
        .when(
            text.rlike(rf"^{_YEAR}-Q[1-4]\z"), add_months(year_start, quarter * 3 - 3)
        )
    )


def floor_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return to_date(timestamp)


def within_dates(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check that ``date_col`` is non-null and within the inclusive range; ``None`` is unbounded."""
    in_range = date_col.isNotNull() if start is None else date_col >= start
    return in_range if end is None else in_range & (date_col <= end)


def calendar_features() -> dict[str, Column]:
    """Derive day of week (Monday is 0), month and a weekend flag from the ``date`` column."""
    return {
        "dow": weekday("date"),
        "month": month("date"),
        "is_wknd": expr("int(weekday(date) >= 5)"),
    }


def target_date(date_col: str = "date_input", days_ahead: str = "horizon") -> Column:
    """Return the forecast target date, ``days_ahead`` days after ``date_col``."""
    return date_add(date_col, days_ahead).alias("target_date")
