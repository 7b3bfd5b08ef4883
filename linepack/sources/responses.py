"""Archived responses from the statistics API: ``{"response": {"data": [record, ...]}}``.

Each response is parsed and validated within its own row, so these scans require no shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from linepack.functions.json_text import is_json_object, json_records
from linepack.functions.numbers import parse_number
from linepack.functions.times import parse_period, within_dates
from linepack.operators.columns import compute_once
from linepack.operators.rows import latest_per_key

SERIES_KEYS = ("route", "series_code", "frequency")
HISTORY_START = date(2017, 1, 1)
RECORD_TYPE = "struct<period:string,value:string,series:string>"


def select_series(
    responses_df: DataFrame,
    route: str | None = None,
    series_code: str | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Filter responses by route, series and frequency; None matches any value.

    Null keys, from standalone files whose path omits them, also pass the filter. The series is
    then resolved per record.
    """
    for column, value in zip(SERIES_KEYS, (route, series_code, frequency)):
        if value is not None:
            responses_df = responses_df.filter((col(column) == value) | isnull(column))
    return responses_df


def parse_responses(
    responses_df: DataFrame,
    period_parser: Callable[[Column], Column] = parse_period,
    series: str | None = None,
) -> DataFrame:
    """Parse each response into one row with a ``status`` and ``records`` of (date, value, series).

    The status is 'unreadable', 'no_records', 'bad_period' or 'ok', whichever applies first. If a
    response has no ``series_code``, each record uses its own series, falling back to ``series``.
    """

    def parse_record(record: Column) -> Column:
        day = period_parser(record["period"])
        value = parse_number(record["value"])
        record_series = when(record["series"] != "", record["series"]).otherwise(
            lit(series)
        )
        fallback_series = when(isnull("series_code"), record_series)
        return struct(
            day.alias("date"), value.alias("value"), fallback_series.alias("series")
        )

    body = col("body")
    records = transform(
        json_records(body, ("response", "data"), RECORD_TYPE), parse_record
    )
    records_or_null = when(is_json_object(body), coalesce(records, array()))
    status = """CASE WHEN records IS NULL THEN 'unreadable'
                     WHEN size(records) = 0 THEN 'no_records'
                     WHEN exists(records, r -> r.date IS NULL) THEN 'bad_period'
                     ELSE 'ok' END AS status"""
    parsed_df = compute_once(responses_df, "records", records_or_null)
    return parsed_df.selectExpr("response_id", *SERIES_KEYS, status, "records")


def explode_records(
    parsed_df: DataFrame,
    start: date | None,
    end: date | None = None,
    series: str | None = None,
) -> DataFrame:
    """Explode records with their ``position``, filtered by inclusive dates and optional ``series``.

    Records without a series are dropped; ``find_rejected_responses`` reports them.
    """
    series_code = col("series_code")
    return (
        parsed_df.selectExpr(
            "response_id", *SERIES_KEYS, "posexplode(records) AS (position, record)"
        )
        .withColumn("series_code", coalesce(series_code, "record.series"))
        .select("response_id", *SERIES_KEYS, "position", "record.date", "record.value")
        .filter(within_dates(col("date"), start, end))
        .filter(series_code.isNotNull() if series is None else series_code == series)
    )


def has_records_without_series() -> Column:
    """Return whether a parsed response contains a record without a series."""
    return expr("series_code IS NULL AND exists(records, r -> r.series IS NULL)")


def find_rejected_responses(
    parsed_df: DataFrame, accepted_statuses: Sequence[str] = ("ok",)
) -> DataFrame:
    """Return responses rejected for their status or a missing series, with the ``reason``."""
    status = col("status")
    reason = when(~status.isin(*accepted_statuses), status).when(
        has_records_without_series(), "no_series"
    )
    return parsed_df.select("response_id", *SERIES_KEYS, reason.alias("reason")).dropna(
        subset="reason"
    )


def latest_records(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per series and date, even if its value is null."""
    # A single exact sort key (response_id, then position) keeps the aggregation hash-based.
    arrival_order = expr("CAST(response_id AS decimal(20)) * 4294967296 + position")
    ranked_df = records_df.withColumn("arrival", arrival_order).drop("position")
    return latest_per_key(ranked_df, (*keys, "date"), "arrival").drop("arrival")
