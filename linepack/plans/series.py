"""Load saved statistics service responses as time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from linepack.functions.times import parse_date
from linepack.operators.changes import detect_value_changes
from linepack.operators.rows import latest_per_key, split_into_batches
from linepack.session import new_scratch_path
from linepack.sources.responses import (
    HISTORY_START,
    SERIES_KEYS,
    explode_records,
    has_records_without_series,
    latest_records,
    parse_responses,
    find_rejected_responses,
    select_series,
)
from linepack.sources.sinks import materialize, publish, quarantine, write_csv
from linepack.sources.tables import load, read_raw, table_path
from linepack.sources.versioned import read_current, upsert

PRICE_ROUTE = "gas/prices"


def ingest_prices(
    spark: SparkSession,
    responses: str,
    output: str,
    route: str | None = PRICE_ROUTE,
    start: date = HISTORY_START,
    series: str | None = None,
) -> DataFrame:
    """Convert saved price responses to clean daily price files, dropping invalid records.

    Duplicate dates are kept; ``response_id`` and ``position`` identify the latest record.
    ``series`` works as in ``ingest_series``.
    """
    raw_df = select_series(
        read_raw(spark, responses, "series_responses"), route, series, "daily"
    )
    parsed_df = materialize(parse_responses(raw_df, parse_date, series), "responses")
    quarantine(
        find_rejected_responses(parsed_df, ("ok", "bad_period")),
        output,
        "unusable responses",
    )
    records_df = explode_records(parsed_df, start, series=series).filter(
        "value IS NOT NULL"
    )
    prices_df = records_df.selectExpr(
        "response_id", "series_code", "position", "date", "value AS price"
    )
    return publish(
        prices_df, output, "prices", ("series_code", "date", "response_id", "position")
    )


def ingest_series(
    spark: SparkSession,
    responses: str,
    output: str,
    route: str | None = None,
    series: str | None = None,
    frequency: str | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Load saved responses for any route and frequency, rejecting those with an invalid period.

    A standalone file's series code comes from its path, falling back to each record. ``series``
    filters to one series and is also the default for records with no code from either source.
    If it is not set, those records are quarantined.
    """
    raw_df = select_series(
        read_raw(spark, responses, "series_responses"), route, series, frequency
    )
    values_df = extract_valid_records(raw_df, output, series, start, end).drop(
        "position"
    )
    return publish(values_df, output, "series", (*SERIES_KEYS, "date", "response_id"))


def upsert_series(
    spark: SparkSession,
    responses: str,
    table: str,
    series: str | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Upsert a batch of saved responses into the table of current series values."""
    upsert_responses(
        read_raw(spark, responses, "series_responses"), table, series, buckets
    )
    return read_current(spark, table)


def extract_series(
    spark: SparkSession,
    responses: str,
    output: str,
    route: str,
    series: str | None = None,
    frequency: str = "daily",
    start: date = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Write the latest values of the selected series for an inclusive date range."""
    raw_df = select_series(
        read_raw(spark, responses, "series_responses"), route, series, frequency
    )
    latest_df = latest_records(
        extract_valid_records(raw_df, output, series, start, end), SERIES_KEYS
    )
    values_df = materialize(latest_df.select("series_code", "date", "value"), "extract")
    if values_df.isEmpty():
        raise LookupError(
            f"no {frequency} values of {route} {series or ''} from {start} to {end}"
        )
    write_csv(values_df, f"{output}/extract.csv", ("series_code", "date"))
    return values_df


def extract_valid_records(
    responses: DataFrame,
    output: str,
    series: str | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Return records from valid responses and quarantine rejected responses in ``output``.

    A single invalid period rejects the entire response.
    """
    parsed_df = materialize(parse_responses(responses, series=series), "responses")
    quarantine(find_rejected_responses(parsed_df), output, "unusable responses")
    return explode_records(parsed_df.filter("status = 'ok'"), start, end, series)


def upsert_responses(
    responses: DataFrame, table: str, series: str | None = None, buckets: int = 1
) -> None:
    """Upsert complete responses, keeping the record with the highest ``response_id`` per key.

    Batches may arrive in any order. A record without a series code has no upsert key and fails
    the load. A new table is split into ``buckets`` by series, and each load compacts only the
    affected buckets.
    """
    error_message = lit("a record names no series; pass the series that it belongs to")
    valid_df = parse_responses(responses, series=series).filter("status = 'ok'")
    validated_records = when(
        has_records_without_series(), raise_error(error_message)
    ).otherwise(col("records"))
    records_df = explode_records(
        valid_df.withColumn("records", validated_records), HISTORY_START, series=series
    )
    latest_df = latest_records(records_df, SERIES_KEYS).select(
        *SERIES_KEYS, "date", "value", "response_id"
    )
    upsert_keys = ("series_code", "route", "frequency", "date")
    upsert(latest_df, table, upsert_keys, "response_id", buckets=buckets)


def list_revisions(responses: DataFrame) -> DataFrame:
    """Return the value changes between consecutive responses for each series and date.

    If a response has duplicate dates, the last record for each date is used.
    """
    records_df = explode_records(
        parse_responses(responses).filter("status = 'ok'"), HISTORY_START
    )
    deduplicated_df = latest_per_key(
        records_df, (*SERIES_KEYS, "date", "response_id"), "position"
    )
    return detect_value_changes(
        deduplicated_df, (*SERIES_KEYS, "date"), "response_id", "value"
    ).selectExpr(
        *SERIES_KEYS,
        "date",
        "int(change_no) AS revision_no",
        "old.sequence AS previous_response_id",
        "new.sequence AS response_id",
        "old.value AS old_value",
        "new.value AS new_value",
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's load status, total and invalid record counts, and date range."""
    return parse_responses(responses).selectExpr(
        "response_id",
        "status",
        "coalesce(array_size(records), 0L) AS records",
        "coalesce(array_size(filter(records, r -> r.date IS NULL)), 0L) AS bad_periods",
        "coalesce(array_size(filter(records, r -> r.value IS NULL)), 0L) AS null_values",
        "array_min(records.date) AS first_date",
        "array_max(records.date) AS last_date",
    )


def price_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all daily price responses."""
    responses_path = table_path(data_dir, "series_responses")
    return ingest_prices(spark, responses_path, new_scratch_path(spark, "prices")).drop(
        "position"
    )


def series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all responses with no invalid periods."""
    responses_path = table_path(data_dir, "series_responses")
    return ingest_series(spark, responses_path, new_scratch_path(spark, "series"))


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of current series values from all responses in two batches."""
    table = new_scratch_path(spark, "current_series")
    for batch_df in split_into_batches(
        load(spark, data_dir, "series_responses"), "response_id", 2
    ):
        upsert_responses(batch_df, table)
    return read_current(spark, table)


def series_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily feedgas values for 2017 and 2018."""
    responses_path = table_path(data_dir, "series_responses")
    output = new_scratch_path(spark, "extract")
    return extract_series(
        spark, responses_path, output, "gas/feedgas", end=date(2018, 12, 31)
    )


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions to previously published values."""
    return list_revisions(load(spark, data_dir, "series_responses"))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every saved response."""
    return audit_responses(load(spark, data_dir, "series_responses"))
