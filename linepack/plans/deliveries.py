"""Ingestion of manually delivered CSV files of vessel events, feedgas and storage levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from linepack.functions.times import floor_to_day
from linepack.operators.columns import select_and_rename
from linepack.operators.vessels import aggregate_daily_events, with_event_classes
from linepack.session import new_scratch_path
from linepack.sources import deliveries, files
from linepack.sources.sinks import materialize, publish, quarantine, write_table
from linepack.sources.tables import TERMINAL_KEYS, load, table_path

FEEDGAS = "feedgas_bcf_d"


def merge_vessel_files(
    spark: SparkSession,
    pattern: str,
    output: str,
    time_column: str = "timestamp",
    event_column: str = "event_type",
    archive: str | None = None,
    keys: Sequence[str] = TERMINAL_KEYS,
    by_line: bool = False,
) -> DataFrame:
    """Merge vessel CSV files with differing headers into daily counts.

    ``pattern`` matches standalone files, or ``folder/file_name`` in the ``archive`` table. If no
    file in a series has event types, every record counts as a departure and arrivals are null.

    By default, each file is parsed by a single task. For standalone files too large for that,
    ``by_line`` splits on every line break and quarantines lines with unbalanced quotes.
    """
    files.require_disjoint_paths(spark, archive or pattern, output)
    if by_line and archive is not None:
        raise ValueError("only loose files can be read by line")
    if by_line:
        raw_df = deliveries.read_by_line(spark, pattern)
    else:
        raw_df = deliveries.read_deliveries(spark, pattern, archive)
    if archive is not None and raw_df.isEmpty():
        raise FileNotFoundError(f"no file in {archive} matches {pattern}")
    with_header_df = deliveries.with_header(raw_df)
    is_malformed = lit(by_line) & deliveries.has_open_quote()
    reject_reason = (
        when(deliveries.event_time_column(time_column).isNull(), "no_time_column")
        .when(is_malformed, "unbalanced_quotes")
        .otherwise(deliveries.missing_key_reason(keys))
    )
    validated_df = with_header_df.select(
        *keys, "file_id", "file_name", reject_reason.alias("reason")
    )
    quarantine(
        validated_df.filter("reason IS NOT NULL").distinct(),
        output,
        "unusable vessel files",
    )

    salt_col = "csv_text" if by_line else "file_id"
    well_formed_df = with_header_df.filter(~is_malformed)
    records_df = deliveries.parse_vessel_lines(
        well_formed_df, keys, time_column, event_column, salt_col
    )
    events_df = with_event_classes(records_df).withColumn(
        "date", floor_to_day("event_time")
    )
    counts_df = aggregate_daily_events(
        events_df, (*keys, "has_types", "vessel_column")
    ).selectExpr(
        *keys,
        "date",
        "IF(has_types, departures, events) AS departures",
        "IF(has_types, arrivals, NULL) AS arrivals",
        "IF(vessel_column IS NULL, NULL, unique_vessels) AS unique_vessels",
    )
    return publish(counts_df, output, "vessel_daily", (*keys, "date"))


def scan_feedgas_files(
    spark: SparkSession,
    pattern: str,
    output: str,
    value_column: str = FEEDGAS,
    archive: str | None = None,
    keys: Sequence[str] = TERMINAL_KEYS,
) -> DataFrame:
    """Validate and load each terminal's latest feedgas file, inferring the value column if renamed.

    An invalid or duplicate date rejects the entire file, with no fallback to an older file.
    """
    raw_df = deliveries.read_deliveries(spark, pattern, archive)
    validated_df = materialize(
        deliveries.validate_series_files(raw_df, keys, value_column), "feedgas"
    )
    invalid_df = validated_df.filter("status NOT IN ('ok', 'empty')")
    rejected_df = deliveries.find_files_without_keys(raw_df, keys).unionByName(
        invalid_df.selectExpr(*keys, "file_id", "status AS reason"),
        allowMissingColumns=True,
    )
    quarantine(rejected_df, output, "feedgas files")
    records_df = validated_df.filter("status = 'ok'").select(
        *keys, "value_column", inline("records")
    )
    feedgas_df = select_and_rename(
        records_df, (*keys, "date", "value_column"), {"value": value_column}
    )
    return write_table(feedgas_df, f"{output}/feedgas.parquet")


def audit_files(files_df: DataFrame) -> DataFrame:
    """Check each file for the columns required by its folder and count its invalid dates."""
    folder = col("folder")
    is_series = folder != "vessel"
    time_column = when(is_series, deliveries.column_if_present("date")).otherwise(
        deliveries.event_time_column()
    )
    value_column = when(
        folder == "storage", deliveries.column_if_present("level_pct")
    ).when(folder == "feedgas", deliveries.series_value_column(FEEDGAS))
    with_header_df = deliveries.with_header(
        files_df.filter(folder.isin("vessel", "feedgas", "storage"))
    )
    validated_df = deliveries.validate_files(
        with_header_df, time_column, value_column, is_series
    )
    line_count = "bigint(size(records)) AS data_lines"
    return validated_df.selectExpr(
        "file_id", "folder", "time_column", line_count, "bad_times", "status"
    )


def vessel_files_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily departures, arrivals and distinct vessels per terminal from the vessel files."""
    archive = table_path(data_dir, "csv_drops")
    return merge_vessel_files(
        spark, "vessel/*", new_scratch_path(spark, "vessel_files"), archive=archive
    )


def vessel_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all vessel files into a single typed event table."""
    files_df = deliveries.filter_files_by_pattern(
        load(spark, data_dir, "csv_drops"), "vessel/*"
    )
    return deliveries.parse_vessel_lines(
        deliveries.with_header(files_df), TERMINAL_KEYS
    ).drop("has_types")


def feedgas_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feedgas for each terminal whose latest file passes validation."""
    archive = table_path(data_dir, "csv_drops")
    return scan_feedgas_files(
        spark, "feedgas/*", new_scratch_path(spark, "feedgas"), archive=archive
    )


def lenient_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all feedgas and storage files to one row per cell, parsing values where possible."""
    files_df = load(spark, data_dir, "csv_drops").filter(
        "folder IN ('feedgas', 'storage')"
    )
    return deliveries.unpivot_file_cells(deliveries.with_header(files_df))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered file."""
    return audit_files(load(spark, data_dir, "csv_drops"))
