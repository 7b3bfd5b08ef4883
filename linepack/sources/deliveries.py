"""Read and validate manually delivered CSV files whose headers vary by sender.

Each file is stored, parsed and validated within a single row. Cross-row operations are only needed
to select the latest file, or to choose one column for all of a terminal's files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from linepack.functions.csv_text import (
    cell_at,
    cell_by_name,
    csv_cells,
    csv_header,
    csv_lines,
    first_present,
    position_in_header,
)
from linepack.functions.numbers import parse_number
from linepack.functions.times import parse_date, parse_day, parse_timestamp
from linepack.operators.columns import compute_once
from linepack.operators.rows import drop_invalid_rows, latest_per_key
from linepack.operators.skew import with_group_stats
from linepack.sources.tables import to_archive_rows, read_raw, read_whole_files

# Header aliases for the event time and vessel ID columns, in priority order.
TIME_ALIASES = ("time", "datetime", "ts", "Timestamp", "DateTime")
VESSEL_ALIASES = ("vessel_id", "mmsi", "MMSI", "imo", "IMO")


def read_deliveries(
    spark: SparkSession, pattern: str, archive: str | None = None
) -> DataFrame:
    """Read files matching a glob from the file system, or from the ``archive`` table if given."""
    if archive is None:
        return to_archive_rows(read_whole_files(spark, pattern), "csv_drops")
    return filter_files_by_pattern(read_raw(spark, archive, "csv_drops"), pattern)


def read_by_line(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files in splittable blocks, returning one archive row per line, prefixed by its header.

    Multiline cells are split across rows; use ``has_open_quote`` to detect the fragments.
    """
    metadata_df = read_whole_files(spark, pattern).drop("content")
    block_keys = ["path", "block"]
    # Decode the text reader's URI-encoded paths to match those in the file listing.
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    lines_df = spark.read.text(pattern).filter("trim(value) != ''")
    lines_df = lines_df.selectExpr(
        path_expr, "_metadata.file_block_start AS block", "value"
    )
    file_window = Window.partitionBy("path").orderBy("block")
    headers_df = (
        lines_df.withColumn("place", monotonically_increasing_id())
        .groupBy(*block_keys)
        .agg(expr("min_by(value, place) AS first_line"))
        .select(*block_keys, first("first_line").over(file_window).alias("header"))
        .join(metadata_df, "path")
    )
    line_with_header = concat_ws("\n", "header", "value")
    content_df = lines_df.join(headers_df, block_keys).withColumn(
        "content", line_with_header
    )
    return to_archive_rows(content_df, "csv_drops")


def has_open_quote() -> Column:
    """Check whether a file's text has an odd number of quotes."""
    return regexp_count("csv_text", lit('"')) % 2 == 1


def missing_key_reason(keys: Sequence[str]) -> Column:
    """Return 'no_<key>' for a file's first null key, or null if all keys are present."""
    reasons = [when(isnull(key), f"no_{key}") for key in keys]
    return coalesce(*reasons, lit(None).cast("string"))


def find_files_without_keys(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the files that ``get_latest_files`` excludes for a null key, with the ``reason``."""
    reasons_df = files_df.select(
        *keys, "file_id", "file_name", missing_key_reason(keys).alias("reason")
    )
    return reasons_df.filter("reason IS NOT NULL")


def filter_files_by_pattern(files_df: DataFrame, pattern: str) -> DataFrame:
    """Filter archived files by a ``folder/file_name`` glob with ``*`` and ``?`` wildcards."""
    folder, _, file_name = pattern.partition("/")
    for column, glob in (("folder", folder), ("file_name", file_name or "*")):
        if not re.search(r"[*?]", glob):
            files_df = files_df.filter(col(column) == glob)
        elif glob != "*":
            regex = re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")
            files_df = files_df.filter(col(column).rlike(rf"(?s)^{regex}\z"))
    return files_df


def get_latest_files(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest file for each non-null key."""
    keyed_df = drop_invalid_rows(files_df, keys).select(*keys, "file_id", "csv_text")
    return latest_per_key(keyed_df, keys, "file_id")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` as an array of column names, without parsing its data lines."""
    return compute_once(files_df, "header", csv_header(col("csv_text")))


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per data line, with its ``line_index`` and ``cells``."""
    line = posexplode(csv_lines(col("csv_text"))).alias("line_index", "line")
    lines_df = files_df.select("*", line).drop("csv_text")
    return compute_once(lines_df, "cells", csv_cells(col("line")))


def column_if_present(name: str) -> Column:
    """Return ``name`` if it is in the header, otherwise null."""
    return first_present("header", (name,))


def event_time_column(preferred: str = "timestamp") -> Column:
    """Return the name of a vessel file's event time column, or null if it has none."""
    return first_present("header", (preferred, *TIME_ALIASES))


def series_value_column(preferred: str) -> Column:
    """Return ``preferred`` if it is in the header, else the only name besides 'date', else null."""
    candidates = array_remove("header", "date")
    fallback = when(size(candidates) == 1, candidates[0])
    return coalesce(column_if_present(preferred), fallback)


def validate_files(
    files_df: DataFrame, time_column: Column, value_column: Column, is_series: Column
) -> DataFrame:
    """Replace each file's text with ``records`` (date, value) parsed from the given columns.

    Requires a ``header`` column, and also adds ``bad_times`` and ``status``. A series file must
    have a value column and no duplicate dates.
    """

    def parse_record(cells: Column) -> Column:
        parsed_date = parse_day(get(cells, position_in_header(col("time_column"))))
        value = parse_number(get(cells, position_in_header(col("value_column"))))
        return struct(parsed_date.alias("date"), value.alias("value"))

    records = transform(transform(csv_lines(col("csv_text")), csv_cells), parse_record)
    bad_times = "IF(time_column IS NULL, NULL, bigint(size(filter(records, r -> r.date IS NULL))))"
    status = (
        when(isnull("time_column"), "no_time_column")
        .when(is_series & isnull("value_column"), "no_value_column")
        .when(size("records") == 0, "empty")
        .when(col("bad_times") > 0, "bad_times")
        .when(
            is_series & expr("array_distinct(records.date) != records.date"),
            "repeated_dates",
        )
        .otherwise("ok")
    )
    return (
        files_df.withColumns({"time_column": time_column, "value_column": value_column})
        .transform(compute_once, "records", records)
        .withColumn("bad_times", expr(bad_times))
        .withColumn("status", status)
        .drop("csv_text", "header")
    )


def validate_series_files(
    files_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Validate the latest file for each series, expecting one value per date."""
    latest_df = with_header(get_latest_files(files_df, keys))
    return validate_files(
        latest_df,
        column_if_present("date"),
        series_value_column(value_column),
        lit(True),
    )


def parse_vessel_lines(
    files_df: DataFrame,
    keys: Sequence[str],
    time_column: str = "timestamp",
    event_column: str = "event_type",
    distribute_by: str = "file_id",
) -> DataFrame:
    """Parse vessel files, aligning columns by ``header`` and dropping lines with invalid times.

    The time column is resolved per file. The vessel column and the presence of event types
    (``has_types``) are resolved once per series, so files without those columns yield nulls.
    """
    with_time_column_df = files_df.withColumn(
        "time_column", event_time_column(time_column)
    )
    aliases = lit(list(VESSEL_ALIASES))
    resolved_df = with_group_stats(
        drop_invalid_rows(with_time_column_df, (*keys, "time_column")),
        keys,
        (distribute_by,),
        vessel_rank=(
            F.min,
            array_position(aliases, first_present("header", VESSEL_ALIASES)),
        ),
        has_types=(F.max, array_contains("header", event_column)),
    ).withColumn("vessel_column", get(aliases, expr("int(vessel_rank) - 1")))
    event_time = parse_timestamp(cell_by_name("cells", col("time_column")))
    events_df = compute_once(explode_data_lines(resolved_df), "event_time", event_time)
    return drop_invalid_rows(events_df, ("event_time",)).select(
        *keys,
        "file_id",
        "time_column",
        "event_time",
        cell_by_name("cells", event_column).alias("event_type"),
        "vessel_column",
        cell_by_name("cells", col("vessel_column")).alias("vessel_id"),
        "has_types",
    )


def is_fallback_file() -> Column:
    """Check whether ``header`` has the columns required for a storage fallback file."""
    return array_contains("header", "date") & array_contains("header", "level_pct")


def parse_fallback_lines(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines of ``date,level_pct`` files as they are: nothing is rescaled or dropped."""
    return explode_data_lines(files_df).select(
        *keys,
        parse_date(cell_by_name("cells", "date")).alias("date"),
        parse_number(cell_by_name("cells", "level_pct")).alias("level_pct"),
    )


def unpivot_file_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot files of any schema to long format: one row per line and column except 'date'."""
    return (
        explode_data_lines(files_df)
        .withColumn("date", parse_day(cell_by_name("cells", "date")))
        .selectExpr("*", "posexplode(header) AS (column_index, column_name)")
        .filter("column_name != 'date'")
        .withColumn("raw_text", cell_at("cells", "column_index"))
        .selectExpr(
            "file_id",
            "line_index + 1 AS line_no",
            "column_index + 1 AS column_no",
            "column_name",
            "date",
            "raw_text",
        )
        .withColumn("value", parse_number(col("raw_text")))
    )
