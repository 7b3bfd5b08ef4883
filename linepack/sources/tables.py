"""Schemas and readers for the forecasting desk's raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    row_number,
    shiftleft,
    substring_index,
    try_url_decode,
    unix_millis,
)
from pyspark.sql.types import StructType

from linepack.operators.skew import lookup_join
from linepack.session import run_concurrently
from linepack.sources import files
from linepack.sources.csv_files import is_csv, read_csv, scan_dated_csv
from linepack.sources.versioned import read_current

SCHEMAS = {
    "vessel_events": "download_id bigint, event_time string, terminal_id bigint, "
    "vessel_id string, event_type string, destination string, received_at timestamp_ntz",
    "terminal_flows": "row_id bigint, terminal_id bigint, obs_date date, "
    "feedgas_bcf_d double, exports_bcf_d double, received_at timestamp_ntz",
    "terminal_outages": "row_id bigint, terminal_id bigint, obs_date date, "
    "outage_flag int, outage_pct double, remark string, received_at timestamp_ntz",
    "hub_prices": "row_id bigint, hub_id bigint, obs_date date, price double, "
    "received_at timestamp_ntz",
    "weather_daily": "row_id bigint, obs_date date, hdd double, cdd double, temp_f double, "
    "received_at timestamp_ntz",
    "fuel_generation": "zone_id bigint, hour_start timestamp_ntz, fuel string, mw double",
    "outlook_grid": "product string, obs_date date, lat double, lon double, t_anom double",
    "population_grid": "lat double, lon double, pop double",
    "series_responses": "response_id bigint, route string, series_code string, "
    "frequency string, body string, received_at timestamp_ntz",
    "storage_pages": "page_id bigint, area_code string, page_no int, body string, "
    "received_at timestamp_ntz",
    "csv_drops": "file_id bigint, folder string, terminal_id bigint, area_code string, "
    "file_name string, csv_text string, received_at timestamp_ntz",
    "scenario_requests": "request_id bigint, terminal_id bigint, horizon int, last_rows int, "
    "shock_mode string, shocks string, received_at timestamp_ntz",
    "outlook_rasters": "raster_id bigint, path string, content binary, received_at timestamp_ntz",
}

# Tables that archive one whole file per row, mapped to their ID and text columns.
ARCHIVES = {
    "series_responses": ("response_id", "body"),
    "storage_pages": ("page_id", "body"),
    "csv_drops": ("file_id", "csv_text"),
}

# Partition columns that a standalone file's path must contain for the file to be usable.
REQUIRED_PARTITION_COLUMNS = {"storage_pages": ("area_code", "page_no")}

TERMINAL_KEYS = ("terminal_id",)
HUB_KEYS = ("hub_id",)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table from ``data_dir``."""
    return read_raw(spark, table_path(data_dir, name), name)


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with its declared schema, from Parquet or standalone files.

    A path or pattern ending in ``.csv`` or ``.json`` refers to standalone files: one row per file
    for archive tables, and CSV exports with headers for all other tables.
    """
    if name in ARCHIVES and path.endswith((".csv", ".json")):
        return to_archive_rows(read_whole_files(spark, path), name)
    require_input(spark, path)
    if is_csv(path):
        return read_csv(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a required input from a dated ``.csv``, a versioned table or plain Parquet."""
    require_input(spark, path)
    if is_csv(path):
        return scan_dated_csv(spark, path)
    versioned_df = None if path.endswith(".parquet") else read_current(spark, path)
    return spark.read.parquet(path) if versioned_df is None else versioned_df


def read_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Like ``read_input``, but return None if the path is not given or does not exist."""
    return read_input(spark, path) if path and files.exists(spark, path) else None


def read_inputs(
    spark: SparkSession, required: Sequence[str], optional: Sequence[str | None]
) -> list[DataFrame | None]:
    """Return the required inputs, then the optional ones, listing and probing them concurrently."""
    readers = [partial(read_input, spark, path) for path in required]
    return run_concurrently(
        spark, readers + [partial(read_optional, spark, path) for path in optional]
    )


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast with an error naming the path if an input is missing."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no input matches {path}")


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each matching file's ``path``, ``modificationTime``, ``content`` and ``file_number``.

    The high bits of ``file_number`` hold the modification time in milliseconds, and the low bits
    the path's rank among files with that timestamp. Newer files get higher numbers across runs.
    """
    require_input(spark, pattern)
    files_df = spark.read.format("binaryFile").load(pattern)
    rank = row_number().over(Window.partitionBy("modificationTime").orderBy("path"))
    file_number = shiftleft(unix_millis("modificationTime"), 21) + rank
    return lookup_join(
        files_df,
        files_df.select("path", file_number.alias("file_number")),
        ["path"],
        ["path"],
    )


def to_archive_rows(files_df: DataFrame, name: str) -> DataFrame:
    """Convert files to archive rows, filling other columns from ``column=value`` path segments."""
    id_column, text_column = ARCHIVES[name]
    file_columns = {
        id_column: col("file_number"),
        text_column: col("content"),
        "file_name": substring_index("path", "/", -1),
        "received_at": col("modificationTime"),
    }
    columns = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        partition_value = regexp_extract("path", f"/{field.name}=([^/]+)/", 1)
        value = file_columns.get(
            field.name, try_url_decode(nullif(partition_value, lit("")))
        )
        value = value.try_cast(field.dataType)
        if field.name in REQUIRED_PARTITION_COLUMNS.get(name, ()):
            error_message = concat(lit(f"no folder {field.name}=... in "), "path")
            value = coalesce(value, raise_error(error_message))
        columns.append(value.alias(field.name))
    return files_df.select(*columns)
