"""Read CSV files with headers using Spark's native reader, which splits large files into tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from linepack.functions.names import quoted
from linepack.functions.numbers import DECIMAL_NUMBER, finite
from linepack.functions.times import floor_to_day, parse_date, parse_timestamp
from linepack.sources import files

# Quotes inside a cell are escaped by doubling, as in spreadsheet exports.
CSV_OPTIONS = {"header": True, "escape": '"'}

# Tokens treated as null in numeric columns (case-insensitive).
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "<NA>", "NaN", "NULL", "None", "inf", "-inf")

# Spreadsheet date formats accepted in addition to ISO 8601.
SPREADSHEET_FORMATS = ("M/d/yyyy", "M/d/yyyy H:mm[:ss]", "M/d/yyyy h:mm[:ss] a")


def is_csv(path: str) -> bool:
    """Check whether a file path, directory path or glob has a CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema.

    Malformed values become null; a header mismatch fails the job.
    """
    return (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(schema).csv(path)
    )


def scan_dated_csv(
    spark: SparkSession, path: str, date_formats: Sequence[str] = SPREADSHEET_FORMATS
) -> DataFrame:
    """Read CSV with a required ``date`` column and inferred types. Invalid dates fail the job."""
    raw_df = _read_as_text(spark, path)
    if "date" not in raw_df.columns:
        raise ValueError(f"{path} has no date column, only {raw_df.columns}")
    parsed_date = floor_to_day(parse_timestamp(col("date"), date_formats, strict=True))
    # Most values have no time component, so try the cheaper date parser first.
    parsed_date = coalesce(parse_date(col("date")), parsed_date)
    return _infer_types(raw_df, date_columns=()).withColumn("date", parsed_date)


def scan_csv_lenient(
    spark: SparkSession, path: str, date_columns: Sequence[str] = ("date",)
) -> DataFrame | None:
    """Read any CSV with a header, or return None if the path does not exist.

    Date columns that fail to parse remain strings.
    """
    if not files.exists(spark, path):
        return None
    return _infer_types(_read_as_text(spark, path), date_columns)


def _read_as_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)


def _infer_types(raw_df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Cast each column to the narrowest type that fits all its values, using one aggregation.

    Spark's built-in schema inference treats a column as a string if even one value is 'NA'.
    """
    type_ranks, candidates = {}, {}
    for name in raw_df.columns:
        cell = col(quoted(name))
        if name in date_columns:
            parsed_date = floor_to_day(parse_timestamp(cell, SPREADSHEET_FORMATS))
            type_ranks[name], candidates[name] = (
                cell.isNotNull() & parsed_date.isNull()
            ).cast("int"), [parsed_date, cell]
        elif name != "date":
            # A cast is only used if all values are numeric or missing, so it needs no regex check.
            candidates[name] = [
                cell.try_cast("bigint"),
                finite(cell.try_cast("double")),
                cell,
            ]
            type_ranks[name] = _numeric_type_rank(cell)
    if not type_ranks:
        return raw_df
    max_ranks = raw_df.agg(*map(F.max, type_ranks.values())).first()
    return raw_df.withColumns(
        {name: candidates[name][rank or 0] for name, rank in zip(type_ranks, max_ranks)}
    )


def _numeric_type_rank(cell: Column) -> Column:
    """Return 0 for an integer or missing value, 1 for any other number, and 2 for text.

    To limit regex cost, a number is normally tested against only one pattern, and all patterns
    are anchored to the start of the cell.
    """
    is_integer = ~cell.contains(".") & cell.rlike(r"^ *[+-]?\d{1,18} *$")
    return (
        when(cell.isNull() | is_integer, 0)
        .when(cell.rlike(DECIMAL_NUMBER), 1)
        .when(cell.rlike(f"(?i)^ *(?:{'|'.join(NULL_TOKENS)}) *$"), 0)
        .otherwise(2)
    )
