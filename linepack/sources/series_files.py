"""Read and write one CSV file per series, with the header ``date,<series name>``."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_csv

from linepack.functions.csv_text import cell_at
from linepack.functions.numbers import parse_number
from linepack.functions.times import parse_date
from linepack.session import estimate_parallelism
from linepack.sources import files
from linepack.sources.deliveries import explode_data_lines, with_header

_WRITER_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_series_files(df: DataFrame, output_dir: str) -> None:
    """Write ``series, date, value`` rows in date order, overwriting any previous output.

    Each file has a different header, so it is written as the first data row. Series names may
    contain any character, so partition directories use the sanitized name plus its hash.
    """
    spark = df.sparkSession
    headers_df = (
        df.select("series").distinct().selectExpr("*", "NULL", "'date'", "series")
    )
    data_df = df.selectExpr(
        "series", "date", "string(date) AS day", "string(value) AS cell"
    )
    partition_expr = "concat(left(regexp_replace(series, '[^A-Za-z0-9]', '_'), 40), '-', md5(series)) AS name"
    lines_df = data_df.union(headers_df).selectExpr(
        partition_expr, "date", "day", "cell"
    )
    sorted_df = (
        lines_df.repartition("name").sortWithinPartitions("name", "date").drop("date")
    )
    files.reserve_output_path(spark, output_dir)
    if (output_uri := files.qualified(spark, output_dir)).startswith("file:"):
        sorted_df = _write_from_executors(sorted_df, output_uri.removeprefix("file:"))
    sorted_df.write.mode("overwrite").options(**_WRITER_OPTIONS).partitionBy(
        "name"
    ).csv(output_dir)


def read_series_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read per-series CSVs as ``series, date, value``; the second column's header is the series."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    # By default, Spark would launch one task per directory just to list a single file.
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(_LISTING_PARALLELISM_KEY, estimate_parallelism(spark))
    try:
        text_df = reader.text(input_dir, wholetext=True).toDF("csv_text")
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
    return explode_data_lines(with_header(text_df)).select(
        cell_at("header", lit(1)).alias("series"),
        parse_date(cell_at("cells", lit(0))).alias("date"),
        parse_number(cell_at("cells", lit(1))).alias("value"),
    )


def _write_from_executors(sorted_df: DataFrame, output_dir: str) -> DataFrame:
    """Return an empty DataFrame whose tasks write the files directly to a mounted directory.

    Spark's writer then only clears the directory and marks it complete. Otherwise, Hadoop without
    its native library spawns three ``chmod`` processes per series, and the driver moves each file.
    Files are written atomically, and a retried task overwrites its earlier output.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, series_rows in groupby(rows, itemgetter(0)):
            temp_path = Path(output_dir, f"name={name}", f".{uuid.uuid4().hex}")
            temp_path.parent.mkdir(exist_ok=True)
            temp_path.write_bytes(b"".join(line + b"\n" for _, line in series_rows))
            temp_path.replace(temp_path.with_name("part-00000.csv"))
        return iter(())

    line = to_csv(struct("day", "cell"), _WRITER_OPTIONS).cast("binary")
    return sorted_df.select("name", line.alias("line")).mapInArrow(
        write_partition, sorted_df.schema
    )
