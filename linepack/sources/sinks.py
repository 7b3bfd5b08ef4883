"""Output writers. Each overwrites only a previous run's output of the same name."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from linepack.sources import files
from linepack.sources.csv_files import CSV_OPTIONS

log = logging.getLogger(__name__)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and return the stored table."""
    _overwrite_writer(rows, path).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in the shared working directory for plans that read them repeatedly.

    Unlike a cache, the written table survives executor loss and gives the optimizer its size.
    """
    rows.write.parquet(
        path := f"{files.create_temp_folder(rows.sparkSession, name)}/rows"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` on the executors' local disks for the duration of the block.

    This uses no storage memory. Disk space is freed when the block exits, whereas ``materialize``
    holds it until the application ends. Partitions on a lost executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def write_csv(
    rows: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = False
) -> None:
    """Write a directory of CSV files with headers, including for an empty result.

    Rows are sorted by ``order_by`` when the files are read in name order. Range partitioning splits
    a large series across several files. ``single_file`` is meant for small reports.
    """
    if single_file:
        rows = rows.repartition(1)
    if order_by:
        rows = (
            rows.sortWithinPartitions(*order_by)
            if single_file
            else rows.orderBy(*order_by)
        )
    _overwrite_writer(rows, path).options(
        **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def publish(
    rows: DataFrame, output_dir: str, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Write ``name.parquet`` for downstream jobs and a sorted, human-readable ``name.csv``."""
    stored_df = write_table(rows, f"{output_dir}/{name}.parquet")
    write_csv(stored_df, f"{output_dir}/{name}.csv", order_by)
    return stored_df


def write_features(
    rows: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    as_csv: bool,
    single_file: bool,
) -> DataFrame:
    """Write ``features.parquet``, and optionally a sorted ``features.csv`` for other tools."""
    stored_df = write_table(rows, f"{output_dir}/features.parquet")
    if as_csv or single_file:
        write_csv(stored_df, f"{output_dir}/features.csv", (*keys, "date"), single_file)
    return stored_df


def quarantine(rows: DataFrame, output_dir: str, description: str) -> int:
    """Set unusable input aside in ``rejected.parquet``, warn of it, and return the row count."""
    path = f"{output_dir}/rejected.parquet"
    observation = Observation()
    _overwrite_writer(
        rows.observe(observation, F.count("*").alias("rows")), path
    ).parquet(path)
    count = observation.get.get("rows", 0)
    if count:
        log.warning("%d %s set aside in %s", count, description, path)
    return count


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    files.reserve_output_path(rows.sparkSession, path)
    return rows.write.mode("overwrite")
