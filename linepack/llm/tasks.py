"""Helpers for running this package's Python code on executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from linepack.sources import files

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on executors first."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *cols: Column | str,
) -> Column:
    """Apply a function from this package to ``cols`` as an Arrow UDF."""
    _prepare_session(spark)

    def compute(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(compute, return_type)(*cols)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, with each group's rows contiguous.

    Intended for millions of small groups, where per-group call overhead would dominate.
    The caller must limit the group size. ``key_col`` must be an integer column without nulls.
    """
    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col)
    return map_batches(
        sorted_df,
        lambda batches: map(func, _rebatch_by_group(batches, key_col)),
        schema,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and the ``n + 1`` offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _rebatch_by_group(batches: Batches, key_col: str) -> Batches:
    """Rebatch sorted input so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key_col].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured.

    Batches are kept small because intermediate arrays are several times the size of a text batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Make the library importable on executors, once per application."""
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("linepack"), "linepack"):
            archive.writestr(name, source)
    path = f"{files.create_temp_folder(spark, 'code')}/linepack-workers.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(files.qualified(spark, path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
