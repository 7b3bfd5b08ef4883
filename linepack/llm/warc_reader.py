"""Read WARC records directly from ZIP packages (WACZ) on any PyArrow file system.

The first step reads only each package's central directory and indexes to build a DataFrame of byte
ranges, which can be filtered (by URL, for example). The second step partitions the ranges by slice
and reads only those bytes, so packages of any size are read in parallel without being extracted.
"""

import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, floor, struct
from pyspark.sql.pandas.types import from_arrow_schema

from linepack.llm import zip_directory
from linepack.llm.frames import salted_join, store
from linepack.llm.tasks import BATCH_BYTES, Batches, map_batches
from linepack.llm.warc_records import PAGE_ID_HEADER, parse_index_line, parse_record
from linepack.llm.zip_directory import CorruptArchiveError
from linepack.session import estimate_parallelism

SLICE_BYTES = 1 << 20
# Ranges closer than this are coalesced into a single read request.
_MAX_COALESCE_GAP_BYTES = 1 << 16
_RANGES_PER_BATCH = 10_000

_RANGE_SCHEMA = pa.schema(
    {
        "package": "string",
        "member": "string",
        "url": "string",
        "offset": "int64",
        "length": "int64",
    }
)
_HEADERS = {
    "page_id": PAGE_ID_HEADER.lower(),
    "url": "warc-target-uri",
    "date": "warc-date",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "original_id": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(dict.fromkeys(_HEADERS, "string") | {"payload": "binary"})


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a glob pattern in a ``package`` column, without opening them."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("_metadata.file_path").alias("package"))


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return ``package, member, url, offset, length`` for each indexed record.

    Offsets are relative to the start of the package. Null and duplicate package paths are dropped.
    The job fails with an error naming the package if it is corrupt, has archives but no index, or
    has an archive that is not stored as an uncompressed ZIP member.
    """
    paths_df = packages_df.select("package").dropna().distinct()
    partitioned_df = paths_df.repartition(
        estimate_parallelism(packages_df.sparkSession)
    )
    return map_batches(
        partitioned_df, _locate_record_batches, from_arrow_schema(_RANGE_SCHEMA)
    )


def read_records(ranges_df: DataFrame) -> DataFrame:
    """Read the main headers and ``payload`` at each byte range. Revisits have a null payload."""
    sliced_df = ranges_df.select(
        "package", floor(col("offset") / SLICE_BYTES).alias("slice"), "offset", "length"
    )
    partitioned_df = sliced_df.repartition(
        estimate_parallelism(ranges_df.sparkSession), "package", "slice"
    )
    sorted_df = partitioned_df.sortWithinPartitions("package", "offset")
    records_df = map_batches(
        sorted_df, _read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(
    records_df: DataFrame, inherited_cols: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its original record and add ``refers_to``.

    ``refers_to`` is the original's page ID. It and the inherited columns are null if the original
    is not in ``records_df``. To reduce shuffle size, derive the columns you need from the payload
    first and inherit those instead.
    """
    inherited_cols = list(inherited_cols)
    nested_df = records_df.select("original_id", struct("*").alias("record"))
    nested_df = store(nested_df, "records")
    original_struct = struct(
        "record.page_id", *[col("record")[name].alias(name) for name in inherited_cols]
    )
    is_revisit = col("record.record_type").eqNullSafe("revisit")
    originals_df = (
        nested_df.filter(~is_revisit)
        .groupBy(col("record.record_id").alias("original_id"))
        .agg(first(original_struct).alias("original"))
    )
    resolved_df = salted_join(
        nested_df.filter(is_revisit), originals_df, "original_id", ["record.record_id"]
    )
    record_cols = [name for name in records_df.columns if name != "refers_to"]

    def build_projection(source: str) -> list:
        return [
            col(source if name in inherited_cols else "record")[name].alias(name)
            for name in record_cols
        ]

    revisits_df = resolved_df.select(
        *build_projection("original"), col("original.page_id").alias("refers_to")
    )
    non_revisits_df = nested_df.filter(~is_revisit).select(*build_projection("record"))
    return revisits_df.unionByName(non_revisits_df, allowMissingColumns=True)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(f"{package}: {error!r}") from error


def _locate_record_batches(batches: Batches) -> Batches:
    for batch in batches:
        for package in batch["package"].to_pylist():
            with _open_package(package) as file:
                for ranges in batched(
                    _iter_indexed_ranges(package, file), _RANGES_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*ranges)), _RANGE_SCHEMA)


def _iter_indexed_ranges(package: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = zip_directory.read_directory(file)
    archives, indexes = {}, []
    for member in members:
        name = member.name.removesuffix(".gz")
        if name.endswith((".cdx", ".cdxj")):
            indexes.append(member)
        elif name.endswith(".warc"):
            if member.method != zip_directory.STORED:
                raise CorruptArchiveError(
                    f"{member.name} is not stored, so it has no byte ranges"
                )
            start = zip_directory.data_offset(file, member)
            archives[posixpath.relpath(member.name, "archive")] = member, start
    if archives and not indexes:
        raise CorruptArchiveError("it has no CDXJ index")
    for index in indexes:
        for entry in filter(
            None, map(parse_index_line, zip_directory.member_lines(file, index))
        ):
            member, start = archives[entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= member.size:
                raise CorruptArchiveError(f"{index.name} points outside {member.name}")
            yield package, member.name, entry.get("url"), start + offset, length


def _read_record_batches(batches: Batches) -> Batches:
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    to_batch = partial(pa.record_batch, schema=_RECORD_SCHEMA)
    rows = []
    buffered_bytes = 0
    for package, package_ranges in groupby(ranges, itemgetter(0)):
        with _open_package(package) as file:
            for record in _fetch_ranges(file, (row[2:] for row in package_ranges)):
                if record.startswith(b"\x1f\x8b"):
                    record = zlib.decompress(record, zlib.MAX_WBITS | 16)
                headers, payload = parse_record(record)
                is_revisit = headers.get("warc-type") == "revisit"
                rows.append(
                    (
                        *map(headers.get, _HEADERS.values()),
                        None if is_revisit else payload,
                    )
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield to_batch(list(zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield to_batch(list(zip(*rows)))


def _fetch_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each ``(offset, length)`` range. Ranges must be sorted by offset."""
    for group in _coalesce_ranges(ranges):
        start = group[0][0]
        data = file.read_at(max(map(sum, group)) - start, start)
        yield from (
            data[offset - start : offset - start + length] for offset, length in group
        )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    group = []
    for offset, length in ranges:
        if group and offset > min(
            sum(group[-1]) + _MAX_COALESCE_GAP_BYTES, group[0][0] + SLICE_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    yield group
