"""Write web pages as indexed WARC archives in ZIP packages (WACZ), deduplicating payloads."""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, nullif, sha2, unhex

from linepack.llm.frames import store, text_or_empty
from linepack.llm.tasks import Batches, map_batches
from linepack.llm.warc_records import format_index_line, format_record, target_uri
from linepack.operators.skew import lookup_join
from linepack.sources import files

MIN_REVISIT_BYTES = 100
# Roll over to a new package at this size, which also limits each task's in-memory index.
PACKAGE_BYTES = 64 << 20
_GZIP_LEVEL = 3
_ARCHIVE_NAME = "data.warc.gz"


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new ``folder`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response and the others as revisits of it. Duplicates of that row are also written
    as responses, and a null ID is never the lowest. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and other columns are ignored. Empty input produces no packages.

    Each task attempt uses unique file names, and only packages from successful attempts are listed
    in ``manifest.parquet`` (``package, n_records``). Use the manifest rather than a folder listing.
    """
    spark = pages_df.sparkSession
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_digests_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals_df = store(duplicate_digests_df.drop("copies"), "originals")
    joined_df = lookup_join(
        hashed_df, originals_df, ["digest"], ["page_id", "url"], "left"
    )
    records_df = joined_df.select(
        "page_id",
        "url",
        "payload",
        "digest",
        nullif("original", "page_id").alias("original"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_partition,
        quote(files.qualified(spark, folder), "/:@"),
        package_bytes,
        date,
    )
    manifest_df = map_batches(records_df, write, "package string, n_records long")
    manifest_df.write.parquet(path := f"{folder}/manifest.parquet")
    return spark.read.schema(manifest_df.schema).parquet(path)


def _write_partition(
    folder: str, package_bytes: int, date: str, batches: Batches
) -> Batches:
    pages = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for first_page in pages:
        file_system, path = FileSystem.from_uri(
            package := f"{folder}/{uuid.uuid4().hex}.wacz"
        )
        with file_system.open_output_stream(path) as file, zipfile.ZipFile(
            file, "w"
        ) as zip_file:
            n_records = _fill_package(
                zip_file, chain([first_page], pages), package_bytes, date
            )
        yield pa.record_batch({"package": [package], "n_records": [n_records]})


def _fill_package(
    package: zipfile.ZipFile, pages: Iterable[tuple], target_bytes: int, date: str
) -> int:
    """Write pages until the archive reaches ``target_bytes`` and return the record count.

    Each record is compressed as a separate gzip member.
    """
    index_lines = []
    page_entries = [{"format": "json-pages-1.0"}]
    size = 0
    checksum = hashlib.sha256()
    with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
        for page_id, url, payload, digest, refers_to in pages:
            uri = target_uri(url)
            record = format_record(page_id, uri, payload, digest.hex(), refers_to, date)
            archive.write(
                compressed := zlib.compress(record, _GZIP_LEVEL, zlib.MAX_WBITS | 16)
            )
            checksum.update(compressed)
            location_fields = {
                "filename": _ARCHIVE_NAME,
                "offset": size,
                "length": len(compressed),
            }
            mime = "text/html" if refers_to is None else "warc/revisit"
            content_fields = {
                "mime": mime,
                "status": 200,
                "digest": f"sha256:{digest.hex()}",
            }
            index_lines.append(
                format_index_line(uri, date, **content_fields, **location_fields)
            )
            page_entries.append({"id": str(page_id), "url": uri, "ts": date})
            if (size := size + len(compressed)) >= target_bytes:
                break
    resources = [
        _resource_descriptor(f"archive/{_ARCHIVE_NAME}", checksum.hexdigest(), size)
    ]
    metadata_files = {
        "indexes/index.cdxj": sorted(index_lines),
        "pages/pages.jsonl": [json.dumps(page) + "\n" for page in page_entries],
    }
    for name, lines in metadata_files.items():
        package.writestr(
            name, data := "".join(lines).encode(), zipfile.ZIP_DEFLATED, _GZIP_LEVEL
        )
        resources.append(
            _resource_descriptor(name, hashlib.sha256(data).hexdigest(), len(data))
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, digest: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{digest}", "bytes": size}
