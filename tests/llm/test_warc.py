"""Tests for writing and reading WACZ web archives. All pages and corrupt files are synthetic."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from linepack.llm import zip_directory
from linepack.llm.warc_reader import (
    find_packages,
    locate_records,
    read_records,
    resolve_revisits,
)
from linepack.llm.warc_writer import write_packages
from tests.llm.corpora import generate_text, to_sorted_tuples, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_TEMPLATE = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://example.org/%d\r\n"
    b"Content-Length: 6\r\n\r\nbody %d\r\n\r\n"
)


def build_third_party_package(
    archive_compression=zipfile.ZIP_STORED, indexed=True
) -> bytes:
    """Build a third-party-style WACZ with three uncompressed records and a multi-member gzip index."""
    records = [RECORD_TEMPLATE % (n, n) for n in range(3)]
    record_size = len(records[0])
    entries = [
        {
            "url": f"u{n}",
            "filename": "a.warc",
            "offset": str(n * record_size),
            "length": str(record_size),
        }
        for n in range(3)
    ]
    index_lines = [b"!meta 0 {}\n"] + [
        f"key 2020 {json.dumps(e)}\n".encode() for e in entries
    ]
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("notes/é.txt", "first")
        package.writestr("archive/a.warc", b"".join(records), archive_compression)
        if indexed:
            compressed_index = b"".join(map(gzip.compress, index_lines))
            package.writestr(
                "indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED
            )
        package.comment = (
            b"a comment with PK\x05\x06 and enough bytes after the signature"
        )
    return buffer.getvalue()


def test_edge_case_pages_round_trip(table, tmp_path):
    shared_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 200_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages_df = table(
        PAGES_SCHEMA,
        (5, "http://example.org/5", shared_html),
        (2, "http://example.org/a b\r\nWARC-Type: x", shared_html),
        (2, None, shared_html),
        (None, "", shared_html),
        (3, "u", short_html),
        (4, "u", short_html),
        (6, "u", None),
        (7, "u", embedded_header),
        (8, "u", long_html),
        (9, "u", long_html),
        (9, "u", long_html),
    )
    output_dir = str(tmp_path / "a b")
    manifest_df = write_packages(
        with_clashing_columns(pages_df), output_dir, package_bytes=500
    )
    records = resolve_revisits(read_records(locate_records(manifest_df))).collect()
    actual = [
        (row.page_id, row.record_type, row.refers_to, row.payload.decode())
        for row in records
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(2, "response", None, shared_html)] * 2
        + [(5, "revisit", 2, shared_html), (None, "revisit", 2, shared_html)]
        + [(3, "response", None, short_html), (4, "response", None, short_html)]
        + [(6, "response", None, ""), (7, "response", None, embedded_header)]
        + [
            (8, "response", None, long_html),
            (9, "revisit", 8, long_html),
            (9, "revisit", 8, long_html),
        ]
    )
    urls = {row.url for row in records if row.page_id == 2}
    assert urls == {"http://example.org/a%20b%0D%0AWARC-Type:%20x", "about:blank"}
    for path in (tmp_path / "a b").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


@pytest.mark.parametrize("zip64_from", [1, 2**31])
def test_central_directory_matches_stdlib_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    data = build_third_party_package()
    assert (b"PK\x06\x06" in data) == (zip64_from == 1)
    members = zip_directory.read_directory(reader := pa.BufferReader(data))
    reference_zip = zipfile.ZipFile(io.BytesIO(data.replace(b"with PK", b"with pk")))
    expected = [
        (i.filename, i.compress_size, i.header_offset) for i in reference_zip.infolist()
    ]
    assert [(m.name, m.size, m.header_offset) for m in members] == expected
    assert reader.read_at(5, zip_directory.data_offset(reader, members[0])) == b"first"


def test_reads_selected_records_from_third_party_zip64_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
    (tmp_path / "other tool.wacz").write_bytes(build_third_party_package())
    monkeypatch.undo()
    ranges_df = locate_records(find_packages(spark, f"{tmp_path}/*.wacz"))
    records_df = read_records(ranges_df.filter("url <> 'u1'")).select(
        "url", "record_type", "payload"
    )
    assert to_sorted_tuples(records_df) == [
        ("http://example.org/0", "resource", b"body 0"),
        ("http://example.org/2", "resource", b"body 2"),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (build_third_party_package()[:-70], "central directory"),
        (build_third_party_package(indexed=False), "no CDXJ index"),
        (build_third_party_package(zipfile.ZIP_DEFLATED), "not stored"),
    ],
    ids=["cut off", "unindexed", "deflated"],
)
def test_unreadable_package_error_includes_filename(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.wacz").write_bytes(content)
    with pytest.raises(PythonException, match=f"bad.wacz.*{complaint}"):
        locate_records(find_packages(spark, f"{tmp_path}/*.wacz")).collect()


def test_empty_input_returns_no_rows(table, tmp_path):
    manifest_df = write_packages(table(PAGES_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_records(locate_records(manifest_df))).collect() == []
