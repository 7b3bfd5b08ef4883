"""Tests comparing the corpus queries with brute-force references on the sample data."""

import zlib
from array import array

import duckdb
import pyarrow.parquet as pq
import pytest

from linepack.llm import queries
from linepack.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import to_sorted_tuples
from tests.llm.test_packing import count_sequence_tokens
from tests.support import assert_same_rows


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = brute_force.load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in texts.items():
        ids = array("I", [*brute_force.encode_text(tokenizer, text), 1])
        chunks = [
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
        expected += [
            (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
            for start, chunk in chunks
        ]
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    token_counts = count_sequence_tokens(rows)
    assert max(token_counts) <= 4096 and len(token_counts) == -(
        -sum(token_counts) // 4096
    )


def test_token_digests(spark, sample_dir, texts):
    tokenizer = brute_force.load_reference_tokenizer(queries.BYTE_TOKENIZER)
    expected = []
    for doc_id, text in texts.items():
        ids = brute_force.encode_text(tokenizer, text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert to_sorted_tuples(
        queries.token_digests(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_texts_without_boilerplate(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(TEXTS_WITHOUT_BOILERPLATE).to_arrow_table()
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)


def test_archived_pages(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_column_by_id(sample_dir, "pages", "html").items()):
        original_id = first_id_by_html.get(html) if len(html.encode()) >= 100 else None
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (page_id, len(html.encode()), sha256(html), record_type, original_id)
        )
        first_id_by_html.setdefault(html, page_id)
    assert to_sorted_tuples(
        queries.archived_pages(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    simhashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = []
    for cluster in brute_force.find_near_duplicate_clusters(set(simhashes.values()), 3):
        members = [doc_id for doc_id, value in simhashes.items() if value in cluster]
        expected += [
            (doc_id, f"{simhashes[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_removed_repeats(spark, sample_dir, texts):
    results = zip(texts.items(), brute_force.remove_repeated_spans(texts.values(), 200))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(removed_spans),
            sha256(remaining),
        )
        for (doc_id, text), (remaining, removed_spans) in results
    ]
    assert to_sorted_tuples(
        queries.removed_repeats(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_quality_verdicts(spark, sample_dir, texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (doc_id, *brute_force.compute_baseline_metrics(text))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(row[:7] for row in rows) == to_sorted_tuples(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    labels = read_column_by_id(sample_dir, "labels", "quality")
    good_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    bad_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 0 and row.certified
    ]
    assert sum(good_kept) >= 0.95 * len(good_kept) and sum(bad_kept) < 0.2 * len(
        bad_kept
    )
