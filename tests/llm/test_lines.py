"""Tests for cross-site boilerplate removal. All pages are synthetic."""

from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    sequence,
    transform,
)

from linepack.llm import lines
from tests.llm.corpora import make_edge_case_rows, to_sorted_tuples

PAGES_SCHEMA = "doc_id long, source string, text string"
PAGES_WITH_SHARED_LINES = [
    (1, "a", "Menu\nown one\n\nMenu\nsite footer"),
    (2, "b", "  Menu\r\nown two\n\ntwo sites"),
    (3, "", "Menu"),
    (4, "a", "site footer\n\ntwo sites"),
    (4, "a", "site footer\n\ntwo sites"),
    (None, None, "two sites\nMenu\nmenu"),
]


def test_removes_only_lines_meeting_distinct_site_threshold(table):
    cleaned = lines.remove_boilerplate(
        table(PAGES_SCHEMA, *PAGES_WITH_SHARED_LINES), min_sites=3
    ).drop("source")
    assert to_sorted_tuples(cleaned) == to_sorted_tuples(
        [
            (1, "own one\n\nsite footer", [0, 3]),
            (2, "own two\n\ntwo sites", [0]),
            (3, "", [0]),
            (4, "site footer\n\ntwo sites", []),
            (4, "site footer\n\ntwo sites", []),
            (None, "two sites\nmenu", [1]),
        ]
    )


def test_keep_first_retains_line_in_first_document(table):
    cleaned = lines.remove_boilerplate(
        table(PAGES_SCHEMA, *PAGES_WITH_SHARED_LINES), min_sites=3, keep_first=True
    )
    assert [row.doc_id for row in cleaned.collect() if "Menu" in row.text] == [1]


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    doc_lines = transform(
        sequence("id", lit(400)), lambda n: format_string("line %d", n)
    )
    docs = spark.range(1, 401).select(
        col("id").alias("doc_id"),
        col("id").alias("source"),
        array_join(doc_lines, "\n").alias("text"),
    )
    boilerplate = lines.find_boilerplate_lines(
        lines.explode_lines(docs), 100, sketch_bits=7
    ).collect()
    exact_counts = sorted(row.n_sites for row in boilerplate if row.is_exact)
    assert len(boilerplate) == 301
    assert exact_counts[:20] == list(range(100, 120)) and len(exact_counts) < 150


def test_preserves_edge_case_rows_without_boilerplate(odd_docs):
    cleaned = lines.remove_boilerplate(odd_docs, min_sites=2)
    assert cleaned.columns == [*odd_docs.columns, "removed_lines"]
    expected = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    assert to_sorted_tuples(cleaned.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_empty_input(no_docs):
    assert lines.remove_boilerplate(no_docs).collect() == []
