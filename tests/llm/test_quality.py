"""Tests for quality metrics and certified thresholds. The low-quality texts are synthetic."""

from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

import pytest

from linepack.llm import quality
from tests.llm.brute_force import compute_baseline_metrics
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASELINE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def verdicts(table):
    """Return quality results by (stratum, category), with every other document labelled."""
    rng, docs, categories = Random(4), [], []
    # (stratum, category, document count, min symbols, max symbols)
    corpus_spec = [
        ("plain", "good", 900, 0, 2),
        ("plain", "junk", 900, 30, 50),
        ("markup", "good", 900, 0, 60),
        ("markup", "junk", 300, 120, 200),
        ("rare", "good", 40, 0, 2),
        ("rare", "junk", 12, 30, 50),
    ]
    for stratum, category, count, min_symbols, max_symbols in corpus_spec:
        for n in range(len(docs), len(docs) + count):
            symbols, digits = "#" * rng.randint(
                min_symbols, max_symbols
            ), "1" * rng.randint(0, 40)
            docs.append((n, f"{generate_text(n, 40)} {symbols} {digits}", stratum, "s"))
            categories.append(category)
    labels = table(
        LABELS_SCHEMA,
        *[(n, int(categories[n] == "good")) for n in range(0, len(docs), 2)],
    )
    grouped = {}
    for row in quality.assess_quality(table(DOCUMENTS_SCHEMA, *docs), labels).collect():
        grouped.setdefault((row.stratum, categories[row.doc_id]), []).append(row)
    return grouped


def compute_rejection_rate(rows) -> float:
    unlabelled = [row for row in rows if row.doc_id % 2]
    return sum(not row.kept for row in unlabelled) / len(unlabelled)


def test_baseline_metrics_match_brute_force(numbered):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#"], k=n)) for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 9000) + "\n" + generate_text(1, 50)]
    rows = (
        quality.compute_quality_metrics(numbered(texts), "doc_id")
        .orderBy("doc_id")
        .select(*BASELINE_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        compute_baseline_metrics(text) for text in texts
    ]


def test_allowed_failures_match_exact_binomial_tail(table):
    rate = Fraction(1, 20)
    significance_level = 0.0125
    expected = []
    sample_sizes = [1, 85, 86, 200, 1000, 4000]
    for n in sample_sizes:
        pmf = (comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20 + 1))
        if num_passing := sum(tail <= significance_level for tail in accumulate(pmf)):
            expected.append((str(n), n, num_passing - 1))
    df = table("stratum string, n_good long", *[(str(n), n) for n in sample_sizes])
    assert to_sorted_tuples(
        quality.with_allowed_failures(df, float(rate), significance_level)
    ) == to_sorted_tuples(expected)


def test_keeps_unlabelled_good_documents_in_each_stratum(verdicts):
    for stratum in "plain", "markup", "rare":
        assert compute_rejection_rate(verdicts[stratum, "good"]) <= 0.05


def test_rejects_low_quality_documents_using_per_stratum_thresholds(verdicts):
    assert compute_rejection_rate(verdicts["plain", "junk"]) > 0.9
    assert compute_rejection_rate(verdicts["markup", "junk"]) > 0.9
    assert "symbols" in verdicts["markup", "junk"][0].failed_rules


def test_stratum_with_too_few_labels_uses_only_baseline_rules(verdicts):
    assert all(row.kept and not row.certified for row in verdicts["rare", "junk"])


def test_handles_edge_case_rows_and_labels(odd_docs, table):
    labels = table(
        LABELS_SCHEMA, (None, 1), (100, None), (101, 1), (101, 0), (101, 1), (999, 0)
    )
    filtered = quality.drop_low_quality(odd_docs, labels)
    assert filtered.columns == odd_docs.columns
    expected = [
        row[:2]
        for row in make_edge_case_rows()
        if not compute_baseline_metrics(row[1])[-1]
    ]
    assert to_sorted_tuples(filtered.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_empty_documents_and_labels(no_docs, table):
    assert quality.assess_quality(no_docs, table(LABELS_SCHEMA)).collect() == []
