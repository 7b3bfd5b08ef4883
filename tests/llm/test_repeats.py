"""Tests for the depth-limited suffix sort and repeated substring removal."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepack.llm import suffix_sort
from linepack.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import generate_text, to_sorted_tuples

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=30, max_size=200
).map(bytes)


def assert_matches_brute_force(docs_df, depth: int, **options) -> None:
    rows = remove_repeats(docs_df, depth, **options).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        docs_df.select("doc_id", "text")
    )
    actual = [(row.kept, [tuple(span) for span in row.removed]) for row in rows]
    assert actual == remove_repeated_spans([row.text for row in rows], depth)


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 13))
def test_has_duplicate_prefix_flags_repeated_windows(data, depth):
    starts = np.arange(len(data) - depth + 1)
    window_counts = Counter(data[offset : offset + depth] for offset in starts)
    actual = suffix_sort.has_duplicate_prefix(
        data, starts, np.zeros_like(starts), depth
    )
    assert actual.tolist() == [
        window_counts[data[offset : offset + depth]] > 1 for offset in starts
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 30))
def test_window_anchor_is_position_independent(data, depth):
    for start, end, anchor in zip(*suffix_sort.anchor_runs(data, depth)):
        for offset in range(start, end):
            assert suffix_sort.anchor_runs(data[offset : offset + depth], depth)[2] == [
                anchor - offset
            ]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_matches_brute_force(odd_docs, 200)


def test_length_threshold_is_exact_and_matches_do_not_cross_document_boundaries(
    numbered,
):
    passage = generate_text(1, 100).replace("é", "e")
    below_threshold = passage[:199]
    at_threshold = passage[200:400]
    split_text = passage[400:600]
    texts = [
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"5{at_threshold}6",
        f"7{at_threshold}8",
    ]
    texts += [split_text[:100], split_text[100:], split_text]
    rows = remove_repeats(numbered(texts)).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [*texts[:2], "56", "78", *texts[4:]]


def test_partial_utf8_character_is_kept_in_bytes_and_replaced_in_text(numbered):
    rows = (
        remove_repeats(numbered(["abcdé", "abcdè"]), min_bytes=5)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.kept_text) for row in rows] == [
        (b"\xa9", "�"),
        (b"\xa8", "�"),
    ]


def test_splitting_oversized_buckets_preserves_matches(numbered):
    passage = generate_text(0, 70)
    line = generate_text(1, 24)
    snippets = [line, passage] * 45
    texts = [
        f"{generate_text(n % 50 + 2, 30)} {snippet} {generate_text(n + 99, 30)}"
        for n, snippet in enumerate(snippets)
    ]
    assert_matches_brute_force(numbered(texts), 200, bucket_limit=3)


@pytest.mark.parametrize("depth", [1, 13])
def test_two_letter_alphabet_matches_brute_force(numbered, depth):
    rng = Random(depth)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(40)] + [
        "z"
    ]
    assert_matches_brute_force(numbered(texts), depth, bucket_limit=20)


def test_empty_input_returns_no_rows(no_docs):
    result_df = remove_repeats(no_docs)
    assert result_df.columns == [*no_docs.columns, "removed", "kept", "kept_text"]
    assert result_df.collect() == []
