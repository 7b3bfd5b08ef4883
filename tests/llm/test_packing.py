"""Tests for bin completion and sequence packing of tokenized documents."""

from collections import defaultdict
from itertools import chain
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepack.llm import bin_completion, packing
from linepack.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linepack.llm.words import tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    to_sorted_tuples,
    with_clashing_columns,
)


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Compute the minimum bin count using dynamic programming over all subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, f + s) if f + s <= capacity else (n + 1, s)
                for (n, f), s in transitions
            )
        )
    return best[-1][0]


def count_sequence_tokens(rows) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=10))
def test_small_instances_are_packed_optimally(sizes):
    bins = bin_completion.pack_bins(sizes, 60)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 60
    assert (
        bin_completion.bin_count_lower_bound(sizes, 60)
        <= len(bins)
        == compute_min_bins(sizes, 60)
    )


def test_search_finds_optimum_when_best_fit_is_suboptimal():
    rng, num_improved = Random(5), 0
    for _ in range(150):
        sizes = [rng.randint(18, 55) for _ in range(11)]
        bins = bin_completion.pack_bins(sizes, 100)
        assert len(bins) == compute_min_bins(sizes, 100) and sorted(
            chain(*bins)
        ) == sorted(sizes)
        num_improved += len(bins) < len(bin_completion.best_fit_decreasing(sizes, 100))
    assert num_improved >= 10


def test_packs_all_items_when_search_hits_step_limit():
    rng = Random(1)
    sizes = [rng.randint(700, 1900) for _ in range(3000)]
    bins = bin_completion.pack_bins(sizes, 4096)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 4096
    assert len(bins) <= len(bin_completion.best_fit_decreasing(sizes, 4096))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_pieces_match_reference_tokenizer(odd_docs, name):
    tokenizer = brute_force.load_reference_tokenizer(name)
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        ids = np.array([*brute_force.encode_text(tokenizer, text), 1], "<u4")
        chunks = [
            (start, ids[start : start + 500]) for start in range(0, len(ids), 500)
        ]
        expected += [
            (doc_id, start // 500, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    pieces = packing.tokenize_into_pieces(odd_docs, tokenizer_path(name), 500)
    assert to_sorted_tuples(pieces) == to_sorted_tuples(expected)


def test_sequences_concatenate_pieces_in_offset_order(odd_docs):
    packed = packing.pack_documents(odd_docs, tokenizer_path(WORD_TOKENIZER))
    rows = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == -(-sum(count_sequence_tokens(rows)) // 4096)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_grouped_packing_is_near_optimal_and_leaves_invalid_rows_unassigned(table):
    rng = Random(2)
    lengths = [rng.randint(1, 40) for _ in range(1000)] + [7] * 500
    pieces = table(
        "length long, offset string", *[(n, "mine") for n in [*lengths, None, 0, 101]]
    )
    rows = packing.pack_pieces(
        with_clashing_columns(pieces), 100, group_pieces=60
    ).collect()
    assigned = [row for row in rows if row.sequence_id is not None]
    assert len(rows) - len(assigned) == 3 and sorted(
        row.length for row in assigned
    ) == sorted(lengths)
    token_counts = count_sequence_tokens(assigned)
    assert max(token_counts) <= 100 and len(token_counts) <= sum(lengths) / 100 + 4


def test_empty_input(no_docs):
    assert (
        packing.pack_documents(no_docs, tokenizer_path(WORD_TOKENIZER)).collect() == []
    )
