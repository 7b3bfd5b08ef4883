"""Tests for SimHash deduplication, covering masks and connected components."""

import re
from itertools import combinations
from random import Random

import pytest

from linepack.llm import simhash
from linepack.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], generate_text(1, 70_000)], ids=len
)
def test_fingerprints_match_brute_force(text):
    assert simhash.simhash(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_hamming_radius_at_every_depth(radius):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = simhash.covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for differing_bits in combinations(free_bits, radius):
            assert any(
                not mask & sum(1 << bit for bit in differing_bits) for mask in masks
            )
        fixed_mask = masks[-1]


def test_splitting_oversized_buckets_preserves_clusters(table):
    rng, fingerprints = Random(3), set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = table(
        "fingerprint long", *[(fingerprint,) for fingerprint in fingerprints]
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius=3, bucket_limit=8
    ).collect()
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_near_duplicate_clusters(fingerprints, 3)


def test_connected_components_of_chain_star_and_pairs(table):
    edges = [(n, n + 1) for n in range(60)] + [(-1, n) for n in range(100, 300)]
    edges += [(400, 401), (401, 400), (500, 501)]
    nodes_by_component = {}
    for node, component in connected_components(
        table("a long, b long", *edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_edge_case_rows_are_assigned_min_doc_id_in_cluster(odd_docs):
    rows = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = []
    for cluster in brute_force.find_near_duplicate_clusters(
        {fingerprint for _, fingerprint in rows}, 3
    ):
        members = [row for row in rows if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    actual = simhash.find_near_duplicates(odd_docs).collect()
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_cluster(odd_docs, table):
    near_duplicate_df = table(
        "doc_id long, text string",
        (200, generate_text(100, 30_000).upper().lower() + " x"),
    )
    deduped_df = simhash.drop_near_duplicates(
        odd_docs.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduped_df.columns == odd_docs.columns
    expected = [0, *range(3, len(EDGE_CASE_TEXTS)), 100, 101, 101, None]
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        zip(expected)
    )


def test_deduplication_shuffles_text_once(spark, numbered, capsys):
    deduped_df = simhash.drop_near_duplicates(
        numbered([generate_text(1, 30), generate_text(1, 30), generate_text(2, 30)])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        deduped_df.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "valueSet#" in columns for columns in exchange_inputs)
        == 1
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []
    assert simhash.drop_near_duplicates(no_docs).collect() == []
