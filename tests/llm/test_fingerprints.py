"""Tests for quartile digests and their distance and similarity scores."""

from collections import Counter

from pyspark.sql.functions import col

from linepack.llm import fingerprints
from linepack.llm.fingerprints import (
    digest_distance,
    digest_similarity,
    with_fingerprint,
)
from tests.llm.corpora import make_edge_case_rows, generate_text


def decode_quartiles(digest: str) -> list[int]:
    return [int(digit, 16) >> shift & 3 for digit in digest[8:] for shift in (2, 0)]


def score_pairs(table, pairs):
    pairs_df = table("a string, b string", *pairs)
    digests_df = with_fingerprint(with_fingerprint(pairs_df, "a", "x"), "b", "y")
    x, y = col("x"), col("y")
    return digests_df.withColumns(
        {"score": digest_distance(x, y), "near": digest_similarity(x, y)}
    ).collect()


def test_bucket_counts_match_brute_force():
    data = generate_text(1, 3000).encode()
    expected = Counter(
        (sum((data + bytes(4))[i + p] << 8 * p for p in positions) * multiplier) % 2**64
        >> 56
        for i in range(len(data))
        for positions, multiplier in fingerprints._TRIPLETS.items()
    )
    assert fingerprints.bucket_counts(data).tolist() == [
        expected[bucket] for bucket in range(256)
    ]


def test_edge_case_rows_get_one_digest_per_distinct_text(odd_docs):
    result = with_fingerprint(odd_docs)
    assert result.columns == [*odd_docs.columns, "fingerprint"]
    pairs = [(row.text or "", row.fingerprint) for row in result.collect()]
    assert len(pairs) == len(make_edge_case_rows())
    assert len(set(pairs)) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert dict(pairs)[""] == "0" * 136
    longest_text_quartiles = decode_quartiles(
        max(pairs, key=lambda pair: len(pair[0]))[1]
    )
    assert all(
        abs(count - 64) <= 2 for count in Counter(longest_text_quartiles).values()
    )


def test_distance_is_capped_sum_of_header_and_bucket_distances(table):
    pairs = [
        (generate_text(seed, 200), generate_text(seed, 200 + 70 * seed))
        for seed in range(8)
    ]
    for row in score_pairs(table, [*pairs, (generate_text(1, 900), "0123456789" * 50)]):
        diffs = [abs(a - b) for a, b in zip(bytes.fromhex(row.x), bytes.fromhex(row.y))]
        header_distance = (diffs[0] > 0) + 3 * diffs[1] + 2 * (diffs[2] + diffs[3])
        bucket_distance = sum(
            (0, 1, 2, 6)[abs(a - b)]
            for a, b in zip(decode_quartiles(row.x), decode_quartiles(row.y))
        )
        assert row.score == min(
            header_distance + bucket_distance, fingerprints.MAX_DISTANCE
        )


def test_similarity_decreases_with_suffix_edit_size(table):
    text = generate_text(1, 600)
    other = generate_text(2, 600)
    edits = [
        text[: len(text) - size] + other[:size] for size in (0, 40, 1200, len(text))
    ]
    rows = score_pairs(table, [(text, edited) for edited in edits])
    identical, small_edit, large_edit, unrelated = (row.near for row in rows)
    assert 1 == identical > small_edit > 0.9 > large_edit > unrelated >= 0


def test_short_texts_are_similar_only_with_shared_content(table):
    rows = score_pairs(table, [(None, ""), ("a", "a"), ("a", "b"), ("", "text")])
    assert [round(row.near) for row in rows] == [1, 1, 0, 0]


def test_null_digest_returns_null_scores(table):
    df = table("x string, y string", (None, "0" * 136))
    x, y = col("x"), col("y")
    assert tuple(df.select(digest_distance(x, y), digest_similarity(x, y)).first()) == (
        None,
        None,
    )


def test_empty_input(no_docs):
    assert with_fingerprint(no_docs).collect() == []
