"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) assigns each bit a non-zero binary vector of length ``radius + 1`` and
builds one table per vector, keyed by the bits whose vector has an odd dot product with it. For any
``radius`` bits, some vector is orthogonal to all of theirs, so two fingerprints within the radius
always share a bucket. The same holds for a bucket's unmasked bits, so an oversized bucket can be
split with another covering family without missing any pair.
"""

from functools import cache, partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linepack.llm.components import connected_components, union_sets
from linepack.llm.frames import (
    doc_key,
    salted_join,
    unique_column_name,
    split_skewed_groups,
    store,
    text_or_empty,
)
from linepack.llm.tasks import apply_arrow_udf, map_groups
from linepack.operators.skew import with_group_stats

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
# Buckets with more distinct fingerprints than this are split before pairwise comparison.
BUCKET_LIMIT = 512
_SHINGLES_PER_CHUNK = 60_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component. Texts with no words have fingerprint 0 and are
    matched like any other. Duplicate rows are all returned. Null ids sort last, so ``component_id``
    is null only if every member's id is null. Null text is treated as empty, and long text is not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, radius, bucket_limit
    )
    return salted_join(
        doc_fingerprints, clusters.drop("first"), "fingerprint", ["key"]
    ).select(
        "key.doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``find_near_duplicates`` component.

    The texts are shuffled once, after map-side deduplication.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, radius, bucket_limit)
    key_col = unique_column_name(docs, "key")
    representatives = clusters.filter(col("first") == col("leader")).select(
        col("first.key").alias(key_col)
    )
    deduplicated = docs.withColumn(key_col, doc_key()).dropDuplicates([key_col])
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        n_shingles += chunk.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


@cache
def covering_masks(radius: int, fixed: int = 0) -> tuple[int, ...]:
    """Return signed masks extending ``fixed``; for any ``radius`` other bits, one excludes them."""
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        1 << bit if bit < 63 else -(1 << 63)
        for bit in range(64)
        if not fixed >> bit & 1
    ]
    return tuple(
        fixed
        + sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & table).bit_count() % 2
        )
        for table in vectors
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges ``a, b`` that span exactly the near-duplicate components of the fingerprints.

    Each bucket emits fewer edges than it has members. A split roughly halves its free bits, and
    ``n`` free bits allow at most ``2 ** n`` distinct members, so a few splits are always enough.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            f"a radius of {radius} needs a bucket_limit of at least {2**radius}"
        )
    masks = array(*[lit(mask).cast("long") for mask in covering_masks(radius)])
    refined_masks = apply_arrow_udf(
        fingerprints.sparkSession, partial(_refine_masks, radius), "array<long>", "mask"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    searchable, oversized = [], fingerprints
    while oversized is not None:
        entries = oversized.select("fingerprint", explode(masks).alias("mask"))
        if searchable:
            entries = store(entries.distinct(), "divided-prints")
        within_limit, oversized = split_skewed_groups(
            entries.withColumn("bucket", bucket),
            "bucket",
            bucket_limit,
            ["fingerprint"],
        )
        searchable.append(within_limit.select("bucket", "fingerprint"))
        if oversized is not None:
            oversized = _with_shared_bits(store(oversized, "crowded-prints"))
            masks = refined_masks
    entries = reduce(DataFrame.unionByName, searchable)
    return map_groups(
        entries, "bucket", partial(_find_bucket_edges, radius), "a long, b long"
    )


def _with_shared_bits(entries: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with a ``mask`` of the bits that are constant in its bucket.

    Many masks match the same cluster. This merges their buckets so the cluster is split only once.
    """
    bit_aggs = {"in_any": (bit_or, "fingerprint"), "in_all": (bit_and, "fingerprint")}
    with_stats = with_group_stats(entries, ["bucket"], ["fingerprint"], **bit_aggs)
    return with_stats.selectExpr("fingerprint", "~(in_any ^ in_all) AS mask").distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, fingerprint`` per row, and ``first, leader`` per distinct fingerprint.

    ``first`` is the fingerprint's row with the smallest id, and ``leader`` is the representative
    of its component. Fingerprints are deduplicated before the search.
    """
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "shingle_words must be positive, and radius must not be negative"
        )
    fingerprint = apply_arrow_udf(
        docs.sparkSession,
        partial(_simhashes, shingle_words),
        "long",
        text_or_empty().cast("binary"),
    )
    doc_fingerprints = store(
        docs.select(doc_key().alias("key"), fingerprint.alias("fingerprint")),
        "simhashes",
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-prints",
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, bucket_limit)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    with_leader = with_group_stats(
        members, ["component"], ["fingerprint"], leader=(F.min, "first")
    )
    fingerprints = fingerprints.join(
        with_leader.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return doc_fingerprints, fingerprints.withColumn(
        "leader", coalesce("leader", "first")
    )


def _simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _refine_masks(radius: int, masks: pa.Array) -> pa.Array:
    encoded = masks.dictionary_encode()
    families = [covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()]
    return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)


def _find_bucket_edges(radius: int, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket and emit edges to their union-find roots."""
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    left, offset = np.arange(len(fingerprints)), 1
    while (left := left[left + offset < bucket_ends[left]]).size:
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distances <= radius]
        union_sets(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    is_non_root = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
    )
