"""Document similarity digests, based on the TLSH quartile digest of Oliver et al. (2013).

Six byte triplets from each five-byte sliding window are hashed into 256 buckets. The digest stores
only the quartile of each bucket's count, so a small edit changes few digits. Its 136 hex digits
encode a checksum, the logarithm of the length, two quartile ratios, and two bits per bucket.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    concat,
    conv,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from linepack.llm.frames import let, text_or_empty
from linepack.llm.tasks import apply_arrow_udf

BUCKETS = 256
# Approximate distance between digests with independent quartiles; higher scores are uninformative.
MAX_DISTANCE = 400

# Maps each triplet's byte offsets within the window to an odd hash multiplier.
_TRIPLETS = {
    (0, 1, 2): 0x9E3779B97F4A7C15,
    (0, 1, 3): 0xBF58476D1CE4E5B9,
    (0, 1, 4): 0x94D049BB133111EB,
    (0, 2, 3): 0xFF51AFD7ED558CCD,
    (0, 2, 4): 0xC4CEB9FE1A85EC53,
    (0, 3, 4): 0xD6E8FEB86659FD93,
}
_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in offsets)] for offsets in _TRIPLETS],
    np.uint64,
)
_MULTIPLIERS = np.array([[multiplier] for multiplier in _TRIPLETS.values()], np.uint64)
_WINDOWS_PER_CHUNK = 8192
_HEADER_DIGITS = 8
_LENGTH_STEPS_PER_DOUBLING = 4
_LOW_BITS = 0x55555555


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a digest of the UTF-8 bytes of ``text_col``, without a shuffle.

    Digests are deterministic and defined for text of any length; null or empty text gives all
    zeros. No other column is read, so null ids, duplicate rows and empty tables pass through
    unchanged. An existing column named ``output`` is overwritten.
    """
    data = text_or_empty(text_col).cast("binary")
    return docs.withColumn(
        output, apply_arrow_udf(docs.sparkSession, _compute_digests, "string", data)
    )


def digest_distance(a: Column, b: Column) -> Column:
    """Return a distance from 0 (equal) to ``MAX_DISTANCE`` (unrelated), or null if a digest is null.

    Each bucket adds the difference between its two quartiles, or 6 if they are opposite extremes.
    Each step of difference adds 3 for the length and 2 for the quartile ratios. A checksum mismatch
    adds 1.
    """
    checksum, length, q1_ratio, q2_ratio = [
        F.abs(_byte_at(a, i) - _byte_at(b, i)) for i in range(4)
    ]
    header_score = (checksum > 0).cast("int") + 3 * length + 2 * (q1_ratio + q2_ratio)
    score = header_score + _array_sum(
        zip_with(_quartile_words(a), _quartile_words(b), _word_distance)
    )
    return when(a.isNotNull() & b.isNotNull(), least(score, lit(MAX_DISTANCE)))


def digest_similarity(a: Column, b: Column) -> Column:
    """Return a similarity from 0 (unrelated) to 1 (equal), or null if a digest is null.

    Very short texts leave most buckets empty and would all appear similar, so their distance is
    normalized by the score they would get if they had no buckets in common.
    """
    words = concat(_quartile_words(a), _quartile_words(b))
    disjoint_distance = _array_sum(
        transform(words, lambda word: _word_distance(word, lit(0)))
    )
    bound = greatest(least(disjoint_distance, lit(MAX_DISTANCE)), lit(1))
    return let(
        digest_distance(a, b) / bound,
        lambda ratio: when(ratio > 1, 0.0).otherwise(1 - ratio),
    )


def bucket_counts(data: bytes) -> np.ndarray:
    """Count the triplets that hash to each bucket. Trailing windows are zero-padded."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _WINDOWS_PER_CHUNK):
        hashes = windows[start : start + _WINDOWS_PER_CHUNK].copy() & _MASKS
        hashes *= _MULTIPLIERS
        hashes >>= 56
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _compute_digests(array: pa.Array) -> pa.Array:
    texts = array.to_pylist()
    counts = np.array([bucket_counts(text) for text in texts]).reshape(-1, BUCKETS)
    quartiles = np.sort(counts)[:, [BUCKETS * q // 4 - 1 for q in (1, 2, 3)]]
    quartile_codes = sum(counts > quartiles[:, [q]] for q in range(3))
    fields = [
        [zlib.crc32(text) & 0xFF for text in texts],
        [
            ((len(text) + 1) ** _LENGTH_STEPS_PER_DOUBLING).bit_length() - 1
            for text in texts
        ],
        16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        quartile_codes.reshape(-1, BUCKETS // 4, 4) @ [64, 16, 4, 1],
    ]
    digests = np.column_stack(fields).astype(np.uint8)
    return pa.array([digest.tobytes().hex() for digest in digests], pa.string())


def _byte_at(digest: Column, index: int) -> Column:
    return conv(substring(digest, 2 * index + 1, 2), 16, 10).cast("int")


def _quartile_words(digest: Column) -> Column:
    """Return the bucket quartiles as an array of 32-bit words, with 16 buckets per word."""
    starts = sequence(
        lit(_HEADER_DIGITS + 1), lit(_HEADER_DIGITS + BUCKETS // 2), lit(8)
    )
    return transform(
        starts, lambda pos: conv(substring(digest, pos, 8), 16, 10).cast("long")
    )


def _word_distance(a: Column, b: Column) -> Column:
    low = a.bitwiseXOR(b).bitwiseAND(_LOW_BITS)
    high = shiftright(a.bitwiseXOR(b), 1).bitwiseAND(_LOW_BITS)
    two_apart = high.bitwiseAND(bitwise_not(low))
    opposite = high.bitwiseAND(low).bitwiseAND(
        bitwise_not(a.bitwiseXOR(shiftright(a, 1)))
    )
    return bit_count(low) + 2 * bit_count(two_apart) + 5 * bit_count(opposite)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
