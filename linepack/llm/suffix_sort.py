"""NumPy routines for substring deduplication: anchor selection and fixed-depth suffix sorting."""

import numpy as np

DIGIT_BYTES = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_length(depth: int) -> int:
    """Return the anchor length. Longer anchors prune more windows; shorter ones give longer runs."""
    return max(1, depth // 3)


def anchor_runs(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group sliding windows of ``depth`` bytes into runs that share an anchor.

    Returns each run's first window, exclusive end and anchor position. The anchor starts at the
    window's minimizer (the smallest short-substring hash, leftmost on ties), so its offset and
    bytes depend only on the window's content.
    """
    n_windows = len(data) - depth + 1
    n_candidates = depth - anchor_length(depth) + 1
    n_positions = n_windows + n_candidates - 1
    minimizers = _words(data)[:n_positions] >> np.uint64(
        64 - 8 * min(8, anchor_length(depth))
    )
    minimizers *= _HASH_MULTIPLIER
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(n_positions, dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    transitions = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    bounds = np.concatenate([[0], transitions, [n_windows]])
    return (
        bounds[:-1],
        bounds[1:],
        minimizers[bounds[:-1]].astype(np.uint32).astype(np.int64),
    )


def anchor_hashes(data: bytes, positions: np.ndarray, depth: int) -> np.ndarray:
    """Compute a 64-bit hash of each anchor. Collisions affect performance, not correctness."""
    words, length = _words(data), anchor_length(depth)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, length, 8):
        hashes ^= _radix_digits(words, positions + offset, min(8, length - offset))
        hashes ^= hashes >> np.uint64(31)
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def has_duplicate_prefix(
    data: bytes, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Flag suffixes that share their leading digit and first ``depth`` bytes with another suffix.

    Uses an MSD radix sort: each pass sorts and splits every group on its next digit. Singleton
    groups are pruned, and the sort stops at ``depth``.
    """
    words = _words(data)
    active = np.arange(len(suffixes))
    keys = leading_digits
    max_width = min(DIGIT_BYTES, (64 - len(suffixes).bit_length()) // 8)
    offset = 0
    while active.size:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        active = active[order[is_tied]]
        if offset == depth:
            break
        width = min(max_width, depth - offset)
        group_ids = np.cumsum(is_boundary[:-1][is_tied], dtype=np.uint64)
        keys = group_ids << np.uint64(8 * width) | _radix_digits(
            words, suffixes[active] + offset, width
        )
        offset += width
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[active] = True
    return is_duplicate


def _words(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def _radix_digits(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    return words[positions] >> np.uint64(64 - 8 * width)
