"""Vectorized split search for random forest nodes, sorting each node's rows independently.

Nodes of similar size are grouped into blocks that fit in the CPU cache. Within a block, one sort
and one cumulative sum score every candidate split for every feature and node. Low-cardinality
features skip the sort: a matrix product gives the left-side sums for each of their splits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linepack.models.kernels.trees import LEAF

BLOCK_CELLS = 150_000
# Splits are enumerated for features with at most this many distinct values.
LOW_CARDINALITY_LIMIT = 12
# A lane holds the sort keys of one (node, feature) pair. Use a sorting network when the lane length
# is at most NETWORK_ROWS and the lane count is at least NETWORK_LANES times that length.
NETWORK_ROWS, NETWORK_LANES = 32, 60

# Sort key layout, from the least significant bit: row label, row weight, rank within one feature.
LABEL_BITS = 16
WEIGHT_BITS = 4
RANK_SHIFT = LABEL_BITS + WEIGHT_BITS
MAX_WEIGHT = 2**WEIGHT_BITS - 1


class NodeBlock(NamedTuple):
    """A batch of nodes. Each sample has an index in ``row`` and its low key bits in ``payload``."""

    row: np.ndarray
    payload: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    total: np.ndarray
    preference: np.ndarray


class EnumeratedSplits:
    """All candidate splits for the low-cardinality features in a matrix of dense ranks."""

    def __init__(self, ranks: np.ndarray):
        split_counts = ranks.max(axis=0)
        is_enumerated = split_counts < LOW_CARDINALITY_LIMIT
        # The split searches require at least one feature that is not enumerated.
        is_enumerated[split_counts.argmax()] = False
        self.others = np.flatnonzero(~is_enumerated)
        self.feature, self.below = np.nonzero(
            np.arange(LOW_CARDINALITY_LIMIT) < (split_counts * is_enumerated)[:, None]
        )
        self.goes_left = (ranks.take(self.feature, axis=1) <= self.below).astype(
            np.float32
        )


class SortedSplitSearch:
    """Finds splits in a rank matrix, at a cost that scales with node size.

    The matrix may hold several independently ranked series of up to ``max_rows`` rows each.
    """

    def __init__(self, ranks: np.ndarray, max_rows: int):
        self.listed = EnumeratedSplits(ranks)
        fits_32_bits = max_rows << RANK_SHIFT <= 2**32
        sort_ranks = ranks.take(self.listed.others, axis=1)
        self.keys = (
            sort_ranks.astype(np.uint32 if fits_32_bits else np.uint64) << RANK_SHIFT
        )
        self.half_type = np.uint16 if fits_32_bits else np.uint32
        # A node's candidates are the best split of each sorted feature plus all enumerated splits.
        self.feature = np.append(self.listed.others, self.listed.feature)
        self.below = np.append(np.full(sort_ranks.shape[1], LEAF), self.listed.below)
        self.by_feature = self.feature.argsort(kind="stable")

    def blocks(self, nodes: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of similarly sized nodes, largest first, to reduce padding."""
        nodes = nodes[np.argsort(-sizes[nodes])]
        negated_sizes, start = -sizes[nodes], 0
        while start < len(nodes):
            max_size = -int(negated_sizes[start])
            capacity = BLOCK_CELLS // (max_size * self.keys.shape[1]) + 1
            n_similar = int(negated_sizes.searchsorted(-(3 * max_size // 4))) - start
            end = start + min(capacity, max(n_similar, capacity // 12 + 1))
            yield nodes[start:end]
            start = end

    def best_cuts(self, block: NodeBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the split feature and threshold rank that minimize each node's squared error."""
        block, (n_nodes, n_features) = _pad_block(block), (
            len(block.sizes),
            self.keys.shape[1],
        )
        lanes = _sorted_lanes(self.keys, block)
        labels = lanes[:-1].astype(np.int16).astype(accumulator_dtype(len(lanes)))
        high_bits = np.right_shift(lanes, LABEL_BITS, out=lanes).astype(self.half_type)
        is_boundary = high_bits[1:] > high_bits[:-1] | MAX_WEIGHT
        split_scores = score_splits(
            labels,
            high_bits[:-1] & MAX_WEIGHT,
            is_boundary,
            block.total.repeat(n_features),
        )

        candidate_scores = np.vstack(
            [
                split_scores.max(axis=0).reshape(n_nodes, -1).T,
                self._listed_scores(block),
            ]
        )
        best_score = candidate_scores.max(axis=0)
        order = self.by_feature
        tie_breaker = (candidate_scores == best_score)[order] * block.preference.T[
            self.feature[order]
        ]
        best_idx = order.take(tie_breaker.argmax(axis=0))
        lane = np.arange(0, n_nodes * n_features, n_features) + np.minimum(
            best_idx, n_features - 1
        )
        split_pos = split_scores.take(lane, axis=1).argmax(axis=0)
        threshold = np.where(
            best_idx < n_features,
            high_bits[split_pos, lane] >> WEIGHT_BITS,
            self.below.take(best_idx),
        )
        return np.where(best_score > 0, self.feature.take(best_idx), LEAF), threshold

    def _listed_scores(self, padded: NodeBlock) -> np.ndarray:
        """Return the scores of the enumerated splits, shaped ``(n_splits, n_nodes)``."""
        payload = padded.payload
        terms = np.empty(
            (len(padded.sizes), 2, len(payload)), accumulator_dtype(len(payload))
        )
        terms.T[:, 0], terms.T[:, 1] = payload.astype(np.int16), payload >> LABEL_BITS
        left_sums = terms @ self.listed.goes_left.take(padded.row.T, axis=0)
        return scores(*left_sums.transpose(1, 2, 0).copy(), padded.total)


def accumulator_dtype(rows: int) -> type:
    """Return the smallest float dtype that sums ``rows`` centered labels without rounding."""
    return np.float32 if rows < 2**10 else np.float64


def score_splits(
    labels: np.ndarray, weights: np.ndarray, is_boundary: np.ndarray, total: np.ndarray
):
    """Score the split after each row of each lane. Invalid splits get a non-positive score.

    Modifies ``labels`` and ``weights`` in place.
    """
    accumulate(labels)
    accumulate(weights)
    weights *= is_boundary
    return scores(labels, weights, total)


def scores(
    left_sum: np.ndarray, left_weight: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Score splits from their left-side label and weight sums. May overwrite ``left_sum``."""
    split_scores = left_sum.astype(np.float32, copy=False)
    split_scores *= split_scores
    split_scores /= split_weight_product(
        left_weight.astype(np.float32, copy=False), total
    )
    return split_scores


def split_weight_product(left_weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the product of the left and right weights, slightly negative if a side is empty."""
    product = total - left_weight
    product *= left_weight
    product -= 1e-9
    return product


def accumulate(rows: np.ndarray) -> None:
    """Compute an in-place cumulative sum along axis 0. For wide rows, a row-wise loop is faster."""
    previous = rows[0]
    if previous.size < 300:
        rows.cumsum(axis=0, dtype=rows.dtype, out=rows)
        return
    for current in rows[1:]:
        previous = np.add(previous, current, current)


def _pad_block(block: NodeBlock) -> NodeBlock:
    """Arrange samples by (position, node), padding short nodes with a repeated zero-weight row."""
    position = np.arange(block.sizes[0])[:, None]
    sample_indices = np.minimum(block.starts + position, block.starts + block.sizes - 1)
    payload = block.payload.take(sample_indices)
    payload[block.sizes[-1] :] *= position[block.sizes[-1] :] < block.sizes
    return block._replace(row=block.row.take(sample_indices), payload=payload)


def _sorted_lanes(keys: np.ndarray, padded: NodeBlock) -> np.ndarray:
    """Return one column of keys per (node, feature) pair, sorted in ascending order."""
    lanes = keys.take(padded.row, axis=0).reshape(length := len(padded.row), -1)
    lanes |= padded.payload.repeat(keys.shape[1], axis=1)
    if length > NETWORK_ROWS or lanes.shape[1] < NETWORK_LANES * length:
        lanes.sort(axis=0)
        return lanes

    lanes = list(lanes)
    scratch = np.empty_like(lanes[0])
    for i, j in _SORTING_NETWORKS[length]:
        np.minimum(lanes[i], lanes[j], out=scratch)
        np.maximum(lanes[i], lanes[j], out=lanes[j])
        lanes[i], scratch = scratch, lanes[i]
    return np.array(lanes)


def _sorting_network(length: int) -> Iterator[tuple[int, int]]:
    """Yield the comparator index pairs of Batcher's merge exchange sort for ``length`` items."""
    powers = [1 << bit for bit in reversed(range((length - 1).bit_length()))]
    for bit in powers:
        for gap, expected_bit in [
            (bit, 0),
            *((power - bit, bit) for power in powers if power > bit),
        ]:
            yield from (
                (i, i + gap) for i in range(length - gap) if i & bit == expected_bit
            )


_SORTING_NETWORKS = {
    length: list(_sorting_network(length)) for length in range(2, NETWORK_ROWS + 1)
}
