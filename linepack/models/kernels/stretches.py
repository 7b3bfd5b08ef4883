"""Split search for a forest's large nodes, using a shared presorted order to avoid per-node sorts.

Each feature's sort order is divided into segments. A node's segment sums give the scores of splits
between segments, and an upper bound for splits inside them. Only segments whose bound reaches the
best score are scanned row by row, which finds the same split as an exhaustive search.
Trees tend to split off the same rows, so each block of nodes segments only the rows it contains.
"""

from typing import NamedTuple

import numpy as np

from linepack.models.kernels.cuts import (
    LABEL_BITS,
    NodeBlock,
    EnumeratedSplits,
    accumulate,
    split_weight_product,
    score_splits,
    scores,
    accumulator_dtype,
)
from linepack.models.kernels.trees import LEAF

# The shared search is faster when at least MIN_NODES nodes each hold over MIN_SHARE of all rows.
MIN_SHARE, MIN_NODES = 0.15, 8
BLOCK_SEGMENTS = 80_000

# A segment's weight sum fits in 8 bits. Its label sum takes 20, above 12 for a coarse absolute sum.
SEGMENT_LENGTH = 16
SIZE_BITS, SIZE_SHIFT = 12, 8
# Minimum score of a useful split, and the bound on a score's relative rounding error.
LEAST_SCORE, MARGIN = 1e-20, 1e-4


class Segments(NamedTuple):
    """Row index, rank and whether the next rank is higher, indexed by (position, segment, feature)."""

    rows: np.ndarray
    ranks: np.ndarray
    is_gap: np.ndarray


class SharedSplitSearch:
    """Split search over a rank matrix, with a per-node cost proportional to the rows in its block.

    Row indices in blocks start at ``first_row``.
    """

    def __init__(self, ranks: np.ndarray, first_row: int):
        self.listed = EnumeratedSplits(ranks)
        self.first_row = first_row
        self.size, by_feature = len(ranks), ranks.T[self.listed.others]
        self.order = by_feature.argsort()
        self.rising = np.take_along_axis(by_feature, self.order, axis=1)

    def pays_for(self, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes for which the shared search is faster than sorting."""
        is_large = sizes > MIN_SHARE * self.size
        return is_large & (np.count_nonzero(is_large) >= MIN_NODES)

    def blocks(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Partition the nodes into blocks whose sums fit the CPU cache."""
        count = min(
            len(nodes) * self.order.size // (SEGMENT_LENGTH * BLOCK_SEGMENTS) + 1,
            len(nodes),
        )
        return np.array_split(nodes, count) if count else []

    def best_cuts(self, block: NodeBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature of each node's lowest squared error split, and the rank just below it."""
        payload = self._by_row(block)
        num_nodes = len(block.sizes)
        (active_rows,) = payload.max(axis=1).nonzero()
        payload = payload.take(np.append(active_rows, self.size), axis=0)
        segments = self._stretches(active_rows)
        terms = payload.astype(np.int16), (payload >> LABEL_BITS).astype(np.uint8)
        sums, bound = self._stretch_sums(segments, *terms)
        goes_left = self.listed.goes_left.take(active_rows, axis=0).T
        enum_scores = scores(
            *(goes_left @ term[:-1].astype(sums.dtype) for term in terms), block.total
        )
        best = enum_scores.max(axis=0, initial=LEAST_SCORE)
        candidates = self._promising(segments, sums, bound, block.total, best)
        segment, node = np.divmod(candidates, num_nodes)

        repeats = np.bincount(segment, minlength=segments.rows[0].size)
        rows, ranks, is_gap = (field.reshape(SEGMENT_LENGTH, -1) for field in segments)
        flat_idx = (rows * num_nodes).repeat(repeats, axis=1)
        is_gap = is_gap.repeat(repeats, axis=1)
        packed = payload.view(np.int32).take(np.add(flat_idx, node, out=flat_idx))
        label = packed.astype(np.int16).astype(sums.dtype)
        weight = packed >> LABEL_BITS
        label[0] += sums[0].take(candidates)
        weight[0] += sums[1].take(candidates).astype(weight.dtype)
        score = score_splits(label, weight, is_gap, block.total.take(node))

        np.maximum.at(best, node, segment_best := score.max(axis=0))
        (tied,), (enum_split, enum_node) = (
            segment_best == best.take(node)
        ).nonzero(), (enum_scores == best).nonzero()
        position = score[:, tied].argmax(axis=0)
        feature_idx = segment[tied] % len(self.order)
        node = np.concatenate([node[tied], enum_node])
        feature = np.concatenate(
            [self.listed.others[feature_idx], self.listed.feature[enum_split]]
        )
        left_rank = np.concatenate(
            [ranks[position, segment[tied]], self.listed.below[enum_split]]
        )
        priority_order = np.lexsort((feature, -block.preference[node, feature]))
        split_nodes, first = np.unique(node[priority_order], return_index=True)
        best_splits = np.full((2, num_nodes), LEAF)
        best_splits[:, split_nodes] = (
            feature[priority_order[first]],
            left_rank[priority_order[first]],
        )
        return tuple(best_splits)

    def _by_row(self, block: NodeBlock) -> np.ndarray:
        """Return the payload as a dense (row, node) matrix, with zero for rows not in a node."""
        sizes = block.sizes
        member = np.arange(sizes.sum()) + (
            block.starts + sizes - sizes.cumsum()
        ).repeat(sizes)
        flat_idx = (np.arange(len(sizes)) - self.first_row * len(sizes)).repeat(sizes)
        flat_idx += block.row.take(member) * np.intp(len(sizes))
        payload = np.zeros((self.size + 1, len(sizes)), np.uint32)
        payload.ravel()[flat_idx] = block.payload.take(member)
        return payload

    def _stretches(self, active_rows: np.ndarray) -> Segments:
        """Reindex the active rows and segment them. The index after the last row marks padding."""
        num_rows = len(active_rows)
        num_features = len(self.order)
        new_index = np.full(self.size, num_rows)
        new_index[active_rows] = np.arange(num_rows)
        positions = np.flatnonzero(
            (order := new_index.take(self.order)) < num_rows
        ).reshape(num_features, num_rows)
        rows = np.full((num_features, num_rows + -num_rows % SEGMENT_LENGTH), num_rows)
        ranks = np.zeros(rows.shape, np.int32)
        is_gap = np.zeros(rows.shape, bool)
        rows[:, :num_rows], ranks[:, :num_rows] = order.take(
            positions
        ), self.rising.take(positions)
        is_gap[:, :-1] = ranks[:, 1:] > ranks[:, :-1]
        shape = num_features, -1, SEGMENT_LENGTH
        return Segments(
            *(field.reshape(shape).T.copy() for field in (rows, ranks, is_gap))
        )

    def _stretch_sums(
        self, segments: Segments, label: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's label and weight prefix sums, and a bound on its absolute label sum."""
        magnitude = (np.abs(label).view(np.uint16) + (2**SIZE_SHIFT - 1)) >> SIZE_SHIFT
        # Pack the weights after the labels, four nodes per word, so that one pass sums both.
        num_nodes = label.shape[1]
        by_row = np.zeros((len(label), num_nodes + (num_nodes + 3) // 4), np.int32)
        np.bitwise_or(
            label.astype(np.int32) << SIZE_BITS, magnitude, out=by_row[:, :num_nodes]
        )
        by_row[:, num_nodes:].view(np.uint8)[:, :num_nodes] = weight
        totals = self._add_up(segments, by_row)
        packed = totals[..., :num_nodes].copy()
        weights = totals[..., num_nodes:].view(np.uint8)[..., :num_nodes]
        sums = np.empty(
            (2, len(packed) + 1, *packed.shape[1:]), accumulator_dtype(len(label))
        )
        sums[:, 0], sums[0, 1:], sums[1, 1:] = 0, packed >> SIZE_BITS, weights
        for component in sums:
            accumulate(component)
        packed &= 2**SIZE_BITS - 1
        packed <<= SIZE_SHIFT
        return sums, packed.astype(sums.dtype)

    def _add_up(self, segments: Segments, by_row: np.ndarray) -> np.ndarray:
        total = by_row.take(segments.rows[0], axis=0)
        for rows in segments.rows[1:]:
            total += by_row.take(rows, axis=0)
        return total

    def _promising(
        self,
        segments: Segments,
        sums: np.ndarray,
        bound: np.ndarray,
        total: np.ndarray,
        best_score: np.ndarray,
    ) -> np.ndarray:
        """Return flat indices into ``bound`` of candidate segments, given the best score so far."""
        label = sums[0]
        weight_product = split_weight_product(
            sums[1], np.tile(total, (sums.shape[2], 1))
        )
        score = np.square(label[1:])
        score /= weight_product[1:]
        min_score = np.maximum(
            score[segments.is_gap[-1]].max(axis=0, initial=0), best_score
        )
        # A cumulative sum stays within half the segment's absolute sum of its endpoints' midpoint.
        bound += np.abs(label[1:] + label[:-1])
        # The weight product is concave, so its minimum is at a segment end or at a weight of 1.
        cutoff = np.minimum(weight_product[1:], weight_product[:-1], out=score)
        np.maximum(cutoff, total - 1, out=cutoff)
        cutoff *= 4 * (1 - MARGIN) * min_score
        is_candidate = np.square(bound, out=bound) >= cutoff
        is_candidate[~segments.is_gap.any(axis=0)] = False
        return np.flatnonzero(is_candidate)
