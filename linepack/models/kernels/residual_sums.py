"""Split search for boosted trees, using residual histograms over segments of each sorted feature.

A node's histogram gives the score of the split at the end of each segment, and an upper bound for
splits inside it. Only segments whose bound reaches the best score are scanned row by row, which
finds the same split as an exhaustive search. The sums are integers, so subtracting one child's
histogram from its parent's gives exactly that of its sibling.
"""

from collections.abc import Sequence

import numpy as np

from linepack.models.kernels.cuts import accumulate

# A segment ends on a bin boundary, and all its splits fall within this many trailing rows.
TAIL = 16
# Bit width of the sum of a fit's absolute terms.
TERM_BITS = 50
# Extra bits added to quantized labels to hold the fractional part of a node's mean.
MEAN_BITS = 11
# Bounds on float32 rounding error: MARGIN is relative, for scores; SLACK is absolute, for sums.
MARGIN, SLACK = 1e-4, 2.0 ** (TERM_BITS - 19)
# Above this many candidate segments, it is worth checking a node for constant labels first.
MANY_STRETCHES = 150


class ResidualSumSearch:
    """Split search over the concatenated rows of several fits, given their (feature, row) bins."""

    def __init__(self, binned: Sequence[np.ndarray], min_leaf: int):
        self.min_leaf = min_leaf
        self.sizes = np.array([bins.shape[1] for bins in binned])
        self.starts = self.sizes.cumsum() - self.sizes
        self.count_bits = np.array([size.bit_length() for size in self.sizes.tolist()])
        segments, tails, is_split = zip(*map(_stretches, binned))
        self.stretches = np.hstack(segments).T.copy()
        self.width = max(map(len, tails))
        self.first_stretches = np.array(
            [fit_segments.min(axis=1) for fit_segments in segments]
        )

        def pad_and_stack(arrays: Sequence[np.ndarray]) -> np.ndarray:
            return np.vstack(
                [np.pad(arr, [(0, self.width - len(arr)), (0, 0)]) for arr in arrays]
            )

        self.tails = pad_and_stack([*map(np.add, tails, self.starts)])
        self.is_cut = pad_and_stack(is_split)
        self.has_inner_cut = self.is_cut[:, :-1].any(axis=1).reshape(-1, self.width)

    def terms(self, label: np.ndarray) -> np.ndarray:
        """Normalize and quantize labels per fit, packing a row count of 1 into the low bits."""
        totals = np.add.reduceat(np.abs(label), self.starts)
        scaled = label / np.where(totals > 0, totals, 1).repeat(self.sizes)
        scaled *= np.ldexp(1.0, TERM_BITS - self.count_bits).repeat(self.sizes)
        return (
            np.rint(scaled).astype(np.int64) << self.count_bits.repeat(self.sizes) | 1
        )

    def add(
        self,
        histograms: np.ndarray,
        terms: np.ndarray,
        rows: np.ndarray,
        node: np.ndarray,
    ) -> None:
        """Add the rows' terms to ``histograms``, which is indexed by (node, term sign, segment)."""
        row_terms = terms.take(rows)
        flat_idx = self.stretches.take(rows, axis=0)
        flat_idx += ((2 * node + (row_terms < 0)) * self.width)[:, None]
        np.add.at(
            histograms.reshape(-1),
            flat_idx.ravel(),
            row_terms.repeat(flat_idx.shape[1]),
        )

    def best_cuts(
        self,
        terms: np.ndarray,
        node_of_row: np.ndarray,
        nodes: np.ndarray,
        fit: np.ndarray,
        histograms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split: gain, feature, left count, and a row in the last left bin.

        Ties go to the first feature, then to the first split.
        """
        total, node, segment, end_sum = self._promising(histograms, fit)
        needs_scan = self._needed(terms, node_of_row, nodes, fit, node)
        node = node[needs_scan]
        segment = segment[needs_scan]
        end_sum = end_sum[needs_scan]
        bits = self.count_bits.take(fit)
        flat_idx = fit.take(node) * self.width + segment
        count_mask = (1 << bits) - 1
        rows = self.tails.take(flat_idx, axis=0).T.copy()
        sizes = total & count_mask
        left_sum = terms.take(rows)
        left_sum *= node_of_row.take(rows) == nodes.take(node)
        left_sum[0] += end_sum - left_sum.sum(axis=0)
        accumulate(left_sum)

        counts = left_sum & count_mask.take(node)
        left_sum >>= bits.take(node)
        left_sum <<= MEAN_BITS
        left_sum -= counts * ((total >> bits << MEAN_BITS) // sizes).take(node)
        score = np.square(left_sum.astype(np.float32))
        num_left = counts.astype(np.float32)
        num_right = sizes.astype(np.float32).take(node) - num_left
        score *= (np.minimum(num_left, num_right) >= self.min_leaf) & self.is_cut.take(
            flat_idx, axis=0
        ).T
        score /= num_left * num_right + 1e-9

        segment_best = score.max(axis=0)
        starts = node.searchsorted(np.arange(len(nodes)))
        best_score = np.maximum.reduceat(segment_best, starts)
        (tied,) = (segment_best == best_score.take(node)).nonzero()
        selected = tied.take(tied.searchsorted(starts))
        split_idx = score.take(selected, axis=1).argmax(axis=0), selected
        feature = (self.first_stretches[fit, 1:] <= segment[selected, None]).sum(axis=1)
        return best_score * sizes, feature, counts[split_idx], rows[split_idx]

    def _needed(
        self,
        terms: np.ndarray,
        node_of_row: np.ndarray,
        nodes: np.ndarray,
        fit: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Flag the candidate segments to scan. With constant labels all tie, so keep only the first."""
        needs_scan = np.ones(len(node), bool)
        bounds = node.searchsorted(np.arange(len(nodes) + 1))
        for i in np.flatnonzero(bounds[1:] - bounds[:-1] > MANY_STRETCHES):
            rows = slice(start := self.starts[fit[i]], start + self.sizes[fit[i]])
            node_terms = terms[rows][node_of_row[rows] == nodes[i]]
            needs_scan[bounds[i] + 1 : bounds[i + 1]] = (
                node_terms != node_terms[0]
            ).any()
        return needs_scan

    def _promising(
        self, histograms: np.ndarray, fit: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return node totals, and the node, segment and cumulative sum of each candidate segment."""
        count_mask = (1 << self.count_bits[fit, None]).astype(np.int32) - 1
        segment_sums = histograms[:, 0] + histograms[:, 1]
        feature_starts = self.first_stretches[fit]
        segment_sizes = segment_sums.astype(np.int32) & count_mask
        total = segment_sums.sum(axis=1, keepdims=True) // feature_starts.shape[1]
        # Reset the cumulative sum at the start of each feature.
        segment_sums[np.arange(len(fit))[:, None], feature_starts[:, 1:]] -= total
        cumulative = segment_sums.cumsum(axis=1)
        size = (total & count_mask).astype(np.float32)

        num_left = (cumulative.astype(np.int32) & count_mask).astype(np.float32)
        num_right = size - num_left
        mean = total.astype(np.float32) / size
        left_sum = cumulative.astype(np.float32)
        weight_product = num_left * num_right
        left_sum -= num_left * mean
        min_product = np.maximum(self.min_leaf * (size - self.min_leaf), 1)
        np.maximum(weight_product, min_product, out=weight_product)
        score = np.square(left_sum)
        is_left_valid = num_left >= self.min_leaf
        score /= weight_product
        score *= is_left_valid & (num_right >= self.min_leaf)
        min_score = np.sqrt(score.max(axis=1, keepdims=True)) * (
            1 - MARGIN
        ) - SLACK / np.sqrt(min_product)
        min_score = np.square(np.maximum(min_score, 0))

        # A cumulative sum stays within half the segment's absolute sum of its endpoints' midpoint.
        count = segment_sizes.astype(np.float32)
        bound = (histograms[:, 0] - histograms[:, 1]).astype(np.float32)
        bound += count * np.abs(mean)
        bound += np.abs(left_sum + _lag_segments(left_sum))
        # The weight product is concave, so its minimum is at a segment end or the minimum leaf size.
        cutoff = _lag_segments(weight_product)
        cutoff[:, :1] = min_product
        np.minimum(cutoff, weight_product, out=cutoff)
        cutoff *= 4 * min_score
        is_candidate = np.square(bound, out=bound) >= cutoff
        num_right += count
        is_candidate &= (
            is_left_valid & (num_right >= self.min_leaf) & self.has_inner_cut[fit]
        )
        is_candidate |= score >= min_score
        (flat_idx,) = (is_candidate & (segment_sizes > 0)).ravel().nonzero()
        return (
            total.ravel(),
            *np.divmod(flat_idx, self.width),
            cumulative.take(flat_idx),
        )


def _lag_segments(values: np.ndarray) -> np.ndarray:
    """Lag each node's values by one segment, filling the first segment with zero."""
    shifted = np.zeros_like(values)
    shifted[:, 1:] = values[:, :-1]
    return shifted


def _stretches(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment IDs by (feature, row), each segment's trailing rows, and which end a bin."""
    order, num_rows = bins.argsort(), bins.shape[1]
    is_bin_end = np.diff(np.take_along_axis(bins, order, axis=1), append=-1) != 0
    splits = np.flatnonzero(is_bin_end)
    ends = splits[np.diff(splits - splits % num_rows % TAIL, append=-1) != 0]
    lengths = np.diff(ends, prepend=-1)
    segments = np.empty_like(order)
    np.put_along_axis(
        segments, order, np.arange(len(ends)).repeat(lengths).reshape(-1, num_rows), 1
    )
    tail = ends[:, None] - (offsets := np.arange(TAIL)[::-1])
    is_split = is_bin_end.take(tail, mode="clip") & (offsets < lengths[:, None])
    return segments, order.take(tail, mode="clip"), is_split
