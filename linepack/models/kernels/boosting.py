"""Grow least-squares trees level by level for a batch of gradient boosting models.

A single series is too short to amortize NumPy's per-call overhead, so the rows of several
independent fits are concatenated. Splits are found from per-node histograms. Only the smaller child
of a split has its histogram built from rows; the larger child's is derived by subtracting that
histogram from the parent's.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

from linepack.models.kernels.residual_sums import ResidualSumSearch
from linepack.models.kernels.trees import LEAF, midpoints

# The right child is stored at ``left + 1``. Nodes pruned by the leaf limit have ``fit == NO_FIT``.
NODE_DTYPE = np.dtype(
    [(name, int) for name in ("fit", "depth", "feature", "left")]
    + [(name, float) for name in ("gain", "value")]
)
NO_FIT = -1
# Rows and nodes are processed in chunks of about this many elements to fit in the CPU cache.
BAND_CELLS = 20_000


class TreeGrower:
    """Grows one tree per fixed feature matrix for each set of labels. None disables a limit."""

    def __init__(
        self,
        matrices: Sequence[np.ndarray],
        max_bins: int | None,
        max_depth: int | None,
        max_leaves: int | None,
        min_leaf: int,
    ):
        self.sizes = np.array([len(x) for x in matrices])
        n_rows = int(self.sizes.sum())
        self.max_depth = max_depth or n_rows
        self.min_leaf = min_leaf
        self.max_leaves = max_leaves or n_rows
        self.max_nodes = 2 * min(
            len(matrices) << self.max_depth, len(matrices) + n_rows // min_leaf
        )

        bins, edges = zip(*(_bin_features(x, max_bins or len(x)) for x in matrices))
        self.bins = np.hstack(bins, dtype=np.int32)
        self.edges = np.hstack(edges)
        self.search = ResidualSumSearch(bins, min_leaf)
        # Histograms are double-buffered: each level overwrites those from two levels above.
        max_level_width = min(self.max_nodes // 2, len(matrices) * self.max_leaves)
        self.sums = np.empty((2, max_level_width, 2, self.search.width), np.int64)

    def grow(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree per fit and return the nodes in level order and each row's prediction."""
        terms = self.search.terms(labels)
        sizes = self.sizes
        n_nodes = len(self.sizes)
        nodes = np.zeros(self.max_nodes, NODE_DTYPE)
        fit_ids, left = nodes["fit"], nodes["left"]
        frontier = fit_ids[:n_nodes] = np.arange(n_nodes)
        row_to_leaf = frontier.repeat(sizes)
        leaf_counts = np.ones(n_nodes, int)
        # The rows in the frontier nodes, and each row's node position within the frontier.
        rows = np.arange(len(labels))
        node_pos = row_to_leaf.copy()
        self._add_up(hists := self.sums[0, :n_nodes], terms, rows, node_pos)
        for depth in range(1, self.max_depth + 1):
            chunks = _iter_array_chunks(
                self.search.width, frontier, fit_ids[frontier], hists
            )
            splits = [
                self.search.best_cuts(terms, row_to_leaf, *chunk) for chunk in chunks
            ]
            gain, feature, left_sizes, threshold_row = map(np.concatenate, zip(*splits))
            nodes["gain"][frontier], nodes["feature"][frontier] = gain, feature
            nodes["value"][frontier] = self.edges[feature, threshold_row]
            split_counts = np.bincount(
                fit_ids[frontier[gain > 0]], minlength=len(leaf_counts)
            )
            leaf_counts += split_counts
            for root in np.flatnonzero(split_counts * (leaf_counts > self.max_leaves)):
                _keep_best_splits(nodes, root, self.max_leaves - 1)
            is_split = nodes["gain"][frontier] > 0
            parents = np.sort(frontier[is_split])
            new_nodes = slice(n_nodes, n_nodes := n_nodes + 2 * len(parents))
            fit_ids[new_nodes], nodes["depth"][new_nodes] = (
                fit_ids[parents].repeat(2),
                depth,
            )
            left[parents] = np.arange(new_nodes.start, n_nodes, 2)

            bins = self.bins.take(rows + (feature * len(labels)).take(node_pos))
            side = node_pos + len(frontier) * (
                bins > self.bins[feature, threshold_row].take(node_pos)
            )
            children = np.where(is_split, left[frontier] + [[0], [1]], frontier)
            sizes = np.array([left_sizes, sizes - left_sizes])
            row_to_leaf[rows] = children.take(side)
            can_split = is_split & (sizes >= 2 * self.min_leaf)
            if depth == self.max_depth or not can_split.any():
                break

            # Order the larger children first, and the smaller children that remain leaves last.
            both_can_split = can_split[0] & can_split[1]
            one_can_split = can_split[0] ^ can_split[1]
            parent_pos = np.concatenate(
                [*both_can_split.nonzero(), *one_can_split.nonzero()]
            )
            smaller, larger = parent_pos + len(frontier) * sizes[:, parent_pos].argsort(
                axis=0
            )
            child_hists = self.sums[depth % 2, : 2 * len(parent_pos)]
            larger_hists = child_hists[: len(parent_pos)]
            smaller_hists = child_hists[len(parent_pos) :]
            self._add_up(
                smaller_hists,
                terms,
                *_select_side_rows(smaller, children.size, rows, side),
            )
            np.subtract(
                hists.take(parent_pos, axis=0, out=larger_hists, mode="wrap"),
                smaller_hists,
                out=larger_hists,
            )
            active_sides = np.concatenate([larger, smaller])[
                : np.count_nonzero(can_split)
            ]
            frontier = children.take(active_sides)
            sizes = sizes.take(active_sides)
            hists = child_hists[: len(active_sides)]
            rows, node_pos = _select_side_rows(active_sides, children.size, rows, side)
        return _assign_leaf_values(nodes[:n_nodes], row_to_leaf, labels)

    def _add_up(
        self,
        hists: np.ndarray,
        terms: np.ndarray,
        rows: np.ndarray,
        node_pos: np.ndarray,
    ):
        """Rebuild the given node histograms in place from their rows."""
        hists.fill(0)
        for chunk in _iter_array_chunks(len(self.bins), rows, node_pos):
            self.search.add(hists, terms, *chunk)


def flatten(stages: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each fit's node features and values across all stages, in tree storage order."""
    fit_ids, depth, feature, value = (
        np.concatenate([nodes[name] for nodes in stages])
        for name in ("fit", "depth", "feature", "value")
    )
    order = np.lexsort((depth, fit_ids))
    _, *indices_by_fit = np.split(
        order, fit_ids[order].searchsorted(np.arange(fit_ids.max() + 1))
    )
    return [
        (feature[indices].astype(np.int16), value[indices])
        for indices in indices_by_fit
    ]


def _select_side_rows(
    selected_sides: np.ndarray, n_sides: int, rows: np.ndarray, side: np.ndarray
):
    """Return the rows whose split side is in ``selected_sides``, and that side's index in it."""
    side_to_pos = np.full(n_sides, -1)
    side_to_pos[selected_sides] = np.arange(len(selected_sides))
    (indices,) = ((node_pos := side_to_pos.take(side)) >= 0).nonzero()
    return rows.take(indices), node_pos.take(indices)


def _iter_array_chunks(
    cells_per_item: int, *arrays: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield aligned chunks of ``arrays``, each covering about ``BAND_CELLS`` cells."""
    for start in range(
        0, len(arrays[0]), chunk_size := max(BAND_CELLS // cells_per_item, 1)
    ):
        yield [array[start : start + chunk_size] for array in arrays]


def _keep_best_splits(nodes: np.ndarray, root: int, n_splits: int) -> None:
    """Prune a tree to ``n_splits`` splits, chosen best-first, by zeroing the other nodes' gain."""
    gain, left = nodes["gain"], nodes["left"]
    leaf_heap = [(-gain.item(root), root)]
    while n_splits and leaf_heap:
        n_splits -= 1
        if left_child := left.item(heapq.heappop(leaf_heap)[1]):
            for child in (left_child, left_child + 1):
                heapq.heappush(leaf_heap, (-gain.item(child), child))
    pruned = [node for _, node in leaf_heap]
    for node in pruned:
        if left_child := left.item(node):
            pruned += left_child, left_child + 1
    gain[pruned] = 0


def _assign_leaf_values(nodes: np.ndarray, row_to_leaf: np.ndarray, labels: np.ndarray):
    """Collapse zero-gain splits and set each leaf's value to its mean label.

    Returns the nodes and each row's prediction.
    """
    is_leaf = nodes["gain"] == 0
    merged_into = np.arange(len(nodes))
    for node in np.flatnonzero(is_leaf & (nodes["left"] > 0)):
        children = slice(left_child := nodes["left"][node], left_child + 2)
        merged_into[children], nodes["fit"][children] = merged_into[node], NO_FIT
    leaf_ids = merged_into.take(row_to_leaf)
    sizes = np.bincount(leaf_ids, minlength=len(nodes))
    means = np.bincount(leaf_ids, labels, len(nodes)) / np.maximum(sizes, 1)
    nodes["feature"][is_leaf], nodes["value"][is_leaf] = LEAF, means[is_leaf]
    return nodes.copy(), means.take(leaf_ids)


def _bin_features(x: np.ndarray, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's bin index and upper bin edge, both shaped ``(n_features, n_rows)``."""
    order = x.T.argsort()
    sorted_columns = np.take_along_axis(x.T, order, axis=1)
    bins = np.empty(order.shape, int)
    edges = np.empty(order.shape)
    for feature, column in enumerate(sorted_columns):
        feature_edges = _upper_edges(column, max_bins)
        bins[feature, order[feature]] = feature_edges.searchsorted(column)
        edges[feature] = feature_edges[bins[feature]]
    return bins, edges


def _upper_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the upper bin edges for sorted ``values``.

    Uses one bin per distinct value, or quantile bins if that would exceed ``max_bins``.
    """
    edges = np.append(
        midpoints(values[:-1], values[1:])[values[:-1] < values[1:]], np.inf
    )
    if len(edges) <= max_bins:
        return edges
    quantiles = values[np.arange(1, max_bins + 1) * len(values) // max_bins - 1]
    return np.unique(edges[edges.searchsorted(quantiles)])
