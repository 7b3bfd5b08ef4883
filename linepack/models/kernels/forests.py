"""Vectorized, level-wise training of fully grown least-squares trees on bootstrap samples.

Splits are scored on labels quantized to 16 bits of each node's range; leaf values are exact means.
The deep levels of one forest have too few nodes to amortize the overhead of an array operation, so
several independent forests can be grown in one batch, with their rows concatenated.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from linepack.models.kernels.cuts import (
    LABEL_BITS,
    MAX_WEIGHT,
    WEIGHT_BITS,
    NodeBlock,
    SortedSplitSearch,
)
from linepack.models.kernels.stretches import SharedSplitSearch
from linepack.models.kernels.trees import LEAF, descend, midpoints

# Approximate number of rows per batch of a level's nodes, chosen to fit the CPU cache.
NODE_BATCH_ROWS = 20_000

Level = tuple[np.ndarray, np.ndarray]


class BootstrapSample(NamedTuple):
    """The training data of a series and the random draws for a subset of its trees.

    For each tree, ``weights`` holds the number of times each row was drawn, and ``preference``
    holds a positive tie-breaking priority for each feature.
    """

    x: np.ndarray
    y: np.ndarray
    weights: np.ndarray
    preference: np.ndarray


class NodeBatch(NamedTuple):
    """Consecutive nodes of a level and their member rows, with each node's offset and size."""

    nodes: slice
    members: slice
    starts: np.ndarray
    sizes: np.ndarray


def grow_levels(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, preference: np.ndarray
) -> Iterator[Level]:
    """Grow the full trees of one ``BootstrapSample``, yielding node features and values by level."""
    return (
        level
        for (level,) in grow_levels_batched(
            [BootstrapSample(x, y, weights, preference)]
        )
    )


def grow_levels_batched(
    samples: Sequence[BootstrapSample], queries: Sequence[np.ndarray] | None = None
) -> Iterator[list[Level]]:
    """Yield the node features and values of each sample, one level at a time.

    If ``queries`` gives the rows to predict for each sample, only the branches those rows reach are
    grown, and the others end in NaN. Predictions for those rows match the full trees exactly.
    """
    stacked = _StackedSamples(samples)
    tree_counts = [len(sample.weights) for sample in samples]
    members, sizes = map(
        np.concatenate, zip(*map(_root_members, samples, stacked.firsts))
    )
    bounds = np.cumsum([0, *tree_counts])
    # The working arrays list all left children first. ``position`` is a node's index in the output.
    tree = position = np.arange(num_nodes := bounds[-1])
    if queries is not None:
        query_counts = [*map(len, queries)]
        queries = np.vstack(queries)
        rows_by_sample = np.split(np.arange(len(queries)), np.cumsum(query_counts))
        query_row = np.concatenate([*map(np.tile, rows_by_sample, tree_counts)])
        query_node = tree.repeat(np.repeat(query_counts, tree_counts))

    while num_nodes:
        batches, row = _batch_nodes(sizes), members >> WEIGHT_BITS
        mean, feature, left_rank = stacked.best_cuts(
            row, members & MAX_WEIGHT, sizes, tree, batches
        )
        threshold, right_sizes, goes_right = stacked.split(
            row, feature, left_rank, tree, batches
        )
        is_split = feature != LEAF
        level = np.full(num_nodes, LEAF, np.int16), np.full(num_nodes, np.nan)
        level[0][position], level[1][position] = feature, np.where(
            is_split, threshold, mean
        )
        yield [
            (level[0][start:end], level[1][start:end])
            for start, end in pairwise(bounds)
        ]

        first_child = np.append(0, 2 * (level[0] != LEAF).cumsum())
        position, bounds = first_child[position] + [[0], [1]], first_child[bounds]
        num_nodes, is_active = bounds[-1], np.array([is_split, is_split])
        if queries is not None and num_nodes:
            _, query_node, query_row = descend(*level, queries, query_node, query_row)
            is_active &= np.bincount(query_node, minlength=num_nodes + 2)[position] > 0
        members = np.concatenate(
            [
                members[batch.members].compress(
                    (right == side) & active[batch.nodes].repeat(batch.sizes)
                )
                for side, active in zip((False, True), is_active)
                for batch, right in zip(batches, goes_right)
            ]
        )
        sizes = np.array([sizes - right_sizes, right_sizes])[is_active]
        tree = np.array([tree, tree])[is_active]
        position = position[is_active]


class _StackedSamples:
    """The concatenated rows of several bootstrap samples, with their split searches."""

    def __init__(self, samples: Sequence[BootstrapSample]):
        xs, ys, _, preferences = zip(*samples)
        ranks, values = zip(*map(_dense_rank, xs))
        self.y, self.preference, self.values = map(
            np.concatenate, (ys, preferences, values)
        )
        self.firsts = np.cumsum([0, *map(len, xs[:-1])])
        self.sample_of_tree = np.arange(len(xs)).repeat([*map(len, preferences)])
        self.shared = [*map(SharedSplitSearch, ranks, self.firsts)]
        stacked = np.vstack(ranks)
        self.sorting = SortedSplitSearch(stacked, max(map(len, xs)))
        self.by_feature = stacked.T.ravel()

    def best_cuts(
        self,
        row: np.ndarray,
        weight: np.ndarray,
        sizes: np.ndarray,
        tree: np.ndarray,
        batches: Sequence[NodeBatch],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's mean label, best split feature, and the rank just below that split."""
        stats = [
            _describe(self.y.take(row[span]), weight[span], *layout)
            for _, span, *layout in batches
        ]
        mean, total, needs_search, payload = map(np.concatenate, zip(*stats))
        starts = sizes.cumsum() - sizes
        sample = self.sample_of_tree.take(tree)
        searches = []
        for sample_idx, shared in enumerate(self.shared):
            (nodes,) = (needs_search & (sample == sample_idx)).nonzero()
            needs_search[large_nodes := nodes[shared.pays_for(sizes[nodes])]] = False
            searches += [(shared, block) for block in shared.blocks(large_nodes)]
        searches += [
            (self.sorting, block)
            for block in self.sorting.blocks(*needs_search.nonzero(), sizes)
        ]
        feature, left_rank = np.full((2, len(sizes)), LEAF, np.int32)
        for search, nodes in searches:
            fields = (
                starts[nodes],
                sizes[nodes],
                total[nodes],
                self.preference.take(tree[nodes], axis=0),
            )
            feature[nodes], left_rank[nodes] = search.best_cuts(
                NodeBlock(row, payload, *fields)
            )
        return mean, feature, left_rank

    def split(
        self,
        row: np.ndarray,
        feature: np.ndarray,
        left_rank: np.ndarray,
        tree: np.ndarray,
        batches: Sequence[NodeBatch],
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each node's threshold and right child size, and each batch's right-child mask."""
        right_rank = left_rank + 1
        right_sizes = np.empty(len(left_rank), int)
        goes_right = []
        for nodes, span, starts, sizes in batches:
            rank_diff = self.by_feature.take(
                row[span] + (feature[nodes] * len(self.y)).repeat(sizes)
            )
            rank_diff -= right_rank[nodes].repeat(sizes)
            # Viewed as unsigned, the left rows' negative differences wrap, so the minimum skips them.
            right_rank[nodes] += np.minimum.reduceat(
                rank_diff.view(np.uint32), starts
            ).view(np.int32)
            goes_right.append(rank_diff >= 0)
            right_sizes[nodes] = np.add.reduceat(goes_right[-1], starts, dtype=np.int32)
        offset = self.firsts.take(self.sample_of_tree.take(tree))
        bounds = (
            self.values[offset + rank * (feature != LEAF), feature]
            for rank in (left_rank, right_rank)
        )
        return midpoints(*bounds), right_sizes, goes_right


def _dense_rank(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's zero-based dense rank within its column, and a rank-to-value lookup."""
    ranks = np.empty(x.shape, np.int32)
    values = np.zeros(x.shape)
    for feature, column in enumerate(x.T):
        distinct, ranks[:, feature] = np.unique(column, return_inverse=True)
        values[: len(distinct), feature] = distinct
    return ranks, values


def _root_members(
    sample: BootstrapSample, first_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root members (row index packed above the weight bits) and the count per root."""
    rows = first_row + np.arange(len(sample.y))
    is_in_bag = sample.weights > 0
    members = rows.astype(np.int32) << WEIGHT_BITS | sample.weights.astype(np.int32)
    return members.compress(is_in_bag.ravel()), np.count_nonzero(is_in_bag, axis=1)


def _batch_nodes(sizes: np.ndarray) -> list[NodeBatch]:
    starts = np.append(0, sizes.cumsum())
    bounds = np.unique(
        [*starts.searchsorted(np.arange(0, starts[-1], NODE_BATCH_ROWS)), len(sizes)]
    )
    return [
        NodeBatch(
            slice(a, b),
            slice(starts[a], starts[b]),
            starts[a:b] - starts[a],
            sizes[a:b],
        )
        for a, b in pairwise(bounds.tolist())
    ]


def _describe(
    label: np.ndarray, weight: np.ndarray, starts: np.ndarray, sizes: np.ndarray
):
    """Return each node's mean, total weight and impurity flag, and each member's low sort key bits."""
    # Shift by the node's first label so that constant labels have exactly zero deviation.
    first_label = label[starts]
    buffer = weight.astype(float)
    total = np.add.reduceat(weight, starts, dtype=np.int32)
    deviation = label - first_label.repeat(sizes)
    deviation *= buffer
    offset = np.add.reduceat(deviation, starts) / total
    deviation -= np.multiply(buffer, offset.repeat(sizes), out=buffer)
    max_deviation = np.maximum.reduceat(np.abs(deviation, out=buffer), starts)
    deviation /= np.where(max_deviation > 0, max_deviation, 1).repeat(sizes)
    deviation *= 2 ** (LABEL_BITS - 1) - 1
    payload = np.rint(deviation, out=deviation).astype(np.int32)
    payload &= 2**LABEL_BITS - 1
    payload |= weight << LABEL_BITS
    return (
        first_label + offset,
        total.astype(np.float32),
        max_deviation > 0,
        payload.view(np.uint32),
    )
