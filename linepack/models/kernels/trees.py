"""Storage layout and traversal of tree ensembles.

All trees share two arrays in breadth-first order: first the roots, then the two children of each
split in turn, so no pointers are needed. A node's value is its threshold, or its prediction if its
feature is ``LEAF``.
"""

import numpy as np

LEAF = -1

# Number of (tree, row) pairs traversed at a time, chosen to fit the CPU cache.
PAIRS_PER_CHUNK = 12_000
LEVELS_PER_PASS = 3


def leaf_values(feature: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return each tree's prediction for each row of ``x``, with shape (trees, rows)."""
    num_trees = tree_count(feature)
    is_split = feature != LEAF
    # Leaves point to themselves, so finished rows need not be filtered out at every level.
    left_child = np.where(
        is_split, num_trees - 2 + 2 * is_split.cumsum(), np.arange(len(feature))
    )
    threshold = np.where(is_split, value, np.inf)
    column = (feature * is_split).astype(np.intp)
    flat_x = x.ravel()
    leaves = np.empty(num_trees * len(x), np.intp)
    for start in range(0, len(leaves), PAIRS_PER_CHUNK):
        pair = np.arange(start, min(start + PAIRS_PER_CHUNK, len(leaves)))
        node = pair // len(x)
        row_start = (pair - node * len(x)) * x.shape[1]
        while len(pair):
            for _ in range(LEVELS_PER_PASS):
                goes_right = flat_x.take(
                    row_start + column.take(node)
                ) > threshold.take(node)
                node = left_child.take(node) + goes_right
            leaves[pair] = node
            (active,) = is_split.take(node).nonzero()
            pair = pair.take(active)
            node = node.take(active)
            row_start = row_start.take(active)
    return value.take(leaves).reshape(num_trees, len(x))


def descend(
    feature: np.ndarray,
    value: np.ndarray,
    x: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance (node, row of ``x``) pairs from one tree level to the next.

    Returns the indices of the pairs that were not at a leaf, and their new nodes and rows.
    """
    is_split = feature != LEAF
    left_child = 2 * is_split.cumsum() - 2
    active = is_split[node].nonzero()[0]
    node, row = node[active], row[active]
    goes_right = x.ravel()[row * x.shape[1] + feature[node]] > value[node]
    return active, left_child[node] + goes_right, row


def tree_count(feature: np.ndarray) -> int:
    """Return the number of trees by counting roots: the nodes that are not a child of any split."""
    return len(feature) - 2 * np.count_nonzero(feature != LEAF)


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds with ``lower <= threshold < upper``, even for adjacent floats."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)
