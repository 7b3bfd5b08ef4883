"""Tests that forest training and traversal optimizations reduce work without changing trees."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from linepack.models.kernels import cuts, forests, stretches, tasks, trees
from linepack.models.kernels.learners import Forest
from tests.support import day


def make_data_with_ties(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return features ranging from constant to unique, a negated copy of one, and noisy labels."""
    rng = np.random.default_rng(seed)
    x = rng.integers([1, 2, 7, 40, 10**6], size=(n_rows, 5)).astype(float)
    return np.c_[x, -x[:, 3]], x[:, 2] + rng.normal(size=n_rows)


def fit_forest_nodes(forest: Forest, x: np.ndarray, y: np.ndarray) -> tuple[list, list]:
    model = forest.fit(x, y)
    return model.node_feature.tolist(), model.node_value.tolist()


@pytest.mark.parametrize("seed", range(3))
def test_sorting_networks_produce_same_trees_as_standard_sort(monkeypatch, seed):
    monkeypatch.setattr(cuts, "NETWORK_LANES", 0)
    network_nodes = fit_forest_nodes(Forest(20), *make_data_with_ties(300, seed))
    monkeypatch.setattr(cuts, "NETWORK_ROWS", 0)
    assert network_nodes == fit_forest_nodes(
        Forest(20), *make_data_with_ties(300, seed)
    )


def test_tree_traversal_peak_memory_stays_close_to_output_size():
    model, (x, _) = Forest(100).fit(*make_data_with_ties(200)), make_data_with_ties(
        3000, seed=1
    )
    feature = model.node_feature
    value = model.node_value
    tracemalloc.start()
    tree_predictions = trees.leaf_values(feature, value, x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * tree_predictions.nbytes

    left_child = 98 + 2 * np.cumsum(feature != trees.LEAF)
    for tree, row in enumerate(range(29, 3000, 30)):
        node = tree
        while feature[node] != trees.LEAF:
            node = left_child[node] + (x[row, feature[node]] > value[node])
        assert tree_predictions[tree, row] == value[node]


def test_fit_predict_skips_branches_without_test_rows(monkeypatch):
    nodes_per_level = []
    original_describe = forests._describe

    def describe_spy(label, weight, starts, sizes):
        nodes_per_level.append(len(sizes))
        return original_describe(label, weight, starts, sizes)

    monkeypatch.setattr(forests, "_describe", describe_spy)
    (x, y), (x_test, _) = make_data_with_ties(200), make_data_with_ties(1, seed=1)
    y_hat = Forest(10).fit_predict(x, y, x_test)
    assert max(nodes_per_level) == 10
    assert y_hat == Forest(10).fit(x, y).predict(x_test)


@pytest.mark.parametrize("count", [2, 16, 17, 300, 1100])
@pytest.mark.parametrize("shape", [np.positive, np.sign, lambda y: 1 / y])
def test_pruned_split_search_matches_exhaustive_search(monkeypatch, count, shape):
    x, y = make_data_with_ties(count)
    monkeypatch.setattr(stretches, "MIN_SHARE", 1)
    expected_nodes = fit_forest_nodes(Forest(6), x, shape(y))
    monkeypatch.setattr(stretches, "MIN_SHARE", 0)
    monkeypatch.setattr(stretches, "MIN_NODES", 1)
    monkeypatch.delattr(cuts, "_sorted_lanes")
    assert fit_forest_nodes(Forest(6), x, shape(y)) == expected_nodes


def predict_and_count_sorted_rows(
    monkeypatch, folds: list, leak_free: bool
) -> tuple[pa.Table, int]:
    """Return forest predictions for the last days of a series and the number of rows sorted."""
    sorted_row_counts = []
    original_sort = cuts._sorted_lanes

    def sort_spy(keys, block):
        sorted_row_counts.append(block.sizes.sum())
        return original_sort(keys, block)

    x, y = make_data_with_ties(400 + len(folds))
    columns = {
        "date": [*map(day, range(len(x)))],
        "x": x.tolist(),
        "labels": y[:, None].tolist(),
    }
    series = pa.table(columns | {"fold_no": [None] * 400 + folds})
    with monkeypatch.context() as patch:
        patch.setattr(cuts, "_sorted_lanes", sort_spy)
        (predictions,) = tasks.score_folds(
            [series], {"rf": Forest(100)}, [7], leak_free
        )
    return predictions, sum(sorted_row_counts)


def test_pruning_sorts_fewer_rows_with_same_predictions_on_weekly_folds(monkeypatch):
    actual, n_sorted = predict_and_count_sorted_rows(
        monkeypatch, [1] * 7 + [2] * 7, leak_free=False
    )
    monkeypatch.setattr(stretches, "MIN_SHARE", 1)
    expected, n_baseline = predict_and_count_sorted_rows(
        monkeypatch, [1] * 7 + [2] * 7, leak_free=False
    )
    assert len(actual) == 14 and actual == expected and n_sorted < n_baseline / 2


def test_pruning_sorts_fewer_rows_with_same_predictions_on_holdout_month(monkeypatch):
    actual, n_sorted = predict_and_count_sorted_rows(
        monkeypatch, [1] * 30, leak_free=True
    )
    monkeypatch.setattr(stretches, "MIN_SHARE", 1)
    expected, n_baseline = predict_and_count_sorted_rows(
        monkeypatch, [1] * 30, leak_free=True
    )
    assert len(actual) == 30 and actual == expected and n_sorted < 0.7 * n_baseline
