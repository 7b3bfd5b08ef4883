"""Tests that processing features in bands (column chunks) saves memory and yields identical trees."""

import tracemalloc

import numpy as np
import pytest

from linepack.models.kernels import boosting
from linepack.models.kernels.learners import Boosting


def test_tree_growth_peak_memory_is_below_feature_matrix_size():
    rng = np.random.default_rng(0)
    matrices = rng.normal(size=(25, 400, 40))
    labels = rng.normal(size=10_000)
    grower = boosting.TreeGrower(list(matrices), None, 3, None, 1)
    tracemalloc.start()
    grower.grow(labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < matrices.nbytes


@pytest.mark.parametrize("band_cells", [1, 700])
@pytest.mark.parametrize("limits", [{"max_depth": 3}, {"max_leaves": 9, "min_leaf": 7}])
def test_trees_are_independent_of_band_size(monkeypatch, band_cells, limits):
    rng = np.random.default_rng(0)
    x = rng.integers([1, 2, 7, 40, 10**6], size=(300, 5)).astype(float)
    y = x[:, 2] + rng.normal(size=300)
    learner = Boosting(trees=20, **limits)
    single_band_model = learner.fit(x, y)
    monkeypatch.setattr(boosting, "BAND_CELLS", band_cells)
    multi_band_model = learner.fit(x, y)
    assert (
        multi_band_model.node_feature.tolist()
        == single_band_model.node_feature.tolist()
    )
    assert multi_band_model.node_value.tolist() == single_band_model.node_value.tolist()
