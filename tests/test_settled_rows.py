"""Split search skips rows in pure nodes (identical labels) without changing the fitted trees."""

import numpy as np
import pytest

from linepack.models.kernels import cuts, residual_sums, stretches
from linepack.models.kernels.learners import Boosting, Forest, Learner

DAYS = 800


def fit_nodes_with_closed_days(learner: Learner) -> tuple[list, list]:
    """Fit on a market closed (price 0) every other day and return node features and values."""
    rng = np.random.default_rng(0)
    is_open = np.arange(DAYS) % 2
    x = np.c_[rng.normal(size=(DAYS, 8)), rng.integers(40, size=DAYS), is_open]
    model = learner.fit(x, is_open * (50 + x[:, 0] + rng.normal(size=DAYS)))
    return model.node_feature.tolist(), model.node_value.tolist()


@pytest.fixture
def summed_shapes(monkeypatch) -> list[tuple]:
    shapes = []

    def accumulate_spy(rows):
        shapes.append(rows.shape)
        cuts.accumulate(rows)

    for module in (stretches, residual_sums):
        monkeypatch.setattr(module, "accumulate", accumulate_spy)
    return shapes


def test_large_forest_nodes_search_only_their_own_rows(monkeypatch, summed_shapes):
    optimized_nodes = fit_nodes_with_closed_days(Forest(20))
    counts = [shape[0] - 1 for shape in summed_shapes]
    n_segments = DAYS // stretches.SEGMENT_LENGTH
    assert counts[:2] == [n_segments] * 2 and max(counts[2:]) <= n_segments / 2
    monkeypatch.setattr(stretches, "MIN_SHARE", 1)
    assert optimized_nodes == fit_nodes_with_closed_days(Forest(20))


def test_boosting_skips_row_level_search_in_pure_nodes(monkeypatch, summed_shapes):
    learner = Boosting(trees=5, max_depth=2)
    optimized_nodes = fit_nodes_with_closed_days(learner)
    # At worst, the open-days node scans all rows for each of its eight continuous features.
    assert sum(map(np.prod, summed_shapes)) < learner.trees * 8 * DAYS
    monkeypatch.setattr(residual_sums, "MANY_STRETCHES", np.inf)
    assert optimized_nodes == fit_nodes_with_closed_days(learner)
