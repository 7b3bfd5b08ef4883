"""Tests for the numerical kernels used in Spark tasks, run without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from linepack.models.kernels import forests, learners, tasks, trees
from linepack.models.kernels.learners import Boosting, Forest, Ridge
from tests.brute_force import fit_predict_tree


def make_synthetic_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return features and noisy labels built from a step function and an interaction term.

    One feature in the interaction has ties. A constant and an uninformative feature are included.
    """
    rng = np.random.default_rng(seed)
    x = np.c_[
        rng.normal(size=(n_rows, 3)), rng.integers(4, size=n_rows), np.ones(n_rows)
    ]
    return x, 3 * (x[:, 0] > 0) + x[:, 1] * x[:, 3] + rng.normal(0, 0.3, n_rows)


def test_ridge_matches_closed_form_and_ignores_constant_features():
    model = Ridge().fit(
        np.array([[1, 0.1], [2, 0.1], [3, 0.1], [4, 0.1]]), np.array([2, 4, 6, 8])
    )
    assert model.coefficients.tolist() == [pytest.approx(5 / 3), 0]
    assert model.intercept == pytest.approx(5 / 6)


def test_ridge_is_stable_with_large_collinear_features():
    feature = 1e9 * np.arange(6.0)
    model = Ridge().fit(np.c_[feature, feature], feature / 1e9)
    assert model.coefficients.sum() == pytest.approx(1e-9, rel=1e-9)
    assert np.abs(model.coefficients).max() < 1e-6


def test_imputation_uses_exact_medians_and_ignores_all_nan_features():
    x = np.array([[1, np.nan], [4, np.nan], [np.nan, np.nan], [2, np.nan], [3, np.nan]])
    assert tasks.impute(np.array([[np.nan, 9.0]]), tasks.medians(x)).tolist() == [
        [2.5, 0]
    ]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "limits", [{"max_depth": 3}, {"min_leaf": 7}, {"max_leaves": 6, "min_leaf": 3}]
)
def test_boosting_matches_brute_force(seed, limits):
    x, y = make_synthetic_data(70, seed)
    expected = np.full(len(y), y.mean())
    for _ in range(4):
        expected += 0.1 * fit_predict_tree(x, y - expected, np.ones(len(y)), **limits)
    np.testing.assert_allclose(
        Boosting(trees=4, **limits).fit(x, y).predict(x), expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_forest_matches_brute_force_at_every_depth(seed):
    (x, y), weights = make_synthetic_data(60, seed), np.random.default_rng(
        seed
    ).integers(4, size=(3, 60))
    levels = list(forests.grow_levels(x, y, weights, np.ones((3, 5))))
    for tree, weight in enumerate(weights):
        in_bag = row = weight.nonzero()[0]
        node = np.full(len(row), tree)
        means = np.zeros(60)
        for depth, level in enumerate(levels):
            weighted_sum = np.bincount(node, (weight * y)[row])[node]
            means[row] = weighted_sum / np.bincount(node, weight[row])[node]
            expected = fit_predict_tree(
                x[in_bag], y[in_bag], weight[in_bag], max_depth=depth
            )
            np.testing.assert_allclose(means[in_bag], expected)
            _, node, row = trees.descend(*level, x, node, row)
        tree_predictions = trees.leaf_values(*map(np.concatenate, zip(*levels)), x)
        assert tree_predictions[tree, in_bag].tolist() == y[in_bag].tolist()


@pytest.mark.parametrize("rows", [900, 4200])
@pytest.mark.parametrize(
    "learner",
    [
        Forest(40),
        Boosting(max_depth=3),
        Boosting(max_leaves=31, min_leaf=20, max_bins=255),
    ],
)
def test_tree_ensembles_generalize_to_holdout_data(learner, rows):
    x, y = make_synthetic_data(500, seed=1)
    assert (
        np.mean((learner.fit_predict(*make_synthetic_data(rows), x) - y) ** 2)
        < 0.1 * y.var()
    )


@pytest.mark.parametrize("part_pairs", [learners.PART_PAIRS, 2000, 100])
def test_lazy_tree_growth_matches_full_forest_predictions(monkeypatch, part_pairs):
    monkeypatch.setattr(learners, "PART_PAIRS", part_pairs)
    (x, y), (x_test, _) = make_synthetic_data(300), make_synthetic_data(7, seed=1)
    full_model = Forest(30).fit(x, y)
    lazy_predictions = Forest(30).fit_predict(x, y, x_test)
    assert trees.tree_count(full_model.node_feature) == 30
    assert np.mean((full_model.predict(x) - y) ** 2) < 0.02 * y.var()
    assert lazy_predictions.tolist() == full_model.predict(x_test).tolist()
    assert lazy_predictions[3] == full_model.predict(x_test[3:4])[0]


@pytest.mark.parametrize("limits", [{"max_depth": 3}, {"max_leaves": 6, "min_leaf": 3}])
def test_batched_boosting_matches_individual_fits(limits):
    xs, ys = zip(
        *(make_synthetic_data(n_rows, n_rows) for n_rows in (70, 1, 300, 5, 41))
    )
    ys = [y * scale for y, scale in zip(ys, (1e9, 1, 1e-9, 1, 0))]
    learner = Boosting(trees=8, **limits)
    for batched, individual in zip(
        learner.fit_each(xs, ys), map(learner.fit, xs, ys), strict=True
    ):
        assert batched.node_feature.tolist() == individual.node_feature.tolist()
        assert batched.node_value.tolist() == individual.node_value.tolist()


def test_histogram_boosting_splits_only_at_bin_edges():
    x = np.arange(100.0)[:, None]
    y_hat = Boosting(max_depth=6, max_bins=4).fit(x, x[:, 0]).predict(x)
    assert np.unique(y_hat, return_counts=True)[1].tolist() == [25] * 4


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 25), st.just(3)),
        elements=st.floats(-1e100, 1e100),
    )
)
def test_predictions_are_finite_and_forest_stays_within_label_range(data):
    x = data[:, :2].copy()
    y = data[:, 2].copy()
    x_test = data[:, 1:].copy()
    forest_predictions = Forest(5).fit_predict(x, y, x_test)
    assert y.min() <= forest_predictions.min() and forest_predictions.max() <= y.max()
    assert np.isfinite(Boosting(trees=3, max_depth=3).fit_predict(x, y, x_test)).all()
