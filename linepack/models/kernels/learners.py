"""Learners that fit a model to a feature matrix with no missing values."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from linepack.models.kernels.boosting import TreeGrower, flatten
from linepack.models.kernels.cuts import MAX_WEIGHT
from linepack.models.kernels.forests import (
    Level,
    BootstrapSample,
    grow_levels,
    grow_levels_batched,
)
from linepack.models.kernels.trees import leaf_values, tree_count

# Approximate number of (tree, row) pairs per chunk when bootstrapping or traversing a forest.
PART_PAIRS = 250_000
# Chunks per bootstrap sample, and samples grown per batch when the forest is not retained.
SAMPLE_PARTS, SAMPLES_AT_ONCE = 2, 8
# Approximate limit on the total feature matrix cells in a batch of boosted models.
BOOSTING_BATCH_CELLS = 400_000


class FittedModel(NamedTuple):
    """A fitted model: an intercept plus either a linear term or a weighted mean of trees."""

    intercept: float
    coefficients: np.ndarray | None = None
    tree_weight: float | None = None
    node_feature: np.ndarray | None = None
    node_value: np.ndarray | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one prediction per row, independent of the other rows."""
        if self.coefficients is not None:
            return self.intercept + x @ self.coefficients
        means = []
        for chunk in np.array_split(
            x, len(x) * tree_count(self.node_feature) // PART_PAIRS + 1
        ):
            tree_preds = leaf_values(self.node_feature, self.node_value, chunk).T.copy()
            means.append(
                tree_preds.mean(axis=1).clip(
                    tree_preds.min(axis=1), tree_preds.max(axis=1)
                )
            )
        return self.intercept + self.tree_weight * np.concatenate(means)


def linear_model(coefficients: np.ndarray, means: np.ndarray) -> FittedModel:
    """Build a linear model through ``means``: the feature means followed by the label mean."""
    return FittedModel(float(means[-1] - means[:-1] @ coefficients), coefficients)


class Learner(ABC):
    """Base class for training algorithms."""

    @abstractmethod
    def fit(self, x: np.ndarray, y: np.ndarray) -> FittedModel:
        """Fit a model to features ``x`` and labels ``y``."""

    def fit_predict(
        self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        """Fit a model and predict ``x_test`` without retaining the model."""
        return self.fit(x, y).predict(x_test)

    def fit_each(
        self, xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]
    ) -> Iterator[FittedModel]:
        """Return the ``fit`` result for each dataset. All must have the same number of features."""
        return map(self.fit, xs, ys)

    def fit_predict_each(
        self,
        xs: Sequence[np.ndarray],
        ys: Sequence[np.ndarray],
        xs_test: Sequence[np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Return the ``fit_predict`` result for each dataset."""
        return map(self.fit_predict, xs, ys, xs_test)


@dataclass(frozen=True)
class Ridge(Learner):
    """Least-squares regression with an L2 penalty of strength ``alpha``, on unscaled features."""

    alpha: float = 1.0

    def fit(self, x, y):
        columns = np.column_stack([x, y])
        num_features = x.shape[1]
        # Shift by the first row so that a constant column and its coefficient are exactly zero.
        shifted = columns - columns[0]
        centred = shifted - (offset := shifted.mean(axis=0))
        # Unlike the normal equations, QR stays accurate for large and nearly collinear features.
        penalty = np.sqrt(self.alpha) * np.eye(num_features, num_features + 1)
        r_factor = np.linalg.qr(np.vstack([penalty, centred]), mode="r")[:num_features]
        return linear_model(
            np.linalg.solve(r_factor[:, :-1], r_factor[:, -1]), columns[0] + offset
        )


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest of fully grown, bootstrapped trees that considers all features at each split."""

    trees: int
    seed: int = 42

    def fit(self, x, y):
        return _assemble_forest(grow_levels(*sample) for sample in self._samples(x, y))

    def fit_predict(self, x, y, x_test):
        return next(self.fit_predict_each([x], [y], [x_test]))

    def fit_predict_each(self, xs, ys, xs_test):
        def grow_samples() -> Iterator[tuple[int, Sequence[Level]]]:
            fits = enumerate(map(self._samples, xs, ys))
            for batch in batched(
                ((i, sample) for i, group in fits for sample in group), SAMPLES_AT_ONCE
            ):
                indices, samples = zip(*batch)
                yield from zip(
                    indices,
                    zip(*grow_levels_batched(samples, [xs_test[i] for i in indices])),
                )

        for i, group in groupby(grow_samples(), itemgetter(0)):
            yield _assemble_forest(levels for _, levels in group).predict(xs_test[i])

    def _samples(self, x: np.ndarray, y: np.ndarray) -> Iterator[BootstrapSample]:
        x = _round_features(x)
        for chunks in batched(self._draws(*x.shape), SAMPLE_PARTS):
            yield BootstrapSample(x, y, *map(np.concatenate, zip(*chunks)))

    def _draws(
        self, rows: int, features: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bootstrap row weights and feature tie-breaking priorities for each chunk of trees."""
        rng = np.random.default_rng(self.seed)
        for start in range(0, self.trees, chunk_size := PART_PAIRS // rows + 1):
            num_trees = min(chunk_size, self.trees - start)
            draws = (
                rng.integers(rows, size=(num_trees, rows))
                + rows * np.arange(num_trees)[:, None]
            )
            weights = np.bincount(draws.ravel(), minlength=draws.size).reshape(
                draws.shape
            )
            if weights.max() > MAX_WEIGHT:
                raise OverflowError(
                    f"a row was drawn over {MAX_WEIGHT} times; use another seed"
                )
            yield weights.astype(np.uint8), 1 + rng.random(
                (num_trees, features), np.float32
            )


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient boosting with squared loss, starting from the mean label.

    Training is deterministic; ``seed`` is only for the pooled fit, which samples to compute bins.
    """

    trees: int = 100
    rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf: int = 1
    max_bins: int | None = None
    seed: int = 42

    def fit(self, x, y):
        return next(self.fit_each([x], [y]))

    def fit_each(self, xs, ys):
        # Batch fits of similar size, since every node's histogram is padded to the largest fit's.
        batches, models = [[]], {}
        for i in np.argsort([x.size for x in xs], kind="stable"):
            if len(batches[-1]) * xs[i].size > BOOSTING_BATCH_CELLS:
                batches.append([])
            batches[-1].append(i)
        for batch in batches:
            models.update(
                zip(batch, self._boost([xs[i] for i in batch], [ys[i] for i in batch]))
            )
        return map(models.pop, range(len(xs)))

    def fit_predict_each(self, xs, ys, xs_test):
        return map(FittedModel.predict, self.fit_each(xs, ys), xs_test)

    def _boost(
        self, xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]
    ) -> Iterator[FittedModel]:
        limits = self.max_bins, self.max_depth, self.max_leaves, self.min_leaf
        grower = TreeGrower([*map(_round_features, xs)], *limits)
        residual = np.concatenate([y - y.mean() for y in ys])
        stages = []
        for _ in range(self.trees):
            nodes, fitted = grower.grow(residual)
            residual -= self.rate * fitted
            stages.append(nodes)
        for y, nodes in zip(ys, flatten(stages)):
            yield FittedModel(float(y.mean()), None, self.rate * self.trees, *nodes)


def _assemble_forest(sample_levels: Iterable[Iterable[Level]]) -> FittedModel:
    """Merge the levels of each bootstrap sample into one model that averages all trees."""
    levels = sorted(
        (level for group in sample_levels for level in enumerate(group)),
        key=itemgetter(0),
    )
    return FittedModel(
        0.0, None, 1.0, *map(np.concatenate, zip(*(nodes for _, nodes in levels)))
    )


def _round_features(x: np.ndarray) -> np.ndarray:
    """Round features to 24 bits so that trees do not split on floating-point noise in Spark sums."""
    mantissa, exponent = np.frexp(x)
    return np.ldexp(np.rint(mantissa * 2**24), exponent - 24)
