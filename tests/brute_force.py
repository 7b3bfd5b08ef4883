"""Brute-force reference implementations of the models, sharing no code with the library."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd


class ReferenceRidge:
    """Ridge regression with median imputation, solved as least squares on an augmented matrix."""

    def __init__(self, rows: pd.DataFrame, label_column: str, alpha: float = 1.0):
        feature_names = [
            c
            for c in rows
            if c not in ("terminal_id", "date") and not c.startswith("target")
        ]
        columns = zip(feature_names, rows[feature_names].to_numpy(float).T)
        self.medians = pd.Series(
            {
                name: np.nanmedian(values)
                for name, values in columns
                if not np.isnan(values).all()
            }
        )
        x = np.column_stack([np.ones(len(rows)), self._filled(rows)])
        penalty = np.sqrt(alpha) * np.eye(x.shape[1])[1:]
        y = np.concatenate([rows[label_column], np.zeros(len(penalty))])
        self.intercept, *self.coefficients = np.linalg.lstsq(
            np.vstack([x, penalty]), y
        )[0]

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.intercept + self._filled(rows) @ self.coefficients

    def _filled(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.medians.index].to_numpy(float)
        return np.where(np.isnan(x), self.medians.to_numpy(), x)


def iter_terminal_groups(features: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Yield each terminal's rows, sorted by date."""
    return (rows for _, rows in features.sort_values("date").groupby("terminal_id"))


def build_forecast_frame(rows: pd.DataFrame, horizon: int, **columns) -> pd.DataFrame:
    """Build a DataFrame of forecast keys and actuals for ``rows``, plus any extra ``columns``."""
    base_columns = {
        "terminal_id": rows.terminal_id,
        "horizon": horizon,
        "date_input": rows.date,
        "target_date": rows.date + timedelta(horizon),
        "y_true": rows[f"target_t{horizon}"],
    }
    return pd.DataFrame(base_columns | columns)


def run_walk_forward_backtest(
    features: pd.DataFrame, gapped: bool, alpha: float = 1.0
) -> pd.DataFrame:
    """Backtest ridge on weekly folds after the first 365 rows, refitting from scratch each fold."""
    folds = []
    for rows in iter_terminal_groups(features):
        for horizon in (7, 30):
            for start in range(365, len(rows) - 1, 7):
                train = rows[: start - (horizon - 1) * gapped]
                test = rows[start : start + 7]
                y_hat = ReferenceRidge(train, f"target_t{horizon}", alpha).predict(test)
                fold_columns = {
                    "fold_start": test.date.iloc[0],
                    "train_rows": len(train),
                    "y": test.y,
                }
                folds.append(
                    build_forecast_frame(test, horizon, y_hat=y_hat, **fold_columns)
                )
    return pd.concat(folds)


def fit_predict_tree(
    x, y, weights, max_depth=np.inf, max_leaves=np.inf, min_leaf=1
) -> np.ndarray:
    """Fit a best-first regression tree by exhaustive search and return in-sample predictions."""

    def squared_error(rows):
        return (
            weights[rows] @ (y[rows] - np.average(y[rows], weights=weights[rows])) ** 2
        )

    def find_best_split(rows, depth):
        best_split = (0, None, None)
        for column in x[rows].T if depth < max_depth else []:
            for threshold in np.unique(column)[:-1]:
                left = rows[column <= threshold]
                right = rows[column > threshold]
                gain = squared_error(rows) - squared_error(left) - squared_error(right)
                if (
                    gain > best_split[0] + 1e-12
                    and min(len(left), len(right)) >= min_leaf
                ):
                    best_split = (gain, left, right)
        return (*best_split, rows, depth)

    leaves = [find_best_split(np.arange(len(x)), 0)]
    while len(leaves) < max_leaves and leaves[-1][0] > 0:
        _, left, right, _, depth = leaves.pop()
        leaves += [find_best_split(left, depth + 1), find_best_split(right, depth + 1)]
        leaves.sort(key=lambda candidate: candidate[0])
    predictions = np.empty(len(x))
    for *_, rows, _ in leaves:
        predictions[rows] = np.average(y[rows], weights=weights[rows])
    return predictions
