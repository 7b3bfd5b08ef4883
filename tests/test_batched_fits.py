"""Tests for batched model fitting across multiple series. These run without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from linepack.models.kernels import learners, tasks
from linepack.models.kernels.learners import Boosting
from tests.support import day

GBM = {"gbm": Boosting(trees=3, max_depth=2)}


def make_site_rows(site: str | None, num_days: int = 12) -> pa.Table:
    x = np.random.default_rng(num_days).normal(size=(num_days, 2))
    columns = {
        "site": pa.array([site] * num_days, pa.string()),
        "date": [*map(day, range(num_days))],
    }
    folds = [None] * (num_days - 4) + [1, 1, 2, 2]
    return pa.table(
        columns | {"x": x.tolist(), "labels": (x * x).tolist(), "fold_no": folds}
    )


@pytest.fixture
def fits_per_grower(monkeypatch):
    fit_counts = []
    original_grower = learners.TreeGrower

    def spy_grower(matrices, *args):
        fit_counts.append(len(matrices))
        return original_grower(matrices, *args)

    monkeypatch.setattr(learners, "TreeGrower", spy_grower)
    return fit_counts


@pytest.mark.parametrize("batch_rows", [1, 5, 100])
def test_iter_groups_reassembles_series_across_batches(batch_rows):
    series = [make_site_rows(None, 5), make_site_rows("a", 7), make_site_rows("b", 11)]
    reversed_rows = pa.concat_tables(rows[::-1] for rows in series).combine_chunks()
    assert (
        list(tasks.iter_groups(reversed_rows.to_batches(batch_rows), ["site"]))
        == series
    )


def test_series_and_horizons_are_fitted_in_one_batch(fits_per_grower):
    series = [make_site_rows(site, 10 + n) for n, site in enumerate("abc")]
    batched_models = list(tasks.fit_series(series, ["site"], GBM, [1, 2], slice(None)))
    assert fits_per_grower == [6]
    for rows, models in zip(series, batched_models, strict=True):
        assert [models] == list(
            tasks.fit_series([rows], ["site"], GBM, [1, 2], slice(None))
        )


def test_folds_are_fitted_in_one_batch(fits_per_grower):
    series = [make_site_rows(site, 10 + n) for n, site in enumerate("abc")]
    batched_scores = list(tasks.score_folds(series, GBM, [1, 2], leak_free=True))
    assert fits_per_grower == [12]
    for rows, scores in zip(series, batched_scores, strict=True):
        assert [scores] == list(tasks.score_folds([rows], GBM, [1, 2], leak_free=True))


def test_many_short_series_are_fitted_in_one_batch(fits_per_grower):
    series = [make_site_rows(str(site)) for site in range(100)]
    assert len(list(tasks.fit_series(series, ["site"], GBM, [1, 2], None))) == 100
    assert fits_per_grower == [200]


def test_long_series_are_consumed_lazily_in_small_batches():
    series = iter([make_site_rows("a", 40_000)] * 40)
    models = tasks.fit_series(
        series, ["site"], {"ridge": learners.Ridge()}, [1, 2], None
    )
    assert next(models)["train_rows"].to_pylist() == [40_000] * 2
    assert len(list(series)) > 30
