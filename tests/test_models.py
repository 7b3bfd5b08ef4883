"""Tests for model training, persistence and scoring on small series with a known signal."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from linepack.models.catalog import RIDGE, select_learners
from linepack.models.kernels.learners import Boosting, Forest, Ridge
from linepack.models.per_series import (
    backtest,
    fit_models,
    fitted_values,
    linear_terms,
    predict,
)
from linepack.models.store import list_versions, load_models, save_models, save_version
from linepack.plans.backtests import weekly_folds
from tests.support import assert_same_rows, day, rows

SMALL_LEARNERS = {
    "rf": Forest(trees=10),
    "gbm": Boosting(trees=10, max_depth=2),
    "ridge": Ridge(),
}
KEYS = ("site",)


@pytest.fixture(scope="module")
def features(table):
    x, noise = np.random.default_rng(0).normal(size=(2, 180))
    return table(
        "site string, date date, x double, gappy double, never double, target_t3 double",
        *[
            (
                "abc"[n % 3],
                day(n // 3),
                x[n],
                noise[n] if n % 5 else None,
                None,
                2 * x[n] + n % 3,
            )
            for n in range(180)
        ],
    )


def collect_forecasts(features_df, models) -> list[tuple]:
    return rows(
        predict(features_df, models), *models.keys, "model", "date_input", "y_hat"
    )


def test_save_and_load_preserves_predictions(spark, features, tmp_path):
    fitted = fit_models(
        features, KEYS, SMALL_LEARNERS | {"rf": Forest(trees=300)}, [3], slice(None)
    )
    save_models(fitted, str(tmp_path))
    loaded = load_models(spark, str(tmp_path), list(SMALL_LEARNERS), [3])
    assert not loaded.table.filter("piece > 1").isEmpty()
    assert len(collect_forecasts(features, loaded)) == 3 * 180
    assert collect_forecasts(features, loaded) == collect_forecasts(features, fitted)
    fitted_values_df = fitted_values(loaded)
    assert_same_rows(
        predict(features, loaded).select(fitted_values_df.columns), fitted_values_df
    )


def test_single_series_fit_without_keys_matches_grouped_fit(features):
    grouped_forecasts = collect_forecasts(
        features, fit_models(features, KEYS, SMALL_LEARNERS, [3])
    )
    site_df = features.filter("site = 'b'").drop("site").orderBy("x")
    site_forecasts = collect_forecasts(
        site_df, fit_models(site_df, (), SMALL_LEARNERS, [3])
    )
    assert site_forecasts == [row[1:] for row in grouped_forecasts if row[0] == "b"]


def test_predict_skips_series_without_model_or_rows(features):
    models = fit_models(features.filter("site != 'a'"), KEYS, SMALL_LEARNERS, [3])
    assert {
        row[0] for row in collect_forecasts(features.filter("site != 'b'"), models)
    } == {"c"}


def test_all_null_feature_is_excluded(features):
    models = fit_models(features, KEYS, RIDGE, [3])
    assert {term for (term,) in rows(linear_terms(models), "term")} == {
        "x",
        "gappy",
        "intercept",
    }
    filled_df = features.withColumn("never", lit(9.0))
    assert collect_forecasts(filled_df, models) == collect_forecasts(features, models)


@pytest.mark.parametrize("leak_free, first_unseen", [(False, 40), (True, 38)])
def test_fold_ignores_labels_after_training_cutoff(features, leak_free, first_unseen):
    def predict_first_fold(corrupt_from: int) -> list[tuple]:
        label = when(col("date") < day(corrupt_from), col("target_t3")).otherwise(99)
        folds_df = weekly_folds(
            features.withColumn("target_t3", label), KEYS, [3], 40, 5
        )
        backtest_df = backtest(folds_df, KEYS, SMALL_LEARNERS, [3], leak_free).filter(
            "fold_no = 1"
        )
        return rows(backtest_df, "site", "model", "date_input", "y_hat")

    assert (
        predict_first_fold(99)
        == predict_first_fold(first_unseen)
        != predict_first_fold(first_unseen - 1)
    )


def test_save_overwrites_only_matching_model_and_horizon(spark, features, tmp_path):
    save_models(fit_models(features, KEYS, SMALL_LEARNERS, [3]), str(tmp_path))
    save_models(
        fit_models(features.filter("site = 'a'"), KEYS, RIDGE, [3]), str(tmp_path)
    )
    stored_df = load_models(spark, str(tmp_path), ["rf", "ridge"], [3]).table
    unchanged_rows = [("rf", site, piece) for site in "abc" for piece in (None, 1)]
    assert rows(stored_df, "model", "site", "piece") == [
        *unchanged_rows,
        ("ridge", "a", None),
    ]


def test_retains_versions_and_loads_latest_complete_version(spark, features, tmp_path):
    for train_df in (features, features.filter("site = 'a'")):
        save_version(fit_models(train_df, KEYS, RIDGE, [3]), str(tmp_path))
    (tmp_path / "29990101T000000.000000Z").mkdir()
    assert len(list_versions(spark, str(tmp_path))) == 2
    assert rows(load_models(spark, str(tmp_path), ["ridge"], [3]).table, "site") == [
        ("a",)
    ]
    with pytest.raises(LookupError, match="horizon 7"):
        load_models(spark, str(tmp_path), ["ridge"], [7])


def test_load_falls_back_to_older_version_with_requested_model(
    spark, features, tmp_path
):
    for names in (["gbm", "ridge"], ["ridge"]):
        save_version(
            fit_models(features, KEYS, select_learners(SMALL_LEARNERS, names), [3]),
            str(tmp_path),
        )
    assert (
        len(
            collect_forecasts(features, load_models(spark, str(tmp_path), ["gbm"], [3]))
        )
        == 180
    )


def test_each_horizon_trains_on_its_own_labels(features):
    labels = {
        "target_t9": when(col("date") < day(10), col("x")),
        "target_t30": when(col("site") == "a", col("x")),
        "target_t3": when(col("date") >= day(27), col("x")),
    }
    models = fit_models(
        features.withColumns(labels).filter("site < 'c'"), KEYS, RIDGE, [3, 9, 30]
    )
    expected = [("a", 3, 33), ("a", 9, 10), ("a", 30, 60), ("b", 3, 33), ("b", 9, 10)]
    assert rows(models.table, "site", "horizon", "train_rows") == expected
