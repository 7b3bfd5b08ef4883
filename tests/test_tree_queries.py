"""Tests for tree model queries: output rows, accuracy and consistency between queries."""

import numpy as np
import pandas as pd
import pytest
from linepack.plans import scenarios
from linepack.plans.flow_features_sql import FLOW_FEATURES
from tests import odd_tables
from tests.support import day, run_sql


def load_features(sql: str, data_dir: str) -> pd.DataFrame:
    features = run_sql(sql, data_dir).to_pandas().sort_values("date")
    return features.rename(columns={"date": "date_input"})


def compute_relative_mse(y_hat, baseline, y_true) -> float:
    assert np.isfinite(y_hat).all()
    return np.sum((y_hat - y_true) ** 2) / np.sum((baseline - y_true) ** 2)


def test_shock_to_constant_storage_level_leaves_forecast_unchanged(spark, tmp_path):
    quotes = [(n, 1, day(n), 2.0 + n % 5, odd_tables.INGESTED_AT) for n in range(40)]
    result = scenarios.price_scenario(
        spark, odd_tables.write(tmp_path, {"hub_prices": quotes})
    )
    assert (
        result.selectExpr("level_pct", "y_hat_scn - y_hat").collect() == [(-10, 0)] * 10
    )
