"""Walk-forward backtesting, evaluation and comparison of the flow models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from linepack.models.catalog import FLOW_LEARNERS, RIDGE, select_learners
from linepack.models.kernels.learners import Ridge
from linepack.models.per_series import backtest, fold_fill_values, build_training_rows
from linepack.operators.daily import date_bounds
from linepack.operators.features import HORIZONS, feature_columns
from linepack.operators.folds import (
    list_folds,
    with_folds,
    with_holdout,
    without_finished_folds,
)
from linepack.operators.rows import split_range
from linepack.plans.flow_features import (
    export_features,
    national_flow_features,
    store_flow_features,
    build_terminal_features,
)
from linepack.plans.reports import REPORT_COLUMNS, write_reports
from linepack.session import new_scratch_path
from linepack.sources import files
from linepack.sources.sinks import write_table
from linepack.sources.tables import TERMINAL_KEYS, load, read_input
from linepack.sources.versioned import read_current, upsert

INITIAL_DAYS = 365
STEP = 7
ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)


def continue_backtest(
    spark: SparkSession,
    features: str,
    store: str,
    models: Sequence[str] = ("ridge",),
    horizons: Sequence[int] = HORIZONS,
    initial_days: int = INITIAL_DAYS,
    step: int = STEP,
    keys: Sequence[str] = TERMINAL_KEYS,
    passes: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Fit the backtest folds missing from ``store`` and return all stored results.

    Missing folds are fitted in ``passes`` batches, oldest first. Each batch is upserted atomically,
    so an interrupted run loses at most one. ``stop_after`` limits the number of batches per run.
    """
    learners = select_learners(FLOW_LEARNERS, models)
    settings = {
        "models": models,
        "horizons": horizons,
        "initial_days": initial_days,
        "step": step,
    }
    files.pin_settings(spark, store, settings)
    folds_df = weekly_folds(
        read_input(spark, features), keys, horizons, initial_days, step
    )
    if (stored_df := read_current(spark, store)) is not None:
        completed_df = stored_df.withColumnRenamed("date_input", "date")
        folds_df = without_finished_folds(folds_df, keys, completed_df)
    first_fold, last_fold = folds_df.agg(F.min("fold_no"), F.max("fold_no")).first()
    if first_fold is None and stored_df is not None:
        return stored_df

    for low, high in split_range(first_fold or 1, last_fold or 1, passes)[:stop_after]:
        batch_fold_no = expr(f"IF(fold_no BETWEEN {low} AND {high}, fold_no, NULL)")
        scored_df = backtest(
            folds_df.withColumn("fold_no", batch_fold_no), keys, learners, horizons
        )
        results_df = scored_df.select(
            *keys, "model", "horizon", *REPORT_COLUMNS["backtest"]
        )
        upsert(results_df, store, (*keys, "model", "horizon", "date_input"))
    return read_current(spark, store)


def rank_flow_models(
    spark: SparkSession,
    features: str,
    output: str,
    models: Sequence[str] = ("hgb", "rf", "ridge"),
    horizons: Sequence[int] = HORIZONS,
    holdout_days: int = 30,
    keys: Sequence[str] = TERMINAL_KEYS,
) -> DataFrame:
    """Rank flow models and the 'naive' persistence baseline by RMSE on each series' holdout set.

    The most recent days are held out. Series with less than a year of rows are excluded.
    """
    learners = select_learners(FLOW_LEARNERS, models)
    training_df = build_training_rows(read_input(spark, features), keys, horizons)
    folds_df = with_holdout(training_df, keys, holdout_days, INITIAL_DAYS)
    scored_df = backtest(folds_df, keys, learners, horizons, leak_free=True)
    # The naive forecast is duplicated once per model, which does not affect its mean error.
    unpivot_expr = "stack(2, model, y_hat, 'naive', y_now) AS (model, y_hat)"
    rank_window = Window.partitionBy(*keys, "horizon").orderBy("rmse", "model")
    ranked_df = (
        scored_df.selectExpr(*keys, "horizon", "train_rows", "y_true", unpivot_expr)
        .groupBy(*keys, "horizon", "model", "train_rows")
        .agg(_rmse("y_hat").alias("rmse"))
        .withColumn("place", row_number().over(rank_window))
    )
    return write_table(ranked_df, f"{output}/leaderboard.parquet")


def weekly_folds(
    features_df: DataFrame,
    keys: Sequence[str] = TERMINAL_KEYS,
    horizons: Sequence[int] = HORIZONS,
    initial_days: int = INITIAL_DAYS,
    step: int = STEP,
) -> DataFrame:
    """Build training rows and assign folds, by default weekly after one year of history."""
    return with_folds(
        build_training_rows(features_df, keys, horizons), keys, initial_days, step
    )


def error_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    by: str = "horizon",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute backtest errors per series and ``by`` value, plus all-series rows with null keys."""
    grouping_sets = [[*keys, by], [by]] if keys else [[by]]
    return scored_df.groupingSets(grouping_sets, *keys, by).agg(
        expr("count(*) AS row_count"),
        expr("avg(abs(y_hat - y_true)) AS mae"),
        _rmse("y_hat").alias("rmse"),
        expr("avg(y_hat - y_true) AS bias"),
        expr("avg(abs(y_now - y_true)) AS naive_mae"),
        _rmse("y_now").alias("naive_rmse"),
        *extra_aggs,
    )


def compare_alphas(
    features_df: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Backtest each ridge alpha without leakage and flag the best per series and horizon."""
    learners = {str(alpha): Ridge(alpha) for alpha in alphas}
    scored_df = backtest(
        weekly_folds(features_df, keys), keys, learners, HORIZONS, leak_free=True
    )
    metrics_df = scored_df.groupBy(
        *keys, "horizon", expr("double(model) AS alpha")
    ).agg(expr("count(*) AS row_count"), _rmse("y_hat").alias("rmse"))
    rank_window = Window.partitionBy(*keys, "horizon").orderBy("rmse", "alpha")
    return metrics_df.withColumn("is_best", row_number().over(rank_window) == 1)


def _rmse(forecast_col: str) -> Column:
    return expr(f"sqrt(avg(({forecast_col} - y_true) * ({forecast_col} - y_true)))")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fold's training window and test week, using only each terminal's date range."""
    bounds_df = date_bounds(
        load(spark, data_dir, "terminal_flows"), TERMINAL_KEYS, "obs_date"
    )
    last_labelled_date = f"date_sub(last_date, {max(HORIZONS)})"
    dates_df = bounds_df.filter(f"first_date <= {last_labelled_date}").selectExpr(
        *TERMINAL_KEYS, f"explode(sequence(first_date, {last_labelled_date})) AS date"
    )
    return list_folds(
        with_folds(dates_df, TERMINAL_KEYS, INITIAL_DAYS, STEP), TERMINAL_KEYS
    )


def fold_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median used to impute each feature in each fold's training window."""
    features_df = build_terminal_features(spark, data_dir)
    return fold_fill_values(
        weekly_folds(features_df),
        TERMINAL_KEYS,
        feature_columns(features_df, TERMINAL_KEYS),
    )


def flow_backtest_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly walk-forward backtest of the ridge models."""
    scored_df = backtest(
        weekly_folds(build_terminal_features(spark, data_dir)),
        TERMINAL_KEYS,
        RIDGE,
        HORIZONS,
    )
    output = new_scratch_path(spark, "flow_backtest")
    return write_reports(
        scored_df, output, "backtest", TERMINAL_KEYS, RIDGE, HORIZONS
    ).drop("model")


def flow_backtest_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ridge backtest, training only on labels available on each fold's first day."""
    folds_df = weekly_folds(build_terminal_features(spark, data_dir))
    scored_df = backtest(folds_df, TERMINAL_KEYS, RIDGE, HORIZONS, leak_free=True)
    return scored_df.select(
        *TERMINAL_KEYS, "horizon", *REPORT_COLUMNS["backtest"], "train_rows"
    )


def backtest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ridge backtest on the older half of the folds, then resume it for the rest."""
    output = new_scratch_path(spark, "flow_backtest")
    store_flow_features(spark, data_dir, output)
    features = f"{output}/features.parquet"
    store = f"{output}/folds"
    continue_backtest(spark, features, store, passes=2, stop_after=1)
    return continue_backtest(spark, features, store, passes=1).drop("model")


def backtest_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge backtest errors with the naive baseline, per terminal and overall."""
    scored_df = backtest(
        weekly_folds(build_terminal_features(spark, data_dir)),
        TERMINAL_KEYS,
        RIDGE,
        HORIZONS,
    )
    return error_metrics(scored_df, TERMINAL_KEYS)


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over five ridge alphas per terminal and horizon."""
    return compare_alphas(
        build_terminal_features(spark, data_dir), TERMINAL_KEYS, ALPHAS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flow models on a 30-day holdout for each terminal with at least a year of rows."""
    output = new_scratch_path(spark, "leaderboard")
    store_flow_features(spark, data_dir, output)
    return rank_flow_models(spark, f"{output}/features.parquet", output)


def national_flow_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly ridge backtest on total national feedgas as a single series."""
    folds_df = weekly_folds(national_flow_features(spark, data_dir), keys=())
    return backtest(folds_df, (), RIDGE, HORIZONS).select(
        "horizon", *REPORT_COLUMNS["backtest"]
    )


def export_backtest_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly ridge backtest with each terminal's exports as the target."""
    scored_df = backtest(
        weekly_folds(export_features(spark, data_dir)), TERMINAL_KEYS, RIDGE, HORIZONS
    )
    return scored_df.select(*TERMINAL_KEYS, "horizon", *REPORT_COLUMNS["backtest"])
