"""Recursive multi-step forecasting with a one-day-ahead linear model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linepack.functions.names import quoted
from linepack.functions.times import target_date
from linepack.models.per_series import linear_prediction_sql, join_linear_models
from linepack.models.store import ModelSet
from linepack.operators.features import FeatureConfig
from linepack.operators.rows import latest_rows


def forecast_paths(
    df: DataFrame, models: ModelSet, config: FeatureConfig, steps: int
) -> DataFrame:
    """Forecast ``y_hat`` for the ``steps`` days after the end of each series that has a model.

    The models may use only the series' own value, lags, rolling means and calendar features. The
    recursion is one SQL ``aggregate`` over an array of recent values, newest first, so any number
    of steps takes a single pass.
    """
    keys, value_col = models.keys, config.value
    recent_df = latest_rows(df, keys, max(*config.lags, *config.means) + 1)
    history_sql = f"sort_array(collect_list(struct(date, {quoted(value_col)} AS value)), false).value"
    history_df = recent_df.groupBy(*keys).agg(
        expr("max(date) AS date_input"), expr(f"{history_sql} AS history")
    )

    date_sql = "date_add(date_input, done)"
    feature_exprs = {
        value_col: "path[0]",
        "dow": f"weekday({date_sql})",
        "month": f"month({date_sql})",
        "is_wknd": f"int(weekday({date_sql}) >= 5)",
    }
    for lag in config.lags:
        feature_exprs[f"{value_col}_lag{lag}"] = f"get(path, {lag})"
    for days in config.means:
        sum_sql = (
            f"aggregate(slice(path, 1, {days}), 0D, (total, item) -> total + item)"
        )
        feature_exprs[f"{value_col}_ma{days}"] = (
            f"{sum_sql} / least({days}, size(path))"
        )
    prediction_sql = linear_prediction_sql(
        f"array({', '.join(map(feature_exprs.get, models.features))})"
    )
    path_sql = f"""aggregate(sequence(0, {steps - 1}), history,
                         (path, done) -> array_prepend(path, {prediction_sql}))"""
    return (
        join_linear_models(history_df, models)
        .selectExpr(
            *keys,
            "date_input",
            f"posexplode(slice({path_sql}, 1, {steps})) AS (back, y_hat)",
        )
        .withColumn("step", expr(f"{steps} - back"))
        .select(*keys, "step", "date_input", target_date(days_ahead="step"), "y_hat")
    )
