"""What-if scenarios: apply shocks to the latest feature rows and rescore them with saved models."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linepack.functions.names import quoted
from linepack.functions.times import target_date
from linepack.models import per_series
from linepack.models.catalog import FLOW_LEARNERS, select_learners
from linepack.models.store import ModelSet, load_models, save_version
from linepack.operators.daily import date_bounds
from linepack.operators.features import HORIZONS
from linepack.operators.rows import latest_rows, with_recency_rank
from linepack.operators.shocks import (
    DEFAULT_HORIZON,
    DEFAULT_ROWS,
    apply_shocks,
    parse_requests,
    parse_shocks,
)
from linepack.operators.skew import lookup_join, with_salt
from linepack.plans.flow_features import STANDARD_FEATURES, store_flow_features
from linepack.plans.flow_models import store_ridge_models
from linepack.plans.price_features import store_price_features
from linepack.plans.price_models import fit_and_save
from linepack.session import new_scratch_path, estimate_parallelism
from linepack.sources.files import utc_timestamp
from linepack.sources.sinks import publish, quarantine
from linepack.sources.tables import (
    TERMINAL_KEYS,
    load,
    read_input,
    read_raw,
    table_path,
)

# Flow scenario: more departures and an outage. Price scenario: milder weather and lower storage.
FLOW_SHOCKS = '{"dep_7d": 5, "outage_flag": 1}'
PRICE_SHOCKS = '{"HDD": -10, "level_pct": -10}'


def score_scenario(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    model: str,
    shocks: str,
    horizon: int = DEFAULT_HORIZON,
    rows: int = DEFAULT_ROWS,
    mode: str = "add",
) -> DataFrame:
    """Score each series' latest rows with a saved model, before and after shocks given as JSON.

    The report is named with a UTC timestamp and includes the shocked feature values.
    """
    model_set = load_models(spark, models, [model], [horizon])
    shock_amounts = parse_shocks(shocks)
    latest_df = latest_rows(read_input(spark, features), model_set.keys, rows)
    shocked_df = apply_shocks(
        per_series.build_scoring_rows(latest_df, model_set),
        model_set.features,
        shock_amounts,
        mode,
    )
    scoring_df = shocked_df.withColumn(
        "x_shocked", per_series.to_array_column(model_set.features)
    )
    predictions = per_series.predict(
        scoring_df, model_set, {"y_hat": "x", "y_hat_scn": "x_shocked"}
    )

    shocked_columns = [
        quoted(name) for name in shock_amounts if name in model_set.features
    ]
    columns = (
        "date_input",
        "target_date",
        *shocked_columns,
        "y_true",
        "y_hat",
        "y_hat_scn",
    )
    name = f"scenario_h{horizon}_{utc_timestamp()}"
    return publish(
        predictions.select(*model_set.keys, *columns),
        output,
        name,
        (*model_set.keys, "date_input"),
    )


def answer_requests(
    spark: SparkSession,
    requests: str,
    features: str,
    models: str,
    output: str,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Score a table of scenario requests with the saved ridge models and quarantine rejected ones."""
    model_set = load_models(spark, models, ["ridge"], horizons)
    requests_df = parse_requests(
        read_raw(spark, requests, "scenario_requests"), model_set.features, horizons
    )
    rejected_df = with_status(requests_df, model_set.table).filter("status != 'ok'")
    quarantine(
        rejected_df.selectExpr("request_id", "status AS reason"),
        output,
        "refused requests",
    )
    predictions = score_requests(
        requests_df,
        prepare_scoring_rows(read_input(spark, features), model_set),
        model_set,
    )
    return publish(predictions, output, "answers", ("request_id", "date_input"))


def with_status(requests: DataFrame, modelled_terminals: DataFrame) -> DataFrame:
    """Add each parsed request's ``status``, given a table of the terminals that have a model."""
    terminals = modelled_terminals.selectExpr(
        *TERMINAL_KEYS, "true AS has_model"
    ).distinct()
    joined_df = lookup_join(requests, terminals, TERMINAL_KEYS, ("request_id",), "left")
    return joined_df.selectExpr(
        "*", "coalesce(refusal, IF(has_model, 'ok', 'no_model')) AS status"
    )


def prepare_scoring_rows(features: DataFrame, models: ModelSet) -> DataFrame:
    """Convert each feature row to a vector and add its recency rank, for scoring requests."""
    vectors = per_series.build_scoring_rows(features, models).select(
        *TERMINAL_KEYS, "date", "x"
    )
    return with_recency_rank(vectors, TERMINAL_KEYS)


def score_requests(requests: DataFrame, rows: DataFrame, models: ModelSet) -> DataFrame:
    """Return baseline and shocked predictions on the latest rows for each valid request.

    Requests may be skewed toward one terminal, so they are salted. Each salt bucket gets a copy of
    only the rows its largest request needs, so replication never exceeds the output size. Replicated
    rows are repartitioned even if Spark broadcasts the requests, as each fans out to many results.
    """
    join_keys = [*TERMINAL_KEYS, "horizon", "salt"]
    salted_requests = with_salt(requests.filter("refusal IS NULL"), ("request_id",))
    row_limits = salted_requests.groupBy(*join_keys).agg(
        expr("max(last_rows) AS rows_needed")
    )
    replicated_df = (
        per_series.join_linear_models(rows, models)
        .join(row_limits, [*TERMINAL_KEYS, "horizon"])
        .filter("recency <= rows_needed")
        .withColumn("y_hat", expr(per_series.linear_prediction_sql()))
        .repartition(estimate_parallelism(rows.sparkSession), *join_keys)
    )
    # A shock shifts a linear prediction by the feature delta times its coefficient. A missing
    # feature is imputed with the model's median whether or not it is shocked.
    delta_expr = "IF(shock_mode = 'scale', x[s.feature] * s.by, x[s.feature] + s.by) - x[s.feature]"
    scenario_expr = f"aggregate(shocks, y_hat, (y, s) -> y + coefficients[s.feature] * nvl({delta_expr}, 0))"
    date_columns = (col("date").alias("date_input"), target_date("date"))
    joined_df = salted_requests.join(replicated_df, join_keys).filter(
        "recency <= last_rows"
    )
    return joined_df.select(
        "request_id",
        *TERMINAL_KEYS,
        "horizon",
        *date_columns,
        "y_hat",
        expr(scenario_expr).alias("y_hat_scn"),
    )


def sweep_totals(
    features: DataFrame,
    models: ModelSet,
    grid: Mapping[str, Sequence[float]],
    rows: int,
) -> DataFrame:
    """Sum forecasts across all series per target date, for each combination of additive shocks.

    The models are linear, so a shock shifts a total by its amount times the sum of the feature's
    coefficients. Rows are therefore scored and aggregated once, regardless of grid size.
    """
    latest_df = per_series.build_scoring_rows(
        latest_rows(features, models.keys, rows), models
    )
    # A missing feature is imputed with the model's median whether or not it is shocked.
    slopes_sql = ", ".join(
        f"sum(IF(x[{index}] IS NULL, 0, coefficients[{index}]))"
        for index in map(models.features.index, grid)
    )
    totals = (
        per_series.join_linear_models(latest_df, models)
        .groupBy("horizon", target_date("date"))
        .agg(
            expr("count(*) AS series"),
            expr(f"sum({per_series.linear_prediction_sql()}) AS total_y_hat"),
            expr(f"array({slopes_sql}) AS slopes"),
        )
    )
    shock_columns = [quoted(f"{feature}_shock") for feature in grid]
    grid_sql = ", ".join(
        f"struct({', '.join(map(str, point))})" for point in product(*grid.values())
    )
    delta_exprs = [
        f"{column} * slopes[{index}]" for index, column in enumerate(shock_columns)
    ]
    return (
        totals.selectExpr(
            f"inline(array({grid_sql})) AS ({', '.join(shock_columns)})", "*"
        )
        .withColumn("total_y_hat_scn", expr(" + ".join(["total_y_hat", *delta_exprs])))
        .drop("slopes")
    )


def price_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's latest 60 gradient-boosted 7-day forecasts with storage ten points lower."""
    output = new_scratch_path(spark, "price_scenario")
    features_path = f"{output}/features.parquet"
    models_path = f"{output}/models"
    fit_and_save(
        store_price_features(spark, data_dir, output),
        models_path,
        [DEFAULT_HORIZON],
        ["gbm"],
    )
    return score_scenario(
        spark, features_path, models_path, output, "gbm", PRICE_SHOCKS
    ).drop("y_true")


def flow_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's latest 60 gradient-boosted 7-day forecasts with more departures and an outage."""
    output = new_scratch_path(spark, "flow_scenario")
    features_path = f"{output}/features.parquet"
    models_path = f"{output}/models"
    features_df = store_flow_features(spark, data_dir, output)
    learners = select_learners(FLOW_LEARNERS, ["hgb"])
    save_version(
        per_series.fit_models(features_df, TERMINAL_KEYS, learners, [DEFAULT_HORIZON]),
        models_path,
    )
    return score_scenario(
        spark, features_path, models_path, output, "hgb", FLOW_SHOCKS
    ).drop("y_true")


def scenario_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid scenario requests."""
    output = new_scratch_path(spark, "scenarios")
    requests_path = table_path(data_dir, "scenario_requests")
    store_ridge_models(store_flow_features(spark, data_dir, output), output)
    features_path = f"{output}/features.parquet"
    models_path = f"{output}/models"
    return answer_requests(spark, requests_path, features_path, models_path, output)


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total feedgas under a grid of cold-weather and outage shocks."""
    output = new_scratch_path(spark, "scenarios")
    features_df = store_flow_features(spark, data_dir, output)
    models = store_ridge_models(features_df, output, [DEFAULT_HORIZON])
    grid = {"hdd": (-10, -5, 0, 5, 10), "outage_flag": (0, 1)}
    totals = sweep_totals(features_df, models, grid, DEFAULT_ROWS).drop("horizon")
    return totals.withColumnsRenamed(
        {"outage_flag_shock": "outage_shock", "series": "terminals"}
    )


def scenario_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's validation status and its counts of known and unknown feature names."""
    requests = load(spark, data_dir, "scenario_requests")
    bounds = date_bounds(
        load(spark, data_dir, "terminal_flows"), TERMINAL_KEYS, "obs_date"
    )
    trainable_terminals = bounds.filter(
        f"datediff(last_date, first_date) >= {max(HORIZONS)}"
    )
    audit_df = with_status(
        parse_requests(requests, STANDARD_FEATURES, HORIZONS), trainable_terminals
    )
    return audit_df.select("request_id", "status", "known_shocks", "unknown_shocks")
