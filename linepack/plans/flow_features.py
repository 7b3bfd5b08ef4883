"""Daily feature tables for LNG export terminals."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from linepack.operators.as_known import point_in_time_join
from linepack.operators.columns import (
    coerce_numeric,
    infer_value_column,
    select_and_rename,
)
from linepack.operators.daily import (
    Fill,
    to_daily_series,
    build_date_spine,
    densify_and_fill,
)
from linepack.operators.features import (
    FLOW_CONFIG,
    HORIZONS,
    FeatureConfig,
    build_features,
    build_design_matrix,
)
from linepack.operators.rows import find_changed_rows, union_by_name
from linepack.operators.skew import prune_series
from linepack.operators.vessels import COUNTS, build_vessel_covariates
from linepack.plans.deliveries import FEEDGAS
from linepack.session import new_scratch_path
from linepack.sources.csv_files import read_csv
from linepack.sources.sinks import materialize, write_csv, write_features, write_table
from linepack.sources.tables import TERMINAL_KEYS, load, read_inputs, table_path
from linepack.sources.versioned import read_current, upsert

EXPORTS = "exports_bcf_d"
COVARIATE_TABLES = ("vessel_events", "terminal_outages", "weather_daily")

# Features produced when all raw tables are present. Scenario requests may reference these names.
STANDARD_FEATURES = (
    *("y", *COUNTS, "outage_flag", "outage_pct", "hdd", "cdd", "temp_f", EXPORTS),
    *("dow", "month", "is_wknd"),
    *("y_lag1", "y_lag2", "y_lag7", "y_lag14", "y_ma7", "y_ma30", "dep_7d", "dep_14d"),
)

CAUSAL_CONFIG = replace(
    FLOW_CONFIG,
    value_fill=Fill.FORWARD,
    covariate_fill=Fill.FORWARD,
    zero_when_absent=COUNTS,
    keep_unlabelled=True,
)


def build_flow_features(
    spark: SparkSession,
    target: str,
    output: str,
    target_column: str = FEEDGAS,
    covariates: Sequence[str] = (),
    horizons: Sequence[int] = HORIZONS,
    keys: Sequence[str] = TERMINAL_KEYS,
    causal: bool = False,
    keep_unlabelled: bool = False,
    as_csv: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Build the flow feature table, ``features.parquet``, for the training jobs.

    Each input may be a raw table or a daily table with a date column. Only the target is required;
    columns of missing covariates are omitted. By default, gaps are forward-filled, backfilled, then
    zero-filled. ``causal`` prevents look-ahead and uses zero counts for days without vessel events.
    """
    flows, *optional_dfs = read_inputs(spark, [target], covariates)
    target_df = flow_target(flows, keys, target_column)
    covariate_dfs = flow_covariates(
        [df for df in optional_dfs if df is not None], keys, flows
    )
    config = replace(
        CAUSAL_CONFIG if causal else FLOW_CONFIG,
        horizons=tuple(horizons),
        keep_unlabelled=keep_unlabelled,
    )
    features = build_features(target_df, keys, covariate_dfs, config)
    return write_features(features, output, keys, as_csv, single_file)


def refresh_flow_features(
    spark: SparkSession,
    data_dir: str,
    table: str,
    received_from: date | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Incrementally refresh a feature table with raw rows received on or after ``received_from``."""
    flows, *covariates = _load_raw_inputs(spark, data_dir)
    refresh_features(flows, covariates, table, received_from, buckets)
    return read_current(spark, table)


def flow_target(
    flows: DataFrame, keys: Sequence[str], column: str = FEEDGAS
) -> DataFrame:
    """Return the daily target as ``y``, keeping exports from the same table as a covariate."""
    daily_df = to_daily_series(flows, keys)
    column = infer_value_column(daily_df, keys, column)
    renamed_df = select_and_rename(
        daily_df, (*keys, "date"), {EXPORTS: EXPORTS, column: FLOW_CONFIG.value}
    )
    return coerce_numeric(renamed_df, [FLOW_CONFIG.value])


def flow_covariates(
    tables: Sequence[DataFrame], keys: Sequence[str], series: DataFrame
) -> list[DataFrame]:
    """Reduce each event log, readings log or daily table to one row per series and day.

    Most vessels call at terminals that are not among the ``series`` to forecast, so their events
    are filtered out before parsing and shuffling.
    """

    def to_daily_covariate(df: DataFrame) -> DataFrame:
        if "event_time" in df.columns:
            return build_vessel_covariates(prune_series(df, series, keys), keys)
        return to_daily_series(df, keys)

    return [to_daily_covariate(df) for df in tables]


def refresh_features(
    flows: DataFrame,
    covariates: Sequence[DataFrame],
    table: str,
    received_from: date | None,
    buckets: int = 1,
) -> None:
    """Recompute features for terminals affected by newly received rows and upsert the changes.

    Fills are unbounded in both directions, so an affected terminal's full history is recomputed.
    All terminals are processed if the table is new or ``received_from`` is None. Only ``buckets``
    with changes are compacted.
    """
    existing_df = read_current(flows.sparkSession, table)
    target_df = flow_target(flows, TERMINAL_KEYS)
    affected_df = flows
    if existing_df is not None and received_from is not None:
        affected_df = materialize(
            _find_affected_terminals(flows, covariates, received_from), "terminals"
        )
        target_df = target_df.join(affected_df, list(TERMINAL_KEYS), "left_semi")
        existing_df = prune_series(existing_df, affected_df, TERMINAL_KEYS)
    daily_covariates = flow_covariates(covariates, TERMINAL_KEYS, affected_df)
    features = build_features(target_df, TERMINAL_KEYS, daily_covariates, FLOW_CONFIG)
    if existing_df is not None:
        features = find_changed_rows(features, existing_df, (*TERMINAL_KEYS, "date"))
    upsert(features, table, (*TERMINAL_KEYS, "date"), buckets=buckets)


def _find_affected_terminals(
    flows: DataFrame, covariates: Sequence[DataFrame], received_from: date
) -> DataFrame:
    """Return terminals with new rows, or with new shared readings within their date range."""
    date_spine = build_date_spine(flows, TERMINAL_KEYS, "obs_date")
    affected_dfs = []
    for raw_df in (flows, *covariates):
        new_df = raw_df.filter(col("received_at") >= received_from)
        if "terminal_id" not in raw_df.columns:
            new_df = date_spine.join(
                new_df.selectExpr("obs_date AS date").distinct(), "date", "left_semi"
            )
        affected_dfs.append(new_df.select(*TERMINAL_KEYS))
    return (
        union_by_name(affected_dfs)
        .distinct()
        .intersect(flows.select(*TERMINAL_KEYS).distinct())
    )


def _load_raw_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name) for name in ("terminal_flows", *COVARIATE_TABLES)
    ]


def load_daily_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Load the daily target and covariates for the terminals in ``data_dir``."""
    flows, *covariates = _load_raw_inputs(spark, data_dir)
    return flow_target(flows, TERMINAL_KEYS), flow_covariates(
        covariates, TERMINAL_KEYS, flows
    )


def build_terminal_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FLOW_CONFIG
) -> DataFrame:
    """Build the feature table without materializing it, for jobs that read it only once."""
    target_df, covariates = load_daily_inputs(spark, data_dir)
    return build_features(target_df, TERMINAL_KEYS, covariates, config)


def store_flow_features(
    spark: SparkSession, data_dir: str, output: str, keep_unlabelled: bool = False
) -> DataFrame:
    """Run ``build_flow_features`` on the raw tables in ``data_dir``."""
    return build_flow_features(
        spark,
        target=table_path(data_dir, "terminal_flows"),
        output=output,
        covariates=[table_path(data_dir, name) for name in COVARIATE_TABLES],
        keep_unlabelled=keep_unlabelled,
    )


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feedgas, vessel, outage, weather and export features, with lags, rolling stats and labels."""
    return store_flow_features(
        spark, data_dir, new_scratch_path(spark, "flow_features")
    )


def flow_features_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build terminal features without look-ahead, keeping trailing unlabelled days for scoring."""
    return build_terminal_features(spark, data_dir, CAUSAL_CONFIG)


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build terminal features with exports as the target, from its first to last non-null value."""
    flows, covariates = load_daily_inputs(spark, data_dir)
    exports = select_and_rename(flows, (*TERMINAL_KEYS, "date"), {EXPORTS: "y"}).filter(
        "y IS NOT NULL"
    )
    features = build_features(exports, TERMINAL_KEYS, covariates, FLOW_CONFIG)
    return write_table(
        features, f"{new_scratch_path(spark, 'export_features')}/features.parquet"
    )


def national_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national feature table, aggregating inputs to one row per day before windowing."""
    flows, events, _, weather = _load_raw_inputs(spark, data_dir)
    filled_df = densify_and_fill(flow_target(flows, TERMINAL_KEYS), TERMINAL_KEYS)
    totals = filled_df.groupBy("date").agg(expr("sum(y) AS y"))
    return build_features(
        totals, (), flow_covariates([events, weather], (), totals), FLOW_CONFIG
    )


def flow_densify_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-free daily feedgas and exports per terminal, forward-filled and then backfilled."""
    daily_df = to_daily_series(load(spark, data_dir, "terminal_flows"), TERMINAL_KEYS)
    filled_df = densify_and_fill(
        daily_df.withColumn("is_reported", lit(True)), TERMINAL_KEYS
    )
    return filled_df.fillna({"is_reported": False})


def flow_inputs_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily point-in-time feedgas and outage values, excluding later arrivals and revisions."""
    flows, _, outages, _ = _load_raw_inputs(spark, data_dir)
    sources = [(flows, FEEDGAS, "feedgas_date"), (outages, "outage_pct", "outage_date")]
    return point_in_time_join(
        build_date_spine(flows, TERMINAL_KEYS, "obs_date"), TERMINAL_KEYS, sources
    )


def flow_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from rows received before April 2019, then refresh it with later rows."""
    table = new_scratch_path(spark, "refreshed_features")
    cutoff_date = date(2019, 4, 1)
    flows, *covariates = (
        raw_df.filter(col("received_at") < cutoff_date)
        for raw_df in _load_raw_inputs(spark, data_dir)
    )
    refresh_features(flows, covariates, table, None)
    return refresh_flow_features(spark, data_dir, table, cutoff_date)


def flow_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the terminal features through CSV and build the design matrix for a 7-day horizon."""
    features = build_terminal_features(spark, data_dir)
    path = f"{new_scratch_path(spark, 'handover')}/features.csv"
    write_csv(features, path)
    return build_design_matrix(
        read_csv(spark, path, features.schema), TERMINAL_KEYS, horizon=7
    )
