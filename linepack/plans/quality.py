"""Data-quality reports on the daily inputs and on the feature table."""

from pyspark.sql import DataFrame, SparkSession

from linepack.operators import quality
from linepack.operators.daily import to_daily_series
from linepack.operators.features import (
    FLOW_CONFIG,
    HORIZONS,
    align_inputs,
    feature_columns,
)
from linepack.operators.rows import union_by_name
from linepack.plans.deliveries import csv_file_audit
from linepack.plans.flow_features import load_daily_inputs, build_terminal_features
from linepack.plans.fuel import fuel_hour_completeness
from linepack.plans.scenarios import scenario_request_audit
from linepack.plans.series import response_audit, series_revisions
from linepack.plans.storage import storage_page_audit
from linepack.sources.sinks import write_table
from linepack.sources.tables import HUB_KEYS, TERMINAL_KEYS, load

SERIES_KEYS = {
    "hub_prices": HUB_KEYS,
    "terminal_flows": TERMINAL_KEYS,
    "terminal_outages": TERMINAL_KEYS,
    "weather_daily": (),
}
TARGETS = {"hub_prices": "price", "terminal_flows": "feedgas_bcf_d"}


def audit_inputs(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run all data-quality reports on ``data_dir`` and write each to ``<report>.parquet``."""
    reports = (
        response_audit,
        series_revisions,
        storage_page_audit,
        csv_file_audit,
        fuel_hour_completeness,
        scenario_request_audit,
        duplicate_day_report,
        series_coverage,
        covariate_fill_audit,
        approx_feature_medians,
    )
    return {
        report.__name__: write_table(
            report(spark, data_dir), f"{output}/{report.__name__}.parquet"
        )
        for report in reports
    }


def duplicate_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates in each daily input and the row retained by deduplication."""
    return union_by_name(
        _with_source(
            quality.find_duplicate_dates(load(spark, data_dir, name), keys), name
        )
        for name, keys in SERIES_KEYS.items()
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, longest gap and usable feature row count per price and feedgas series."""
    reports = []
    for name, value_column in TARGETS.items():
        keys = SERIES_KEYS[name]
        daily_df = to_daily_series(load(spark, data_dir, name), keys)
        reports.append(
            _with_source(
                quality.compute_coverage(daily_df, keys, value_column, max(HORIZONS)),
                name,
            )
        )
    return union_by_name(reports)


def covariate_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and imputed days in the feature table per terminal and input column."""
    target_df, covariates = load_daily_inputs(spark, data_dir)
    return quality.count_fill_sources(
        align_inputs(target_df, TERMINAL_KEYS, FLOW_CONFIG.value, covariates),
        TERMINAL_KEYS,
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each flow feature across all terminals."""
    features = build_terminal_features(spark, data_dir)
    return quality.quantile_summary(features, feature_columns(features, TERMINAL_KEYS))


def _with_source(report: DataFrame, table: str) -> DataFrame:
    """Prepend the table name as ``source`` and replace its key with a common ``series_id`` column."""
    keys = SERIES_KEYS[table]
    series_id_expr = f"bigint({keys[0] if keys else 'NULL'}) AS series_id"
    return report.selectExpr(f"'{table}' AS source", series_id_expr, "*").drop(*keys)
