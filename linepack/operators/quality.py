"""Data quality metrics for the completeness and consistency of daily inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, expr, first

from linepack.functions.names import literal, quoted
from linepack.operators.columns import (
    measure_columns,
    nullify_non_finite,
    numeric_columns,
)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def find_duplicate_dates(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate dates in each series and flag those whose measures conflict."""
    measures = [
        quoted(name)
        for name in numeric_columns(readings_df)
        if name not in (*keys, "row_id")
    ]
    conflict_checks = [
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) != max({name}))"
        for name in measures
    ]
    dated_df = nullify_non_finite(readings_df.filter("obs_date IS NOT NULL"))
    daily_stats_df = dated_df.groupBy(*keys, expr("obs_date AS date")).agg(
        expr("count(*) AS row_count"),
        expr("max(row_id) AS kept_row_id"),
        expr(f"{' OR '.join(conflict_checks)} AS is_conflict"),
    )
    return daily_stats_df.filter("row_count > 1")


def compute_coverage(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, horizon: int
) -> DataFrame:
    """Compute each series' date range, longest gap, and reported, non-null and labelled day counts.

    Gaps are measured between the reported rows, without generating a date spine.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    prev_non_null_date = F.max(expr("IF(is_valued, date, NULL)")).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(
        date_add(prev_non_null_date, 1), first("date").over(date_window)
    )
    return (
        daily_df.selectExpr(
            *keys, "date", f"{quoted(value_col)} IS NOT NULL AS is_valued"
        )
        .withColumn("gap_start", gap_start)
        .groupBy(*keys)
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("datediff(max(date), min(date)) + 1L AS calendar_days"),
            expr("count(*) AS reported_days"),
            expr("count_if(is_valued) AS valued_days"),
            expr(
                "max(datediff(date, gap_start) + IF(is_valued, 0L, 1L)) AS longest_gap"
            ),
        )
        .selectExpr("*", f"greatest(calendar_days - {horizon}, 0) AS feature_rows")
    )


def count_fill_sources(aligned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the days each fill strategy would supply, per series and column of unfilled input."""
    columns = measure_columns(aligned_df, keys)
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_observed = {
        name: expr(f"max(IF({quoted(name)} IS NULL, NULL, date))").over(
            cumulative_window
        )
        for name in columns
    }
    summary_template = """struct(
        {name} AS feature,
        count_if({seen} = date) AS observed_days,
        count_if({seen} < date) AS carried_days,
        IF(count({seen}) > 0, count_if({seen} IS NULL), 0) AS backfilled_days,
        IF(count({seen}) > 0, 0, count(*)) AS zeroed_days,
        coalesce(max(datediff(date, {seen})), 0L) AS longest_carry)"""
    summaries_sql = ", ".join(
        summary_template.format(name=literal(name), seen=quoted(name))
        for name in columns
    )
    return (
        aligned_df.withColumns(last_observed)
        .groupBy(*keys)
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(*keys, "inline(summaries)")
    )


def quantile_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact non-null and null counts and approximate quantiles per column, in one pass."""
    summary_template = """struct(
        {name} AS feature,
        count({column}) AS value_count,
        count_if({column} IS NULL) AS null_count,
        percentile_approx(double({column}), array(0.01, 0.5, 0.99), {accuracy}) AS quantiles)"""
    summaries_sql = ", ".join(
        summary_template.format(
            name=literal(name), column=quoted(name), accuracy=SKETCH_ACCURACY
        )
        for name in columns
    )
    quantile_exprs = (
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
    )
    return (
        df.selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr("feature", "value_count", "null_count", *quantile_exprs)
    )
