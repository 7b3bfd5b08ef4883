"""Daily series: date spines, date joins, gap filling, lags, rolling aggregates and labels.

Raw rows are aggregated to one per series and day before any window function runs. A series' size
is then bounded by its date range (about 36,500 rows per century) regardless of raw volume, which
makes per-series windows and model fits safe under skew.
"""

import enum
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linepack.functions.names import quoted
from linepack.operators.columns import (
    measure_columns,
    nullify_non_finite,
    numeric_columns,
)
from linepack.operators.rows import (
    drop_invalid_rows,
    latest_per_key,
    require_unique_dates,
)
from linepack.session import estimate_parallelism


class Fill(enum.Flag):
    """Strategies for filling missing values. Combined flags are applied in the order listed."""

    NONE = 0
    FORWARD = enum.auto()
    BACKWARD = enum.auto()
    ZERO = enum.auto()
    ANY = FORWARD | BACKWARD | ZERO


def get_latest_readings(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate readings and revisions to one row of numeric measures per series and ``date``.

    Keeps the highest ``row_id`` for each ``obs_date``, even if its values are missing.
    """
    measures = [
        name for name in numeric_columns(readings_df) if name not in (*keys, "row_id")
    ]
    dated_df = readings_df.filter("obs_date IS NOT NULL").selectExpr(
        *keys, "obs_date AS date", "row_id", *map(quoted, measures)
    )
    return nullify_non_finite(
        latest_per_key(dated_df, (*keys, "date"), "row_id").drop("row_id")
    )


def to_daily_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize a readings log or an already dated table to one row per series and day.

    Uses only the ``keys`` present in the table; a table with none of them is shared by all series.
    """
    present_keys = [key for key in keys if key in df.columns]
    df = drop_invalid_rows(df, present_keys)
    if {"row_id", "obs_date"} <= set(df.columns):
        return get_latest_readings(df, present_keys)
    return nullify_non_finite(
        require_unique_dates(drop_invalid_rows(df, ("date",)), present_keys)
    )


def date_bounds(
    df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each series."""
    return df.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def build_date_spine(
    df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Generate one row per ``date`` from the first to the last day of each series."""
    bounds_df = _repartition_by_series(date_bounds(df, keys, date_col), keys)
    return bounds_df.selectExpr(
        *keys, "explode(sequence(first_date, last_date)) AS date"
    )


def densify_daily(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null measures for every missing date within each series.

    Each row is exploded over the gap to the next one, so ``daily_df`` is scanned once with no join.
    """
    span_end_sql = f"coalesce(date_sub(lead(date) {_over_clause(keys)}, 1), date)"
    spans_df = _repartition_by_series(daily_df, keys).selectExpr(
        "*", f"{span_end_sql} AS _last_day"
    )
    exploded_df = spans_df.selectExpr(
        "*", "explode(sequence(date, greatest(date, _last_day))) AS _day"
    )
    measures = map(quoted, measure_columns(daily_df, keys))
    return exploded_df.selectExpr(
        *keys,
        "_day AS date",
        *[f"IF(_day = date, {name}, NULL) AS {name}" for name in measures],
    )


def join_covariates(
    calendar_df: DataFrame, keys: Sequence[str], covariates: Sequence[DataFrame]
) -> DataFrame:
    """Left-join each covariate on the date and the keys it has. Raise on column name collisions.

    Readings outside the calendar are discarded; this is not an as-of join.
    """
    for covariate_df in covariates:
        existing_cols = {name.lower() for name in calendar_df.columns}
        collisions = [
            name
            for name in measure_columns(covariate_df, keys)
            if name.lower() in existing_cols
        ]
        if collisions:
            raise ValueError(f"covariate columns clash with earlier ones: {collisions}")
        join_keys = [key for key in keys if key in covariate_df.columns]
        calendar_df = calendar_df.join(covariate_df, [*join_keys, "date"], "left")
    return calendar_df.selectExpr(
        *keys, "date", *map(quoted, measure_columns(calendar_df, keys))
    )


def fill_gaps(
    calendar_df: DataFrame, keys: Sequence[str], strategies: Mapping[str, Fill]
) -> DataFrame:
    """Fill the nulls in each column using its strategy, with no limit on gap length."""
    fill_exprs = {}
    for name, strategy in strategies.items():
        candidates = [column := quoted(name)]
        if Fill.FORWARD in strategy:
            candidates.append(
                f"last({column}, true) {_over_clause(keys, _CUMULATIVE_FRAME)}"
            )
        if (Fill.FORWARD | Fill.BACKWARD) in strategy:
            # Only leading nulls remain. Backfill with the first non-null value to avoid a re-sort.
            candidates.append(
                f"first({column}, true) {_over_clause(keys, _UNBOUNDED_FRAME)}"
            )
        elif Fill.BACKWARD in strategy:
            candidates.append(
                f"last({column}, true) {_over_clause(keys, f'DESC {_CUMULATIVE_FRAME}')}"
            )
        if Fill.ZERO in strategy:
            candidates.append("0")
        fill_exprs[name] = expr(f"coalesce({', '.join(candidates)})")
    return calendar_df.withColumns(fill_exprs)


def densify_and_fill(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the missing dates, then forward-fill and backfill the numeric columns."""
    measures = [name for name in numeric_columns(daily_df) if name not in keys]
    strategies = dict.fromkeys(measures, Fill.FORWARD | Fill.BACKWARD)
    return fill_gaps(densify_daily(daily_df, keys), keys, strategies)


def lag_features(
    keys: Sequence[str], value_col: str, lags: Sequence[int]
) -> dict[str, Column]:
    """Build ``<value_col>_lagK`` columns holding the value K days earlier in a gap-free series."""
    return {
        f"{value_col}_lag{k}": expr(
            f"lag({quoted(value_col)}, {k}) {_over_clause(keys)}"
        )
        for k in lags
    }


def lead_targets(
    keys: Sequence[str], value_col: str, horizons: Sequence[int]
) -> dict[str, Column]:
    """Build ``target_tH`` columns holding the value H days later in a gap-free series."""
    return {
        f"target_t{h}": expr(f"lead({quoted(value_col)}, {h}) {_over_clause(keys)}")
        for h in horizons
    }


def rolling_mean(keys: Sequence[str], value_col: str, days: int) -> Column:
    """Average the non-null values over the trailing ``days`` days, including the current one."""
    return expr(
        f"avg({quoted(value_col)}) {_over_clause(keys, f'ROWS {days - 1} PRECEDING')}"
    )


def rolling_sum(keys: Sequence[str], value_col: str, days: int) -> Column:
    """Sum the trailing ``days`` days, including the current one. Leading windows are partial."""
    return expr(
        f"sum({quoted(value_col)}) {_over_clause(keys, f'ROWS {days - 1} PRECEDING')}"
    )


_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce small partitions before an explode."""
    return (
        df.repartition(2 * estimate_parallelism(df.sparkSession), *keys) if keys else df
    )


def _over_clause(keys: Sequence[str], frame: str = "") -> str:
    """Build the OVER clause shared by all windows, so Spark shuffles and sorts only once."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY date {frame})"
