"""Feature engineering. The price and flow tables use the same pipeline with different configs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linepack.functions.names import quoted
from linepack.functions.times import calendar_features
from linepack.operators.columns import (
    coerce_numeric,
    measure_columns,
    numeric_columns,
    require_keys,
    select_and_rename,
)
from linepack.operators.daily import (
    Fill,
    densify_daily,
    fill_gaps,
    join_covariates,
    lag_features,
    lead_targets,
    rolling_mean,
    rolling_sum,
)
from linepack.operators.medians import median_impute
from linepack.operators.rows import drop_invalid_rows

HORIZONS = (7, 30)

# Label columns are named like target_t7. Externally produced tables may use target_t+7.
_LABEL_PATTERN = re.compile(r"target_t\+?(\d+)")


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for building a feature table from daily inputs."""

    value: str
    lags: tuple[int, ...]
    means: tuple[int, ...] = (7, 30)
    departure_sums: tuple[int, ...] = (7, 14)
    horizons: tuple[int, ...] = HORIZONS
    value_fill: Fill = Fill.ANY
    covariate_fill: Fill = Fill.ANY
    text_fill: Fill = Fill.NONE
    # Count columns where a missing day means zero and must not be forward-filled.
    zero_when_absent: tuple[str, ...] = ()
    # Keep the latest rows, whose labels are not known yet, so that they can be scored.
    keep_unlabelled: bool = False


FLOW_CONFIG = FeatureConfig("y", lags=(1, 2, 7, 14))

# Days without a quote, including weekends, get a price of 0, which propagates to the lags, means
# and labels. Set value_fill to Fill.FORWARD to forward-fill the last quote instead.
PRICE_CONFIG = FeatureConfig(
    "price",
    lags=(1, 7, 14),
    value_fill=Fill.ZERO,
    text_fill=Fill.FORWARD | Fill.BACKWARD,
)


def align_inputs(
    base_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    covariates: Sequence[DataFrame],
) -> DataFrame:
    """Align all inputs to the date spine of ``base_df`` without filling nulls.

    The value column comes first, then the covariates, then the remaining columns of ``base_df``.
    """
    joined_df = join_covariates(densify_daily(base_df, keys), keys, covariates)
    trailing_cols = [
        name for name in measure_columns(base_df, keys) if name != value_col
    ]
    leading_cols = [name for name in joined_df.columns if name not in trailing_cols]
    return joined_df.selectExpr(*map(quoted, leading_cols + trailing_cols))


def derive_features(
    aligned_df: DataFrame, keys: Sequence[str], config: FeatureConfig
) -> DataFrame:
    """Fill the aligned inputs and add calendar features, lags, rolling aggregates and labels."""
    if any(horizon < 1 for horizon in config.horizons):
        raise ValueError(f"horizons must be positive: {config.horizons}")
    value_col = config.value
    derived_cols = calendar_features() | lag_features(keys, value_col, config.lags)
    derived_cols |= {
        f"{value_col}_ma{days}": rolling_mean(keys, value_col, days)
        for days in config.means
    }
    if "departures" in aligned_df.columns:
        for days in config.departure_sums:
            derived_cols[f"dep_{days}d"] = rolling_sum(keys, "departures", days)
    derived_cols |= lead_targets(keys, value_col, config.horizons)
    reserved_names = {name.lower() for name in derived_cols}
    if collisions := [
        name for name in aligned_df.columns if name.lower() in reserved_names
    ]:
        raise ValueError(f"covariate columns clash with derived features: {collisions}")

    df = fill_gaps(
        aligned_df, keys, _resolve_fill_strategies(aligned_df, keys, config)
    ).withColumns(derived_cols)
    return (
        df
        if config.keep_unlabelled
        else drop_invalid_rows(filter_labelled_rows(df), (value_col,))
    )


def build_features(
    base_df: DataFrame,
    keys: Sequence[str],
    covariates: Sequence[DataFrame],
    config: FeatureConfig,
) -> DataFrame:
    """Build the daily feature table. Every input must have one row per series and day."""
    return derive_features(
        align_inputs(base_df, keys, config.value, covariates), keys, config
    )


def _resolve_fill_strategies(
    aligned_df: DataFrame, keys: Sequence[str], config: FeatureConfig
) -> dict[str, Fill]:
    numeric_cols = numeric_columns(aligned_df)
    overrides = dict.fromkeys(config.zero_when_absent, Fill.ZERO) | {
        config.value: config.value_fill
    }
    return {
        name: overrides.get(
            name, config.covariate_fill if name in numeric_cols else config.text_fill
        )
        for name in measure_columns(aligned_df, keys)
    }


def label_columns(
    df: DataFrame, horizons: Sequence[int] | None = None
) -> dict[int, str]:
    """Map each horizon to its label column, defaulting to all horizons in the table."""
    labels = {
        int(m[1]): name for name in df.columns if (m := _LABEL_PATTERN.fullmatch(name))
    }
    if horizons is None:
        return labels
    if missing := [
        f"target_t{horizon}" for horizon in horizons if horizon not in labels
    ]:
        raise ValueError(f"the feature table lacks the label columns {missing}")
    return {horizon: labels[horizon] for horizon in horizons}


def label_for_horizon(df: DataFrame) -> Column:
    """Select the label for each row's ``horizon`` as ``y_true``, or null if there is none."""
    labels = label_columns(df).items()
    cases_sql = "".join(
        f"IF(horizon = {days}, {quoted(name)}, NULL), " for days, name in labels
    )
    return expr(f"double(coalesce({cases_sql}NULL)) AS y_true")


def feature_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return all column names except the keys, date and labels. Includes the current value."""
    require_keys(df, keys)
    return [
        name for name in measure_columns(df, keys) if not _LABEL_PATTERN.fullmatch(name)
    ]


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no missing labels."""
    return drop_invalid_rows(df, list(label_columns(df).values()))


def filter_unlabelled_rows(df: DataFrame) -> DataFrame:
    """Return rows with any null label: the latest days, with a target past the end of the data."""
    null_checks = [f"{quoted(name)} IS NULL" for name in label_columns(df).values()]
    return df.filter(" OR ".join(null_checks) or "false")


def build_design_matrix(df: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return the rows that have a ``label`` for the horizon, with every feature cast to double.

    Missing and non-finite feature values are imputed with the exact median of their series.
    """
    features = feature_columns(df, keys)
    label = label_columns(df, [horizon])[horizon]
    selected_df = select_and_rename(df, (*keys, "date", *features), {label: "label"})
    numeric_df = coerce_numeric(selected_df, [*features, "label"])
    return median_impute(drop_invalid_rows(numeric_df, ("label",)), keys, features)
