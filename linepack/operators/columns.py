"""Schema-driven helpers to select, rename and cast columns without reading any data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import NumericType

from linepack.functions.names import quoted
from linepack.functions.numbers import finite, parse_number


def select_and_rename(
    rows: DataFrame, keep_cols: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols``, then any columns in ``renames`` that exist, under their new names."""
    alias_exprs = [
        f"{quoted(old)} AS {quoted(renames[old])}"
        for old in renames
        if old in rows.columns
    ]
    return rows.selectExpr(*map(quoted, keep_cols), *alias_exprs)


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression (e.g. a parser) once.

    When Catalyst pushes a filter below a projection, it inlines the expression at every reference
    in the filter, even inside lambdas. It does not inline the output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def resolve_alias(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """Return the first candidate found in ``columns``, or None. Matching is case-sensitive."""
    return next((name for name in candidates if name in columns), None)


def infer_value_column(
    daily_df: DataFrame, keys: Sequence[str], preferred_col: str
) -> str:
    """Return ``preferred_col`` if present, else the only column besides the keys and the date."""
    require_keys(daily_df, keys)
    measures = measure_columns(daily_df, keys)
    if preferred_col in measures:
        return preferred_col
    if len(measures) == 1:
        return measures[0]
    raise ValueError(
        f"there is no column {preferred_col!r}, and {measures} offers no single stand-in"
    )


def require_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if any series key column is missing."""
    if missing := [key for key in keys if key not in rows.columns]:
        raise ValueError(
            f"the table lacks the keys {missing}; a single series takes no keys"
        )


def measure_columns(daily_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return all column names except the keys and the date."""
    return [name for name in daily_df.columns if name != "date" and name not in keys]


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.withColumns({name: finite(name) for name in float_cols})


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. Unparseable and non-finite values become null."""
    dtypes = dict(rows.dtypes)
    parsed_df = rows.withColumns(
        {
            name: parse_number(col(quoted(name)))
            for name in columns
            if dtypes[name] == "string"
        }
    )
    cast_template = "IF(abs(double({0})) < double('inf'), double({0}), NULL) AS {0}"
    return parsed_df.selectExpr(
        *[
            (cast_template if name in columns else "{0}").format(quoted(name))
            for name in rows.columns
        ]
    )
