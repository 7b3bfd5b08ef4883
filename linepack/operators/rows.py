"""Row-level operators for filtering, deduplication and selecting the latest records."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from linepack.functions.names import quoted

MAX_LISTED_DAYS = 5000


def drop_invalid_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols) or "true"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``, including its nulls.

    ``sum_cols`` hold increments, so they are summed across all rows for the key.

    Uses an aggregation instead of a ranking window to benefit from partial aggregation: even a
    heavily duplicated key shuffles only one row per task.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*keys, order_col, *sum_cols)
    ]
    latest_exprs = [
        expr(f"max_by({name}, {quoted(order_col)}) AS {name}") for name in value_cols
    ]
    sum_exprs = [F.sum(quoted(name)).alias(name) for name in sum_cols]
    latest_df = df.groupBy(*keys).agg(
        F.max(order_col).alias(order_col), *latest_exprs, *sum_exprs
    )
    return latest_df.selectExpr(*map(quoted, df.columns))


def require_unique_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, failing the job if a series contains duplicate dates.

    Duplicate dates would cause join fan-out and misalign every lag.
    """
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, "date")]
    daily_df = df.groupBy(*keys, "date").agg(
        expr("count(*) AS _rows"),
        *[expr(f"first({name}) AS {name}") for name in value_cols],
    )
    key_sql = ", ".join(f"string({quoted(name)})" for name in (*keys, "date"))
    unique_check = (
        f"IF(_rows = 1, true, raise_error(concat_ws(' ', 'repeated day:', {key_sql})))"
    )
    return daily_df.filter(unique_check).selectExpr(*map(quoted, df.columns))


def with_recency_rank(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``recency`` rank within each series, starting at 1 for the latest date."""
    recency_window = Window.partitionBy(*keys).orderBy(desc("date"))
    return daily_df.withColumn("recency", row_number().over(recency_window))


def latest_rows(daily_df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` of the most recent rows for each series."""
    return (
        with_recency_rank(daily_df, keys)
        .filter(col("recency") <= num_rows)
        .drop("recency")
    )


def build_date_filter(df: DataFrame) -> str:
    """Build a SQL predicate for the dates in ``df``, or ``true`` if there are too many to list.

    Unlike a join, it is pushed down to the Parquet reader, which skips pages for other dates.
    """
    dates = df.select("date").distinct().take(MAX_LISTED_DAYS + 1)
    if len(dates) > MAX_LISTED_DAYS:
        return "true"
    date_literals = ", ".join(f"DATE '{day}'" for (day,) in dates)
    return f"date IN ({date_literals})" if dates else "false"


def find_changed_rows(
    df: DataFrame, previous_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows that are new or changed relative to ``previous_df``, matched on ``keys``."""
    values = (
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    joined_df = df.join(
        previous_df.selectExpr(*keys, f"{values} AS _earlier"), list(keys), "left"
    )
    return joined_df.filter(f"_earlier IS DISTINCT FROM {values}").drop("_earlier")


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left semi join ``df`` with ``other_df`` on ``columns`` using null-safe equality."""
    condition = " AND ".join(
        f"ours.{name} <=> theirs.{name}" for name in map(quoted, columns)
    )
    keys_df = other_df.select(*columns).distinct()
    return df.alias("ours").join(keys_df.alias("theirs"), expr(condition), "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_into_batches(
    df: DataFrame, seq_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a backlog into up to ``num_batches`` batches by contiguous ranges of ``seq_col``.

    Each row belongs to exactly one batch. Range filters let each batch skip unrelated files.
    """
    low, high = df.agg(F.min(seq_col), F.max(seq_col)).first()
    if low is None:
        return [df]
    return [
        df.filter(col(seq_col).between(*span))
        for span in split_range(low, high, num_batches)
    ]


def split_range(low: int, high: int, num_splits: int) -> list[tuple[int, int]]:
    """Split ``[low, high]`` into up to ``num_splits`` inclusive ranges of nearly equal size."""
    boundaries = [
        low + (high - low + 1) * i // num_splits for i in range(num_splits + 1)
    ]
    return [(start, end - 1) for start, end in pairwise(boundaries) if start < end]
