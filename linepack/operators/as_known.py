"""Point-in-time joins that use only the data available as of each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from linepack.functions.numbers import finite
from linepack.operators.rows import union_by_name


def point_in_time_join(
    calendar_df: DataFrame,
    keys: Sequence[str],
    sources: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Return the latest finite reading both observed and received as of each calendar date.

    Each source is a tuple of (readings, value column, output column for the observation date).
    To avoid a range join, each source is reduced to its latest reading per availability date,
    unioned with the calendar, and carried forward with a single running maximum.
    """
    timeline_dfs = [calendar_df.withColumn("is_day", lit(True))]
    for readings_df, value_col, _ in sources:
        valid_df = readings_df.filter(finite(value_col).isNotNull()).filter(
            "obs_date IS NOT NULL"
        )
        available_date = expr("greatest(obs_date, to_date(received_at)) AS date")
        latest_reading = F.max(struct("obs_date", "row_id", value_col)).alias(value_col)
        timeline_dfs.append(valid_df.groupBy(*keys, available_date).agg(latest_reading))

    cumulative_window = Window.partitionBy(*keys).orderBy("date")
    as_of_df = union_by_name(timeline_dfs).withColumns(
        {
            value_col: F.max(value_col).over(cumulative_window)
            for _, value_col, _ in sources
        }
    )
    select_exprs = []
    for _, value_col, date_col in sources:
        select_exprs += [
            f"{value_col}.{value_col} AS {value_col}",
            f"{value_col}.obs_date AS {date_col}",
        ]
    return as_of_df.filter("is_day").selectExpr(*keys, "date", *select_exprs)
