"""CSV reports for the model jobs."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linepack.session import run_concurrently
from linepack.sources.sinks import write_csv, write_table

REPORT_COLUMNS = {
    "forecast": ("date_input", "target_date", "y_hat"),
    "backtest": ("fold_start", "date_input", "target_date", "y_true", "y_hat"),
}


def write_reports(
    predictions: DataFrame,
    output: str,
    report: str,
    keys: Sequence[str],
    models: Iterable[str],
    horizons: Sequence[int],
    extra_columns: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Write predictions to ``<report>.parquet`` and ``<report>_h<horizon>_<model>.csv``."""
    columns = (*keys, "model", "horizon", *REPORT_COLUMNS[report], *extra_columns)
    stored_df = write_table(predictions.select(*columns), f"{output}/{report}.parquet")

    def write_csv_report(model: str, horizon: int) -> None:
        report_df = stored_df.filter(
            (col("model") == model) & (col("horizon") == horizon)
        )
        path = f"{output}/{report}_h{horizon}_{model}.csv"
        write_csv(
            report_df.drop("model", "horizon"), path, (*keys, "date_input"), single_file
        )

    write_tasks = [
        partial(write_csv_report, *pair) for pair in product(models, horizons)
    ]
    run_concurrently(stored_df.sparkSession, write_tasks)
    return stored_df
