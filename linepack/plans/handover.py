"""Pipelines whose stages exchange CSV files with headers, so other tools can plug in at any stage."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linepack.models.catalog import RIDGE
from linepack.models.per_series import fit_models, predict
from linepack.models.store import save_version
from linepack.operators.features import FLOW_CONFIG, HORIZONS, build_features
from linepack.operators.outlook import PRODUCTS
from linepack.operators.rows import latest_rows
from linepack.plans.flow_models import FORECAST_ROWS
from linepack.plans.outlook import build_outlook_index, decode_outlook_rasters
from linepack.plans.price_features import build_price_features
from linepack.plans.reports import write_reports
from linepack.plans.series import extract_valid_records
from linepack.plans.storage import ingest_plain_fallback
from linepack.session import new_scratch_path, run_concurrently
from linepack.sources.csv_files import read_csv
from linepack.sources.responses import SERIES_KEYS, latest_records
from linepack.sources.series_files import read_series_files, write_series_files
from linepack.sources.sinks import write_csv, write_features
from linepack.sources.tables import HUB_KEYS, read_raw, table_path

SERIES_NAME_KEYS = ("series",)


def rebuild_prices_offline(
    spark: SparkSession,
    prices: str,
    fuel: str,
    rasters: str,
    fallback: str,
    output: str,
    products: Sequence[str] = PRODUCTS,
    archive: str | None = None,
    keys: Sequence[str] = HUB_KEYS,
    single_file: bool = False,
) -> DataFrame:
    """Build ``features.csv`` offline from outlook rasters and a plain storage file.

    Rasters are decoded to a grid, then averaged into an index per product. ``fallback`` matches
    standalone files, or ``folder/file_name`` in the ``archive`` table; the latest usable file is
    used for all hubs. An input with no usable file is zero-filled.
    """
    grid_paths = {
        product: f"{output}/outlook/grid_{product}.csv" for product in products
    }

    def write_product_grid(grid: DataFrame, product: str) -> None:
        product_df = grid.filter(col("product") == product)
        write_csv(product_df.withColumnRenamed("obs_date", "date"), grid_paths[product])

    def run_outlook_stages() -> None:
        grid = decode_outlook_rasters(spark, rasters, f"{output}/outlook", products)
        run_concurrently(
            spark,
            [partial(write_product_grid, grid, product) for product in grid_paths],
        )
        build_outlook_index(
            spark, list(grid_paths.values()), f"{output}/outlook", products
        )

    run_storage_stage = partial(
        ingest_plain_fallback, spark, fallback, f"{output}/storage", archive
    )
    run_concurrently(spark, [run_outlook_stages, run_storage_stage])
    features = build_price_features(
        spark,
        prices,
        fuel,
        output,
        storage=f"{output}/storage/storage.csv",
        outlooks=[f"{output}/outlook/outlook_{product}.csv" for product in products],
        keys=keys,
        products=products,
        as_csv=True,
        single_file=single_file,
    )
    return read_csv(spark, f"{output}/features.csv", features.schema)


def forecast_named_series(
    spark: SparkSession,
    responses: str,
    output: str,
    series: str | None = None,
    horizons: Sequence[int] = HORIZONS,
    single_file: bool = False,
) -> DataFrame:
    """Forecast each published series in the saved responses with a ridge model fit on its history.

    Series names come only from the records. ``series`` filters to one series and is also the
    default name for unnamed records; if it is omitted, unnamed records are quarantined.
    """
    responses_df = read_raw(spark, responses, "series_responses")
    unkeyed_df = responses_df.withColumns(
        dict.fromkeys(SERIES_KEYS, lit(None).cast("string"))
    )
    records = extract_valid_records(unkeyed_df, output, series).withColumnRenamed(
        "series_code", "series"
    )
    write_series_files(latest_records(records, SERIES_NAME_KEYS), f"{output}/series")

    daily_df = read_series_files(spark, f"{output}/series").withColumnRenamed(
        "value", FLOW_CONFIG.value
    )
    features = build_features(
        daily_df, SERIES_NAME_KEYS, [], replace(FLOW_CONFIG, horizons=tuple(horizons))
    )
    stored_df = write_features(
        features, output, SERIES_NAME_KEYS, as_csv=True, single_file=single_file
    )
    models = save_version(
        fit_models(stored_df, SERIES_NAME_KEYS, RIDGE, horizons), f"{output}/models"
    )
    predictions = predict(
        latest_rows(stored_df, SERIES_NAME_KEYS, FORECAST_ROWS), models
    )
    return write_reports(
        predictions,
        output,
        "forecast",
        SERIES_NAME_KEYS,
        RIDGE,
        horizons,
        ["y_true"],
        single_file,
    )


def price_offline_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild hub features from the raster archive and latest storage file, and reload them from CSV."""
    raw_path = partial(table_path, data_dir)
    output = new_scratch_path(spark, "offline")
    inputs = (
        raw_path("hub_prices"),
        raw_path("fuel_generation"),
        raw_path("outlook_rasters"),
        "storage/*",
    )
    return rebuild_prices_offline(spark, *inputs, output, archive=raw_path("csv_drops"))


def named_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge forecasts for the latest 30 labelled days of each series named in the records."""
    responses = table_path(data_dir, "series_responses")
    forecasts = forecast_named_series(
        spark, responses, new_scratch_path(spark, "named_series")
    )
    return forecasts.select(
        *SERIES_NAME_KEYS, "horizon", "date_input", "target_date", "y_true", "y_hat"
    )
