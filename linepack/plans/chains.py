"""Resumable end-to-end pipelines for price and flow forecasting."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linepack.operators.features import HORIZONS, label_for_horizon
from linepack.operators.shocks import DEFAULT_HORIZON
from linepack.plans.deliveries import merge_vessel_files, scan_feedgas_files
from linepack.plans.flow_features import build_flow_features
from linepack.plans.flow_models import store_ridge_models
from linepack.plans.fuel import merge_fuel_exports
from linepack.plans.outlook import build_outlook_index
from linepack.plans.price_features import build_price_features
from linepack.plans.price_models import train_price_models
from linepack.plans.scenarios import FLOW_SHOCKS, score_scenario
from linepack.plans.series import ingest_prices
from linepack.plans.storage import ingest_storage
from linepack.session import new_scratch_path, run_concurrently
from linepack.sources import files
from linepack.sources.tables import TERMINAL_KEYS, table_path

log = logging.getLogger(__name__)

# A group of independent stages. Maps each stage name to a job that takes its output directory.
Step = Mapping[str, Callable[[str], object]]


def run_price_chain(
    spark: SparkSession,
    data_dir: str,
    output: str,
    horizons: Sequence[int] = HORIZONS,
    models: Sequence[str] = ("gbm",),
) -> DataFrame:
    """Run the price pipeline, from saved responses, pages, exports and grids to forecasts.

    Rerun with the same output directory to resume.
    """
    raw_path = partial(table_path, data_dir)
    keys = ("series_code",)
    ingest = {
        "prices": partial(ingest_prices, spark, raw_path("series_responses")),
        "fuel": partial(merge_fuel_exports, spark, raw_path("fuel_generation")),
        "storage": partial(ingest_storage, spark, raw_path("storage_pages")),
        "outlook": partial(
            build_outlook_index,
            spark,
            [raw_path("outlook_grid")],
            population=raw_path("population_grid"),
        ),
    }
    build_features = partial(
        build_price_features,
        spark,
        f"{output}/prices/prices.parquet",
        f"{output}/fuel/fuel_mix.parquet",
        storage=f"{output}/storage/storage.parquet",
        outlooks=[f"{output}/outlook/outlook_index.parquet"],
        horizons=horizons,
        keys=keys,
    )
    features_path = f"{output}/features/features.parquet"
    train = partial(
        train_price_models,
        spark,
        features_path,
        horizons=horizons,
        models=models,
        keys=keys,
    )
    files.pin_settings(
        spark, output, {"data": data_dir, "horizons": horizons, "models": models}
    )
    run_stages(
        spark, output, [ingest, {"features": build_features}, {"forecasts": train}]
    )

    forecasts_df = spark.read.parquet(f"{output}/forecasts/forecast.parquet")
    features_df = spark.read.parquet(features_path).withColumnRenamed(
        "date", "date_input"
    )
    return forecasts_df.join(features_df, [*keys, "date_input"]).select(
        *keys,
        "model",
        "horizon",
        "date_input",
        "target_date",
        "price",
        label_for_horizon(features_df),
        "y_hat",
    )


def run_flow_chain(
    spark: SparkSession,
    data_dir: str,
    output: str,
    horizon: int = DEFAULT_HORIZON,
    shocks: str = FLOW_SHOCKS,
) -> DataFrame:
    """Run the flow pipeline, from manually delivered CSV files to ridge forecasts and a scenario.

    Rerun with the same output directory to resume.
    """
    archive = table_path(data_dir, "csv_drops")
    weather_path = table_path(data_dir, "weather_daily")
    ingest = {
        "feedgas": partial(scan_feedgas_files, spark, "feedgas/*", archive=archive),
        "vessels": partial(merge_vessel_files, spark, "vessel/*", archive=archive),
    }
    build_features = partial(
        build_flow_features,
        spark,
        f"{output}/feedgas/feedgas.parquet",
        covariates=[f"{output}/vessels/vessel_daily.parquet", weather_path],
        horizons=sorted({*HORIZONS, horizon}),
    )
    features_path = f"{output}/features/features.parquet"
    models_path = f"{output}/training/models"

    def train(stage_dir: str) -> None:
        store_ridge_models(spark.read.parquet(features_path), stage_dir, [horizon])

    build_report = partial(
        score_scenario,
        spark,
        features_path,
        models_path,
        model="ridge",
        shocks=shocks,
        horizon=horizon,
    )
    files.pin_settings(
        spark, output, {"data": data_dir, "horizon": horizon, "shocks": shocks}
    )
    steps = [
        ingest,
        {"features": build_features},
        {"training": train},
        {"reports": build_report},
    ]
    run_stages(spark, output, steps)
    return spark.read.parquet(
        files.matching_paths(spark, f"{output}/reports/*.parquet")[-1]
    )


def run_stages(spark: SparkSession, output: str, steps: Sequence[Step]) -> None:
    """Run any stages without a completion marker, along with all downstream stages."""

    def run_stage(
        name: str, job: Callable[[str], object], upstream_timestamps: list[str]
    ) -> str:
        stage_dir = f"{output}/{name}"
        marker = files.read_marker(spark, stage_dir)
        if marker is not None and marker["inputs"] == upstream_timestamps:
            log.info("reusing the finished stage %s", stage_dir)
        else:
            job(stage_dir)
            marker = {"inputs": upstream_timestamps, "finished": files.utc_timestamp()}
            files.mark_finished(spark, stage_dir, marker)
        return marker["finished"]

    timestamps = []
    for stages in steps:
        timestamps = run_concurrently(
            spark, [partial(run_stage, *stage, timestamps) for stage in stages.items()]
        )


def price_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient-boosted forecasts and actuals for each price series in the saved responses."""
    return run_price_chain(
        spark, data_dir, new_scratch_path(spark, "price_chain")
    ).drop("model")


def flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge forecasts and an increased-departures scenario for terminals with CSV files."""
    report_df = run_flow_chain(spark, data_dir, new_scratch_path(spark, "flow_chain"))
    return report_df.select(
        *TERMINAL_KEYS, "date_input", "target_date", "y_true", "y_hat", "y_hat_scn"
    )
