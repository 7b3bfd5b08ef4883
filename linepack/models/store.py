"""Storage for fitted models, held in a table keyed by series, model and horizon.

Models are written as Parquet in ``model=<name>/horizon=<days>`` partitions. Each partition's marker
lists the features, so that a scoring job can validate its request before reading any data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linepack.sources import files

# Parquet's writer and reader buffer thousands of rows, which takes too much heap for tree models.
TREE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 1 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class ModelSet:
    """A table of fitted models and the metadata needed to plan queries against it."""

    table: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    horizons: tuple[int, ...]
    is_linear: dict[str, bool]  # keyed by model name
    # The backtest ``error_range`` for each series, model and horizon.
    error_ranges: DataFrame | None = None


def save_models(models: ModelSet, path: str) -> ModelSet:
    """Save the models with their imputation medians and return them reloaded from storage.

    Overwrites existing models with the same name and horizon; others in ``path`` are preserved.
    """
    spark = models.table.sparkSession
    files.reserve_output_path(spark, path)
    options = {} if all(models.is_linear.values()) else TREE_WRITE_OPTIONS
    writer = models.table.write.options(**options, partitionOverwriteMode="dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=["model", "horizon"])
    metadata = {
        "keys": models.keys,
        "features": models.features,
        "schema": models.table.schema.jsonValue(),
    }
    if (ranges_df := models.error_ranges) is not None:
        writer = ranges_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            _error_ranges_path(path), mode="overwrite", partitionBy=["model", "horizon"]
        )
        metadata["ranges_schema"] = ranges_df.schema.jsonValue()
    for name, is_linear in models.is_linear.items():
        metadata["linear"] = is_linear
        for horizon in models.horizons:
            files.mark_finished(spark, _model_path(path, name, horizon), metadata)
    files.mark_finished(spark, path)
    return load_models(spark, path, list(models.is_linear), models.horizons)


def save_version(models: ModelSet, root: str) -> ModelSet:
    """Save the models to a new UTC-timestamped folder under ``root``, keeping earlier versions."""
    return save_models(models, f"{root}/{files.utc_timestamp()}")


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """List the fully written versions under ``root``, oldest first."""
    return files.finished_folders(spark, f"{root}/[0-9]*Z")


def load_models(
    spark: SparkSession, path: str, names: Sequence[str], horizons: Sequence[int]
) -> ModelSet:
    """Load the requested models from ``path``, or from its latest version that has all of them."""
    requested = list(product(names, horizons))
    for folder in reversed(list_versions(spark, path) or [path]):
        markers = {
            pair: files.read_marker(spark, _model_path(folder, *pair))
            for pair in requested
        }
        if all(markers.values()):
            break
    else:
        name, horizon = next(pair for pair in requested if markers[pair] is None)
        raise LookupError(f"{path} holds no {name!r} model for horizon {horizon}")
    first, *others = markers.values()
    if any(metadata["features"] != first["features"] for metadata in others):
        raise ValueError(f"the models in {folder} were trained on different features")
    models_df = spark.read.schema(StructType.fromJson(first["schema"])).parquet(folder)
    ranges_df = None
    if schema := first.get("ranges_schema"):
        ranges_df = spark.read.schema(StructType.fromJson(schema)).parquet(
            _error_ranges_path(folder)
        )
    return ModelSet(
        models_df.filter(col("model").isin(*names) & col("horizon").isin(*horizons)),
        tuple(first["keys"]),
        tuple(first["features"]),
        tuple(horizons),
        {name: metadata["linear"] for (name, _), metadata in markers.items()},
        ranges_df,
    )


def _error_ranges_path(path: str) -> str:
    # The leading underscore makes Spark skip this folder when scanning the models.
    return f"{path}/_backtest/error_ranges"


def _model_path(path: str, name: str, horizon: int) -> str:
    return f"{path}/model={name}/horizon={horizon}"
