"""Streaming jobs for terminal feedgas readings and what-if scenario requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from linepack.functions.numbers import finite
from linepack.models.store import load_models
from linepack.operators.features import FLOW_CONFIG, HORIZONS, build_features
from linepack.operators.rows import latest_per_key, latest_rows
from linepack.operators.shocks import parse_requests
from linepack.operators.skew import prune_series
from linepack.plans.flow_features import store_flow_features
from linepack.plans.flow_models import store_ridge_models
from linepack.plans.scenarios import prepare_scoring_rows, score_requests
from linepack.session import new_scratch_path
from linepack.sources.files import create_temp_folder
from linepack.sources.sinks import write_table
from linepack.sources.tables import TERMINAL_KEYS, read_input
from linepack.sources.versioned import append, bucket_id, read_current, upsert
from linepack.streaming.feeds import Feed, replay

NOWCAST_CONFIG = replace(FLOW_CONFIG, horizons=(), keep_unlabelled=True)
# Stored tables are bucketed by terminal. More buckets reduce the data scanned by small batches.
BUCKETS = 16


def follow_latest_features(
    spark: SparkSession, feed: Feed, output: str, buckets: int = BUCKETS
) -> DataFrame:
    """Incrementally update each terminal's latest feedgas value, lags and moving averages.

    A correction that nulls a value can make an arbitrarily old reading the latest, so retaining
    only recent days is not enough. All current readings are stored in a table. Each micro-batch
    recomputes features for the affected terminals, reading only their ``buckets``.
    """
    reading_keys = (*TERMINAL_KEYS, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated = batch_df.filter("obs_date IS NOT NULL").withColumnRenamed(
            "obs_date", "date"
        )
        updates = dated.select(
            *reading_keys, "row_id", finite("feedgas_bcf_d").alias("y")
        )
        deduplicated = latest_per_key(updates, reading_keys, "row_id")
        affected_buckets = upsert(
            deduplicated,
            f"{output}/readings",
            reading_keys,
            "row_id",
            batch_id,
            buckets,
        )

        readings = read_current(
            batch_df.sparkSession, f"{output}/readings", only=affected_buckets
        )
        series = prune_series(readings.drop("row_id"), updates, TERMINAL_KEYS)
        features = build_features(series, TERMINAL_KEYS, [], NOWCAST_CONFIG).drop(
            "dow", "month", "is_wknd"
        )
        latest_features = latest_rows(features, TERMINAL_KEYS, 1)
        upsert(
            latest_features,
            f"{output}/table",
            TERMINAL_KEYS,
            version=batch_id,
            buckets=buckets,
        )

    feed.run(
        spark,
        feed.read(spark, "terminal_flows").writeStream.foreachBatch(process_batch),
        output,
    )
    return read_current(spark, f"{output}/table")


def follow_requests(
    spark: SparkSession,
    feed: Feed,
    features: str,
    models: str,
    output: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Score streaming what-if requests using stored features and saved ridge models.

    Each request produces one row. If it cannot be scored, the status gives the reason. Each
    micro-batch reads only its terminals' ``buckets``, limited to the recent rows it requests.
    """
    saved_models = load_models(spark, models, ["ridge"], HORIZONS)
    bucket_expr = bucket_id("terminal_id", buckets)
    temp_dir = create_temp_folder(spark, "requests")

    def write_bucketed(df: DataFrame, table_name: str, sort_column: str) -> DataFrame:
        bucketed_df = df.withColumn("bucket", bucket_expr).hint("rebalance", "bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket", sort_column)
        return write_table(
            sorted_df, f"{temp_dir}/{table_name}", partition_by=["bucket"]
        )

    features_df = write_bucketed(
        prepare_scoring_rows(read_input(spark, features), saved_models),
        "features",
        "recency",
    )
    models_df = write_bucketed(saved_models.table, "models", "terminal_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = parse_requests(batch_df, saved_models.features, HORIZONS)
        scan_bounds = requests.filter("refusal IS NULL").agg(
            collect_set(bucket_expr), F.max("last_rows")
        )
        requested_buckets, max_recency = scan_bounds.first()
        bucket_filter = col("bucket").isin(requested_buckets)
        recent_features = features_df.filter(
            bucket_filter & (col("recency") <= lit(max_recency))
        )
        scored = score_requests(
            requests,
            recent_features,
            replace(saved_models, table=models_df.filter(bucket_filter)),
        )
        summaries = scored.groupBy("request_id").agg(
            expr("count(*) AS rows_scored"),
            expr("avg(y_hat) AS mean_y_hat"),
            expr("avg(y_hat_scn) AS mean_y_hat_scn"),
        )
        responses = requests.join(summaries, "request_id", "left").selectExpr(
            "request_id",
            "coalesce(refusal, IF(rows_scored > 0, 'ok', 'no_model')) AS status",
            "coalesce(rows_scored, 0) AS rows_scored",
            "mean_y_hat",
            "mean_y_hat_scn",
        )
        append(responses, f"{output}/table", batch_id)

    feed.run(
        spark,
        feed.read(spark, "scenario_requests").writeStream.foreachBatch(process_batch),
        output,
    )
    return read_current(spark, f"{output}/table")


def stream_flow_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the latest features for each terminal."""
    feed = replay(spark, data_dir, "terminal_flows")
    return follow_latest_features(
        spark, feed, new_scratch_path(spark, "latest_features")
    )


def stream_scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all what-if requests and return a scoring summary for each."""
    feed = replay(spark, data_dir, "scenario_requests")
    output = new_scratch_path(spark, "answers")
    store_ridge_models(store_flow_features(spark, data_dir, output), output)
    return follow_requests(
        spark, feed, f"{output}/features.parquet", f"{output}/models", output
    )
