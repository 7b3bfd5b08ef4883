"""Streaming jobs for the price inputs: quotes, power generation and temperature outlooks."""

from pyspark.sql import DataFrame, SparkSession

from linepack.functions.numbers import finite
from linepack.operators.fuel import daily_energy
from linepack.operators.outlook import cell_weights, weighted_index
from linepack.operators.rows import latest_per_key
from linepack.session import new_scratch_path
from linepack.sources.sinks import materialize, quarantine
from linepack.sources.tables import read_raw, table_path
from linepack.sources.versioned import read_current, upsert
from linepack.streaming.feeds import Feed, replay

HUB_DATE_KEYS = ("hub_id", "date")


def follow_prices(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 1
) -> DataFrame:
    """Maintain the current price per hub and day from quotes and corrections.

    The highest ``row_id`` wins regardless of arrival order. The target table resolves conflicts,
    so the stream is stateless. A batch compacts only the ``buckets`` that contain its hubs.
    """

    def upsert_batch(quotes_df: DataFrame, batch_id: int) -> None:
        undated_df = quotes_df.filter("obs_date IS NULL")
        quarantine(
            undated_df, f"{output}/undated/batch={batch_id}", "quotes without a date"
        )
        valid_df = (
            quotes_df.filter("obs_date IS NOT NULL")
            .withColumn("price", finite("price"))
            .selectExpr("hub_id", "obs_date AS date", "price", "row_id", "received_at")
        )
        latest_df = latest_per_key(valid_df, HUB_DATE_KEYS, "row_id")
        upsert(latest_df, f"{output}/table", HUB_DATE_KEYS, "row_id", batch_id, buckets)

    feed.run(
        spark,
        feed.read(spark, "hub_prices").writeStream.foreachBatch(upsert_batch),
        output,
    )
    return read_current(spark, f"{output}/table")


def follow_fuel_mix(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 1
) -> DataFrame:
    """Maintain daily wind, solar and gas energy per zone from hourly readings."""
    energy_df = daily_energy(feed.read(spark, "fuel_generation"), ("zone_id",))
    return feed.keep_current(energy_df, output, ("zone_id", "date"), buckets)


def follow_outlook_index(
    spark: SparkSession, feed: Feed, population: str, output: str
) -> DataFrame:
    """Maintain the population-weighted outlook index as grid rows arrive."""
    weights_df = materialize(
        cell_weights(read_raw(spark, population, "population_grid")), "weights"
    )
    index_df = weighted_index(feed.read(spark, "outlook_grid"), weights_df)
    return feed.keep_current(index_df, output, ("product", "date"))


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quotes as a stream and return the current prices."""
    return follow_prices(
        spark, replay(spark, data_dir, "hub_prices"), new_scratch_path(spark, "prices")
    )


def stream_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings as a stream and return the daily energy per zone."""
    feed = replay(spark, data_dir, "fuel_generation")
    return follow_fuel_mix(spark, feed, new_scratch_path(spark, "fuel_mix"))


def stream_outlook_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full grid as a stream and return the weighted outlook index."""
    feed = replay(spark, data_dir, "outlook_grid")
    output = new_scratch_path(spark, "outlook")
    return follow_outlook_index(
        spark, feed, table_path(data_dir, "population_grid"), output
    )
