"""Streaming sources for landing directories, and the upsert sink shared by the streaming jobs."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linepack.session import estimate_parallelism
from linepack.sources.files import count_matches, create_temp_folder
from linepack.sources.tables import SCHEMAS, load, table_path
from linepack.sources.versioned import read_current, upsert

REPLAY_BATCHES = 3
REPLAY_FILE_ROWS = 250_000

# State never expires, so store it on disk instead of the heap unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory for the Parquet files of one raw table."""

    landing: str
    files_per_batch: int = 1000
    # Keep waiting for new files instead of stopping once the available files are processed.
    follow: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a stream with the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.landing
        )

    def run(self, spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
        """Run a streaming query on this feed, resuming from its checkpoint in ``output``."""
        if not self.follow:
            writer = writer.trigger(availableNow=True)
        with _with_state_defaults(spark):
            query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
        query.awaitTermination()

    def keep_current(
        self,
        stream_df: DataFrame,
        output: str,
        keys: Sequence[str],
        buckets: int = 1,
        counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Upsert each micro-batch's updated aggregate rows into ``output/table``.

        With ``counts``, the stream must be unaggregated. Each batch is aggregated independently and
        added to the stored totals, which avoids a state store lookup and write for every key.

        The table is hashed into ``buckets`` by its first key; a batch compacts only those it updates.
        """
        spark = stream_df.sparkSession
        target_path = f"{output}/table"
        summed = list(counts or ())

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if summed:
                batch_df = batch_df.groupBy(*keys).agg(
                    *[counts[name].alias(name) for name in summed]
                )
            upsert(
                batch_df,
                target_path,
                keys,
                version=batch_id,
                buckets=buckets,
                summed=summed,
            )

        self.run(
            spark,
            stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            output,
        )
        return read_current(spark, target_path)


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Return a feed that replays a stored table in batches, splitting it if it has too few files."""
    df = load(spark, data_dir, table)
    landing_dir = table_path(data_dir, table)
    if count_matches(spark, f"{landing_dir}/*.parquet") < num_batches:
        landing_dir = f"{create_temp_folder(spark, 'landing')}/{table}"
        rows_per_batch = max(1, math.ceil(df.count() / num_batches))
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / REPLAY_FILE_ROWS)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    return Feed(
        landing_dir,
        math.ceil(count_matches(spark, f"{landing_dir}/*.parquet") / num_batches),
    )


@contextmanager
def _with_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a stream copies them at startup."""
    defaults = STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": estimate_parallelism(spark)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
