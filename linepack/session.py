"""Helpers for the Spark session and the shared scratch directory."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_session(app_name: str = "linepack") -> SparkSession:
    """Get or create a session for CLI runs; ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 1000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_checkpoint_root(spark).rstrip('/')}/linepack/{name}-{uuid.uuid4().hex}"


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate the number of concurrent tasks, even before all executors have started."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linepack-"))
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
