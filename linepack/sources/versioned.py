"""Versioned Parquet tables that support upserts or appends and stay readable during writes.

Each write goes to a new version directory and is committed last with a marker, so its cost is
proportional to the size of the change and incomplete writes are never visible. Callers that assign
their own version numbers, such as streams, may retry the latest version, which overwrites the
previous attempt.

Upserted tables are merged on read to one row per key, and may be hash-bucketed by their first key.
Each version lists the directories of every bucket, so readers scan only the buckets they need. When
a bucket exceeds ``SNAPSHOT_EVERY`` directories, the write compacts it and leaves the other buckets
untouched.
"""

from bisect import bisect_left
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linepack.operators.rows import latest_per_key
from linepack.sources import files
from linepack.sources.sinks import write_table

SNAPSHOT_EVERY = 16


def upsert(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    precedence: str = "_version",
    version: int | None = None,
    buckets: int = 1,
    summed: Sequence[str] = (),
) -> list[int]:
    """Insert new keys, update existing ones, and return the IDs of the affected buckets.

    ``rows`` must be unique per key; null is a valid key. The last write wins, unless ``precedence``
    names a column, in which case its highest value wins. ``buckets`` is fixed at table creation.
    ``summed`` columns are added to the stored values instead, and must be the same in every write.
    """
    spark = rows.sparkSession
    if version is None:
        version = next_version(spark, path)
    previous_details = _start_version(spark, path, version)
    if previous_details and set(previous_details.get("summed", ())) != set(summed):
        raise ValueError(
            f"{path} was started with other summed columns; use a new folder"
        )
    rows = rows.withColumn("_version", lit(version))
    buckets, bucket_dirs = previous_details.get(
        "buckets", buckets
    ), previous_details.get("folders", {})
    details = {
        "keys": list(keys),
        "precedence": precedence,
        "schema": rows.schema.jsonValue(),
    }
    details["summed"] = list(summed)

    def write_buckets(df: DataFrame, name: str) -> dict[str, str]:
        if buckets == 1:
            write_table(df, f"{path}/{name}")
            return {"0": name}
        bucketed_df = df.withColumn("bucket", bucket_id(keys[0], buckets)).hint(
            "rebalance", "bucket"
        )
        write_table(bucketed_df, f"{path}/{name}", partition_by=["bucket"])
        written_dirs = files.matching_paths(spark, f"{path}/{name}/bucket=*")
        bucket_ids = (directory.rpartition("=")[2] for directory in written_dirs)
        return {bucket: f"{name}/bucket={bucket}" for bucket in bucket_ids}

    new_dirs = write_buckets(rows, _version_name(version))
    bucket_dirs |= {
        bucket: [*bucket_dirs.get(bucket, []), directory]
        for bucket, directory in new_dirs.items()
    }
    if dirs_to_compact := [
        name
        for dirs in bucket_dirs.values()
        if len(dirs) > SNAPSHOT_EVERY
        for name in dirs
    ]:
        compacted_dirs = write_buckets(
            _read_folder_groups(spark, path, details, [dirs_to_compact]),
            f"merged/{_version_name(version)}",
        )
        bucket_dirs |= {
            bucket: [directory] for bucket, directory in compacted_dirs.items()
        }
    details |= {"buckets": buckets, "folders": bucket_dirs}
    files.mark_finished(spark, f"{path}/{_version_name(version)}", details)
    return [int(bucket) for bucket in new_dirs]


def append(rows: DataFrame, path: str, version: int) -> DataFrame:
    """Append rows to a table without keys and return the stored rows."""
    _start_version(rows.sparkSession, path, version)
    stored_df = write_table(rows, version_dir := f"{path}/{_version_name(version)}")
    files.mark_finished(
        rows.sparkSession, version_dir, {"schema": rows.schema.jsonValue()}
    )
    return stored_df


def read_current(
    spark: SparkSession,
    path: str,
    before: int | None = None,
    only: Collection[int] | None = None,
) -> DataFrame | None:
    """Read the table at its latest committed version, or return None if there is none.

    ``before`` is an exclusive upper bound on the version. ``only`` selects the buckets to read.
    """
    num_versions = (
        next_version(spark, path)
        if before is None
        else min(before, next_version(spark, path))
    )
    if num_versions == 0:
        return None
    details = _read_version_metadata(spark, path, num_versions - 1)
    if "keys" not in details:
        return _read_folder_groups(
            spark,
            path,
            details,
            [[_version_name(version)] for version in range(num_versions)],
        )
    bucket_dirs = details["folders"].items()
    selected_groups = [
        dirs for bucket, dirs in bucket_dirs if only is None or int(bucket) in only
    ]
    return _read_folder_groups(spark, path, details, selected_groups).drop("_version")


def next_version(spark: SparkSession, path: str) -> int:
    """Find the first uncommitted version number by binary search; 0 for a new table."""

    def is_uncommitted(version: int) -> bool:
        return not files.finished_folders(spark, f"{path}/{_version_name(version)}")

    low = high = 0
    while not is_uncommitted(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, low, key=is_uncommitted)


def bucket_id(key: str, buckets: int) -> Column:
    """Return the zero-based hash bucket for the ``key`` column."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def _start_version(spark: SparkSession, path: str, version: int) -> dict:
    """Check that versions are written consecutively and return the previous version's metadata."""
    if files.exists(spark, f"{path}/{_version_name(version + 1)}"):
        raise ValueError(
            f"{path} has gone past version {version}; was a checkpoint lost?"
        )
    previous_details = (
        _read_version_metadata(spark, path, version - 1) if version else {}
    )
    if previous_details is None:
        raise ValueError(f"{path} lacks version {version - 1}; was the table lost?")
    return previous_details


def _read_version_metadata(spark: SparkSession, path: str, version: int) -> dict | None:
    """Read a commit marker. If it has no directory list, assume a snapshot every 16 versions."""
    details = files.read_marker(spark, f"{path}/{_version_name(version)}")
    dirs_since_snapshot = [
        _version_name(number) for number in range(version - version % 16, version + 1)
    ]
    return details and {"buckets": 1, "folders": {"0": dirs_since_snapshot}} | details


def _read_folder_groups(
    spark: SparkSession, path: str, details: dict, groups: list[list[str]]
) -> DataFrame:
    """Read groups of directories, merging rows by key if needed. Keys never span groups."""
    dirs = [f"{path}/{name}" for group in groups for name in group]
    df = spark.read.schema(StructType.fromJson(details["schema"])).parquet(*dirs)
    if len(dirs) == len(groups):
        return df
    return latest_per_key(
        df, details["keys"], details["precedence"], details.get("summed", ())
    )


def _version_name(version: int) -> str:
    return f"v{version:010d}"
