"""File listing and marker file utilities for any file system that Spark can access."""

import json
import re
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from linepack.session import new_scratch_path

# Written last to mark a directory as complete. Spark's readers skip names with a leading '_'.
COMPLETION_MARKER = "_FINISHED"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob, sorted by path."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path exists or a glob has any matches."""
    return count_matches(spark, pattern) > 0


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob."""
    return len(_glob(spark, pattern))


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output directory contains the input or would be read as input on a rerun."""
    source_root = re.split(r"[^/]*[*?\[{]", source)[0] or "."
    source_prefix, output_prefix = (
        qualified(spark, path).rstrip("/") + "/" for path in (source_root, output)
    )
    if output_prefix.startswith(source_prefix) or source_prefix.startswith(
        output_prefix
    ):
        raise ValueError(f"the output {output} must lie outside the input {source}")


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Reserve ``path`` for output, raising if it contains data that this library did not write.

    An empty marker file is created next to the path before any output is written, so a rerun can
    also overwrite partial output.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    marker = target.getParent().suffix(f"/.{target.getName()}.claimed")
    if file_system.exists(marker):
        return
    if file_system.exists(target) and len(file_system.listStatus(target)) > 0:
        raise FileExistsError(
            f"{path} is not the output of an earlier run and is not replaced"
        )
    file_system.create(marker).close()


def create_temp_folder(spark: SparkSession, name: str) -> str:
    """Create a directory in the shared scratch space that is deleted when the application exits."""
    file_system, folder = _resolve_hadoop_path(
        spark, path := new_scratch_path(spark, name)
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def mark_finished(
    spark: SparkSession, folder: str, details: dict | None = None
) -> None:
    """Write a completion marker to ``folder``, storing ``details`` in it as JSON."""
    write_bytes(
        spark, f"{folder}/{COMPLETION_MARKER}", json.dumps(details or {}).encode()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    file_system, file = _resolve_hadoop_path(spark, path)
    stream = file_system.create(file, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, file = _resolve_hadoop_path(spark, path)
    stream = file_system.open(file)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_marker(spark: SparkSession, folder: str) -> dict | None:
    """Return the completion marker details for ``folder``, or None if the write did not finish."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{COMPLETION_MARKER}")
    if not file_system.exists(marker):
        return None
    try:
        return json.loads(read_bytes(spark, f"{folder}/{COMPLETION_MARKER}"))
    except json.JSONDecodeError:
        return None


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Persist a resumable job's initial settings, and raise if it resumes with different ones."""
    requested = json.loads(json.dumps(settings, default=str))
    pinned = read_marker(spark, f"{folder}/_settings")
    if pinned is None:
        mark_finished(spark, f"{folder}/_settings", requested)
    elif pinned != requested:
        raise ValueError(
            f"{folder} was started with {pinned}; use a new folder for {requested}"
        )


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob and are marked complete, sorted by path."""
    markers = _glob(spark, f"{pattern}/{COMPLETION_MARKER}")
    return sorted(
        marker.getPath().getParent().toString() for marker in markers if marker.getLen()
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, resolved = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(resolved).toString()


def utc_timestamp() -> str:
    """Return the current UTC time as a filename-safe string that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []
