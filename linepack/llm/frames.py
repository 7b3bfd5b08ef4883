"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
    xxhash64,
)

from linepack.operators.skew import lookup_join, with_salt
from linepack.sources.sinks import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: Column | str = "text") -> Column:
    """Return ``column`` with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def doc_key() -> Column:
    """Build a key from id and text hash that distinguishes documents with null or duplicate ids.

    The fields are nullable to match the schema of a materialized key. This avoids a cast in joins,
    which would make Spark reshuffle rows that are already partitioned by the key.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id:long,text_hash:long>"
    )


def join_on_doc_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to ``lookup``, which must have at most one row per ``key`` (see ``doc_key``)."""
    join_key = unique_column_name(docs, "key")
    lookup_cols = [name for name in lookup.columns if name != "key"]
    keyed_docs = docs.withColumn(join_key, doc_key()).drop(*lookup_cols)
    return keyed_docs.join(
        lookup.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared working directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join skewed data to a lookup of any size, replicating lookup rows only for the salts in use.

    ``df`` is read twice, so it should be materialized first.
    """
    salted = with_salt(df, salt_cols)
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def split_skewed_groups(
    df: DataFrame, key: str, max_group_size: int, salt_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups within ``max_group_size`` and rows from larger groups.

    The second result is None if there are no larger groups. Only partial counts are shuffled by
    ``key``, so no single task has to process an entire skewed group.
    """
    skew_flags = df.groupBy(key).agg((count("*") > max_group_size).alias("crowded"))
    skewed_keys = store(skew_flags.filter("crowded"), "crowded")
    if skewed_keys.isEmpty():
        return df, None
    flagged = lookup_join(df, skewed_keys, [key], salt_cols, "left")
    non_skewed = flagged.filter(col("crowded").isNull())
    return non_skewed.drop("crowded"), flagged.filter("crowded").drop("crowded")
