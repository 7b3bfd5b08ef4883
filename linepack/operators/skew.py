"""Operators that handle data skew caused by hot keys or heavily duplicated rows."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from linepack.session import estimate_parallelism

# Broadcast threshold for tables with a few fixed-width columns. Larger tables use a salted join.
MAX_BROADCAST_ROWS = 1_000_000
LOOKUP_SALTS = 32


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame.

    Spark deduplicates map-side for batch queries but not for streams, where all duplicates of a row
    would be shuffled to one task. Streams are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates()


def with_salt(
    rows: DataFrame, salt_cols: Sequence[str], num_salts: int | None = None
) -> DataFrame:
    """Add a ``salt`` column, by default with enough values to spread a key across the cluster.

    The salt is a hash of ``salt_cols`` rather than a random number, so retries are deterministic.
    """
    num_buckets = lit(num_salts or estimate_parallelism(rows.sparkSession))
    return rows.withColumn("salt", pmod(xxhash64(*salt_cols), num_buckets))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a skewed DataFrame with a narrow lookup table.

    Counts the lookup table and broadcasts it if it is small. Otherwise, replicates it across a few
    salt values; Spark's skew join optimization can then split any remaining large partitions.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), how)
    replicated_df = lookup_df.withColumn(
        "salt", expr(f"explode(sequence(0L, {LOOKUP_SALTS - 1}))")
    )
    return (
        with_salt(rows, salt_cols, LOOKUP_SALTS)
        .join(replicated_df, [*keys, "salt"], how)
        .drop("salt")
    )


def prune_series(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter to the series in ``filter_df``, dropping rows that a later join would discard.

    This is only worthwhile as a broadcast join, so ``rows`` is returned unchanged if there are too
    many series to broadcast.
    """
    keys_df = filter_df.select(*keys).distinct()
    if not keys or keys_df.count() > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(broadcast(keys_df), list(keys), "left_semi")


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **stats: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level statistics to every row without shuffling a whole group to one task.

    Each statistic is ``name=(function, column)``. The function must be able to merge its own
    partial results, like ``F.min``, ``F.max`` or ``F.sum``. Partial aggregates are computed per
    key and salt, merged per key, and joined back on key and salt.
    Keys must not be null.
    """
    salted_df = with_salt(rows, salt_cols)
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        *[agg_func(column).alias(name) for name, (agg_func, column) in stats.items()]
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in stats.items()
        }
    )
    # With an inner join, Spark may broadcast the rows to the one task holding their group's totals.
    return salted_df.join(totals_df, [*keys, "salt"], "left").drop("salt")
