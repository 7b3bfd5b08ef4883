"""Change detection on a log of values, without shuffling a key's full history into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from linepack.sources.sinks import materialize

# Each block spans 2 ** BLOCK_BITS consecutive sequence numbers.
BLOCK_BITS = 16


def detect_value_changes(
    log_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return the ``keys``, ``change_no``, ``old`` and ``new`` for each change in value.

    ``old`` and ``new`` are structs of ``sequence`` and ``value``; ``change_no`` starts at 1 per key.
    ``sequence_col`` must be an integer that is unique per key. Value and key equality is null-safe.

    Entries are compared within blocks of bounded size. The per-key window runs only over small
    block summaries, to find each block's preceding entry and the number of earlier changes.
    """
    entry = struct(col(sequence_col).alias("sequence"), col(value_col).alias("value"))
    blocks_df = log_df.groupBy(
        struct(*keys).alias("key"), shiftright(sequence_col, block_bits).alias("block")
    ).agg(sort_array(collect_list(entry)).alias("entries"))
    pairs_sql = "transform(slice(entries, 2, size(entries)), (e, i) -> (entries[i] AS old, e AS new))"
    blocks_df = blocks_df.selectExpr(
        "key",
        "block",
        "entries[0] AS first",
        "element_at(entries, -1) AS last",
        f"filter({pairs_sql}, step -> step.old.value IS DISTINCT FROM step.new.value) AS inside",
    )
    blocks_df = materialize(blocks_df, "blocks")

    block_window = Window.partitionBy("key").orderBy("block")
    has_boundary_change = expr(
        "before IS NOT NULL AND before.value IS DISTINCT FROM first.value"
    )
    num_changes = col("n_inside") + has_boundary_change.cast("int")
    boundaries_df = (
        blocks_df.select(
            "key", "block", "first", "last", size("inside").alias("n_inside")
        )
        .withColumn("before", lag("last").over(block_window))
        .select(
            "key",
            "block",
            "before",
            (F.sum(num_changes).over(block_window) - num_changes).alias("n_earlier"),
        )
    )
    with_boundary_change = expr("array_prepend(inside, (before AS old, first AS new))")
    changes = when(has_boundary_change, with_boundary_change).otherwise(col("inside"))
    return (
        blocks_df.join(boundaries_df, ["key", "block"])
        .select("key", "n_earlier", posexplode(changes).alias("place", "change"))
        .selectExpr("key.*", "n_earlier + place + 1 AS change_no", "change.*")
    )
