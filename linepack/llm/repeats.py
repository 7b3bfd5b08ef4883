"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

Suffixes are radix-sorted only on their first ``min_bytes`` bytes, their *window*. The groups
that are still equal at that depth are exactly the repeated windows.

1. The most significant digit is a window's *anchor*, a content-defined substring. Dozens of
   adjacent windows share an anchor, so this pass shuffles one small row per run and no text.
   Most anchors occur only once, which proves their windows unique.
2. The remaining runs are extracted as byte *segments* (``stretches``). Identical segments are
   combined before the shuffle, so a text with a million copies is sorted once.
3. Oversized buckets are split on further digits: the bytes that nearby windows have in common.
4. Tasks finish sorting each bucket on the raw bytes, so hash collisions cannot cause a match.

A window in a singleton group occurs exactly once in the corpus. Only these unique windows are
returned and all others are inferred to be repeated, which avoids skewed joins on frequent strings.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linepack.llm.frames import (
    join_on_doc_key,
    doc_key,
    let,
    unique_column_name,
    split_skewed_groups,
    store,
    text_or_empty,
)
from linepack.llm.suffix_sort import (
    anchor_hashes,
    anchor_length,
    anchor_runs,
    has_duplicate_prefix,
)
from linepack.llm.tasks import (
    Batches,
    to_byte_buffer,
    map_batches,
    map_groups,
    concat_ranges,
)

MIN_BYTES = 200
# Max distinct segments per bucket before it is split, and the factor by which block width shrinks.
BUCKET_LIMIT = 1024
NARROWING_FACTOR = 12
_WINDOWS_PER_CHUNK = 1 << 16

_POSITION_SCHEMA = "doc_id long, text_hash long, first int"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove all bytes covered by a repeated window and add the result as new columns.

    A window is repeated if the same ``min_bytes`` UTF-8 bytes occur at any other position, in the
    same document or another. Every occurrence is removed. The new columns are ``removed`` (maximal
    byte ranges ``start``, ``end``; end exclusive), ``kept`` (the remaining bytes) and
    ``kept_text`` (those bytes decoded, with partial characters replaced by U+FFFD).

    Each row is a separate document regardless of its id, so duplicate rows count as repeats. Texts
    shorter than ``min_bytes`` are unchanged, and null text is treated as empty. Other columns are
    preserved unless a new column has the same name. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select("doc_id", "text")
    resolved = store(
        _merge_runs(_find_unique_anchors(texts, min_bytes)), "settled-windows"
    )
    segments = _unresolved_segments(join_on_doc_key(texts, resolved), min_bytes)
    buckets = _split_oversized_buckets(segments, min_bytes, bucket_limit)
    unique_by_sort = map_groups(
        buckets,
        "bucket",
        partial(_find_unique_windows, min_bytes),
        f"{_POSITION_SCHEMA}, end int",
    )
    unique_by_anchor = resolved.select("key.*", inline("unique"))
    unique_runs = store(
        _merge_runs(unique_by_anchor.unionByName(unique_by_sort)), "unique-windows"
    )
    runs_col = unique_column_name(docs, "unique")
    docs_with_runs = join_on_doc_key(
        docs, unique_runs.withColumnRenamed("unique", runs_col)
    )
    removed = _repeated_byte_ranges(
        coalesce(runs_col, array()), octet_length(text_or_empty()), min_bytes
    )
    return (
        docs_with_runs.withColumn("removed", removed)
        .withColumn(
            "kept",
            let(
                text_or_empty().cast("binary"),
                partial(_remove_byte_ranges, col("removed")),
            ),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept").cast("string")))
        .drop(runs_col)
    )


def _find_unique_anchors(texts: DataFrame, depth: int) -> DataFrame:
    keyed = texts.select(
        doc_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    schema = f"bucket long, {_POSITION_SCHEMA}, end int"
    anchors = map_batches(
        keyed.select("key.*", "data"), partial(_extract_anchors, depth), schema
    )
    position_aggs = [
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "first", "end")
    ]
    anchor_counts = anchors.groupBy("bucket").agg(
        count("*").alias("copies"), *position_aggs
    )
    return anchor_counts.filter("copies = 1").drop("bucket", "copies")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Collect disjoint ``first, end`` runs into ``unique`` per ``key``, merging adjacent runs."""
    starts = collect_list("first")
    ends = collect_list("end")
    bounds = sort_array(array_except(starts, ends)), sort_array(
        array_except(ends, starts)
    )
    unique_runs = (
        arrays_zip(*bounds).cast("array<struct<first:int,end:int>>").alias("unique")
    )
    by_document = runs.repartition("doc_id", "text_hash").groupBy("doc_id", "text_hash")
    return by_document.agg(unique_runs).select(
        struct("doc_id", "text_hash").alias("key"), "unique"
    )


def _unresolved_segments(docs_with_runs: DataFrame, depth: int) -> DataFrame:
    n_windows = octet_length(text_or_empty()) - depth + 1
    unresolved = docs_with_runs.select(
        doc_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
        _gaps(coalesce("unique", array()), n_windows).alias("open"),
    )
    unresolved = unresolved.filter(F.size("open") > 0).select("key.*", "data", "open")
    schema = f"bucket long, {_POSITION_SCHEMA}, lead int, data binary"
    segments = map_batches(unresolved, partial(_stretches, depth), schema)
    return segments.withColumn("copies", lit(1))


def _split_oversized_buckets(stretches: DataFrame, depth: int, limit: int) -> DataFrame:
    """Deduplicate segments and split oversized buckets, keeping identical windows together.

    ``lead`` is the anchor's offset in a segment's first window and decreases by one per window.
    Splitting stops at a block width of one, where the bucket key already covers the whole window.
    """
    position_aggs = [
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "first")
    ]
    sortable = []
    width = depth - anchor_length(depth) + 1
    while True:
        grouped = stretches.groupBy("bucket", "lead", "data")
        deduplicated = store(
            grouped.agg(F.sum("copies").alias("copies"), *position_aggs), "stretches"
        )
        if width == 1:
            return reduce(DataFrame.unionByName, sortable, deduplicated)
        within_limit, oversized = split_skewed_groups(
            deduplicated, "bucket", limit, ["data"]
        )
        if oversized is None:
            return reduce(DataFrame.unionByName, sortable, within_limit)
        sortable.append(within_limit)
        stretches = _split_into_blocks(
            oversized, depth, width := max(1, width // NARROWING_FACTOR)
        )


def _split_into_blocks(stretches: DataFrame, depth: int, width: int) -> DataFrame:
    """Split every ``width`` anchor offsets and rebucket on the bytes each block's windows share."""
    lead, base = col("lead"), col("base")
    last_lead = lead - (length("data") - depth)
    bases = sequence(last_lead - last_lead % width, lead, lit(width))
    max_lead = least(lead, base + width - 1)
    min_lead = greatest(last_lead, base)
    shared_bytes = substring("data", lead - base + 1, depth - width + 1)
    return stretches.select("*", explode(bases).alias("base")).select(
        xxhash64("bucket", "base", shared_bytes).alias("bucket"),
        "doc_id",
        "text_hash",
        (col("first") + lead - max_lead).alias("first"),
        max_lead.alias("lead"),
        substring("data", lead - max_lead + 1, max_lead - min_lead + depth).alias(
            "data"
        ),
        "copies",
    )


def _gaps(runs: Column, total: Column, start_field: str = "first") -> Column:
    """Return the ``start, end`` ranges in ``[0, total)`` not covered by sorted, disjoint runs."""
    starts = array_prepend(runs["end"], 0)
    ends = array_append(runs[start_field], total)
    gaps = zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _repeated_byte_ranges(unique_runs: Column, n_bytes: Column, depth: int) -> Column:
    """Return the byte ranges to remove. A byte is kept if every window covering it is unique."""
    n_windows = n_bytes - depth + 1

    def to_retained_range(run: Column) -> Column:
        first = when(run["first"] == 0, 0).otherwise(run["first"] + depth - 1)
        end = when(run["end"] == n_windows, n_bytes).otherwise(run["end"])
        return struct(first.alias("first"), end.alias("end"))

    retained_ranges = F.filter(
        transform(unique_runs, to_retained_range), lambda run: run["first"] < run["end"]
    )
    return _gaps(retained_ranges, when(n_windows > 0, n_bytes).otherwise(0))


def _remove_byte_ranges(removed: Column, data: Column) -> Column:
    # concat_ws only accepts strings; casting between binary and string preserves the bytes.
    parts = transform(
        _gaps(removed, length(data), "start"),
        lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return concat_ws("", parts).cast("binary")


def _extract_anchors(depth: int, batches: Batches) -> Batches:
    for batch in batches:
        n_windows = np.diff(to_byte_buffer(batch["data"])[1]) - depth + 1
        ranges = ((row, 0, end) for row, end in enumerate(n_windows.tolist()))
        anchor_batches = [
            pa.record_batch(
                columns | {"end": (columns["first"] + ends - starts).astype(np.int32)}
            )
            for columns, _, starts, ends, _ in _iter_anchor_runs(batch, ranges, depth)
        ]
        if anchor_batches:
            yield pa.concat_batches(anchor_batches)


def _stretches(depth: int, batches: Batches) -> Batches:
    for batch in batches:
        gaps = enumerate(batch["open"].to_pylist())
        ranges = (
            (row, gap["start"], gap["end"])
            for row, row_gaps in gaps
            for gap in row_gaps
        )
        for columns, data, starts, ends, anchors in _iter_anchor_runs(
            batch, ranges, depth
        ):
            segments = [
                data[a : b + depth - 1] for a, b in zip(starts.tolist(), ends.tolist())
            ]
            lead = (anchors - starts).astype(np.int32)
            yield pa.record_batch(
                columns | {"lead": lead, "data": pa.array(segments, pa.binary())}
            )


def _iter_anchor_runs(
    batch: pa.RecordBatch, ranges: Iterator[tuple], depth: int
) -> Iterator[tuple]:
    """Find the anchor runs in the window ranges ``(row, first, end)``, one text chunk at a time.

    Yields the runs' bucket and position columns, the chunk's bytes, and the runs' start, end and
    anchor offsets within the chunk.
    """
    texts = batch["data"].to_pylist()
    for chunk in _chunk_ranges(ranges, depth):
        data = b"".join(
            texts[row][first : end + depth - 1] for row, first, end in chunk
        )
        rows, range_starts, range_ends = np.array(chunk).T
        limits = np.cumsum(range_ends - range_starts + depth - 1) - (depth - 1)
        offsets = limits - (range_ends - range_starts)
        starts, ends, anchors = anchor_runs(data, depth)
        # Assign each run to the range containing its anchor, and drop windows that span two ranges.
        range_idx = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(starts, offsets[range_idx])
        ends = np.minimum(ends, limits[range_idx])
        valid = starts < ends
        range_idx = range_idx[valid]
        starts = starts[valid]
        ends = ends[valid]
        anchors = anchors[valid]
        columns = {
            "bucket": anchor_hashes(data, anchors, depth),
            "doc_id": batch["doc_id"].take(rows[range_idx]),
            "text_hash": batch["text_hash"].take(rows[range_idx]),
            "first": (starts - offsets[range_idx] + range_starts[range_idx]).astype(
                np.int32
            ),
        }
        yield columns, data, starts, ends, anchors


def _chunk_ranges(ranges: Iterator[tuple], depth: int) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row, first, end in ranges:
        for start in range(first, end, _WINDOWS_PER_CHUNK):
            stop = min(start + _WINDOWS_PER_CHUNK, end)
            chunk.append((row, start, stop))
            size += stop - start + depth
            if size >= _WINDOWS_PER_CHUNK:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _find_unique_windows(depth: int, stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the runs of unique windows."""
    data, bounds = to_byte_buffer(stretches["data"])
    window_counts = np.diff(bounds) - depth + 1
    segment_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    buckets = np.unique(stretches["bucket"].to_numpy(), return_inverse=True)[1]
    leading_digits = (buckets * depth + stretches["lead"].to_numpy())[
        segment_idx
    ] - offsets
    is_unique = ~has_duplicate_prefix(
        data.tobytes(), bounds[segment_idx] + offsets, leading_digits, depth
    )
    is_unique &= (stretches["copies"].to_numpy() == 1)[segment_idx]
    extends_run = np.concatenate(
        [[False], is_unique[1:] & is_unique[:-1] & (offsets[1:] > 0), [False]]
    )
    starts = np.flatnonzero(is_unique & ~extends_run[:-1])
    ends = np.flatnonzero(is_unique & ~extends_run[1:]) + 1
    first = stretches["first"].to_numpy()[segment_idx[starts]] + offsets[starts]
    return pa.record_batch(
        {
            "doc_id": stretches["doc_id"].take(segment_idx[starts]),
            "text_hash": stretches["text_hash"].take(segment_idx[starts]),
            "first": first.astype(np.int32),
            "end": (first + ends - starts).astype(np.int32),
        }
    )
