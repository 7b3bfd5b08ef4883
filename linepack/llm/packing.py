"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Only each piece's id and length are shuffled to the solver. Pieces are hash-partitioned evenly into
groups of bounded size, and each group is packed by bin completion. A second pass repacks the
least-filled sequences from all groups together, so grouping barely affects packing efficiency.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from linepack.llm import bin_completion
from linepack.llm.frames import unique_column_name, store, text_or_empty
from linepack.llm.tasks import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    map_batches,
    map_groups,
    concat_ranges,
)
from linepack.llm.words import WordEncoder, broadcast_tokenizer

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 8192

# Word-by-word encoding is used only if it matches full-text encoding on this sample.
_PROBE_TEXT = (
    "It's  a test,\tisn't it?\n\nYes: 12 e-mails ... (and_more).\r\n Ça va! x.y 'm"
)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize documents with ``tokenize_into_pieces`` and assign sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer, capacity, end_id), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids``, with token ids as little-endian 32-bit integers.

    Each document is encoded with the ``tokenizers`` file ``tokenizer`` and terminated by ``end_id``;
    null or empty text yields only ``end_id``. Only documents longer than ``capacity`` are split,
    into full pieces and a remainder. Every row produces its own pieces, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts, partial(_tokenize_and_split, tokenizer_bc, capacity, end_id), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Both are null if the length is null or outside 1 to ``capacity``. Rows of equal length are
    interchangeable, and sequence assignment depends on how the input is partitioned.
    """
    id_col = unique_column_name(pieces, "number")
    indexed = pieces.withColumn(id_col, monotonically_increasing_id())
    indexed = store(indexed.drop("sequence_id", "offset"), "pieces")
    lengths = indexed.select(col(id_col).alias("number"), col("length").cast("long"))
    lengths = lengths.filter(col("length").between(1, capacity))
    first_pass = store(_pack_groups(lengths, capacity, group_pieces), "placements")
    repacked = _pack_groups(
        first_pass.filter("loose").select("number", "length"), capacity, group_pieces
    )
    packed = first_pass.filter(~col("loose")).unionByName(repacked)
    placements = packed.select(col("number").alias(id_col), "sequence_id", "offset")
    return indexed.join(placements, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_groups(lengths: DataFrame, capacity: int, group_pieces: int) -> DataFrame:
    n_groups = max(1, -(-lengths.count() // group_pieces))
    grouped = lengths.withColumn(
        "group", pmod(xxhash64("number", lit(n_groups)), lit(n_groups))
    )
    schema = "number long, length long, sequence_id long, offset long, loose boolean"
    return map_groups(grouped, "group", partial(_assign_sequences, capacity), schema)


def _assign_sequences(capacity: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Bin-pack each group into sequences, each identified by the id of its first piece.

    The least-filled sequence in each group is flagged as ``loose``.
    """
    groups = defaultdict(lambda: defaultdict(list))
    for piece_id, length, group in sorted(zip(*batch.to_pydict().values())):
        groups[group][length].append(piece_id)
    rows = []
    for ids_by_length in groups.values():
        sizes = [
            length for length, piece_ids in ids_by_length.items() for _ in piece_ids
        ]
        bins = bin_completion.pack_bins(sizes, capacity)
        least_filled = min(bins, key=sum)
        for lengths in bins:
            sequence_id = ids_by_length[lengths[0]][-1]
            offset = 0
            is_loose = lengths is least_filled
            for length in lengths:
                rows.append(
                    (ids_by_length[length].pop(), length, sequence_id, offset, is_loose)
                )
                offset += length
    names = ["number", "length", "sequence_id", "offset", "loose"]
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        ids, offsets = _load_encoder(tokenizer.value)(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": from_byte_buffer(
                    ids.astype("<u4"), 4 * np.r_[0, np.cumsum(lengths)]
                ),
            }
        )


@lru_cache(maxsize=1)
def _load_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield array(
                "I", tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()

    def encode_whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = to_byte_buffer(
            pa.array(encode_each(texts.to_pylist()), pa.binary())
        )
        return ids.view(np.uint32), offsets // 4

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encode_words = WordEncoder(encode_each, special_tokens).encode
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_words
        if np.array_equal(encode_words(probe)[0], encode_whole(probe)[0])
        else encode_whole
    )
