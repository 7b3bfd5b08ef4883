"""Byte-level BPE codec that encodes by dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of that pair's concatenated text. Of all tokens ending at a position, exactly one is therefore
compatible with the last token of the preceding prefix. An Aho-Corasick automaton enumerates these
suffix matches, the compatible one is stored per prefix, and ids are recovered by backtracking.
"""

import json
import math
import re
from array import array
from functools import lru_cache, partial
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from linepack.llm.frames import unique_column_name, text_or_empty
from linepack.llm.tasks import apply_arrow_udf, from_byte_buffer, to_byte_buffer
from linepack.llm.words import WordEncoder, broadcast_tokenizer

PAIR_CACHE_SIZE = 200_000

# A byte-level vocabulary maps these bytes to their own code points and the rest to 256 and up.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def encode(
    docs: DataFrame, tokenizer: str, text_col: str = "text", output: str = "ids"
) -> DataFrame:
    """Add token ids for ``text_col`` using the byte-level BPE ``tokenizers`` file at ``tokenizer``.

    Special tokens are never inserted, but are recognized in the input. Null or empty text yields
    no ids, and long text is never truncated. No other column is read, so null ids, duplicate rows
    and empty tables pass through unchanged. An existing column named ``output`` is overwritten.
    """
    spark = docs.sparkSession
    batch_fn = partial(_encode, _broadcast_tokenizer_for(docs, tokenizer))
    return docs.withColumn(
        output, apply_arrow_udf(spark, batch_fn, "array<int>", text_or_empty(text_col))
    )


def decode(
    df: DataFrame, tokenizer: str, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from ``ids_col``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    batch_fn = partial(_decode, _broadcast_tokenizer_for(df, tokenizer))
    token_ids = coalesce(ids_col, F.array()).cast("array<long>")
    return df.withColumn(
        output, apply_arrow_udf(df.sparkSession, batch_fn, "string", token_ids)
    )


def round_trip(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in a single pass, adding the ``ids`` and ``decoded`` columns."""
    batch_fn = partial(_round_trip, _broadcast_tokenizer_for(docs, tokenizer))
    struct_col = unique_column_name(docs, "both")
    schema = "ids array<int>, decoded string"
    result = apply_arrow_udf(
        docs.sparkSession, batch_fn, schema, text_or_empty(text_col)
    )
    fields = {name: col(struct_col)[name] for name in ("ids", "decoded")}
    return docs.withColumn(struct_col, result).withColumns(fields).drop(struct_col)


class BytePairCodec:
    """Byte-level BPE encoder and decoder built from a tokenizer definition."""

    def __init__(self, definition: dict) -> None:
        vocabulary = definition["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._token_bytes = _token_bytes(vocabulary, self._specials)
        self._words = WordEncoder(partial(map, self._encode_word), self._specials)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each token id to the merge that produces it: (rank, left id, right id).
        self._origins = {
            vocabulary[symbol]: (-1, -1, -1) for symbol in ByteLevel.alphabet()
        }
        for rank, merge in enumerate(definition["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                vocabulary[text] for text in (*parts, "".join(parts))
            )
            # A token is unreachable if an earlier merge crosses the boundary between its parts.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[merged] = (rank, left, right)
                self._ranks[left, right] = rank
        self._automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in self._origins:
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each string as a list of token ids."""
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        offsets = lists.offsets.to_numpy()
        sentinel_id = len(self._token_bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        data, byte_offsets = to_byte_buffer(self._token_bytes.take(lookup_ids))
        texts = from_byte_buffer(data, byte_offsets[offsets - offsets[0]]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def last_tokens(self, pretoken: str) -> list[tuple[int, int]]:
        """Return the last token's id and length for each prefix of a byte-level pre-token."""
        last_by_prefix = []
        is_compatible = self._compatible
        for end, match in self._automaton.iter(pretoken):
            if end == len(last_by_prefix):
                token, length = match
                if length > end or is_compatible(
                    last_by_prefix[end - length][0], token
                ):
                    last_by_prefix.append(match)
        return last_by_prefix

    def _encode_word(self, word: str) -> bytes:
        reversed_ids = array("I")
        for part in reversed(self._special_pattern.split(word)):
            if part in self._specials:
                reversed_ids.append(self._specials[part])
                continue
            for pretoken, _ in reversed(self._split(part)):
                last_by_prefix = self.last_tokens(pretoken)
                end = len(pretoken)
                while end:
                    token, length = last_by_prefix[end - 1]
                    reversed_ids.append(token)
                    end -= length
        return reversed_ids[::-1].tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated text of two tokens as that same pair.

        Merges are undone in reverse order. At each step, the pair spanning the boundary must not
        take priority over the merge just undone; the leftmost pair wins ties.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _broadcast_tokenizer_for(df: DataFrame, path: str) -> Broadcast:
    broadcast = broadcast_tokenizer(df.sparkSession, path)
    definition = json.loads(broadcast.value)
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in options),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return broadcast


def _token_bytes(
    vocabulary: dict[str, int], special_tokens: dict[str, int]
) -> pa.Array:
    """Build a lookup array from token id to bytes, ending with an empty sentinel entry."""
    code_points = count(256)
    char_to_byte = {
        chr(byte if byte in _PRINTABLE else next(code_points)): byte
        for byte in range(256)
    }
    id_to_bytes = {
        token: bytes(map(char_to_byte.get, text)) for text, token in vocabulary.items()
    }
    id_to_bytes |= {token: text.encode() for text, token in special_tokens.items()}
    return pa.array(
        [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(json.loads(definition))


def _encode(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    return _load_codec(tokenizer.value).encode(texts)


def _decode(tokenizer: Broadcast, lists: pa.Array) -> pa.Array:
    return _load_codec(tokenizer.value).decode(lists)


def _round_trip(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    ids = _encode(tokenizer, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode(tokenizer, ids)], ["ids", "decoded"]
    )
