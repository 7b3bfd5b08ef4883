"""Tests comparing per-prefix BPE with the tokenizers library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepack.llm import bpe, words
from linepack.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linepack.llm.words import tokenizer_path
from tests.llm.brute_force import load_reference_tokenizer, encode_text
from tests.llm.corpora import make_edge_case_rows, generate_text

FRAGMENTS = [*"abst '.-=01é漢\n\t\r  \x1c<|", "  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(library):
    return bpe.BytePairCodec(json.loads(library.to_str()))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_text(library, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_trailing_whitespace_is_encoded_independently_of_next_text(codec, library):
    texts = ["end\n\n", "next", "", "end  ", "next"]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_text(library, t) for t in texts
    ]


def test_repeated_characters_merge_left_to_right(codec, library):
    texts = [character * count for character in "a=-. 0" for count in range(1, 70)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_text(library, t) for t in texts
    ]


def test_last_token_of_each_prefix_matches_reference(codec, library):
    word = "internationalizationsaaaaabababq"
    expected = [encode_text(library, word[: end + 1])[-1] for end in range(len(word))]
    assert [token for token, _ in codec.last_tokens(word)] == expected


def test_cache_eviction_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(words, "MEMORY_BYTES", 2000)
    for text in generate_text(1, 400), generate_text(2, 400):
        assert codec.encode(pa.array([text])).to_pylist() == [
            encode_text(library, text)
        ]


def test_round_trip_preserves_edge_case_rows(odd_docs, library):
    result = bpe.round_trip(odd_docs, tokenizer_path(BYTE_TOKENIZER))
    rows = result.collect()
    assert result.columns == [*odd_docs.columns, "ids", "decoded"] and len(rows) == len(
        make_edge_case_rows()
    )
    assert all(
        (r.ids, r.decoded) == (encode_text(library, r.text), r.text or "") for r in rows
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(table, library):
    id_lists = [[47249], [15496, 222, 47249, 995], [50256, 99999, 13], []]
    df = table("ids array<int>", *[(ids,) for ids in [*id_lists, None, [None, -1, 13]]])
    texts = [
        row.text for row in bpe.decode(df, tokenizer_path(BYTE_TOKENIZER)).collect()
    ]
    assert texts == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        ".",
    ]


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(no_docs, tokenizer_path(WORD_TOKENIZER))


def test_empty_input(no_docs):
    assert bpe.encode(no_docs, tokenizer_path(BYTE_TOKENIZER)).collect() == []
