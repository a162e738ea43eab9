"""Test the BPE automaton against naive merging and the codec against the ``tokenizers`` library."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobloom.llm.bpe import BpeCodec, encode_chunks
from jobloom.llm.bpe_automaton import compile_merges
from jobloom.llm.chunks import ChunkEncoder, read_tokenizer
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab1.'é世🙂\t\n\r\v\0\x1c\x85\xa0 　՘",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def apply_merges_in_order(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    ids = list(word)
    for left, right, merged in merges:
        for i in range(len(ids)):
            if ids[i : i + 2] == [left, right]:
                ids[i : i + 2] = [merged]
    return ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=15),
    st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=20),
)
def test_automaton_matches_sequential_merges(index_pairs, words):
    vocab = [bytes([byte]) for byte in range(256)]
    candidate_ids = list(b"ab")
    merges = []
    for index_pair in index_pairs:
        left, right = (
            candidate_ids[index % len(candidate_ids)] for index in index_pair
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(vocab, merges)
    expected = [apply_merges_in_order(word.encode(), merges) for word in words]
    assert automaton.encode(pa.array(words)).to_pylist() == expected
    assert automaton.encode(pa.array(words * 20)).to_pylist() == expected * 20


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    encode = ChunkEncoder(
        lambda chunks: encode_chunks(chunks, codec.automaton, codec.added)
    )
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts)[1:]).to_pylist() == expected[1:]
    assert encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("unit", ["a", " ", "世界", "=-"])
def test_encodes_million_byte_word(codec, library, unit):
    word = unit * (1_000_000 // len(unit.encode()))
    ids = encode_chunks(pa.array([word]), codec.automaton, codec.added)
    assert ids.to_pylist() == [library.encode(word).ids]


def test_encoding_is_correct_after_chunk_cache_eviction(codec, library, monkeypatch):
    monkeypatch.setattr("jobloom.llm.chunks.REMEMBERED_BYTES", 30)
    monkeypatch.setattr("jobloom.llm.chunks._SLOTS", 4)
    encode = ChunkEncoder(
        lambda chunks: encode_chunks(chunks, codec.automaton, codec.added)
    )
    for text in ("one two", "one two three four five", "five one two"):
        assert encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library, packed):
    encoded_df = codec.encode(
        with_clashing_columns(documents(spark, make_edge_case_rows())), packed
    )
    actual = Counter(
        (doc_id, num_tokens, tuple(np.frombuffer(ids, "<u4") if packed else ids), text)
        for doc_id, num_tokens, ids, text in codec.decode(encoded_df).collect()
    )
    ids = {
        text: tuple(library.encode(text or "").ids)
        for _, text, *_ in make_edge_case_rows()
    }
    assert actual == Counter(
        (n, len(ids[t]), ids[t], t or "") for n, t, *_ in make_edge_case_rows()
    )
    single_pass_df = codec.encode(
        documents(spark, make_edge_case_rows()), packed, decoded=True
    )
    assert collect_sorted_rows(single_pass_df) == collect_sorted_rows(
        codec.decode(encoded_df)
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(spark, codec, library):
    emoji_ids = library.encode("a🙂").ids
    id_lists = [emoji_ids[:-1], emoji_ids[::-1], [50256, 64, 99_999]]
    rows = [*zip(id_lists), (None,), ([None, 64, -1],)]
    decoded_df = codec.decode(
        create_dataframe(spark, rows, "ids array<int>").selectExpr("*", "0 AS text")
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert to_multiset(decoded_df, "text") == Counter(zip(expected))


def test_handles_empty_input(spark, codec):
    assert collect_sorted_rows(codec.decode(codec.encode(documents(spark, [])))) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
