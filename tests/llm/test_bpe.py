"""Tests for BPE tokenization: parity with tiktoken and encode/decode round trips."""

import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airlens.llm.bpe import WordCache, Vocabulary, decode_ids, encode_documents
from tests.compare import to_records, values
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, table, with_clashing_columns

FRAGMENTS = [
    *"aab=-. \n\t\r0é😀中\x00\x1c\x85\xa0",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizers(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return (
        Vocabulary.from_rank_file(path),
        brute_force.load_tiktoken_encoding(path).encode_ordinary,
    )


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encode_matches_tiktoken(tokenizers, texts):
    vocabulary, reference_encode = tokenizers
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_all_tokens_and_assigned_characters_match_tiktoken_and_round_trip(tokenizers):
    vocabulary, reference_encode = tokenizers
    texts = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    # The libraries use different Unicode versions, but both are at least as recent as Python's.
    assigned_chars = (
        c
        for c in map(chr, range(0xE1000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    texts += [f"{character}'s\n\n{character}" for character in assigned_chars]
    token_ids = vocabulary.encode(pa.array(texts))
    assert [
        text
        for text, actual in zip(texts, token_ids.to_pylist())
        if actual != reference_encode(text)
    ] == []
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=40, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    max_bytes=st.sampled_from([0, 200, 10**6]),
)
def test_token_ids_are_independent_of_cache_state(tokenizers, texts, max_bytes):
    vocabulary, reference_encode = tokenizers
    cache = WordCache(vocabulary, max_bytes)
    for text in texts * 2:
        assert cache.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_word_cache_deduplicates_words_and_evicts_when_full(tokenizers):
    vocabulary, _ = tokenizers
    large_cache = WordCache(vocabulary)
    small_cache = WordCache(vocabulary, max_bytes=1)
    for cache in (large_cache, small_cache):
        cache.encode(pa.array([" one two two", " three one"]))
        cache.encode(pa.array([" two four"]))
    assert (len(large_cache), len(small_cache)) == (4, 2)


def test_edge_case_rows_round_trip_in_small_batches(tokenizers):
    vocabulary, reference_encode = tokenizers
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 30_001,
        " " * 5000 + "x",
        generate_text(1, 150_000),
    ]
    docs = with_clashing_columns(documents((None, text) for text in texts)).coalesce(1)
    docs = docs.withColumn("token_ids", lit("old"))
    rows = to_records(
        encode_documents(docs, vocabulary, round_trip=True, slab_bytes=200)
    )
    assert [row["token_ids"] for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert encode_documents(documents([]), vocabulary).collect() == []


def test_null_or_unknown_ids_decode_to_null(tokenizers):
    vocabulary, reference_encode = tokenizers
    id_lists = [reference_encode("año 😀"), [], None, [1, None], [-1], [10**6]]
    df = table("n int, ids array<long>", enumerate(id_lists)).coalesce(1)
    decoded = values(df.withColumn("ids", decode_ids("ids", vocabulary)), "n", "ids")
    assert decoded == list(enumerate(["año 😀".encode(), b"", None, None, None, None]))


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary([b"a", b"b", b"ab"])
