"""Tests for text chunking and word splitting. The invalid UTF-8 in this file is synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from airlens.llm.text import to_list_array, map_texts, iter_text_chunks, split_words
from tests.compare import values
from tests.llm import brute_force

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0\x00aé😀", max_size=30)
)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(TEXT_LIST_STRATEGY, max_size=4), st.integers(1, 500))
def test_chunking_preserves_text_boundaries_and_order(batches, chunk_bytes):
    chunks = list(
        iter_text_chunks(
            (pa.array(batch, pa.string()) for batch in batches), chunk_bytes
        )
    )
    texts = [text for chunk in chunks for text in chunk.to_pylist()]
    assert texts == [text or "" for batch in batches for text in batch]
    assert all(
        len("".join(chunk.to_pylist()[:-1]).encode()) < chunk_bytes for chunk in chunks
    )


@settings(max_examples=100, deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_splits_words_only_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()).fill_null(""))
    word_lists = to_list_array(words.distinct.take(words.codes), words.counts)
    assert word_lists.to_pylist() == list(map(brute_force.words, texts))


def test_map_texts_replaces_invalid_utf8_and_preserves_configured_batch_size(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxBytesPerBatch", "5m")
    invalid_utf8 = unhex(lit("61FF")).cast("string")
    mapped_text = map_texts(invalid_utf8, lambda texts: texts, "string")
    assert values(spark.range(1).select(mapped_text.alias("text")), "text") == ["a�"]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "5m"
