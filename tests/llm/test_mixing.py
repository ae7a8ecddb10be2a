"""Tests for source mixing: token targets, block packing, per-shard sampling and edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airlens.llm import mixing
from airlens.llm.hashing import permute
from airlens.llm.mixing import allocate_capped_targets, mix_sources
from tests.compare import to_records, values
from tests.llm.brute_force import words
from tests.llm.samples import documents, table, with_clashing_columns

# Each word encodes its document ID and position. Source "big" has most of the rows.
SOURCES = ["big", "big", "big", "a", None] * 30
ROWS = [
    (n, " \n".join(f"{n}.{i}" for i in range(5 + n * 7 % 40)), source)
    for n, source in enumerate(SOURCES)
]
OPTIONS = {"budget": 1.2, "block_tokens": 16, "shard_blocks": 50}


@pytest.fixture(scope="module")
def mixture():
    return mix_sources(with_clashing_columns(documents(ROWS)), (3, 2, 1), **OPTIONS)


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 3000), st.integers(0, 5))
def test_permutation_is_bijective(size, key):
    assert sorted(permute(np.arange(size), np.full(size, size), key)) == list(
        range(size)
    )


def test_permutations_differ_by_key_and_scale_to_large_ranges():
    first, second = (permute(np.arange(50), np.full(50, 10**12), key) for key in (1, 2))
    assert len({*first, *second}) == 100 and 10**11 < first.max() < 10**12


def test_excess_is_redistributed_until_targets_are_within_caps():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10, 1000, 55, 99])
    assert allocate_capped_targets(weights, caps, 100).tolist() == [10, 35, 55, 0]
    assert allocate_capped_targets(weights, caps, 5000).tolist() == [10, 1000, 55, 0]


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mixture):
    usage = to_records(mixture.usage())
    sampled_tokens = Counter()
    assert sorted((row["doc_id"], row["size"]) for row in usage) == [
        (doc_id, len(words(text))) for doc_id, text, _ in ROWS
    ]
    for row in usage:
        assert row["taken"] <= 2 * row["size"]
        sampled_tokens[row["source"], row["source_size"], row["target"]] += row["taken"]
    assert all(abs(n - target) <= 0.5 for (_, _, target), n in sampled_tokens.items())
    targets = {source: (size, target) for source, size, target in sampled_tokens}
    assert targets["a"][1] == 2 * targets["a"][0]
    assert targets["big"][1] == pytest.approx(2 * targets[None][1])


def test_shards_contain_all_sources_and_block_tokens_match_usage(mixture):
    blocks = to_records(mixture.blocks())
    by_shard = defaultdict(list)
    for block in blocks:
        by_shard[block["shard"]].append(block)
    full_shards = [by_shard[shard] for shard in range(len(by_shard) - 1)]
    assert all(
        sorted(block["slot"] for block in shard) == list(range(50))
        for shard in full_shards
    )
    source_counts = [
        Counter(block["source"] for block in shard) for shard in full_shards
    ]
    assert (
        all(len(counts) == 3 for counts in source_counts)
        and len({counts["a"] for counts in source_counts}) > 1
    )
    assert sum(len(block["tokens"]) != 16 for block in blocks) <= 2 * 3

    token_counts = Counter(token for block in blocks for token in block["tokens"])
    tokens_per_doc = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    assert max(token_counts.values()) == 2
    assert tokens_per_doc == Counter(dict(values(mixture.usage(), "doc_id", "taken")))

    rows = to_records(mixture.documents())
    assert Counter(word for row in rows for word in words(row["text"])) == token_counts
    untruncated_rows = [row for row in rows if row["source"] == "a"]
    assert all(
        row["text"] == ROWS[row["doc_id"]][1] and row["size"] == "kept"
        for row in untruncated_rows
    )


def test_mix_is_independent_of_row_order_and_partitioning(mixture, setting):
    setting("spark.sql.shuffle.partitions", "3")
    reordered_mix = mix_sources(
        documents(ROWS[::-1]).repartition(5), (3, 2, 1), **OPTIONS
    )
    columns = mixture.pieces.columns
    assert values(reordered_mix.pieces, *columns) == values(mixture.pieces, *columns)


def test_mix_handles_edge_case_rows():
    rows = [
        (1, None, "a"),
        (2, " \t", "b"),
        (None, "no id", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [(3, "x", "a"), (4, "long " * 200_000, "a"), (5, "not wanted", "c")]
    mix = mix_sources(documents(rows), {"a": 1, "b": 1}, budget=9)
    assert values(mix.usage(), "doc_id", "size", "taken") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 4),
        (4, 200_000, 400_000),
        (5, 2, 0),
    ]
    assert values(mix.documents(), "doc_id") == [3, 3, 4, 4]


def test_mix_supports_token_ids():
    df = table("doc_id long, source string, ids array<int>", [(1, "a", [7, 8, 9])])
    blocks = mix_sources(df, [1], tokens=col("ids"), block_tokens=2).blocks()
    assert values(blocks, "tokens") == [[7, 8], [9]]


def test_empty_input_returns_empty_mix():
    mix = mix_sources(documents([]), [1])
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_rejects_too_many_sources(monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(documents(ROWS), [1])
