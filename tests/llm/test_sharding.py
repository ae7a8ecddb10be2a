"""Tests for weighted hash tree sharding: balance, rebalancing, slots and output files."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from airlens.llm.sharding import (
    Shard,
    assign_shards,
    compute_placement,
    build_uniform_layout,
    write_shards,
)
from tests.compare import to_records, values
from tests.llm.samples import documents, get_physical_plan, with_clashing_columns

N = 20_000


def compute_placements(spark, layout, key_type="long"):
    keys = spark.range(N, numPartitions=1)
    return to_records(
        keys.select(
            compute_placement(col("id").cast(key_type), layout).alias("p")
        ).select("p.*")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [Shard("eu", "a", 0, 4), Shard("eu", "b", 1, 1), Shard("eu", "b", 2, 2)]
    layout += [Shard("us", "a", 3, 3), Shard("us", "a", 4, 0)]
    counts = Counter(
        placement["shard"] for placement in compute_placements(spark, layout)
    )
    assert [counts[n] / N for n in range(4)] == pytest.approx(
        [0.4, 0.1, 0.2, 0.3], abs=0.012
    )
    assert counts[4] == 0
    assert compute_placements(spark, layout[::-1], "int") == compute_placements(
        spark, layout
    )


def test_adding_shard_stays_balanced_and_moves_rows_only_to_new_shard(spark):
    assignments = [
        [
            placement["shard"]
            for placement in compute_placements(spark, build_uniform_layout(n))
        ]
        for n in range(4, 11)
    ]
    for new_shard, (before, after) in enumerate(pairwise(assignments), 4):
        assert {new for old, new in zip(before, after) if old != new} == {new_shard}
        assert all(
            n == pytest.approx(N / (new_shard + 1), rel=0.08)
            for n in Counter(after).values()
        )


def test_closing_shard_moves_only_its_own_rows(spark):
    layout = build_uniform_layout(8)
    after = compute_placements(
        spark, [replace(shard, is_open=shard.number != 2) for shard in layout]
    )
    assert {
        old["shard"]
        for old, new in zip(compute_placements(spark, layout), after)
        if old != new
    } == {2}


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    layout = build_uniform_layout(8)
    before = compute_placements(spark, layout)

    def get_shard_moves(*weights):
        reweighted = [
            replace(shard, weight=weight) for shard, weight in zip(layout, weights)
        ]
        after = compute_placements(spark, reweighted + layout[len(weights) :])
        return {
            (old["shard"], new["shard"])
            for old, new in zip(before, after)
            if old != new
        }

    assert get_shard_moves(1.5, 0.5) == {(1, 0)}
    assert get_shard_moves(1.5, 1.5, 0.5, 0.5) == {(2, 0), (2, 1), (3, 0), (3, 1)}
    assert all(new < 4 and (old >= 4 or new < old) for old, new in get_shard_moves(3))


def test_assigns_slot_to_every_row_with_null_or_skewed_keys():
    rows = [
        (n, "x" * (n == 1) * 10**6, "hot" if n % 3 else f"s{n}") for n in range(600)
    ]
    docs = with_clashing_columns(documents([*rows, (None,), (None,), rows[0]]))
    docs = docs.withColumns({"shard": lit("old"), "slot": lit("old")})
    assigned = assign_shards(
        docs, build_uniform_layout(5), "source", row_key=["doc_id"]
    )
    slots = values(assigned, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert len(slots) == 603 and set(values(assigned, "row", "group")) == {
        ("kept", "kept")
    }
    assert len(set(values(assigned.filter("source = 'hot'"), "shard"))) == 1
    reassigned = assign_shards(
        docs.repartition(7), build_uniform_layout(5), "source", row_key=["doc_id"]
    )
    assert values(reassigned, "doc_id", "slot") == values(assigned, "doc_id", "slot")
    assert not any(
        operator in get_physical_plan(assigned)
        for operator in ("Python", "Arrow", "SinglePartition")
    )


def test_output_files_contain_consecutive_slots_of_one_shard(tmp_path):
    assigned = assign_shards(
        documents((n, "text") for n in range(50)), build_uniform_layout(2)
    )
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=10)
    (second_file,) = (tmp_path / "shards/shard=1/part=1").glob("*.parquet")
    assert pq.ParquetFile(second_file).read()["slot"].to_pylist() == list(range(10, 20))
    assert len(pq.read_table(tmp_path / "shards")) == 50


def test_handles_empty_input_and_rejects_invalid_layout():
    assert assign_shards(documents([]), build_uniform_layout(3)).isEmpty()
    for layout in ([], [Shard("a", "a", 1), Shard("b", "b", 1)]):
        with pytest.raises(ValueError, match="shard"):
            compute_placement(col("doc_id"), layout)
