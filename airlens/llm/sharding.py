"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from the hash of the row's key and the
child's path, with a rate equal to its subtree's weight. The earliest arrival is selected (CRUSH's
"straw2" algorithm). A child is therefore selected in proportion to its weight, and its draw is
independent of its siblings. When a weight changes, rows only move into or out of the subtrees that
contain it, never between two other subtrees.

A closed shard keeps its weight in the tree but receives no rows. When it would have been selected,
its rack and region are delayed until the first open shard arrives. The exponential distribution is
memoryless, so open shards still fill in proportion to their weights, and opening or closing a shard
moves only that shard's rows.

Implemented entirely with Spark SQL expressions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from airlens.llm.offsets import with_offsets

_NODES_TYPE_TEMPLATE = (
    "array<struct<path: string, weight: double, delay: double, below: {}>>"
)
_LEAF_TYPE = "struct<region: string, rack: string, shard: int>"
_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True, order=True)
class Shard:
    """A numbered shard with its location, relative capacity, and whether it accepts rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    is_open: bool = True

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    The last region is padded with closed shards, so adding a shard only moves rows to the new one.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            is_open=n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def compute_placement(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` for a key. Null is a valid key.

    Keys are hashed as strings, so widening the column's type does not move any rows. Shards with
    weight 0 receive no rows.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    shards = sorted(shard for shard in layout if shard.weight > 0)
    if not any(shard.is_open for shard in shards):
        raise ValueError("at least one open shard must have a positive weight")
    key_hash = xxhash64(lit(seed), key.cast("string"))
    schema = _NODES_TYPE_TEMPLATE.format(
        _NODES_TYPE_TEMPLATE.format(_NODES_TYPE_TEMPLATE.format(_LEAF_TYPE))
    )
    subtree = from_json(lit(json.dumps(_build_subtrees(shards, 1))), schema)
    for depth in range(1, len(_LEVELS) + 1):
        subtree = _select_rendezvous_node(subtree, depth, key_hash)["below"]
    return subtree


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    *,
    row_key: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, overwriting any existing ones.

    ``slot`` numbers each shard's rows consecutively from 0 in a deterministic pseudorandom order.
    Rows with equal or null keys share a shard but get distinct slots. If ``key`` is not unique, as
    when sharding by site, pass the columns that identify a row in ``row_key``: they make the order
    deterministic and spread the numbering of a hot key across tasks. Empty input gives empty output.
    """
    assigned_df = df.withColumn("shard", compute_placement(col(key), layout, seed))
    assigned_df = assigned_df.withColumns(
        {level: col("shard")[level] for level in _LEVELS}
    )
    return with_offsets(
        assigned_df, "slot", col("shard"), struct(key, *row_key), lit(1), seed
    )


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, sorted by slot.

    Output is partitioned as ``shard=S/part=P``, so a shard's parts can be written in parallel.
    """
    parts_df = assigned_df.withColumn("part", expr(f"slot div {rows_per_file:d}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _build_subtrees(shards: list[Shard], depth: int) -> list[dict] | dict:
    if depth > len(_LEVELS):
        return dict(zip(_LEVELS, shards[0].path))
    nodes = []
    for path, node_shards in groupby(shards, lambda shard: shard.path[:depth]):
        node_shards = list(node_shards)
        is_open = [shard.is_open for shard in node_shards]
        nodes.append(
            {
                "path": json.dumps(path),
                "weight": sum(shard.weight for shard in node_shards),
                # The delay depends on the key only for partially closed nodes.
                "delay": 0 if all(is_open) else None if any(is_open) else math.inf,
                "below": _build_subtrees(node_shards, depth + 1),
            }
        )
    return nodes


def _select_rendezvous_node(nodes: Column, depth: int, key_hash: Column) -> Column:
    """Select the earliest sibling node and return its ``arrival`` time and subtree (``below``)."""

    def sample_arrival(node: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, node["path"]), 11) + 1
        ) / 2.0**53
        return -log(uniform) / node["weight"]

    def with_arrival(node: Column) -> Column:
        delay, subtree = node["delay"], node["below"]
        if depth < len(_LEVELS):
            first_open_arrival = _select_rendezvous_node(subtree, depth + 1, key_hash)[
                "arrival"
            ]
            delay = coalesce(
                delay,
                first_open_arrival - array_min(transform(subtree, sample_arrival)),
            )
        return struct(
            (sample_arrival(node) + delay).alias("arrival"), subtree.alias("below")
        )

    return array_min(transform(nodes, with_arrival))
