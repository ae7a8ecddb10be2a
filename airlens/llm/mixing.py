"""Weighted mixing of data sources into fixed-size token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A keyed permutation, different for each epoch, maps a source's n-th slot overall to one of its
   blocks, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on the source and block index.

Only lengths and indices are shuffled until the tokens or texts are requested. All randomness is
derived from the seed, so task retries are deterministic.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from airlens.llm.hashing import permute
from airlens.llm.offsets import with_offsets
from airlens.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, counts_to_offsets
from airlens.operators.relational import first_per_key, join_null_safe
from airlens.scratch import materialize

# The allocation stores a few numbers per source, and every task holds a copy in memory.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    ``pieces`` has one row per document segment in an output block: ``shard``, ``slot``, ``epoch``,
    the segment's ``position`` in the block, the document ``id``, and the segment's zero-based
    ``start`` and ``length`` within the document's tokens.
    """

    pieces: DataFrame
    _packed: DataFrame
    _contents: DataFrame
    _id_col: str

    def usage(self) -> DataFrame:
        """Return each document's id, ``size``, source size and target, and tokens ``taken``."""
        sampled_df = self.pieces.groupBy("id").agg(F.sum("length").alias("taken"))
        return self._packed.join(sampled_df, "id", "left").select(
            col("id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``shard``, ``slot``, ``source`` and ``tokens``."""
        segment = F.slice("tokens", col("start") + 1, col("length"))
        sorted_segments = sort_array(
            collect_list(struct("position", segment.alias("stretch")))
        )
        return (
            self.pieces.join(self._contents, "id")
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_segments["stretch"]).alias("tokens"))
        )

    def documents(self, text_col: str = "text") -> DataFrame:
        """Return a word-level mixture in the input schema, one row per sampled document and epoch.

        Fully sampled texts are unchanged. Others keep only their sampled segments, with a newline
        between non-adjacent segments.
        """
        sampled_df = self.pieces.groupBy("id", "epoch").agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("start", "length"))).alias("stretches"),
        )
        text = col("row")[text_col]
        is_partial = col("taken") < col("size")
        words = when(
            is_partial,
            regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        )

        def extract_segment(segment: Column, index: Column) -> Column:
            previous = get("stretches", index - 1)
            separator = when(
                previous["start"] + previous["length"] < segment["start"], "\n"
            )
            return concat_ws(
                "", separator, F.slice("words", segment["start"] + 1, segment["length"])
            )

        sampled_text = when(
            is_partial, concat_ws("", transform("stretches", extract_segment))
        ).otherwise(text)
        return (
            self._contents.join(sampled_df, "id")
            .withColumn("words", words)
            .select(col("row").withField(text_col, sampled_text).alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus token count, allocated across sources by weight.

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence cycled over
    the sources in code point order. ``tokens`` is an array column and defaults to the words of
    ``text``. Each source meets its token target exactly (see ``allocate_capped_targets``), so the
    last block of an epoch or of a source's allocation may be partial. Raises ``ValueError`` if
    there are more than ``MAX_SOURCES`` sources.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are never sampled; long texts span multiple blocks. Rows are deduplicated by id, keeping the
    longest, and rows with a null id are dropped. Other columns are ignored. Empty input produces an
    empty mixture.
    """
    spark = docs.sparkSession
    tokens = (
        regexp_extract_all("text", lit(WORD_PATTERN), 0) if tokens is None else tokens
    )
    keyed_df = docs.filter(col(id_col).isNotNull()).select(
        col(id_col).alias("id"),
        col(source_col).cast("string").alias("source"),
        coalesce(array_size(tokens), lit(0)).cast("long").alias("size"),
        struct("*").alias("row"),
    )
    deduped_df = first_per_key(keyed_df, ["id"], [desc("size"), "source"])
    sizes_df = materialize(deduped_df.drop("row"))
    allocation = _build_source_allocation(sizes_df, weights, budget, max_epochs)
    allocated_df = join_null_safe(
        sizes_df, broadcast(spark.createDataFrame(allocation)), ["source"], "inner"
    )
    packed_df = materialize(
        with_offsets(
            allocated_df, "offset", col("source_index"), col("id"), col("size"), seed
        )
    )
    schedule = _BlockSchedule(
        allocation["source_size"].to_numpy(),
        np.rint(allocation["target"].to_numpy()).astype(np.int64),
        block_tokens,
        shard_blocks,
        seed,
    )
    # Force a sort-merge join: Spark would estimate the size from the small shard range and broadcast.
    slots_df = (
        spark.range(schedule.n_shards)
        .mapInArrow(schedule.fill_shards, _SLOTS)
        .hint("merge")
    )
    segments_df = (
        _split_at_block_boundaries(packed_df, block_tokens)
        .join(slots_df, ["source_index", "block"])
        .withColumn(
            "length", least("length", col("n_tokens") - col("position")).cast("int")
        )
        .filter(col("length") > 0)
        .select("shard", "slot", "epoch", "position", "id", "start", "length")
    )
    tokenized_df = deduped_df.select("row.*").select(
        col(id_col).alias("id"), tokens.alias("tokens"), struct("*").alias("row")
    )
    return Mixture(segments_df, packed_df, tokenized_df.join(sizes_df, "id"), id_col)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, iteratively redistributing any excess over ``caps``."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _build_source_allocation(
    sizes_df: DataFrame, weights: Mapping | Sequence, budget: float, max_epochs: int
) -> pa.Table:
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    allocation = totals_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(allocation) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into coarser ones"
        )
    if isinstance(weights, Mapping):
        weights = [
            weights.get(source, 0) for source in allocation["source"].to_pylist()
        ]
    source_sizes = allocation["source_size"].to_numpy()
    targets = allocate_capped_targets(
        np.resize(np.array(weights, float), len(allocation)),
        max_epochs * source_sizes,
        budget * source_sizes.sum(),
    )
    return allocation.append_column("target", pa.array(targets)).append_column(
        "source_index", pa.array(np.arange(len(allocation)))
    )


def _split_at_block_boundaries(packed_df: DataFrame, block_tokens: int) -> DataFrame:
    """Split each document into segments at its source's block boundaries."""
    blocks_expr = f"sequence(offset div {block_tokens:d}, (offset + size - 1) div {block_tokens:d})"
    block_start = col("block") * block_tokens
    segment_start = greatest("offset", block_start)
    segment_end = least(col("offset") + col("size"), block_start + block_tokens)
    return (
        packed_df.filter(col("size") > 0)
        .withColumn("block", explode(expr(blocks_expr)))
        .select(
            "source_index",
            "block",
            "id",
            (segment_start - block_start).cast("int").alias("position"),
            (segment_start - col("offset")).cast("int").alias("start"),
            (segment_end - segment_start).alias("length"),
        )
    )


_SLOTS = (
    "shard long, slot long, source_index long, epoch long, block long, n_tokens long"
)


@dataclass(frozen=True)
class _BlockSchedule:
    """Assignment of blocks to slots. Each shard can be computed independently."""

    sizes: np.ndarray
    targets: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def epoch_blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        """Total number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self.epoch_blocks - (-remainder // self.block_tokens)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def fill_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._slots, batch["id"].to_pylist())

    def _slots(self, shard: int) -> pa.RecordBatch:
        preceding_counts, counts = self._source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        ordinal = (
            np.arange(len(source))
            + (preceding_counts - counts_to_offsets(counts)[:-1])[source]
        )
        epoch, index = np.divmod(ordinal, self.epoch_blocks[source])
        size = self.sizes[source]
        remaining_tokens = (
            np.minimum(size, self.targets[source] - epoch * size)
            - index * self.block_tokens
        )
        # Permute only the full blocks; a source's trailing partial block stays last in each epoch.
        n_full = size // self.block_tokens
        is_full = index < n_full
        block = index.copy()
        block[is_full] = permute(
            index[is_full], n_full[is_full], self.seed, source[is_full], epoch[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(source)
                ),
                "source_index": source,
                "epoch": epoch,
                "block": block,
                "n_tokens": np.minimum(remaining_tokens, self.block_tokens),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards and for this shard.

        Bisects the shard range down to this shard, randomly splitting the quotas between the halves
        at each step. This guarantees that the counts across all shards sum exactly to the quotas.
        """
        low, high, counts = 0, self.n_shards, self.quotas
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                preceding_counts = preceding_counts + left_counts
        return preceding_counts, counts


def _sample_capped_multinomial(
    rng: np.random.Generator, n: int, quotas: np.ndarray
) -> np.ndarray:
    """Draw ``n`` samples in proportion to ``quotas``, resampling any that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_missing := n - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_missing, remaining / remaining.sum()), remaining
        )
    return counts
