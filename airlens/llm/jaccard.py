"""Exact similarity self-join of a corpus on the Jaccard similarity of word n-grams.

Matching pairs are found by dual traversal of signature trees (see ``signature_tree``). In a single
tree over the whole corpus, the bitmaps near the root would saturate and prune nothing. Sets are
therefore partitioned into a forest using two filters, neither of which has false negatives:

- Unique-shingle filter: only a limited number of a set's shingles can be missing from a match, so
  a set with more unique shingles than that is dropped. Identical sets are deduplicated to one
  representative.
- Prefix filter: with shingles ranked from rare to common, two similar sets must share a shingle in
  their prefixes. There is one tree per class of equally ranked shingles, and each set is assigned
  to the trees of its prefix.

A tree that is too large for one task is split into tiles. Grouping takes two passes. The first
compares each set in only one tree and each tile with only one other, which connects most
near-duplicates at linear cost. The second traverses the top level of each tree as a join, and
compares only the tiles that contain different groups and could overlap enough to match.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    max_by,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from airlens.llm.components import Components
from airlens.llm.shingles import shingle_set
from airlens.llm.signature_tree import SignatureTree, meets_jaccard_threshold
from airlens.operators.relational import (
    skew_aware_join,
    first_per_key,
    lookup_join,
    broadcast_if_small,
)
from airlens.scratch import materialize

# Fixed per-set weight added to the shingle count, which caps the number of small sets in a tile.
_SET_WEIGHT = 1024
_TILES_PER_PARENT = 16
# Maximum number of bands into which a large tree splits the size range of a set's possible matches.
_MAX_BANDS = 16
# Small jobs shrink tiles to about one pair per shuffle partition, but never below this weight.
_MIN_TILE_WEIGHT = 1 << 15


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed by ``jaccard_join``.

    ``members`` holds each document's ``id``, shingle set ``size`` and ``representative``: the
    smallest id with an identical set, or its own id if the set is empty.
    """

    members: DataFrame
    _sets: DataFrame
    _entries: DataFrame
    _threshold: Fraction
    _tile_weight: int
    _id_col: str

    def groups(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id`` (its group's smallest id)."""
        entries = self._entries.withColumn("group", col("id"))
        linear_cells = _build_linear_cells(entries.filter("is_main"), self._tile_weight)
        components = Components().joined_by(self._merges(linear_cells))
        entries = components.relabel(entries, "group")
        exhaustive_cells = _build_exhaustive_cells(
            entries, self._threshold, self._tile_weight
        )
        components = components.joined_by(self._merges(exhaustive_cells))
        return components.relabel(self.members, "representative").select(
            col("id").alias(self._id_col),
            col("size").alias("n_shingles"),
            col("representative").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``id_a`` < ``id_b`` and ``similarity``.

        Unlike ``groups``, this is quadratic in the number of near-duplicates of a text.
        """
        threshold = self._threshold

        def find_pairs(cell: pa.Table) -> pa.Table:
            matches = np.array(
                [*_build_signature_tree(cell).links(threshold)], np.int64
            ).reshape(-1, 3)
            left, right, overlap = matches.T
            ids = cell["id"].to_numpy()
            sizes = cell["size"].to_numpy()
            min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table(
                {"id_a": min_ids, "id_b": max_ids, "similarity": similarity}
            )

        entries = self._entries.withColumn("group", col("id"))
        cells = _build_exhaustive_cells(entries, threshold, self._tile_weight)
        matches = self._per_cell(
            cells, find_pairs, "id_a long, id_b long, similarity double"
        )
        return matches.distinct()

    def link_counts(self) -> DataFrame:
        """Return each document's id and ``n_links``, the number of other documents it matches.

        This is as expensive as ``pairs``. Exact duplicates are counted without enumerating pairs.
        """
        member_counts = self.members.groupBy("representative").agg(
            count("*").alias("n_members")
        )
        both_directions = array(array("id_a", "id_b"), array("id_b", "id_a"))
        edges = self.pairs().select(explode(both_directions).alias("ends"))
        edges = edges.selectExpr("ends[0] as own", "ends[1] as representative")
        duplicate_counts = materialize(member_counts.filter("n_members > 1"))
        weighted_edges = skew_aware_join(
            edges, duplicate_counts, ["representative"], "left"
        )
        totals = (
            duplicate_counts.selectExpr("representative", "n_members - 1 as n")
            .union(weighted_edges.selectExpr("own", "coalesce(n_members, 1)"))
            .groupBy("representative")
            .agg(F.sum("n").alias("n"))
        )
        return lookup_join(self.members, totals, ["representative"], "left").select(
            col("id").alias(self._id_col), coalesce("n", lit(0)).alias("n_links")
        )

    def _merges(self, cells: DataFrame) -> DataFrame:
        """Return an edge from each merged group to the smallest group id it connects to in a cell."""
        threshold = self._threshold

        def find_merges(cell: pa.Table) -> pa.Table:
            tree = _build_signature_tree(cell)
            old_groups = cell["group"].to_numpy()
            matched_indices = [
                index
                for link in tree.links(threshold, merge=True)
                for index in link[:2]
            ]
            merges = {
                old_groups[i]: tree.group[i]
                for i in matched_indices
                if old_groups[i] != tree.group[i]
            }
            return pa.table(
                {"a": np.fromiter(merges, int), "b": np.fromiter(merges.values(), int)}
            )

        return self._per_cell(cells, find_merges, "a long, b long")

    def _per_cell(
        self, cells: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cell_sets = lookup_join(self._sets, cells.select("cell", "id", "group"), ["id"])
        return cell_sets.groupBy("cell").applyInArrow(compare, schema)


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Full texts are compared, and the threshold is inclusive. A text that is null or has no words
    yields an empty set and never matches. Ids must be integers. Duplicate ids are resolved by
    keeping the largest set, and rows with a null id are dropped. Other columns are ignored, and
    empty input produces empty output. Each task holds two tiles of up to about ``tile_weight``
    shingles; this setting does not affect the results.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    max_missing = expr(
        f"size * {(1 - exact_threshold).numerator} div {(1 - exact_threshold).denominator}"
    )

    def with_shingle_set(df: DataFrame, sample_fraction: float) -> DataFrame:
        shingled = df.withColumn("text", shingle_set("text", width, sample_fraction))
        return shingled.select("*", "text.*").drop("text")

    # Sample enough hashes to prove that a typical text has no match, with a much smaller shuffle.
    sampled_sets = materialize(
        with_shingle_set(texts, 1.6 * float(1 - exact_threshold))
    )
    members = materialize(_assign_representatives(sampled_sets))
    candidate_ids = _filter_candidate_sets(sampled_sets, members, max_missing)
    full_sets = with_shingle_set(lookup_join(texts, candidate_ids, ["id"]), 1.0)
    sets = materialize(_keep_largest_set_per_id(full_sets).drop("fingerprint"))
    entries = materialize(_build_tree_entries(sets, max_missing))
    tile_weight = min(
        tile_weight, max(_mean_partition_weight(entries) // 2, _MIN_TILE_WEIGHT)
    )
    return JaccardJoin(
        members.drop("fingerprint"), sets, entries, exact_threshold, tile_weight, id_col
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with the smallest id in each ``jaccard_join`` group, and rows with a null id."""
    groups = jaccard_join(docs, id_col=id_col, **options).groups()
    duplicate_ids = groups.filter(col(id_col) != col("component_id")).select(id_col)
    return lookup_join(docs, duplicate_ids, [id_col], "left_anti").to(docs.schema)


def _keep_largest_set_per_id(sets: DataFrame) -> DataFrame:
    return first_per_key(sets, ["id"], [desc("size"), "fingerprint"])


def _assign_representatives(sampled_sets: DataFrame) -> DataFrame:
    documents = _keep_largest_set_per_id(sampled_sets.drop("shingles"))
    duplicate_groups = (
        documents.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("id").alias("representative"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    return lookup_join(documents, duplicate_groups, ["fingerprint"], "left").withColumn(
        "representative", coalesce("representative", "id")
    )


def _filter_candidate_sets(
    sampled_sets: DataFrame, members: DataFrame, max_missing: Column
) -> DataFrame:
    """Return the ids of representatives not ruled out by having too many unique shingles."""
    duplicate_ids = members.filter("id != representative").select("id")
    unique_counts = (
        sampled_sets.join(broadcast_if_small(duplicate_ids), "id", "left_anti")
        .select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("n_holders"))
        .filter(col("n_holders") == 1)
        .groupBy("id")
        .agg(count("*").alias("n_private"))
    )
    # The unique-shingle count is unreliable for ids with multiple input rows, so keep those ids.
    row_counts = sampled_sets.groupBy("id").agg(count("*").alias("n_rows"))
    return (
        members.filter("id = representative and size > 0")
        .join(row_counts, "id")
        .join(unique_counts, "id", "left")
        .filter((coalesce("n_private", lit(0)) <= max_missing) | (col("n_rows") > 1))
        .select("id")
    )


def _build_tree_entries(sets: DataFrame, max_missing: Column) -> DataFrame:
    """Assign each set to the trees of its prefix. The last prefix shingle determines its main tree.

    Shingles are ranked by floor(log2(document frequency)), then by the smallest id containing them.
    As a result, shingles shared by a group of near-duplicates mostly fall into one class and tree.
    """
    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            floor(log2(count("*"))).cast("byte").alias("level"),
            F.min("id").alias("first"),
        )
        .filter(col("level") > 0)
    )
    most_frequent_first = Window.partitionBy("id").orderBy(desc("level"), desc("first"))
    return (
        lookup_join(postings, shared_shingles, ["shingle"])
        .groupBy("id", "size", "level", "first")
        .count()
        .withColumn("n_rarer", col("size") - F.sum("count").over(most_frequent_first))
        .filter(col("n_rarer") <= max_missing)
        .select(
            xxhash64("level", "first").alias("tree"),
            "id",
            "size",
            # Upper bound on the overlap with any set whose first shared shingle is in this class.
            (col("size") - col("n_rarer")).alias("reach"),
            (col("size") + _SET_WEIGHT).alias("weight"),
            (col("n_rarer") + col("count") > max_missing).alias("is_main"),
        )
    )


def _mean_partition_weight(entries: DataFrame) -> int:
    """Return the mean weight per shuffle partition, counting each set once."""
    total_weight = entries.filter("is_main").agg(F.sum("weight")).first()[0] or 0
    return total_weight // int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _build_linear_cells(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Build cells that pair each tile with its parent, indexing a tree's tiles as a d-ary heap."""
    tree_stats = (
        entries.groupBy("tree")
        .agg(
            ceil(F.sum("weight") / tile_weight).alias("n_tiles"),
            count("*").alias("n_sets"),
        )
        .filter(col("n_sets") > 1)
    )
    tile = _tile_index()
    children = sequence(tile * _TILES_PER_PARENT + 1, (tile + 1) * _TILES_PER_PARENT)
    return (
        lookup_join(entries, tree_stats, ["tree"])
        .withColumn("number", explode(array_append(children, tile)))
        .filter("number < n_tiles")
        .withColumn("cell", xxhash64("tree", "number"))
    )


def _build_exhaustive_cells(
    entries: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Build two-tile cells that cover every pair of sets in a tree that could merge two groups."""
    node_entries = _assign_top_nodes(entries, threshold, tile_weight)
    nodes = node_entries.groupBy("tree", "node", "is_pure").agg(
        F.min("size").alias("min_size"),
        F.max("reach").alias("reach"),
        ceil(F.sum("weight") / tile_weight).alias("n_tiles"),
    )
    other = col("other")
    max_overlap = least("reach", other["reach"])
    min_size_sum = col("min_size") + other["min_size"]
    node_pairs = (
        nodes.join(nodes.select("tree", struct("*").alias("other")), "tree")
        .filter(
            meets_jaccard_threshold(max_overlap, min_size_sum, threshold)
            & ~(col("is_pure") & other["is_pure"])
        )
        .select(
            "node",
            "n_tiles",
            other["node"].alias("partner"),
            other["n_tiles"].alias("n"),
        )
    )
    tile_pair = array(
        xxhash64("node", _tile_index()), xxhash64("partner", "partner_tile")
    )
    return (
        lookup_join(node_entries, node_pairs, ["node"])
        .withColumn("partner_tile", explode(sequence(lit(0), col("n") - 1)))
        .withColumn("cell", xxhash64(sort_array(tile_pair)))
    )


def _assign_top_nodes(
    entries: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Assign a top-level ``node`` to each entry, keeping only trees that contain multiple groups.

    A small tree is a single node. A large tree is bucketed into bands by ``size`` and ``reach``,
    with narrower bands the more tiles it has. Its largest group by weight gets dedicated nodes
    (``is_pure``), which do not need to be compared with each other.
    """
    tree_stats = (
        entries.groupBy("tree", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tree")
        .agg(
            count("*").alias("n_groups"),
            max_by("group", "weight").alias("heaviest"),
            floor(sqrt(F.sum("weight") / (2 * tile_weight))).alias("n_bands"),
        )
        .filter(col("n_groups") > 1)
    )
    band_scale = least("n_bands", lit(_MAX_BANDS)) / -math.log(min(threshold, 0.99))
    bands = (floor(log(column) * band_scale) for column in ("size", "reach"))
    return (
        lookup_join(entries, tree_stats, ["tree"])
        .withColumn("is_pure", expr("n_bands > 0 AND group = heaviest"))
        .withColumn("node", xxhash64("tree", "is_pure", *bands))
    )


def _tile_index() -> Column:
    return pmod(xxhash64("id"), col("n_tiles"))


def _build_signature_tree(cell: pa.Table) -> SignatureTree:
    shingles = cell["shingles"].combine_chunks().flatten().to_numpy()
    return SignatureTree(shingles, cell["size"].to_numpy(), cell["group"].to_numpy())
