"""Exact top-k search by integer inner product, with a ball tree per shard.

For a query q, ``q . centre + |q| * radius`` is an upper bound on the score of any vector in a ball.
The search visits nodes best-first and prunes those whose bound is below the current k-th best
score. Shards share that threshold: they are searched in rounds of increasing size, and each round
starts from the k-th best scores of all earlier rounds, so few of its hits need to be shuffled.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from airlens.llm.vectors import (
    to_matrix,
    get_top_k_hits,
    top_k_indices,
    filter_valid_vectors,
    with_min_score,
)
from airlens.scratch import materialize

# Inner products of vectors with norms below this limit fit in 64 bits.
_MAX_NORM = 2.0**31
_NO_MIN_SCORE = np.iinfo(np.int64).min
_ROUND_GROWTH_FACTOR = 8
_LEAF_SIZE = 256


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x), or null if that does not fit a 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top k hits per query as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Components must be integers (see ``quantize``). Ties are broken by the smaller id, and a query
    with fewer than k candidates returns all of them. Shorter vectors are zero-padded. Rows are
    dropped if the id, the vector or any component is null, or if the norm is at least 2**31.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and the
    result is empty if either input is. Each task holds about ``shard_rows`` vectors and
    ``block_rows`` queries at a time.
    """
    vectors, queries = (
        materialize(
            filter_valid_vectors(df, id_col, vector_col, _MAX_NORM, keep_zero=True)
        )
        for df in (vectors, queries)
    )
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    sharded_vectors = vectors.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    blocked_queries = queries.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        collector = Scoreboard(block["floor"].fill_null(_NO_MIN_SCORE).to_numpy(), k)
        if len(shard) and len(block):
            tree = BallTree(shard["id"].to_numpy(), to_matrix(shard["vector"]))
            excluded_ids = query_ids if exclude_own_id else None
            tree.search(to_matrix(block["vector"], tree.width), excluded_ids, collector)
        query_indices, ids, scores = collector.best()
        return pa.table(
            {"query_id": query_ids[query_indices], "id": ids, "score": scores}
        )

    top_hits, first_shard, last_shard = None, 0, 0
    while first_shard < n_shards:
        shards = sharded_vectors.filter(col("shard").between(first_shard, last_shard))
        shards = shards.withColumn("block", _explode_range(0, n_blocks - 1))
        blocks = with_min_score(blocked_queries, top_hits, k, "long").withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, "query_id long, id long, score long"
        )
        top_hits = materialize(
            get_top_k_hits(
                hits if top_hits is None else hits.union(top_hits.drop("rank")), k
            )
        )
        first_shard = last_shard + 1
        last_shard = min(_ROUND_GROWTH_FACTOR * (last_shard + 1), n_shards) - 1
    return top_hits.withColumnRenamed("id", id_col)


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("long"), lit(last).cast("long")))


@dataclass(frozen=True)
class _Ball:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]


class BallTree:
    """A ball tree over integer vectors, split along the axis between two distant pivot points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.width = points.shape[1]
        self._ids, self._points = ids, points
        self._longest = np.linalg.norm(points, axis=1).max()
        self._root = self._build(np.arange(len(ids)))

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        collector: "Scoreboard",
    ) -> int:
        """Pass all top-k candidates to ``collector`` and return the number of scores computed.

        Queries traverse the tree as a batch. Each node is expanded only for the queries whose
        upper bound meets their current minimum score.
        """
        norms = np.linalg.norm(queries, axis=1)
        # Doubles multiply much faster than integers, and are exact below 2**53.
        dtype = np.float64 if norms.max() * self._longest < 2**52 else np.int64
        tiebreaker, n_scored = count(), 0
        all_indices = np.arange(len(queries))
        frontier = [
            (
                -np.inf,
                next(tiebreaker),
                self._root,
                all_indices,
                np.full(len(queries), np.inf),
            )
        ]
        while frontier:
            _, _, ball, active_indices, bounds = heapq.heappop(frontier)
            active_indices = active_indices[bounds >= collector.floor[active_indices]]
            if not len(active_indices):
                continue
            active_queries = queries[active_indices]
            for child in ball.children:
                bounds = (
                    active_queries @ child.centre + norms[active_indices] * child.radius
                )
                heapq.heappush(
                    frontier,
                    (-bounds.max(), next(tiebreaker), child, active_indices, bounds),
                )
            if not ball.children:
                ids = self._ids[ball.members]
                points = self._points[ball.members]
                scores = (active_queries.astype(dtype) @ points.astype(dtype).T).astype(
                    np.int64
                )
                is_allowed = (
                    True
                    if excluded_ids is None
                    else excluded_ids[active_indices, None] != ids
                )
                collector.offer(active_indices, ids, scores, is_allowed)
                n_scored += scores.size
        return n_scored

    def _build(self, members: np.ndarray) -> _Ball:
        points = self._points[members]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(members) > _LEAF_SIZE:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            sorted_members = members[np.argsort(points @ (pivot_a - pivot_b))]
            children = tuple(map(self._build, np.array_split(sorted_members, 2)))
        # Pad the radius so that rounding error cannot push a bound below an actual score.
        return _Ball(members, centre, distances.max() + 1e-9 * self._longest, children)


class Scoreboard:
    """Collects the top-k hits for a block of queries. ``floor`` is each query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floor, self._k = min_scores.copy(), k
        self._top_scores = np.repeat(min_scores[:, None], k, axis=1)
        self._hits = [np.empty((3, 0), np.int64)]
        self._n_hits = 0

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray | bool,
    ) -> None:
        is_candidate = is_allowed & (scores >= self.floor[query_indices, None])
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        query_indices = query_indices[candidate_rows]
        is_candidate = is_candidate[candidate_rows]
        scores = np.where(is_candidate, scores[candidate_rows], _NO_MIN_SCORE)
        merged = np.partition(
            np.hstack([self._top_scores[query_indices], scores]), -self._k, axis=1
        )
        self._top_scores[query_indices], self.floor[query_indices] = (
            merged[:, -self._k :],
            merged[:, -self._k],
        )
        row, column = np.nonzero(
            is_candidate & (scores >= self.floor[query_indices, None])
        )
        self._hits.append(
            np.stack([query_indices[row], ids[column], scores[row, column]])
        )
        self._n_hits += len(row)
        if self._n_hits > 8 * self._top_scores.size:
            self._hits, self._n_hits = [self.best()], self._top_scores.size

    def best(self) -> np.ndarray:
        """Return the top-k hits as an array with three rows: query index, vector id and score."""
        hits = np.hstack(self._hits)
        hits = hits[:, hits[2] >= self.floor[hits[0]]]
        return hits[:, top_k_indices(*hits, self._k)]
