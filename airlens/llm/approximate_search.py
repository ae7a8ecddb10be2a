"""Approximate inner product search over balanced posting lists (based on SPANN; Chen et al., 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest centroid's list and
replicated to others that are almost as close. A query traverses an in-memory centroid graph and
scans the lists whose centroid distance is within a ratio of the nearest. That ratio is calibrated
to a target recall, so fewer lists are probed on easy data and more on hard data.

Inner product search is reduced to nearest neighbour search by appending one dimension that gives
all vectors the same norm.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, size, xxhash64

from airlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_distances,
    unit,
)
from airlens.llm.vectors import (
    to_matrix,
    get_top_k_hits,
    top_k_indices,
    filter_valid_vectors,
    with_min_score,
)
from airlens.scratch import materialize

# Inner products cannot overflow for vectors below this norm.
_MAX_NORM = 1e150
_HITS_SCHEMA = "query_id long, id long, score double"
_BATCH_ROWS = 512
# Number of lists each query scans first, to set the minimum score for hits from the remaining ones.
_INITIAL_PROBES = 6


@dataclass(frozen=True)
class _Router:
    """Assigns vectors to posting lists and projects queries into the centroid space."""

    graph: CentroidGraph
    width: int
    longest: float
    replicas: int
    boundary_ratio: float

    def lists_of(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and their assigned posting list ids."""
        distances = pairwise_distances(
            _project_to_unit_sphere(vectors, self.width, self.longest),
            self.graph.centroids,
        )
        nearest = np.argpartition(
            distances, min(self.replicas, distances.shape[1]) - 1
        )[:, : self.replicas]
        distances = np.take_along_axis(distances, nearest, axis=1)
        row_idx, col_idx = np.nonzero(
            distances <= self.boundary_ratio * distances.min(axis=1, keepdims=True)
        )
        return row_idx, nearest[row_idx, col_idx]

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        return np.pad(unit(to_matrix(vectors, self.width)), ((0, 0), (0, 1))).astype(
            np.float32
        )


@dataclass(frozen=True)
class PostingIndex:
    """An index created by ``build_index``. Queries must use the same id and vector columns.

    ``postings`` has one row per vector and posting list, with columns ``id``, ``vector``, ``list``
    and ``part`` (the shard within that list).
    """

    postings: DataFrame
    _vectors: DataFrame
    _lists: pa.Table
    _router: _Router
    _id_col: str
    _vector_col: str

    def search(
        self, queries: DataFrame, k: int, ratio: float, *, block_rows: int = 4_096
    ) -> DataFrame:
        """Return each query's approximate top k: ``query_id``, ``rank``, id and exact ``score``.

        ``ratio`` controls which lists are probed (see ``ratio_for_recall``). A query never matches
        its own id, ties are broken by the smaller id, and k hits are returned whenever there are
        enough candidates. To limit skew, a hot list's queries are split into blocks of about
        ``block_rows``.
        """
        queries = materialize(self._usable(queries))
        probes = materialize(self._probes(queries, k, ratio))
        is_initial_probe = col("turn") < _INITIAL_PROBES
        top_hits = None
        for round_probes in (
            probes.filter(is_initial_probe),
            probes.filter(~is_initial_probe),
        ):
            hits = self._scan(
                round_probes,
                with_min_score(queries, top_hits, k, "double"),
                k,
                block_rows,
            )
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            top_hits = materialize(get_top_k_hits(hits.distinct(), k))
        return top_hits.withColumnRenamed("id", self._id_col)

    def ratio_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.95, *, n_trials: int = 256
    ) -> float:
        """Estimate the smallest distance ratio that achieves the target recall@k.

        Ground truth comes from a brute-force search of all vectors for up to ``n_trials`` queries.
        """
        query_sample = (
            self._usable(queries).orderBy(xxhash64("id"), "id").limit(n_trials)
        )
        query_sample = (
            with_min_score(query_sample, None, k, "double").toArrow().sort_by("id")
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_postings(batch, query_sample, k).to_batches()

        ground_truth = get_top_k_hits(
            self._vectors.mapInArrow(brute_force_search, _HITS_SCHEMA), k
        )
        ground_truth = (
            self._vectors.join(broadcast(ground_truth), "id")
            .select("query_id", "vector")
            .toArrow()
        )
        if not len(ground_truth):
            return 1.0
        distances = pairwise_distances(
            self._router.query_points(query_sample["vector"]),
            self._router.graph.centroids,
        )
        ratios = distances / distances.min(axis=1, keepdims=True)
        required_ratios = []
        for hits in ground_truth.to_batches(_BATCH_ROWS):
            query_idx = (
                query_sample["id"].to_numpy().searchsorted(hits["query_id"].to_numpy())
            )
            row_idx, list_ids = self._router.lists_of(hits["vector"])
            required_ratios.append(np.full(len(hits), np.inf))
            np.minimum.at(
                required_ratios[-1], row_idx, ratios[query_idx[row_idx], list_ids]
            )
        return float(
            np.quantile(np.concatenate(required_ratios), recall, method="higher")
        ) * (1 + 1e-5)

    def _usable(self, df: DataFrame) -> DataFrame:
        return filter_valid_vectors(
            df, self._id_col, self._vector_col, _MAX_NORM, keep_zero=False
        )

    def _probes(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return the lists to probe for each query, ranked by centroid distance in ``turn``."""
        router = self._router
        list_sizes = np.zeros(len(router.graph.centroids), np.int64)
        list_sizes[self._lists["list"].to_numpy()] = self._lists[
            "n_postings"
        ].to_numpy()
        # Probe enough lists that even the smallest would yield k vectors besides the query's own.
        min_probes = (
            int(np.cumsum(np.sort(list_sizes)).searchsorted(router.replicas * (k + 1)))
            + 1
        )

        def select_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                points = router.query_points(batch["vector"])
                lists_per_query = [
                    router.graph.search(point, ratio, min_probes) for point in points
                ]
                counts = [len(list_ids) for list_ids in lists_per_query]
                yield pa.record_batch(
                    {
                        "id": np.repeat(batch["id"].to_numpy(), counts),
                        "list": np.concatenate(lists_per_query),
                        "turn": np.concatenate([np.arange(n) for n in counts]),
                    }
                )

        return queries.mapInArrow(select_probes, "id long, list long, turn long")

    def _scan(
        self, probes: DataFrame, queries: DataFrame, k: int, block_rows: int
    ) -> DataFrame:
        """Cogroup each block of a list's queries with each shard of that list and score them."""
        list_stats = probes.sparkSession.createDataFrame(self._lists)
        block_counts = probes.groupBy("list").agg(
            ceil(count("*") / block_rows).alias("n_blocks")
        )
        salt_counts = broadcast(block_counts.join(broadcast(list_stats), "list"))
        salted_queries = (
            queries.join(probes, "id")
            .join(salt_counts, "list")
            .selectExpr(
                "list",
                "explode(sequence(0, n_parts - 1)) as part",
                "pmod(xxhash64(id), n_blocks) as block",
                "id",
                "vector",
                "floor",
            )
        )
        salted_postings = self.postings.join(salt_counts, "list").selectExpr(
            "list",
            "part",
            "explode(sequence(0, n_blocks - 1)) as block",
            "id",
            "vector",
        )

        def search_group(postings: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_postings(postings, query_block, k)

        group_keys = ["list", "part", "block"]
        return (
            salted_postings.groupBy(group_keys)
            .cogroup(salted_queries.groupBy(group_keys))
            .applyInArrow(search_group, _HITS_SCHEMA)
        )


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    list_rows: int = 128,
    max_lists: int = 8_192,
    sample_rows: int = 65_536,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
    part_rows: int = 4_096,
    seed: int = 0,
) -> PostingIndex:
    """Build an index with one posting list per ``list_rows`` vectors, up to ``max_lists`` lists.

    Centroids are fitted on up to ``sample_rows`` vectors, sampled by id hash. Each vector is
    assigned to up to ``replicas`` lists within ``boundary_ratio`` of its nearest centroid distance.
    A list larger than ``part_rows``, such as that of a heavily duplicated vector, is sharded rather
    than truncated.

    Both vector and query rows are dropped if the id is null or the vector is null, zero or has a
    null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored; an empty index returns no hits.
    """
    valid_vectors = materialize(
        filter_valid_vectors(vectors, id_col, vector_col, _MAX_NORM, keep_zero=False)
    )
    n_vectors, dim, max_norm = valid_vectors.agg(
        count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    dim, max_norm, centroids = dim or 1, max_norm or 1.0, np.eye(1, (dim or 1) + 1)
    if n_vectors:
        # Prefilter to about twice the sample size so that each task does not send a full sample.
        sample_key = pmod(xxhash64("id", lit(seed)), lit(n_vectors))
        sample = (
            valid_vectors.filter(sample_key < 2 * sample_rows)
            .orderBy(sample_key, "id")
            .limit(sample_rows)
        )
        points = _project_to_unit_sphere(
            sample.select("vector").toArrow()["vector"], dim, max_norm
        )
        n_lists = min(math.ceil(n_vectors / list_rows), max_lists)
        distinct_points = np.unique(points, axis=0)
        centroids = fit_balanced_centroids(
            distinct_points, n_lists, np.random.default_rng(seed)
        )
    router = _Router(
        CentroidGraph.of(centroids), dim, max_norm, replicas, boundary_ratio
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            row_idx, list_ids = router.lists_of(batch["vector"])
            yield batch.take(row_idx).append_column("list", pa.array(list_ids))

    unassigned = valid_vectors.drop("norm")
    schema = unassigned.withColumn("list", col("id")).schema
    postings = materialize(unassigned.mapInArrow(assign_to_lists, schema))
    n_postings = count("*")
    list_stats = (
        postings.groupBy("list")
        .agg(
            n_postings.alias("n_postings"),
            ceil(n_postings / part_rows).alias("n_parts"),
        )
        .toArrow()
    )
    postings = postings.join(
        broadcast(vectors.sparkSession.createDataFrame(list_stats)), "list"
    )
    postings = postings.selectExpr(
        "list", "pmod(xxhash64(id), n_parts) as part", "id", "vector"
    )
    return PostingIndex(postings, valid_vectors, list_stats, router, id_col, vector_col)


def _project_to_unit_sphere(vectors: pa.Array, dim: int, max_norm: float) -> np.ndarray:
    scaled = to_matrix(vectors, dim) / max_norm
    extra_coordinate = np.sqrt(
        np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
    )
    return np.hstack([scaled, extra_coordinate], dtype=np.float32)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _search_postings(
    postings: pa.Table | pa.RecordBatch, queries: pa.Table, k: int
) -> pa.Table:
    """Return each query's top k postings that meet its minimum score (the ``floor`` column).

    A matrix product selects candidates. Its rounding error depends on the matrix shapes, so the
    candidates are rescored one component at a time to give a pair the same score in every list.
    """
    ids = postings["id"].to_numpy()
    posting_matrix = to_matrix(postings["vector"])
    max_norm = np.linalg.norm(posting_matrix, axis=1).max(initial=0)
    hit_batches = [
        pa.record_batch({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
    ]
    for batch in queries.to_batches(_BATCH_ROWS) if len(ids) else []:
        query_ids = batch["id"].to_numpy()
        query_matrix = to_matrix(batch["vector"], posting_matrix.shape[1])
        min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_matrix @ posting_matrix.T, -np.inf)
        kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        thresholds = np.maximum(
            kth_scores, min_scores
        ) - 1e-11 * max_norm * np.linalg.norm(query_matrix, axis=1)
        query_idx, posting_idx = np.nonzero(
            is_not_self & (approx_scores >= thresholds[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_component, posting_component in zip(
            query_matrix.T.copy(), posting_matrix.T.copy()
        ):
            scores += query_component[query_idx] * posting_component[posting_idx]
        top_idx = top_k_indices(query_idx, ids[posting_idx], scores, k)
        hits = {
            "query_id": query_ids[query_idx[top_idx]],
            "id": ids[posting_idx[top_idx]],
            "score": scores[top_idx],
        }
        hit_batches.append(pa.record_batch(hits))
    return pa.Table.from_batches(hit_batches)
