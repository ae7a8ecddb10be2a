"""Shared helpers for inner product search: input preparation and top-k merging."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import aggregate, col, desc, exists, lit, row_number, sqrt

from airlens.operators.relational import first_per_key


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, max_norm: float, *, keep_zero: bool
) -> DataFrame:
    """Return ``id``, ``vector`` and ``norm``, deduplicated by id, keeping the greatest vector.

    Drops rows with a null id and vectors that are null, have a null or non-finite component, or
    have a norm of at least ``max_norm``. Zero vectors are dropped unless ``keep_zero`` is set.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    valid_df = (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .withColumn("norm", sqrt(squared_norm))
        .filter(col("id").isNotNull() & (col("norm") < max_norm))
        .filter(lit(keep_zero) | exists("vector", lambda x: x != 0))
    )
    return first_per_key(valid_df, ["id"], [desc("vector")])


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of doubles, truncated or zero-padded to ``dim`` (default: longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k hits by score, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    return order[
        np.arange(len(order)) - sorted_query_ids.searchsorted(sorted_query_ids) < k
    ]


def get_top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top k hits per ``query_id`` by ``score`` then ``id``, with a 1-based ``rank``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def with_min_score(
    queries_df: DataFrame, top_k_df: DataFrame | None, k: int, score_type: str
) -> DataFrame:
    """Add each query's current k-th best score as ``floor``; null if it has fewer than k hits."""
    if top_k_df is None:
        return queries_df.withColumn("floor", lit(None).cast(score_type))
    min_scores_df = top_k_df.filter(col("rank") == k).selectExpr(
        "query_id as id", "score as floor"
    )
    return queries_df.join(min_scores_df, "id", "left")
