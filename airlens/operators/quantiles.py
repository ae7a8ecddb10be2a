"""Skew-tolerant exact grouped quantiles that never collect a large group in a single task."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    percentile,
    percentile_approx,
    sort_array,
    when,
)

from airlens.operators.relational import join_null_safe, broadcast_if_small
from airlens.scratch import materialize

# Maximum number of rows per partition key value that a task sorts in memory.
MAX_SORTED_ROWS = 200_000


class PartitionStats(NamedTuple):
    """Row counts per logical partition: a set of whole groups sharing part of the group key."""

    key: Sequence[str]
    sizes: DataFrame
    largest: int


def compute_partition_stats(
    df: DataFrame, partition_key: Sequence[str]
) -> PartitionStats:
    """Eagerly count the rows per partition, once. Reads only the key and shuffles only counts."""
    sizes = materialize(df.groupBy(*partition_key).agg(count("*").alias("size")))
    return PartitionStats(
        partition_key, sizes, sizes.agg(F.max("size")).first()[0] or 0
    )


def exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    quantile: float,
    partition_stats: PartitionStats | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute each column's linearly interpolated quantile, ignoring nulls, and ``n_rows`` per key.

    ``partition_stats`` defines the logical partitions, which default to the groups themselves. Each
    small partition is sorted in a single task. Large partitions stay distributed and take two
    passes, the second of which keeps only the values near the quantile. A ``deduplicate`` step that
    operates within partitions needs no additional shuffle for the small ones.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must lie between 0 and 1")
    partition_stats = partition_stats or compute_partition_stats(df, key)

    def compute_small_quantiles(small_df: DataFrame) -> DataFrame:
        # Sorting by partition key first makes the shuffle data compress much better.
        repartitioned = small_df.sortWithinPartitions(*partition_stats.key).repartition(
            *partition_stats.key
        )
        return _quantiles_by_sorting(deduplicate(repartitioned), key, columns, quantile)

    if partition_stats.largest <= max_sorted_rows:
        return compute_small_quantiles(df)
    oversized_keys = partition_stats.sizes.filter(col("size") > max_sorted_rows).select(
        *partition_stats.key
    )
    hot_keys = broadcast_if_small(materialize(oversized_keys))
    large_df = deduplicate(
        join_null_safe(df, hot_keys, partition_stats.key, "left_semi")
    ).select(*key, *columns)
    # With this accuracy, the sketch and the bracket each hold about sqrt(group size) values.
    accuracy = max(100, 2 * math.isqrt(partition_stats.largest))
    return compute_small_quantiles(
        join_null_safe(df, hot_keys, partition_stats.key, "left_anti")
    ).unionByName(
        _quantiles_by_bracketing(
            materialize(large_df), key, columns, quantile, accuracy
        )
    )


def _quantiles_by_sorting(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], quantile: float
) -> DataFrame:
    def interpolate_quantile(name: str) -> Column:
        position = f"(size(`{name}`) - 1) * {quantile}D"
        lower, upper = (
            f"get(`{name}`, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")

    sorted_values = df.groupBy(*key).agg(
        *(sort_array(collect_list(name)).alias(name) for name in columns),
        count("*").alias("n_rows"),
    )
    return sorted_values.withColumns(
        {name: interpolate_quantile(name) for name in columns}
    )


def _quantiles_by_bracketing(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    quantile: float,
    accuracy: int,
) -> DataFrame:
    """Compute quantiles after clamping each group to a narrow bracket that contains its quantile.

    Clamping preserves the sort order and the values inside the bracket, so the result stays exact.
    It leaves few distinct values, which limits memory use because Spark's percentile stores only
    a count per distinct value.
    """
    # The sketch's rank error is at most n / accuracy. For n > accuracy, a margin of three times
    # that also covers both values between which the quantile is interpolated.
    margin = 3 / accuracy
    quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]

    def estimate_bracket(name: str) -> Column:
        return when(
            count(name) > accuracy, percentile_approx(name, quantile_bounds, accuracy)
        )

    def clamp_to_bracket(name: str) -> Column:
        low, high = (col(f"bracket_{name}")[i] for i in (0, 1))
        return when(col(name).isNotNull(), least(greatest(name, low), high))

    brackets = df.groupBy(*key).agg(
        *(estimate_bracket(name).alias(f"bracket_{name}") for name in columns)
    )
    with_brackets = join_null_safe(
        df, broadcast_if_small(materialize(brackets)), key, "inner"
    )
    return with_brackets.groupBy(*key).agg(
        *(percentile(clamp_to_bracket(name), quantile).alias(name) for name in columns),
        count("*").alias("n_rows"),
    )
