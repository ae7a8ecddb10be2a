"""Skew-tolerant detection of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from airlens.operators.relational import target_partition_count
from airlens.scratch import materialize

# Slices are hash-partitioned across tasks, so using several per core balances the load.
_SLICES_PER_CORE = 4


def find_consecutive_runs(
    df: DataFrame, key: str, time: str, tiebreaker: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``state_cols``, per non-null key.

    The output has the key and state columns, ``run_no`` (1-based per key), ``first_time``,
    ``last_time``, ``n_rows`` and ``next_time`` (the start of the next run).

    Rows are range-partitioned into slices of similar size, so a hot key spans many tasks. Runs
    are detected within each slice and then merged across slice boundaries.
    """
    projected_df = df.select(key, time, tiebreaker, struct(*state_cols).alias("state"))
    ordered_df = projected_df.repartitionByRange(
        target_partition_count(projected_df, _SLICES_PER_CORE), key, time, tiebreaker
    )
    sliced_df = ordered_df.withColumn("slice", spark_partition_id())
    slice_window = Window.partitionBy(key, "slice").orderBy(time, tiebreaker)
    state_changed = ~col("state").eqNullSafe(lag("state").over(slice_window))
    # Materialize because range boundaries are sampled and all steps below must see the same ones.
    partial_runs = materialize(
        sliced_df.withColumn("changed", state_changed)
        .withColumn("piece_no", count_if("changed").over(slice_window))
        .groupBy(
            key,
            "slice",
            "piece_no",
            *(col("state")[name].alias(name) for name in state_cols)
        )
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            count("*").alias("n_rows"),
        )
    )

    next_start = lead("first_time").over(
        Window.partitionBy(key, "slice").orderBy("piece_no")
    )
    numbered_runs = partial_runs.join(
        _compute_slice_offsets(partial_runs, key, state_cols), [key, "slice"]
    ).withColumns(
        {
            "run_no": col("runs_before") + col("piece_no"),
            "next_time": coalesce(next_start, "next_slice_time"),
        }
    )
    return numbered_runs.groupBy(key, "run_no", *state_cols).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_rows").alias("n_rows"),
        max_by("next_time", "slice").alias("next_time"),
    )


def _compute_slice_offsets(
    partial_runs: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return, per key and slice, the count of runs ending before it and the next slice's start."""
    slice_stats = partial_runs.groupBy(key, "slice").agg(
        count("*").alias("n_pieces"),
        F.min("first_time").alias("first_time"),
        min_by(struct(*state_cols), "piece_no").alias("first_state"),
        max_by(struct(*state_cols), "piece_no").alias("last_state"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_previous_run = col("first_state").eqNullSafe(
        lag("last_state").over(key_window)
    )
    return slice_stats.withColumn(
        "n_begun", col("n_pieces") - continues_previous_run.cast("int")
    ).select(
        key,
        "slice",
        (F.sum("n_begun").over(key_window) - col("n_pieces")).alias("runs_before"),
        lead("first_time").over(key_window).alias("next_slice_time"),
    )
