"""Relational helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from airlens.functions.times import utc_day
from airlens.scratch import materialize
from airlens.standards import POLLUTANTS

# Maximum number of key or limit rows to broadcast, amounting to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum total size of the string and binary values in a broadcast.
MAX_BROADCAST_BYTES = 32 << 20
# Approximate maximum number of rows per key that a single task handles in a shuffle join.
MAX_KEY_ROWS = 1_000_000
# Expected number of sampled rows for a key of that size during hot key detection.
_SIGHTINGS = 200
# Maximum number of keys to salt. Any other key holds less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Readings compress so well that tasks sized by shuffle bytes would be too large to sort in memory.
ROWS_PER_TASK = 250_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys are treated as equal.

    Spark also applies the limit map-side, so even a hot key shuffles at most one row per map
    task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def top_n(rows: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top n rows with a leading 1-based ``position``, computed after the limit."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner and all left joins."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame,
    n_rows: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if the row count and text size are within the thresholds.

    Both are computed unless the caller guarantees at most ``n_rows`` narrow rows. Hinting up front
    avoids shuffling the other side of the join. Larger inputs get a sort-merge hint, so adaptive
    query execution can split their skewed partitions.
    """
    return (
        broadcast(rows)
        if _is_broadcastable(rows, n_rows, max_rows, max_bytes)
        else rows.hint("merge")
    )


def fits_broadcast(rows: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether ``broadcast_if_small`` would broadcast the rows."""
    return _is_broadcastable(rows, n_rows, MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES)


class DaySplitJoinSide(NamedTuple):
    """A join side of narrow rows, with a predicate matching the days that are not broadcast."""

    rows: DataFrame
    is_dense: Column | None

    def join_to(
        self, rows: DataFrame, key: Sequence[str], how: str, null_safe: bool = False
    ) -> DataFrame:
        """Run an inner or any left join on a key that includes the time. May scan rows twice."""

        def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
            if null_safe:
                return join_null_safe(left, right, key, how)
            return left.join(right, list(key), how)

        right_df, is_dense = self
        if is_dense is None:
            return join_on_key(rows, broadcast(right_df))
        sparse_df = join_on_key(
            rows.filter(~is_dense), broadcast(right_df.filter(~is_dense))
        )
        dense_df = join_on_key(
            rows.filter(is_dense), right_df.filter(is_dense).hint("merge")
        )
        return sparse_df.unionByName(dense_df)


def split_by_day(
    df: DataFrame, time: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DaySplitJoinSide:
    """Split a join side by daily row count, so a few dense days do not force a full shuffle.

    The smallest days are broadcast, up to ``max_rows`` in total. Only the remaining days are
    shuffled, on both sides of the join. The driver collects just one row per day.
    """
    day = col(time) if dict(df.dtypes)[time] == "date" else utc_day(time)
    day_counts = sorted(
        df.groupBy(day.alias("day")).count().collect(), key=lambda row: row["count"]
    )
    running_totals = accumulate(row["count"] for row in day_counts)
    dense_days = {
        row.day for row, total in zip(day_counts, running_totals) if total > max_rows
    }
    is_dense = when(day.isNull(), None in dense_days).otherwise(
        day.isin(dense_days - {None})
    )
    return DaySplitJoinSide(df, is_dense if dense_days else None)


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    n_rows: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if ``broadcast_if_small`` would do so. Otherwise hot keys are salted.
    """
    if fits_broadcast(lookup_df, n_rows):
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(rows, lookup_df, key, how)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``skew_aware_join`` to a narrow aggregate, materialized to avoid recomputing it."""
    return skew_aware_join(rows, materialize(lookup_df), key, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_key_rows: int = MAX_KEY_ROWS,
    in_key_order: bool = False,
) -> DataFrame:
    """Run an inner or any left sort-merge join, salting hot keys to spread them across tasks.

    A key gets one salt per ``max_key_rows`` rows, and its ``lookup_df`` rows are replicated for
    each salt. Salts derive from the partition id, so even identical rows can be spread out. Unlike
    AQE skew handling, this needs no configuration and works regardless of downstream operations.

    Row counts per key are estimated from a sample, which affects the plan but never the result.
    Streaming input has no counts to estimate and is joined without salting.

    ``in_key_order`` sorts the rows before the shuffle, which greatly improves compression when
    rows with the same key are similar.
    """
    existing_columns = {name.lower() for name in (*rows.columns, *lookup_df.columns)}
    salt_col = next(
        name for n in count() if (name := f"_salt{n}") not in existing_columns
    )
    hot_keys = (
        None
        if rows.isStreaming
        else materialize(_find_hot_keys(rows, key, salt_col, max_key_rows))
    )
    if hot_keys is None or (not in_key_order and hot_keys.isEmpty()):
        return rows.join(lookup_df.hint("merge"), list(key), how)
    hot_keys, n_salts = broadcast_if_small(hot_keys), coalesce(salt_col, lit(1))
    rows, lookup_df = (
        join_null_safe(df, hot_keys, key, "left") for df in (rows, lookup_df)
    )
    if in_key_order:
        # Spark eliminates a sort before a join unless a step such as salting separates them.
        rows = rows.sortWithinPartitions(*key)
    salted_df = rows.withColumn(salt_col, spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, salt_col], how).drop(
        salt_col
    )


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], name: str, max_key_rows: int
) -> DataFrame:
    """Return the keys that need more than one salt, with the salt count in column ``name``."""
    sample_fraction = min(_SIGHTINGS / max_key_rows, 1.0)
    return (
        rows.select(*key)
        .sample(sample_fraction, seed=0)
        .groupBy(*key)
        .agg(ceil(F.count("*") / (sample_fraction * max_key_rows)).alias(name))
        .filter(col(name) > 1)
        .orderBy(desc(name))
        .limit(_MAX_HOT_KEYS)
    )


def _is_broadcastable(
    rows: DataFrame, n_rows: int | None, max_rows: int, max_bytes: int
) -> bool:
    text_bytes = []
    if n_rows is None:
        text_columns = [
            f"`{name}`" for name, dtype in rows.dtypes if dtype in ("string", "binary")
        ]
        size_aggs = (F.sum(octet_length(name)) for name in text_columns)
        n_rows, *text_bytes = rows.agg(F.count("*"), *size_aggs).first()
    return n_rows <= max_rows and sum(filter(None, text_bytes)) <= max_bytes


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_pollutants(
    rows: DataFrame,
    keep: Sequence[str],
    pollutants: Iterable[str] = POLLUTANTS,
    prefix: str = "",
) -> DataFrame:
    """Unpivot the pollutant columns into ``pollutant`` and ``value`` rows, keeping nulls."""
    wide_df = rows.select(
        *keep, *(col(prefix + name).alias(name) for name in pollutants)
    )
    return wide_df.unpivot(list(keep), None, "pollutant", "value")


def explode_pollutants(
    rows: DataFrame,
    keep: Sequence[Column | str],
    build_fields: Callable[[str], Mapping[str, Column]],
    pollutants: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """Explode each row into one row per ``pollutant``, with the columns from ``build_fields``.

    Unlike an unpivot, this preserves Spark's partitioning information.
    """
    structs = [
        struct(
            lit(pollutant).alias("pollutant"), *alias_columns(build_fields(pollutant))
        )
        for pollutant in pollutants
    ]
    return rows.select(*keep, inline(array(*structs)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def filter_by_station(rows: DataFrame, station_id: int | None) -> DataFrame:
    """Filter to one station, or to all rows with a non-null station id if none is given."""
    station_col = col("station_id")
    return rows.filter(
        station_col.isNotNull() if station_id is None else station_col == station_id
    )


def target_partition_count(df: DataFrame, partitions_per_core: int = 1) -> int:
    """Return a partition count that scales with the input and is enough to use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(df.rdd.getNumPartitions(), partitions_per_core * n_cores)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def range_partition(
    rows: DataFrame, order: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Range-partition by ``order``, bounding task size if an approximate row count is given."""
    if n_rows is None or n_rows <= ROWS_PER_TASK:
        return rows.repartitionByRange(*order)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(n_rows // ROWS_PER_TASK + 1, n_cores), *order)


def with_running_total(
    rows: DataFrame, name: str, amount: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global running total of ``amount`` in the given order, including the current row.

    Rows are range-partitioned and summed per partition, so only the partition totals go through a
    single task. The input is scanned twice and should already be materialized.
    """
    ordered_df = rows.repartitionByRange(*order)
    # Materialize because range boundaries are sampled and both steps below must see the same ones.
    partitioned_df = materialize(ordered_df.withColumn("_slice", spark_partition_id()))
    partition_totals = partitioned_df.groupBy("_slice").agg(
        F.sum(amount).alias("total")
    )
    offset = F.sum("total").over(Window.orderBy("_slice")) - col("total")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            broadcast(partition_totals.select("_slice", offset.alias("_earlier"))),
            "_slice",
        )
        .withColumn(name, col("_earlier") + F.sum(amount).over(running_window))
        .drop("_slice", "_earlier")
    )
