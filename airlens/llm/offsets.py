"""Prefix sums within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

# Each group is split into 2**12 buckets, so a 10-billion-row group has 2.4 million rows per bucket.
_BUCKET_BITS = 12


def with_offsets(
    df: DataFrame,
    output_col: str,
    group: Column,
    order_key: Column,
    amount: Column,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each non-null ``group``.

    Rows are ordered by the hash of ``order_key``, giving a pseudorandom order that is independent
    of partitioning. The leading hash bits split each group into buckets that are summed separately,
    so the group-level window only processes one total per bucket.
    """
    order_hash = xxhash64(lit(seed), order_key)
    bucketed_df = df.select(
        struct(*(df[f"`{column}`"] for column in df.drop(output_col).columns)).alias(
            "row"
        ),
        group.alias("group"),
        shiftright(order_hash, 64 - _BUCKET_BITS).alias("stretch"),
        order_hash.alias("order"),
        order_key.alias("tie"),
        amount.cast("long").alias("amount"),
    )
    bucket_offsets_df = (
        bucketed_df.groupBy("group", "stretch")
        .agg(F.sum("amount").alias("amount"))
        .select(
            "group",
            "stretch",
            _exclusive_prefix_sum(["group"], ["stretch"]).alias("base"),
        )
    )
    offset_in_bucket = _exclusive_prefix_sum(["group", "stretch"], ["order", "tie"])
    return bucketed_df.join(bucket_offsets_df, ["group", "stretch"]).select(
        "row.*", (col("base") + offset_in_bucket).alias(output_col)
    )


def _exclusive_prefix_sum(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("amount").over(window) - col("amount")
