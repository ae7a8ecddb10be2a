"""Change data capture: diff two versions of a keyed table and apply the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from airlens.functions.labels import first_match
from airlens.operators.relational import (
    join_null_safe,
    broadcast_if_small,
    split_by_day,
)


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each changed key with its ``action`` and new values, using null-safe comparison.

    The action is insert, update or delete. Value columns are null for deletes.
    """
    value_cols = [name for name in old_df.columns if name not in key]

    def pack_structs(df: DataFrame, version: str) -> DataFrame:
        return df.select(struct(*key).alias("key"), struct(*value_cols).alias(version))

    before, after = col("before"), col("after")
    action = first_match(
        [(before.isNull(), "insert"), (after.isNull(), "delete")], "update"
    )
    joined_df = pack_structs(old_df, "before").join(
        pack_structs(new_df, "after"), "key", "full"
    )
    changed_df = joined_df.filter(~before.eqNullSafe(after))
    return changed_df.select(action.alias("action"), "key.*", "after.*")


def apply_changes(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], time: str | None = None
) -> DataFrame:
    """Apply the upserts and deletes from ``diff_rows``. ``changes`` is read more than once.

    If ``time`` names the key's time column, only rows from days with many changes are shuffled.
    """
    changed_keys_df = changes.select(*key)
    if time is None:
        unchanged_df = join_null_safe(
            rows, broadcast_if_small(changed_keys_df), key, "left_anti"
        )
    else:
        unchanged_df = split_by_day(changed_keys_df, time).join_to(
            rows, key, "left_anti", null_safe=True
        )
    return unchanged_df.unionByName(
        changes.filter(col("action") != "delete").drop("action")
    )
