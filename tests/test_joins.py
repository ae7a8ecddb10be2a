"""Tests for skewed joins, where one hot key holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from airlens.operators.alerts import detect_alerts, rebuild_alerts
from airlens.operators.relational import (
    MAX_BROADCAST_ROWS,
    skew_aware_join,
    salted_join,
)
from airlens.queries.context import get_mart_views


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a ninth are null.

    The `_salt0` column deliberately collides with the salt column name.
    """
    return spark.range(0, 9_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 != 1 THEN id % 700 END AS key",
        "id % 2 AS _salt0",
    )


@pytest.fixture
def side(spark):
    """Return the right side of the join: two rows for most keys and for null, none for the rest."""
    return spark.range(1_000).selectExpr("nullif(id % 500, 499) AS key", "id AS value")


def get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(crowded, side, how):
    salted_df = salted_join(crowded, side, ["key"], how, max_key_rows=400)
    plain_df = crowded.join(side, "key", how)
    assert salted_df.columns == plain_df.columns
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


def test_salting_spreads_identical_hot_or_null_key_rows_without_aqe(
    crowded, side, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "64")
    side = side.filter("value < 500")
    assert get_max_partition_size(salted_join(crowded, side, ["key"], "left")) >= 3_000
    assert (
        get_max_partition_size(
            salted_join(crowded, side, ["key"], "left", max_key_rows=200)
        )
        < 1_000
    )


def test_skew_aware_join_uses_salting_above_broadcast_threshold(spark, side, setting):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 3_000_000, numPartitions=12).selectExpr(
        "id div 3000000 AS key"
    )
    side = side.filter("value < 500")
    joined_df = skew_aware_join(skewed_df, side, ["key"], n_rows=MAX_BROADCAST_ROWS + 1)
    assert get_max_partition_size(joined_df) <= 2_000_000


def test_salted_join_handles_empty_inputs(crowded, side):
    assert salted_join(crowded.limit(0), side, ["key"]).isEmpty()
    assert (
        salted_join(crowded, side.limit(0), ["key"], "left", max_key_rows=400).count()
        == 9_000
    )


def test_alerts_are_unchanged_when_baseline_is_too_large_to_broadcast(spark, awkward):
    views = get_mart_views(spark, awkward)
    shuffle_join_rows = rebuild_alerts(
        views.live, views.baseline, MAX_BROADCAST_ROWS + 1
    ).collect()
    assert shuffle_join_rows
    assert Counter(shuffle_join_rows) == Counter(
        detect_alerts(views.live, views.baseline).collect()
    )
