"""Tests that lookup joins match a plain join and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from rowtide.operators import sketches
from rowtide.operators.joins import (
    MAX_FILTER_LITERALS,
    join_lookup,
    join_sparse,
    build_data_skipping_filter,
)
from rowtide.session import settings
from tests.support import to_multiset, get_executed_plan

NO_BROADCAST_OR_AQE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are duplicates of one row, and another third have a null join key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(9_000, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 600, 2).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, as_if_large, how):
    assert to_multiset(join_lookup(rows, lookup, ["key"], how)) == to_multiset(
        rows.join(lookup, ["key"], how)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "filter_blocks", [4, 1024], ids=["overfull_filter", "roomy_filter"]
)
def test_sparse_join_matches_plain_join(
    rows, lookup, as_if_large, monkeypatch, how, filter_blocks
):
    monkeypatch.setattr(sketches, "_MAX_BROADCAST_BLOCKS", filter_blocks)
    assert to_multiset(join_sparse(rows, lookup, "key", how)) == to_multiset(
        rows.join(lookup, ["key"], how)
    )


def test_sparse_join_avoids_shuffling_unmatched_rows(
    spark, lookup, as_if_large, event_log
):
    text_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '-', part), 256)), '') AS text"
    wide_df = spark.range(10_000).selectExpr("id AS key", text_expr)

    def measure_shuffle_bytes(joined_df):
        tasks = event_log.tasks_of(joined_df.write.format("noop").mode("append").save)
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for _, metrics in tasks
        )

    with settings(spark, NO_BROADCAST_OR_AQE_CONFIG):
        sparse_df = join_sparse(wide_df, lookup, "key", "left")
        baseline_df = join_lookup(wide_df, lookup, ["key"], "left")
        assert 10 * measure_shuffle_bytes(sparse_df) < measure_shuffle_bytes(
            baseline_df
        )


def test_small_lookup_is_broadcast(spark, rows, lookup):
    with settings(spark, NO_BROADCAST_OR_AQE_CONFIG):
        assert "hashpartitioning" not in get_executed_plan(
            join_lookup(rows, lookup, ["key"])
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_join_distributes_hot_key_across_tasks(
    spark, rows, lookup, as_if_large, hot_key
):
    with settings(spark, NO_BROADCAST_OR_AQE_CONFIG):
        joined_df = join_lookup(rows, lookup, ["key"], "left")
        row_counts = to_multiset(joined_df.select("key", F.spark_partition_id()))
        assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert (
        max(
            count
            for (key, _partition_id), count in row_counts.items()
            if key == hot_key
        )
        < 1_500
    )


@pytest.mark.parametrize(
    ("count", "extra"), [(0, 0), (MAX_FILTER_LITERALS, 0), (150, 50)]
)
def test_data_skipping_filter_keeps_all_keys_with_false_positives_only_above_literal_limit(
    spark, count, extra
):
    matched_ids = {
        row["id"]
        for row in spark.range(300)
        .filter(build_data_skipping_filter(spark.range(0, 2 * count, 2), "id"))
        .collect()
    }
    assert (
        matched_ids >= set(range(0, 2 * count, 2)) and len(matched_ids) == count + extra
    )
