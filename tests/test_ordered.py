"""Tests that sliced scans match a sequential reference scan over all rows of each key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.operators import ordered
from rowtide.session import MIN_ROWS_PER_SLICE, settings
from tests.support import to_multiset, to_dicts, get_executed_plan

SCHEMA = "key string, major long, minor int, value long, weight long"


def make_scans():
    value, weight = F.col("value"), F.col("weight")
    return {
        "previous": ordered.previous(value),
        "following": ordered.following(value),
        "max_before": ordered.max_before(value),
        "sum_before": ordered.sum_before(value),
        "sum_after": ordered.sum_after(weight),
    }


def make_skewed_rows():
    """Generate rows dominated by one hot key, with values sparse enough that some slices contain only nulls."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 20 + ["warm"] * 5 + [f"cold {minor}"]),
            rng.choice([None, *range(-3, 30)]),
            minor,
            rng.randrange(100) if rng.random() < 0.1 else None,
            rng.randrange(5),
        )
        for minor in range(600)
    ]


def reference_scan(rows, keyed):
    expected = []
    for key in {row[0] if keyed else None for row in rows}:
        key_rows = sorted(
            (row for row in rows if key in (None, row[0])),
            key=lambda row: (row[1] is not None, row[1:3]),
        )
        for i, row in enumerate(key_rows):
            values_before = [other[3] for other in key_rows[:i] if other[3] is not None]
            values_after = [
                other[3] for other in key_rows[i + 1 :] if other[3] is not None
            ]
            neighbours = (
                values_before[-1] if values_before else None,
                values_after[0] if values_after else None,
            )
            weight_after = sum(other[4] for other in key_rows[i + 1 :])
            expected.append(
                (
                    *row,
                    *neighbours,
                    max(values_before, default=None),
                    sum(values_before),
                    weight_after,
                )
            )
    return Counter(expected)


@pytest.mark.parametrize("rows_per_slice", [1, 40, 10**9])
@pytest.mark.parametrize("keys", [["key"], []])
def test_results_do_not_depend_on_slice_boundaries(spark, keys, rows_per_slice):
    rows = make_skewed_rows()
    with settings(spark, {MIN_ROWS_PER_SLICE.name: str(rows_per_slice)}):
        scanned_df = ordered.scan_in_order(
            spark.createDataFrame(rows, SCHEMA), keys, ["major", "minor"], make_scans()
        )
        assert to_multiset(scanned_df) == reference_scan(rows, keyed=bool(keys))


def test_tiebreaker_columns_order_rows_within_slice(spark, as_if_large):
    rows = make_skewed_rows()
    scanned_df = ordered.scan_in_order(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["major"],
        make_scans(),
        ties=["minor"],
    )
    assert to_multiset(scanned_df) == reference_scan(rows, keyed=True)


def test_hot_key_is_distributed_across_tasks(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scanned_df = ordered.scan_in_order(
            skewed_df, ["key"], ["id"], {"place": ordered.sum_before(F.lit(1))}
        )
        hot_key_df = scanned_df.withColumn("task", F.spark_partition_id()).filter(
            "key = -1"
        )
        task_stats = to_dicts(
            hot_key_df.groupBy("task").agg(
                F.count("*").alias("rows"), F.expr("every(place * 3 = id) AS ok")
            )
        )
    assert all(task["ok"] for task in task_stats)
    assert sum(task["rows"] for task in task_stats) == 300_000
    assert max(task["rows"] for task in task_stats) < 150_000


def test_plan_stays_small_with_many_shuffle_partitions(spark, as_if_large):
    df = spark.range(200_000).selectExpr("id % 2 AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        scanned_df = ordered.scan_in_order(
            df, ["key"], ["id"], {"previous": ordered.previous(F.col("id"))}
        )
    mismatched_df = scanned_df.filter("NOT (previous <=> id - 2)")
    assert to_multiset(mismatched_df, "id") == Counter([(0,), (1,)])
    assert 20 < get_executed_plan(mismatched_df).count("<= _place") < 40
    assert len(get_executed_plan(mismatched_df)) < 30_000
