"""Tests that approximate queries stay within their error bounds compared with exact results."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowtide.operators import sketches, traffic
from rowtide.plans.catalog import with_shared_terms
from rowtide.plans.monitoring.queries import (
    approx_changed_contracts,
    approx_lag_quantiles,
)
from rowtide.plans.replica.queries import approx_membership_filter
from rowtide.plans.streams.queries import approx_hot_contracts
from rowtide.scratch import write_new_table
from rowtide.streaming.hot_keys import HotContracts
from tests.support import (
    StreamInputDir,
    to_multiset,
    deliveries,
    to_dicts,
    drop_last_checkpoint_commit,
    to_mapping,
    record,
    run_sql,
)


@pytest.fixture(params=["medium_tables", "hostile_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    return list(to_multiset(run_sql(with_shared_terms(query), data_dir)).elements())


def test_changed_contract_counts_are_within_error_bounds(spark, tables):
    writes = run_exact_query(
        "SELECT arrival_day, contract_id FROM topic_writes", tables
    )
    first_day = min(day for day, _ in writes)
    ids_by_period = defaultdict(set)
    for day, key in writes:
        for period in (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", first_day),
        ):
            ids_by_period[period].add(key)
    estimates = {
        (grain, start): count
        for grain, start, count in to_multiset(approx_changed_contracts(spark, tables))
    }
    assert estimates == pytest.approx(
        {period: len(ids) for period, ids in ids_by_period.items()}, rel=0.03
    )


def test_daily_sketch_stays_small_and_accurate_for_a_million_ids(spark):
    changes_df = spark.range(10**6).selectExpr(
        "string(id) AS contract_id",
        "'insert' AS event_type",
        "timestamp_seconds(0) AS arrived_at",
    )
    sketches_df = sketches.build_daily_id_sketches(changes_df)
    assert len(sketches_df.first()["sketch"]) < 20_000
    assert sketches.estimate_changed_contracts(sketches_df).first()[
        "contracts"
    ] == pytest.approx(10**6, rel=0.03)


def assert_quantiles(row, lags):
    assert (row["messages"], row["max_ms"]) == (len(lags), lags[-1])
    for name, quantile in traffic.LAG_QUANTILES.items():
        ranks = range(
            bisect.bisect_left(lags, row[name]) + 1,
            bisect.bisect_right(lags, row[name]) + 1,
        )
        assert (
            min(abs(rank - quantile * len(lags)) for rank in ranks)
            <= 0.0005 * len(lags) + 1
        )


def test_lag_quantiles_are_within_error_bounds(spark, tables):
    query = """
        SELECT DISTINCT ON (topic_partition, topic_offset) arrival_day, epoch_ms(arrived_at) - 1000 * epoch_seconds
        FROM topic_valid WHERE server_id IS NOT NULL AND epoch_seconds BETWEEN 1 AND 2147483647
    """
    lags_by_day = defaultdict(list)
    for day, lag in sorted(run_exact_query(query, tables)):
        lags_by_day[day].append(lag)
    rows = to_dicts(approx_lag_quantiles(spark, tables))
    assert sorted(row["arrival_day"] for row in rows) == list(lags_by_day)
    for row in rows:
        assert_quantiles(row, lags_by_day[row["arrival_day"]])


def test_lag_quantiles_are_within_error_bounds_on_high_volume_day(spark):
    changes_df = spark.range(1, 300_001).selectExpr(
        "id AS topic_offset",
        "0 AS topic_partition",
        "1 AS server_id",
        "id AS epoch_seconds",
        "timestamp_seconds(300000) AS arrived_at",
    )
    assert_quantiles(
        traffic.compute_lag_quantiles(changes_df).first(), range(0, 300_000_000, 1000)
    )


def test_membership_filter_has_no_false_negatives(spark, tables):
    live_ids = {
        key
        for (key,) in run_exact_query(
            "SELECT contract_id FROM stored_newest WHERE NOT is_deleted", tables
        )
    }
    lookup_ids = {
        key
        for (key,) in run_exact_query("SELECT contract_id FROM lookup_requests", tables)
    } - {None}
    maybe_present = to_mapping(
        approx_membership_filter(spark, tables), "contract_id", "maybe_present"
    )
    assert set(maybe_present) == lookup_ids
    assert all(maybe_present[key] for key in lookup_ids & live_ids)
    assert (
        sum(maybe_present[key] for key in lookup_ids - live_ids)
        <= 0.01 * len(lookup_ids - live_ids) + 1
    )


def test_membership_filter_is_small_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(400_000).selectExpr(
        "string(id) AS contract_id", "id < 200000 AS is_live"
    )
    bloom_df = write_new_table(
        sketches.build_membership_filter(ids_df.filter("is_live")),
        str(tmp_path / "filter"),
    )
    positives_df = (
        sketches.probe_membership_filter(bloom_df, ids_df)
        .filter("maybe_present")
        .join(ids_df, "contract_id")
    )
    counts = to_mapping(positives_df.groupBy("is_live").count(), "is_live", "count")
    assert counts[True] == 200_000 and counts[False] < 0.004 * 200_000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 2.6 * 200_000
    )


def assert_hot_contracts(df, exact_counts, share):
    total = exact_counts.total()
    estimates = to_mapping(df, "contract_id", "estimated_load")
    assert set(to_multiset(df, "total_load")) == {(total,)}
    assert {
        key for key, count in exact_counts.items() if count >= share * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.75 * share * total
        assert abs(estimate - exact_counts[key]) <= share * total / 4


def test_hot_contract_estimates_are_within_error_bounds(spark, tables):
    exact_counts = Counter(
        key for (key,) in run_exact_query("SELECT contract_id FROM topic_valid", tables)
    )
    assert_hot_contracts(approx_hot_contracts(spark, tables), exact_counts, share=0.002)


def test_hot_key_summary_stays_bounded_and_recovers_from_crash(spark, tmp_path):
    rng = random.Random(5)
    batches = [
        [f"brief {batch_id} {rng.randrange(70)}" for _ in range(400)] + ["steady"] * 45
        for batch_id in range(4)
    ]
    batches[0] += ["early"] * 250
    tracker = HotContracts(spark, f"{tmp_path}/hot", share=0.08)
    input_dir = StreamInputDir(spark, tmp_path / "topic")
    for keys in [*batches, []]:
        input_dir.put(deliveries(*(record("insert", key) for key in keys)))
        tracker.follow(input_dir.stream(), f"{tmp_path}/checkpoint").awaitTermination()
        drop_last_checkpoint_commit(f"{tmp_path}/checkpoint")
        assert tracker.summaries.latest().count() <= tracker.counters + 1
    assert_hot_contracts(tracker.read(), Counter(sum(batches, [])), share=0.08)
    assert set(to_multiset(tracker.read(), "contract_id")) == {("early",), ("steady",)}
