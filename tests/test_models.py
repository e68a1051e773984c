"""Tests that evaluate the models on held-out data. The malformed messages are synthetic test data."""

import random
import zlib
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import pytest

from rowtide.models import anomalies, deletion, faults, volume
from rowtide.operators.decode import classify_messages, select_rejected_rows
from rowtide.plans.catalog import with_shared_terms
from rowtide.plans.learning import queries
from rowtide.session import settings
from rowtide.sources.replica import Replica
from rowtide.sources.results import read_result
from tests.support import (
    START,
    as_json,
    to_multiset,
    deliveries,
    make_delivery,
    to_dicts,
    create_df,
    to_mapping,
    record,
    run_sql,
    tags_by_id,
    write_tables,
)

WEEK = volume.WEEK_HOURS


def run_forecast(spark, model_path, hourly_counts):
    arrival_hours = [
        hour for hour, count in enumerate(hourly_counts) for _ in range(count)
    ]
    rows = [
        make_delivery(None, offset, seconds=3600 * hour)
        for offset, hour in enumerate(arrival_hours)
    ]
    return volume.forecast_last_week(
        create_df(spark, "change_topic", rows + rows[-5:]), str(model_path)
    )


def test_forecast_beats_seasonal_mean_baseline_on_sample_topic(spark, medium_tables):
    query = "SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS messages FROM messages GROUP BY ALL"
    counts = to_mapping(
        run_sql(with_shared_terms(query), medium_tables), "hour", "messages"
    )
    first_hour = min(counts)
    span_hours = (max(counts) - min(counts)) // timedelta(hours=1)
    series = [
        counts.get(first_hour + timedelta(hours=hour), 0)
        for hour in range(span_hours + 1)
    ]
    held_out_hours = range(len(series) - WEEK, len(series))
    baseline_mae = fmean(
        abs(series[hour] - fmean(series[hour % WEEK : hour : WEEK]))
        for hour in held_out_hours
    )

    rows = sorted(
        to_dicts(queries.forecast_change_volume(spark, medium_tables)),
        key=lambda row: row["hour_start"],
    )
    assert [row["actual"] for row in rows] == series[-WEEK:]
    assert rows[-1]["hour_start"] == max(counts)
    assert fmean(abs(row["actual"] - row["predicted"]) for row in rows) < baseline_mae


def test_forecast_dampens_outage_outliers_and_ignores_held_out_week(spark, tmp_path):
    typical_week = [1 + hour % 24 // 8 for hour in range(WEEK)]
    training_counts = typical_week * 5
    training_counts[200:210] = [0] * 9 + [60]
    forecast_df = run_forecast(
        spark, tmp_path / "model", training_counts + [0] * (WEEK - 1) + [40]
    )
    means = [fmean(training_counts[hour::WEEK]) for hour in range(WEEK)]
    expected = [
        min(max(count, mean - 0.49), mean + 0.49)
        for count, mean in zip(typical_week, means)
    ]
    assert [
        value
        for _, value in sorted(to_multiset(forecast_df, "hour_start", "predicted"))
    ] == pytest.approx(expected)
    assert to_multiset(forecast_df, "actual") == Counter({(0,): WEEK - 1, (40,): 1})
    assert read_result(spark, str(tmp_path / "model")).count() == WEEK


def test_forecast_stays_near_mean_for_skewed_counts(spark, tmp_path):
    rows = to_dicts(
        run_forecast(
            spark,
            tmp_path / "model",
            [level for level in (10, 10, 40, 10, 20) for _ in range(WEEK)],
        )
    )
    assert fmean(abs(row["actual"] - row["predicted"]) for row in rows) <= 0.5 + abs(
        20 - fmean([10, 10, 40, 10])
    )


@pytest.mark.parametrize(("hours", "rows"), [(2 * WEEK - 1, 0), (2 * WEEK, WEEK)])
def test_forecast_requires_two_weeks_of_data(spark, tmp_path, hours, rows):
    assert run_forecast(spark, tmp_path / "model", [1] * hours).dropna().count() == rows


def is_held_out(contract_id):
    return zlib.crc32(contract_id.encode()) % 5 == 0


def test_deletion_scores_rank_held_out_contracts(spark, medium_tables, tmp_path):
    scored_df = queries.predict_contract_deletion(spark, medium_tables, str(tmp_path))
    query = """
        SELECT contract_id,
               contract_id IN (SELECT contract_id FROM topic_writes WHERE is_deleted AND log_sequence > 5e9) AS deleted
        FROM dump
    """
    labels = to_mapping(
        run_sql(with_shared_terms(query), medium_tables), "contract_id", "deleted"
    )
    assert to_mapping(scored_df, "contract_id", "deleted") == {
        key: labels[key] for key in labels if is_held_out(key)
    }

    positive_scores, negative_scores = (
        [row["score"] for row in to_dicts(scored_df) if row["deleted"] == label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert (
        auc > 0.64
        and 0
        < min(positive_scores + negative_scores)
        <= max(positive_scores + negative_scores)
        < 1
    )
    assert read_result(spark, f"{tmp_path}/deletion/quality").first()[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    payloads = [{"tags": "trial"}, {"tags": "retail", "product_ids": '{"cut'}, {}]
    contracts_df = create_df(
        spark,
        "source_contracts",
        [{"contract_id": f"C{n}", **payloads[n % 3]} for n in range(300)],
    )
    scores = []
    for flip_condition in ("false", "crc32(binary(contract_id)) % 5 = 0"):
        labelled_df = contracts_df.selectExpr(
            "*", f"(tags <=> 'trial') != ({flip_condition}) AS deleted"
        )
        scored_df = deletion.train_and_evaluate(
            labelled_df, f"{tmp_path}/{len(scores)}"
        )
        scores.append(to_mapping(scored_df, "contract_id", "score"))
    assert scores[0] == pytest.approx(scores[1]) and len(
        set(scores[0].values())
    ) <= len(payloads)

    model_df = read_result(spark, f"{tmp_path}/0/model")
    rescored_df = deletion.score_contracts(
        model_df, contracts_df.withColumn("tokens", deletion.payload_tokens())
    )
    assert all(
        (row["score"] > 0.5) == (row["tags"] == "trial")
        for row in to_dicts(rescored_df)
    )


def test_deletion_model_uses_every_predictive_token_in_large_vocabulary(spark):
    training_df = spark.range(40_000).selectExpr(
        "id", "id % 2 = 0 AS deleted", "array(string(id % 2000)) AS tokens"
    )
    scored_rows = to_dicts(
        deletion.score_contracts(
            deletion.fit_deletion_model(training_df), training_df.filter("id < 2000")
        )
    )
    assert len(scored_rows) == 2000 and all(
        row["score"] > 0.6 if row["deleted"] else row["score"] < 0.4
        for row in scored_rows
    )


def test_malformed_payloads_are_scored(spark, hostile_tables):
    scores = [
        row["score"]
        for row in to_dicts(queries.predict_contract_deletion(spark, hostile_tables))
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_messages_with_same_fault_form_one_cluster(spark):
    def make_message(n, **overrides):
        event_type = ["insert", "delete"][n % 2]
        return as_json(
            {**record(event_type, f"C{n}", n, tags='}"{ab' * n**3), **overrides}
        )

    generators = {
        "prose": lambda n: f"relay {'xyz'[n % 3] * n} gave up after {n} tries",
        "other prose": lambda n: f"disk {n} is full",
        "cut": lambda n: make_message(n)[: -n - 1],
        "doubled": lambda n: make_message(n) * 2,
        "trailing": lambda n: f"{make_message(n)} ack {n}",
        "array": lambda n: f"[{make_message(n)}]",
        "quoted": lambda n: make_message(n, log_sequence=str(n)),
        "wrong case": lambda n: make_message(
            n, event_type=["INSERT", " Delete"][n % 2]
        ),
        "unknown type": lambda n: make_message(n, event_type="truncate"),
        "no id": lambda n: make_message(n, contract_id=None),
    }
    fault_by_message = {
        generate(n): fault
        for fault, generate in generators.items()
        for n in range(1, 40)
    }
    rejected_df = select_rejected_rows(
        classify_messages(
            create_df(spark, "change_topic", deliveries(*fault_by_message))
        )
    )
    clusters = defaultdict(set)
    for message, fault_id in to_mapping(
        faults.assign_faults(rejected_df), "message_value", "fault_id"
    ).items():
        clusters[fault_id].add(fault_by_message.pop(message))
    assert not fault_by_message
    assert sorted(map(sorted, clusters.values())) == [
        [fault] for fault in sorted(generators)
    ]


def test_clustering_with_large_buckets_matches_all_pairs_comparison(spark):
    def find_connected_components(edges):
        components = {
            template_id: frozenset([template_id]) for template_id in tokens_by_id
        }
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return set(components.values())

    rng = random.Random(3)
    tokens_by_id = {
        f"{i:03}": {*"ABCDEFGH", *rng.sample("abcdefghijklmnopqrstuvwxyz", 6)}
        for i in range(150)
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(tokens_by_id, 2)
        if len(tokens_by_id[a] & tokens_by_id[b])
        / len(tokens_by_id[a] | tokens_by_id[b])
        >= 0.7
    }
    rows = [
        (template_id, "", sorted(tokens))
        for template_id, tokens in tokens_by_id.items()
    ]
    templates_df = spark.createDataFrame(
        rows, "template_id string, reason string, words array<string>"
    )
    edges = set(to_multiset(faults.link_similar_templates(templates_df, 0.7)))
    assert (
        similar_pairs
        and edges <= similar_pairs
        and find_connected_components(edges) == find_connected_components(similar_pairs)
    )


def test_variants_of_one_fault_are_distributed_across_tasks(
    spark, event_log, as_if_large
):
    words_expr = (
        "array_append(transform(sequence(1, 60), n -> string(-n)), string(id)) AS words"
    )
    templates_df = spark.range(2000, numPartitions=32).selectExpr(
        "md5(string(id)) AS template_id", "'' AS reason", words_expr
    )
    edges = []
    base_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark,
        base_config
        | {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.files.minPartitionNum": "32",
        },
    ):
        tasks = event_log.tasks_of(
            lambda: edges.extend(
                faults.link_similar_templates(templates_df, 0.7).collect()
            )
        )
    assert len({vertex for edge in edges for vertex in edge}) == 2000

    shuffle_reads_by_stage = defaultdict(list)
    for stage, metrics in tasks:
        shuffle_reads_by_stage[stage].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    assert all(
        max(counts) < 0.15 * sum(counts) and max(counts) < 1900
        for counts in shuffle_reads_by_stage.values()
        if sum(counts) > 1900
    )


@pytest.mark.parametrize(
    ("tables", "most_faults"), [("medium_tables", 25), ("hostile_tables", 80)]
)
def test_fault_clusters_cover_every_invalid_message(
    spark, request, tables, most_faults
):
    data_dir = request.getfixturevalue(tables)
    query = "SELECT outcome FROM messages WHERE outcome IN ('malformed', 'bad_event_type', 'null_key')"
    clusters = to_dicts(queries.cluster_rejected_messages(spark, data_dir))
    reason_counts = Counter(
        (cluster["reason"],) for cluster in clusters for _ in range(cluster["messages"])
    )
    assert reason_counts == to_multiset(run_sql(with_shared_terms(query), data_dir))
    assert len(clusters) <= most_faults


def test_mass_delete_is_held_even_when_training_data_contains_one(spark, tmp_path):
    def make_mass_delete(log_sequence):
        return [record("delete", f"C{i}", log_sequence, i) for i in range(1, 40)]

    archive_records = [
        record(["insert", "delete"][i % 2], f"C{i}", i) for i in range(1000)
    ]
    topic_records = [
        record("insert", "C1", 2000),
        record("delete", "gone", 2001),
        record("insert", "loose", server_id=None),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        change_records=[
            {**change, "file_day": START.date()}
            for change in archive_records + make_mass_delete(1500)
        ],
        change_topic=deliveries(
            *topic_records, *[topic_records[1]] * 50, *make_mass_delete(2002)
        ),
    )
    result_df = queries.flag_unusual_transactions(spark, data_dir, f"{tmp_path}/work")
    assert to_mapping(result_df, "log_sequence", "is_unusual") == {
        2000: False,
        2001: False,
        2002: True,
    }
    assert result_df.filter("is_unusual").first()["rarest_measure"] == "deletes"
    assert set(tags_by_id(Replica(spark, f"{tmp_path}/work/replica").current())) == {
        "C1",
        "loose",
    }
    assert read_result(spark, f"{tmp_path}/work/held_changes").count() == 39


def test_flags_all_mass_deletes_and_few_sample_transactions_overall(
    spark, medium_tables
):
    rows = to_dicts(queries.flag_unusual_transactions(spark, medium_tables))
    mass_delete_flags = [row["is_unusual"] for row in rows if row["deletes"] >= 10]
    assert mass_delete_flags and all(mass_delete_flags)
    assert fmean(row["is_unusual"] for row in rows) < 0.01


def test_anomaly_model_without_training_data_flags_nothing(spark):
    records_df = create_df(spark, "change_records", [record("delete", "A")])
    result_df = anomalies.flag_transactions(
        records_df, anomalies.fit_size_model(records_df.limit(0))
    )
    assert to_multiset(result_df, "is_unusual") == Counter([(False,)])
