"""Tests for physical plan properties that affect scalability, such as shuffles, column pruning and pushdown."""

import re

import pytest

from rowtide.jobs.intake import land_messages
from rowtide.operators.apply import get_current_table, to_state
from rowtide.operators.decode import decode_valid_changes
from rowtide.operators.history import contract_history
from rowtide.operators.integrity import before_image_mismatches
from rowtide.operators.lookups import lookup_contracts
from rowtide.plans.catalog import discover_queries
from rowtide.schema import PAYLOAD_COLUMNS
from rowtide.session import settings
from rowtide.sources.tables import TableReader
from tests.support import get_executed_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_replication_parses_once_and_shuffles_once_without_python_udfs(
    spark, small_tables
):
    plan = get_executed_plan(
        get_current_table(
            to_state(
                decode_valid_changes(
                    TableReader(spark, small_tables).read("change_topic")
                )
            )
        )
    )
    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 1 and "partial_max" in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("tag_changes", 0),
        ("route_changes", 0),
        ("rows_to_inserts", 0),
        ("diff_replica_to_source", 1),
        ("net_changes", 1),
        ("arrival_order_drift", 1),
        ("column_change_log", 1),
        ("product_list_changes", 1),
        ("unpack_operation_flags", 1),
    ],
)
def test_number_of_shuffles(spark, small_tables, name, expected):
    assert (
        count_shuffles(get_executed_plan(discover_queries()[name](spark, small_tables)))
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "offset_gaps",
        "consumer_lag",
        "hot_contracts",
        "daily_table_size",
        "lifecycle_violations",
        "tag_changes",
    ],
)
def test_queries_prune_unused_payload_columns(spark, small_tables, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        read_schemas = re.findall(
            r"ReadSchema: (\S+)",
            get_executed_plan(discover_queries()[name](spark, small_tables)),
        )
    assert read_schemas and not re.search(
        "product_ids|message_value", " ".join(read_schemas)
    )


def test_route_changes_pushes_down_filters(spark, small_tables):
    plan = get_executed_plan(discover_queries()["route_changes"](spark, small_tables))
    assert "PushedFilters: [IsNotNull(contract_id), In(event_type" in plan


@pytest.mark.parametrize("operator", [contract_history, before_image_mismatches])
def test_sliced_windows_do_not_recompute_input(
    spark, small_tables, as_if_large, operator
):
    result_df = operator(TableReader(spark, small_tables).read("change_records"))
    assert not any("change_records" in file for file in result_df.inputFiles())


def shuffled(event_log, action, unit):
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for _, metrics in event_log.tasks_of(action)
    )


def test_lookup_too_large_to_broadcast_shuffles_few_unmatched_rows(
    spark, event_log, as_if_large
):
    columns = [
        "string(id) AS contract_id",
        "id AS log_sequence",
        "1 AS event_number",
        "false AS is_deleted",
    ]
    state_df = spark.range(200_000).selectExpr(
        *columns, *(f"'' AS {name}" for name in PAYLOAD_COLUMNS)
    )
    ids_df = state_df.filter("id < 200")
    matched_rows = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_shuffled = shuffled(
            event_log,
            lambda: matched_rows.extend(lookup_contracts(state_df, ids_df).collect()),
            "Records",
        )
    assert len(matched_rows) == 200 and rows_shuffled < 4000


def test_landing_shuffles_message_values_once(spark, event_log, tmp_path):
    payload_expr = "array_join(transform(sequence(1, 100), n -> md5(string(100 * id + n))), '') AS message_value"
    columns = [
        "0L AS topic_partition",
        "id AS topic_offset",
        "timestamp_seconds(id) AS arrived_at",
    ]
    topic_df = spark.range(500).selectExpr(*columns, "'' AS message_key", payload_expr)
    assert (
        shuffled(
            event_log, lambda: land_messages(topic_df, f"{tmp_path}/landing"), "Bytes"
        )
        < 1.2 * 500 * 3200
    )
