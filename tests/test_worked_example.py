"""End-to-end query tests on a small set of contracts, with expected results calculated by hand.

A is updated twice, with a missing update in between. B is deleted and reinserted. C's key changes to C2, then C3.
D has a tombstone newer than its late-arriving insert. N is inserted twice, and E is never modified. The malformed
messages are synthetic test data.
"""

import json
from collections import Counter
from datetime import timedelta

import pytest

from rowtide.plans.catalog import discover_queries
from rowtide.sources.outputs import Quarantine
from rowtide.sources.replica import Replica
from rowtide.sources.results import read_result
from tests.support import (
    START,
    announcement,
    as_json,
    to_multiset,
    make_delivery,
    record,
    write_tables,
)

BILLION = 10**9
T1 = BILLION
T2 = 2 * BILLION
T3 = 3 * BILLION
T4 = 4_600_000_000
DUMPED = 5 * BILLION
MONDAY = START.date() - timedelta(days=5)
TUESDAY = START.date() - timedelta(days=4)


def make_product_ids_json(*product_ids):
    return json.dumps(
        {"ProductIDs": [{"ID": product_id} for product_id in product_ids]}
    )


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def make_state_row(contract_id, tags, log_sequence, is_deleted=False, **extra_columns):
    log_position = {"log_sequence": log_sequence, "event_number": 1}
    return {
        "contract_id": contract_id,
        "tags": tags,
        **log_position,
        "is_deleted": is_deleted,
        **extra_columns,
    }


FLAGS = '{"ContractOperations":{"Pay":"true","Lend":"no"}}'
STATE_ROWS = [
    make_state_row("A", "older", None),
    make_state_row("A", "a0", 10),
    make_state_row("B", "b0", 10),
    make_state_row("C", "c0", 10),
    make_state_row("D", "d0", T1 + 1, is_deleted=True),
    make_state_row("E", "e0", 10, contract_operations=FLAGS),
]
ARCHIVE_ROWS = [
    record("update_before", "A", T1, 1, tags="a0", file_day=MONDAY),
    record("update_after", "A", T1, 2, tags="a1", file_day=MONDAY),
    record("insert", "D", T1, 4, tags="d1", file_day=MONDAY),
    record("delete", "B", T2, 1, tags="b0", file_day=MONDAY),
    record("insert", "N", T2, 1, tags="n1", file_day=MONDAY),
    record("insert", "N", T2, 1, tags="n1", file_day=TUESDAY),
    record("update_before", "C", T3, 1, tags="c0", server_id=2, file_day=TUESDAY),
    record("update_after", "C2", T3, 2, tags="c0", server_id=2, file_day=TUESDAY),
    record("update_before", "C2", T3, 3, tags="c0", server_id=2, file_day=TUESDAY),
    record("update_after", "C3 ", T3, 4, tags="c0", server_id=2, file_day=TUESDAY),
    record("insert", "N", T3, 5, tags="n2", server_id=2, file_day=TUESDAY),
    record(
        "update_before",
        "A",
        T4,
        1,
        tags="a2",
        product_ids=make_product_ids_json("P", "Q"),
        file_day=TUESDAY,
    ),
    record(
        "update_after",
        "A",
        T4,
        2,
        tags="a2",
        product_ids=make_product_ids_json("Q", "R", "R"),
        file_day=TUESDAY,
    ),
    record("insert", "B", T4, 3, tags="b1", file_day=TUESDAY),
    record("truncate", "E", T4 + 5, 1, file_day=TUESDAY),
]
DUMP_ROWS = [
    {"contract_id": key, "tags": tags}
    for key, tags in [("A", "a2"), ("B", "b1"), ("N", "n2"), ("Z", "z0")]
]
RESENT_RECORD = record("update_after", "A", DUMPED + 1, tags="a3")
TOPIC_ROWS = [
    make_delivery(announcement(("Tags", "text", -1), ("Term", "int", 4)), 0),
    make_delivery(RESENT_RECORD, 1),
    make_delivery(
        as_json(record("update_after", "A", DUMPED + 2, tags="a4"), Band="low"), 2
    ),
    make_delivery(RESENT_RECORD, 3),
    make_delivery(RESENT_RECORD, 3),
    make_delivery("prose", 7),
    make_delivery(announcement(("Tags", "varchar", 9), ("Band", "text", -1)), 8),
    make_delivery(record("delete", "B", DUMPED + 3), 20, partition=1),
    make_delivery(record("insert", "Y", DUMPED, tags="in no dump"), 21, partition=1),
]
REQUESTS = [
    ("A", None),
    ("A", T1),
    ("A", 9),
    ("B", T2),
    ("B", T2 - 1),
    ("D", None),
    ("a", None),
    (None, None),
]
COMMITS = [(0, 2, 7), (0, 99, 8), (1, 20, 19)]

# Maps each query to the columns to compare and the full list of expected rows.
EXPECTED = {
    "lookup_contracts": ("contract_id tags", [("A", "a0"), ("B", "b0")]),
    "lookup_as_of": (
        "request_id found tags",
        [
            (i, tags is not None, tags)
            for i, tags in enumerate(
                ["a2", "a1", "older", None, "b0", None, None, None]
            )
        ],
    ),
    "apply_inserts": (
        "contract_id tags effect",
        [(key, f"{key.lower()}0", "unchanged") for key in "ACE"]
        + [("B", "b1", "changed"), ("N", "n2", "created")],
    ),
    "apply_updates": (
        "contract_id effect",
        [(key, "unchanged") for key in "BCE"]
        + [("A", "changed"), ("C2", "created"), ("C3 ", "created")],
    ),
    "apply_deletes": ("contract_id tags", [("A", "a0"), ("C", "c0"), ("E", "e0")]),
    "net_changes": (
        "contract_id action",
        [
            ("A", "update"),
            ("B", "update"),
            ("C2", "insert"),
            ("C3 ", "insert"),
            ("N", "insert"),
        ],
    ),
    "contract_history": (
        "contract_id version_number from_sequence to_sequence is_current tags",
        [
            ("A", 1, T1, T4, False, "a1"),
            ("A", 2, T4, None, True, "a2"),
            ("B", 1, T4, None, True, "b1"),
        ]
        + [
            ("C2", 1, T3, None, True, "c0"),
            ("C3 ", 1, T3, None, True, "c0"),
            ("D", 1, T1, None, True, "d1"),
        ]
        + [("N", 1, T2, T3, False, "n1"), ("N", 2, T3, None, True, "n2")],
    ),
    "table_as_of_position": (
        "as_of_sequence tags",
        [(T2, tags) for tags in ("a1", "c0", "e0", "n1")]
        + [
            (as_of, tags)
            for as_of in (T3, 4 * BILLION)
            for tags in ("a1", "c0", "c0", "c0", "e0", "n2")
        ],
    ),
    "undo_changes": (
        "undo_order log_sequence event_number event_type contract_id undone_sequence undone_event",
        [
            (1, T4 + 6, 1, "delete", "B", T4, 3),
            (2, T4 + 6, 2, "update_before", "A", T4, 2),
        ]
        + [(3, T4 + 6, 3, "update_after", "A", T4, 1)],
    ),
    "daily_table_size": ("", [(MONDAY, 4, 1, 1), (TUESDAY, 7, 3, 0)]),
    "column_change_log": (
        "",
        [
            (T1, 1, "A", "tags", "a0", "a1"),
            (
                T4,
                1,
                "A",
                "product_ids",
                make_product_ids_json("P", "Q"),
                make_product_ids_json("Q", "R", "R"),
            ),
        ]
        + [
            (T3, 1, "C2", "contract_id", "C", "C2"),
            (T3, 3, "C3 ", "contract_id", "C2", "C3 "),
        ],
    ),
    "product_list_changes": (
        "",
        [(T4, 1, "A", "P", "removed"), (T4, 1, "A", "R", "added")],
    ),
    "resolve_key_lineage": (
        "",
        [(T3, 1, "C", "C2", "C3 ", 2), (T3, 3, "C2", "C3 ", "C3 ", 1)],
    ),
    "retire_orphaned_rows": ("contract_id moved_to", [("C", "C2"), ("C2", "C3 ")]),
    "transaction_summary": (
        "",
        [(1, T1, 1, 1, 1, 0, 2, 1, False), (1, T2, 1, 0, 0, 1, 2, 0, True)]
        + [(2, T3, 1, 2, 2, 0, 4, 0, True), (1, T4, 1, 1, 1, 0, 2, 0, True)],
    ),
    "source_failovers": (
        "",
        [(1, 1, T1, T2, 2), (2, 2, T3, T3, 1), (3, 1, T4, T4 + 5, 2)],
    ),
    "before_image_mismatches": (
        "",
        [("A", T4, 1, "update_before", T1, 2, "product_ids,tags")],
    ),
    "lifecycle_violations": ("", [("N", T3, 5, "insert_over_live", T2, 1)]),
    "position_conflicts": ("", [(T2, 1, 2, 2, 3, False)]),
    "suspect_contract_ids": ("", [("C3 ", "C3", False, False, True, 0)]),
    "hot_contracts": (
        "",
        [(1, "N", 3, 0.3, 2), (2, "A", 2, 0.2, 2), (3, "B", 2, 0.2, 2)]
        + [(4, "C2", 1, 0.1, 1), (5, "C3 ", 1, 0.1, 1), (6, "D", 1, 0.1, 1)],
    ),
    "diff_replica_to_source": (
        "",
        [("A", "different", "product_ids"), ("Z", "missing", None)]
        + [(key, "extra", None) for key in ("C", "C2", "C3 ", "E")],
    ),
    "unpack_products_and_services": (
        "",
        [("A", "product", "Q", 1), ("A", "product", "R", 2)],
    ),
    "unpack_operation_flags": (
        "",
        [("E", "Pay", "true", True), ("E", "Lend", "no", None)],
    ),
    "profile_payloads": (
        "null_values json_objects other_values distinct_values",
        [(8, 1, 0, 1), (0, 0, 9, 7), *[(9, 0, 0, 0)] * 5],
    ),
    "bootstrap_and_catch_up": (
        "contract_id tags origin",
        [("A", "a4", "topic"), ("N", "n2", "dump"), ("Z", "z0", "dump")],
    ),
    "replicate_in_arrival_order": (
        "contract_id tags topic_offset",
        [("A", "a3", 3), ("Y", "in no dump", 21)],
    ),
    "arrival_order_drift": ("", [("A", "stale", DUMPED + 2, DUMPED + 1)]),
    "late_and_repeated_writes": ("", [(START.date(), 6, 5, 1, 1)]),
    "offset_gaps": ("", [(0, 4, 6, 3, timestamp_at(3), timestamp_at(7))]),
    "consumer_lag": (
        "next_offset end_offset offsets_behind",
        [(2, 8, 6), (99, 9, 0), (20, None, None)],
    ),
    "schema_changes": (
        "topic_offset column_name change_kind old_type new_length",
        [
            (0, "Tags", "added", None, -1),
            (0, "Term", "added", None, 4),
            (8, "Tags", "altered", "text", 9),
        ]
        + [(8, "Term", "removed", "int", None), (8, "Band", "added", None, -1)],
    ),
    "unknown_fields": ("", [("Band", 1, 1, timestamp_at(2), timestamp_at(2))]),
    "recover_added_columns": ("", [("A", "Band", "low")]),
}

# Outputs that some queries must persist in their work directory: a result table, or a replica with these tombstones.
STORED_RESULTS = {
    "contract_history": "history",
    "table_as_of_position": "restored",
    "undo_changes": "inverse_feed",
}
STORED_TOMBSTONES = {
    "apply_inserts": "D",
    "apply_updates": "D",
    "apply_deletes": "BD",
    "bootstrap_and_catch_up": "B",
}


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("story"),
        replica_state=STATE_ROWS,
        change_records=ARCHIVE_ROWS,
        source_contracts=DUMP_ROWS,
        change_topic=TOPIC_ROWS,
        lookup_requests=[
            {"request_id": request_id, "contract_id": key, "as_of_sequence": as_of}
            for request_id, (key, as_of) in [*enumerate(REQUESTS)] * 2
        ],
        offset_commits=[
            {
                "consumer_group": "replica",
                "topic_partition": partition,
                "next_offset": offset,
                "committed_at": timestamp_at(seconds),
            }
            for partition, offset, seconds in COMMITS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_and_persists_expected_rows(spark, story, tmp_path, name):
    columns = EXPECTED[name][0].split()
    expected = Counter(EXPECTED[name][1])
    work_dir_args = (
        [str(tmp_path)] if name in STORED_RESULTS | STORED_TOMBSTONES else []
    )
    result = discover_queries()[name](spark, story, *work_dir_args).toArrow()
    assert to_multiset(result, *columns) == expected

    if name in STORED_RESULTS:
        assert (
            to_multiset(
                read_result(spark, f"{tmp_path}/{STORED_RESULTS[name]}"), *columns
            )
            == expected
        )
    if name in STORED_TOMBSTONES:
        replica = Replica(spark, f"{tmp_path}/replica")
        assert to_multiset(replica.current(), "contract_id", "tags") == to_multiset(
            result, "contract_id", "tags"
        )
        assert to_multiset(
            replica.read().filter("is_deleted"), "contract_id"
        ) == Counter(zip(STORED_TOMBSTONES[name]))
    if name == "bootstrap_and_catch_up":
        assert list(
            to_multiset(
                Quarantine(spark, f"{tmp_path}/quarantine").read(), "topic_offset"
            )
        ) == [(7,)]
