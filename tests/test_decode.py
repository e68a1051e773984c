"""Tests for classifying, decoding, tagging and repairing messages. The malformed messages are synthetic."""

import pytest

from rowtide.operators import decode
from rowtide.schema import PAYLOAD_COLUMNS, RECORD_COLUMNS
from tests.support import (
    announcement,
    as_json,
    deliveries,
    to_dicts,
    create_df,
    to_mapping,
    record,
)

INSERT = as_json(record("insert", "C1"))

OUTCOME_CASES = [
    (announcement(("Tags", "longtext", -1)), "skipped"),
    (announcement()[:-5], "skipped"),
    (None, "skipped"),
    ("", "skipped"),
    (" \t\r\n", "skipped"),
    (" null\n", "skipped"),
    ("NULL", "malformed"),
    ("null null", "malformed"),
    ("\f", "malformed"),
    ("this is not JSON", "malformed"),
    ("42", "malformed"),
    ('"ping"', "malformed"),
    ("[]", "malformed"),
    (f"[{INSERT}]", "malformed"),
    (INSERT[:-1], "malformed"),
    (INSERT[:-1] + ', "other": [1', "malformed"),
    (INSERT + INSERT, "malformed"),
    (f"{INSERT},{INSERT}", "malformed"),
    (f"{INSERT},", "malformed"),
    (f'{INSERT}, "more": 1', "malformed"),
    (f"{INSERT} ack 7", "malformed"),
    (f"{INSERT}] and more", "malformed"),
    (f'],"items":[{INSERT}', "malformed"),
    (f'{INSERT},{INSERT}],"items":[{INSERT}', "malformed"),
    (f"\ufeff{INSERT}", "malformed"),
    (INSERT[:-1] + ",}", "malformed"),
    (INSERT[:-1] + ', "other": NaN}', "malformed"),
    (INSERT[:-1] + ', "other": "raw\nbreak"}', "malformed"),
    (INSERT[:-1] + r', "Tags": "\x"}', "malformed"),
    (INSERT[:-1] + ', "domain": 01}', "malformed"),
    (INSERT.replace('"', "'"), "malformed"),
    (as_json(record("insert", "C1", "7")), "malformed"),
    (as_json(record("insert", "C1", "")), "malformed"),
    (as_json(record("insert", "C1", 7.0)), "malformed"),
    (as_json(record("insert", "C1", 2**63)), "malformed"),
    (as_json(record("insert", "C1", 1, 2**31)), "malformed"),
    ("{}", "bad_event_type"),
    (announcement().replace(": ", ":"), "bad_event_type"),
    (" " + announcement(), "bad_event_type"),
    (as_json(record("INSERT", "C1")), "bad_event_type"),
    (as_json(record("truncate", None)), "bad_event_type"),
    (as_json(record("update_before", None)), "null_key"),
    ('{"event_type": "insert", "contract_id": "C1"}', "null_key"),
    (as_json(record("update_before", "C1")), "ignored"),
    (as_json(record("update_after", "C1")), "updated"),
    (as_json(record("delete", "C1")), "deleted"),
    (f"\n {INSERT}\r\n", "inserted"),
    (as_json(record("insert", "")), "inserted"),
    (as_json(record("insert", "C1", 2**63 - 1, None)), "inserted"),
    (
        as_json(record("insert", "C1", product_ids='"{broken'), damage="x", items=[1]),
        "inserted",
    ),
    (r'{"event_type": "i\u006Esert", "Contract\u005fID": "C1"}', "inserted"),
]


def classify_contents(spark, *messages, **options):
    return decode.classify_messages(
        create_df(spark, "change_topic", deliveries(*messages)), **options
    )


@pytest.mark.parametrize("payload", [PAYLOAD_COLUMNS, ()])
def test_classifies_messages_regardless_of_decoded_columns(spark, payload):
    classified_df = classify_contents(
        spark, *(text for text, _ in OUTCOME_CASES), payload=payload
    )
    assert to_mapping(classified_df, "message_value", "outcome") == dict(OUTCOME_CASES)


def test_skips_only_control_messages(spark):
    topic_df = create_df(
        spark, "change_topic", deliveries(*(text for text, _ in OUTCOME_CASES))
    )
    actual = {
        row["message_value"] for row in to_dicts(decode.skip_control_messages(topic_df))
    }
    assert actual == {text for text, outcome in OUTCOME_CASES if outcome != "skipped"}


def test_event_type_filter_handles_json_escapes(spark):
    topic_df = create_df(
        spark,
        "change_topic",
        deliveries(*(text for text, _ in OUTCOME_CASES), record("delete", "insert")),
    )
    actual = {
        row["message_value"]
        for row in to_dicts(decode.decode_changes_of_type(topic_df, "insert"))
    }
    assert actual == {text for text, outcome in OUTCOME_CASES if outcome == "inserted"}


def test_every_field_is_decoded_unchanged(spark):
    payload = ['{"ProductIDs":[]}', None, "\0", "", 'a"\\\n', "\U0001f600", "x" * 10**6]
    change = dict(
        zip(
            RECORD_COLUMNS, [0, 1, 2**40, 3, -5, "insert", " C1", *payload], strict=True
        )
    )
    assert to_dicts(
        decode.select_decoded_records(classify_contents(spark, change)).select(
            *RECORD_COLUMNS
        )
    ) == [change]


def test_identifiers_include_null_and_negative_values(spark):
    records = [
        record("insert", "C1", 7, epoch_seconds=1_700_000_000),
        record("delete", "", None, None, epoch_seconds=-5),
    ]
    tagged_df = decode.tag_changes(create_df(spark, "change_records", records))
    assert [
        tuple(row)
        for row in tagged_df.select("change_key", "process_id", "event_name").collect()
    ] == [
        ("7-1-1700000000-insert-C1", "insert-C1", "insert"),
        ("null-null--5-delete-", "delete-", "delete"),
    ]


def test_only_valid_messages_are_audited_with_identifiers(spark):
    audit_df = decode.build_audit_rows(
        classify_contents(
            spark,
            record("update_before", "C1"),
            record("truncate", "C1"),
            "prose",
            None,
        )
    )
    assert to_mapping(audit_df, "outcome", "process_id") == {
        "ignored": "update_before-C1",
        "bad_event_type": None,
        "malformed": None,
        "skipped": None,
    }


def test_repair_only_normalizes_integers_and_event_types(spark):
    def build_message(raw_sequence):
        return f'{{"sequence": {raw_sequence}, "event_type": " Insert ", "Contract_ID": " c1"}}'

    repairable = {
        '"7"': 7,
        '"-007"': -7,
        "7.000": 7,
        "100.0": 100,
        "9007199254740993.0": 9007199254740993,
        "null": None,
    }
    unrepairable = [
        '"7.0"',
        '"+7"',
        '" 7"',
        '""',
        '"null"',
        "7.5",
        "true",
        "[7]",
        f'"{2**63}"',
    ]
    messages = [
        build_message(raw_sequence) for raw_sequence in [*repairable, *unrepairable]
    ]
    messages += [
        as_json(record("\tinsert", "C1")),
        as_json(record("INSERT", None)),
        build_message(7) + "x",
    ]

    repaired_df = decode.repair_messages(
        decode.select_rejected_rows(classify_contents(spark, *messages))
    )
    records = {
        text: change
        for text, change in to_mapping(repaired_df, "message_value", "record").items()
        if change
    }
    assert repaired_df.count() == len(messages)
    assert {text: change["log_sequence"] for text, change in records.items()} == {
        build_message(raw_sequence): sequence
        for raw_sequence, sequence in repairable.items()
    }
    assert {
        (change["event_type"], change["contract_id"]) for change in records.values()
    } == {("insert", " c1")}
