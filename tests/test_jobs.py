"""Tests for batch job outputs and idempotency. The malformed messages are synthetic test data."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from rowtide.jobs import consumers, intake, maintenance, verification
from rowtide.jobs.replication import (
    InvalidChangeError,
    Replicator,
    replicate_files,
    split_by_day,
)
from rowtide.operators.apply import (
    DumpPosition,
    get_current_table,
    to_state,
    union_changes,
)
from rowtide.operators.decode import classify_messages, decode_valid_changes
from rowtide.plans.intake import queries as intake_queries
from rowtide.plans.verification.queries import bucket_checksums
from rowtide.schema import MESSAGE_ID_COLUMNS, RECORD_COLUMNS
from rowtide.sources.feed import Feed
from rowtide.sources.outputs import AuditTable, Quarantine
from rowtide.sources.replica import Replica
from rowtide.sources.results import read_result
from rowtide.sources.tables import TableReader
from tests.support import (
    announcement,
    as_json,
    to_multiset,
    deliveries,
    make_delivery,
    to_dicts,
    create_df,
    to_mapping,
    record,
    tags_by_id,
)


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(spark, str(tmp_path / "replica"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def lines(tmp_path):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        "\n".join(
            [announcement(), as_json(record("insert", "A", tags="x")), "", "prose"]
        )
    )
    (input_dir / "b.txt").write_text(as_json(record("delete", "B")))
    return str(input_dir)


def test_strict_file_replication_fails_before_writing(spark, lines, replica):
    with pytest.raises(InvalidChangeError, match="malformed.*prose"):
        replicate_files(spark, lines, replica.path)
    assert replica.is_new()


def test_file_replication_with_quarantine_is_idempotent(
    spark, lines, replica, quarantine
):
    for _ in range(2):
        replicate_files(spark, lines, replica.path, "quarantine", quarantine.path)
        assert to_mapping(replica.read(), "contract_id", "is_deleted") == {
            "A": False,
            "B": True,
        }
        assert to_mapping(quarantine.read(), "message_value", "reason") == {
            "prose": "malformed"
        }


def test_duplicate_invalid_lines_are_counted_per_file(
    spark, lines, replica, quarantine
):
    Path(lines, "c.txt").write_text("prose\n" * 50)
    for _ in range(2):
        replicate_files(spark, lines, replica.path, "quarantine", quarantine.path)
    copies_by_file = to_mapping(quarantine.read(), "source_file", "copies")
    assert {Path(file).name: count for file, count in copies_by_file.items()} == {
        "a.txt": 1,
        "c.txt": 50,
    }


def test_task_retries_do_not_change_output(
    spark, hostile_tables, tmp_path, replica, quarantine
):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    topic_df = TableReader(spark, hostile_tables).read("change_topic")
    audit = AuditTable(spark, f"{tmp_path}/audit")
    flaky_df = topic_df.repartition(3).mapInArrow(
        fail_first_attempt_after_last_batch, topic_df.schema
    )
    Replicator(replica, "quarantine", quarantine, audit).process(
        classify_messages(flaky_df)
    )
    assert to_multiset(replica.current()) == to_multiset(
        get_current_table(to_state(decode_valid_changes(topic_df)))
    )
    assert to_multiset(audit.read(), *MESSAGE_ID_COLUMNS) == to_multiset(
        topic_df, *MESSAGE_ID_COLUMNS
    )


@pytest.mark.parametrize("on_error", ["quarantine", "ignore"])
def test_invalid_messages_cannot_be_dropped_silently(replica, on_error):
    with pytest.raises(ValueError, match=on_error):
        Replicator(replica, on_error)


def test_validation_splits_archive_into_valid_and_rejected_records(
    spark, hostile_tables, tmp_path
):
    archive_df = TableReader(spark, hostile_tables).read("change_records")
    valid_df = intake.validate_records(archive_df, str(tmp_path / "rejected"))
    rejected_df = read_result(spark, str(tmp_path / "rejected"))
    assert to_multiset(valid_df) + to_multiset(
        rejected_df.drop("reason")
    ) == to_multiset(archive_df)
    assert set(to_multiset(rejected_df, "reason")) == {
        ("bad_event_type",),
        ("null_key",),
    }


def test_strict_validation_error_includes_invalid_record(spark):
    records_df = create_df(
        spark,
        "change_records",
        [record("insert", "A"), record("update_before", None, 902)],
    )
    with pytest.raises(InvalidChangeError, match="null_key.*902"):
        intake.validate_records(records_df)
    assert intake.validate_records(records_df.filter("log_sequence = 1")).count() == 1


def test_split_by_day_covers_archive_exactly_once(spark, hostile_tables):
    archive_df = TableReader(spark, hostile_tables).read("change_records")
    batches = [to_multiset(batch_df) for batch_df in split_by_day(archive_df, 3)]
    assert (
        len(batches) == 3
        and all(batches)
        and sum(batches, Counter()) == to_multiset(archive_df)
    )


@pytest.mark.parametrize("rows_per_slice", [1, 1000])
def test_landing_appends_only_new_messages_partitioned_by_day(
    spark, tmp_path, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(intake, "_ROWS_PER_SLICE", rows_per_slice)
    rows = [
        make_delivery("same", 0, seconds=-1),
        make_delivery("same", 1),
        make_delivery(None, 2),
        make_delivery("", 3, seconds=86_400),
    ]
    landing_dir = tmp_path / "landing"
    for batch in (rows[:2] * 2, rows[1:], rows):
        landed_df = intake.land_messages(
            create_df(spark, "change_topic", batch), str(landing_dir)
        )
    assert to_mapping(landed_df, "topic_offset", "message_value") == {
        0: "same",
        1: "same",
        2: None,
        3: "",
    }
    assert sorted(
        day_dir.name[-5:] for day_dir in landing_dir.glob("arrival_day=*")
    ) == ["02-28", "03-01", "03-02"]


def test_audit_appends_only_new_messages(spark, tmp_path):
    rows = deliveries(record("insert", "A"), "prose", None)
    audit = AuditTable(spark, str(tmp_path))
    for batch in (rows[:2] * 2, rows, rows):
        intake.audit_messages(create_df(spark, "change_topic", batch), audit)
    assert to_mapping(audit.read(), "topic_offset", "outcome") == {
        0: "inserted",
        1: "malformed",
        2: "skipped",
    }


def test_audit_rejects_lines_without_offsets_instead_of_deduplicating(
    spark, lines, tmp_path
):
    with pytest.raises(SparkRuntimeException, match="without offsets"):
        intake.audit_messages(
            Feed("text", lines).read(spark), AuditTable(spark, f"{tmp_path}/audit")
        )


def test_merge_stores_only_new_records(spark, tmp_path):
    old, shared, new = (record("insert", key) for key in ("old", "shared", "new"))
    archive_df = create_df(spark, "change_records", [old, shared])
    topic_df = create_df(spark, "change_topic", deliveries(shared, new))
    merged_log = intake.MergedLog(spark, str(tmp_path))
    merged_log.merge(archive_df, topic_df.limit(0))
    merged_log.merge(archive_df.limit(0), topic_df)
    merged_log.merge(archive_df, topic_df)
    assert merged_log.latest().isEmpty()
    assert to_multiset(
        merged_log.read(), "contract_id", "in_archive", "in_topic"
    ) == Counter([("old", True, False), ("shared", True, True), ("new", False, True)])


def test_decoding_and_recovery_account_for_every_invalid_message(
    spark, hostile_tables, tmp_path
):
    outcome_counts = to_multiset(
        intake_queries.audit_changes(spark, hostile_tables), "outcome"
    )
    intake_queries.decode_changes(spark, hostile_tables, f"{tmp_path}/decode")
    recovered_df = intake_queries.recover_rejected_messages(
        spark, hostile_tables, f"{tmp_path}/recover"
    )
    assert (
        Quarantine(spark, f"{tmp_path}/decode/quarantine").read().count()
        == outcome_counts["malformed",]
    )
    unrecovered_df = Quarantine(spark, f"{tmp_path}/recover/quarantine").read()
    invalid_count = (
        outcome_counts["malformed",]
        + outcome_counts["bad_event_type",]
        + outcome_counts["null_key",]
    )
    assert recovered_df.count() + unrecovered_df.count() == invalid_count


def test_strict_replication_blocks_only_affected_partition_until_message_is_fixed(
    spark, tmp_path, replica, quarantine
):
    rows = deliveries(
        record("insert", "before"), None, "prose", record("insert", "after")
    )
    rows += [make_delivery(record("insert", "elsewhere"), 9, partition=1)] * 2
    progress = consumers.StrictProgress(spark, str(tmp_path / "progress"))
    columns = (
        "topic_partition",
        "next_offset",
        "stop_offset",
        "consumed",
        "writes",
        "pending",
    )

    for _ in range(2):
        consumers.replicate_until_error(
            create_df(spark, "change_topic", rows), replica, progress, quarantine
        )
        assert set(tags_by_id(replica.current())) == {"before", "elsewhere"}
        assert to_multiset(progress.read(), *columns) == Counter(
            [(0, 2, 2, 2, 1, 2), (1, 10, None, 1, 1, 0)]
        )
        assert to_mapping(quarantine.read(), "message_value", "reason") == {
            "prose": "malformed"
        }

    rows[2] = make_delivery(record("delete", "before", 2), 2)
    consumers.replicate_until_error(
        create_df(spark, "change_topic", rows), replica, progress, quarantine
    )
    assert set(tags_by_id(replica.current())) == {"after", "elsewhere"}
    assert to_multiset(progress.read(), *columns) == Counter(
        [(0, 4, None, 4, 3, 0), (1, 10, None, 1, 1, 0)]
    )


def test_resume_commits_offsets_only_after_write(spark, tmp_path, replica, quarantine):
    rows = deliveries(record("insert", "done"), record("insert", "owed"), "prose")
    topic_df = create_df(
        spark,
        "change_topic",
        [*rows, make_delivery(record("insert", "uncommitted"), 5, partition=1)],
    )
    start_offsets_df = spark.createDataFrame(
        [(0, 1), (7, 3)], "topic_partition long, next_offset long"
    )
    offset_table = consumers.OffsetTable(spark, str(tmp_path / "offsets"))

    with pytest.raises(InvalidChangeError):
        consumers.resume_from_offsets(
            topic_df, start_offsets_df, Replicator(replica), offset_table
        )
    assert to_mapping(offset_table.read(), "topic_partition", "next_offset") == {
        0: 1,
        7: 3,
    }

    for _ in range(2):
        consumers.resume_from_offsets(
            topic_df,
            start_offsets_df,
            Replicator(replica, "quarantine", quarantine),
            offset_table,
        )
    assert to_mapping(offset_table.read(), "topic_partition", "next_offset") == {
        0: 3,
        1: 6,
        7: 3,
    }
    assert set(tags_by_id(replica.rows())) == {"owed", "uncommitted"}
    assert quarantine.read().count() == 1


def test_verification_fails_when_sent_id_is_missing(spark, tmp_path, replica):
    replica.apply(create_df(spark, "change_records", [record("delete", "gone", 11)]))
    dump_df = create_df(
        spark,
        "source_contracts",
        [{"contract_id": "A", "product_ids": '"{'}, {"contract_id": "gone"}],
    )
    feed = Feed("text", str(tmp_path / "feed"))
    result = verification.send_and_verify(
        dump_df, DumpPosition(10, 0), feed, replica, f"{tmp_path}/report"
    )
    assert to_mapping(result.verdicts, "contract_id", "found") == {
        "A": True,
        "gone": False,
    }
    summary_df = read_result(spark, f"{tmp_path}/report/summary")
    assert to_dicts(summary_df) == [
        {"expected": 2, "found": 1, "missing": 1, "failed": True}
    ]
    assert result.failed


def test_verification_with_quarantine_passes_despite_existing_malformed_line(
    spark, tmp_path, lines, replica, quarantine
):
    args = (
        create_df(spark, "source_contracts", [{"contract_id": "new"}]),
        DumpPosition(10, 0),
        Feed("text", lines),
        replica,
    )
    with pytest.raises(InvalidChangeError):
        verification.send_and_verify(*args, f"{tmp_path}/report")
    assert not verification.send_and_verify(
        *args, f"{tmp_path}/report", "quarantine", quarantine
    ).failed


def test_verification_fails_when_replication_is_not_running(
    spark, tmp_path, lines, replica
):
    sent_df = create_df(
        spark, "sent_contracts", [{"send_id": 1, "run_id": 1, "contract_id": "A"}]
    )
    polling_policy = verification.PollingPolicy(rechecks=2, pause_seconds=0)
    result = verification.verify_running_replication(
        sent_df, Feed("text", lines), replica, f"{tmp_path}/report", polling_policy
    )
    assert result[1:] == (1, 0, 1, True) and replica.is_new()


def test_resync_reconciles_replica_with_dump(spark, hostile_tables, tmp_path):
    reader = TableReader(spark, hostile_tables)
    replica = Replica.copy_of(reader.read("replica_state"), f"{tmp_path}/replica")
    dump_df = reader.read("source_contracts")
    feed = Feed("text", f"{tmp_path}/feed")
    result = verification.resync_replica(
        dump_df, DumpPosition(2**40, 0), feed, replica, f"{tmp_path}/report"
    )
    assert (
        result.changes.columns == list(RECORD_COLUMNS) and result.still_different == 0
    )
    assert to_multiset(replica.current()) == to_multiset(dump_df)


def test_compaction_and_tombstone_purge_preserve_replay_result(
    spark, hostile_tables, tmp_path
):
    reader = TableReader(spark, hostile_tables)
    state_df = reader.read("replica_state")
    replayable_df = reader.read("change_records").filter("log_sequence < 10")
    compacted, purged, recompacted = (
        Replica(spark, f"{tmp_path}/{name}")
        for name in ("compacted", "purged", "again")
    )
    maintenance.compact_into(state_df, compacted)
    purged_by_id = to_mapping(
        maintenance.purge_tombstones_into(
            state_df, replayable_df, purged, f"{tmp_path}/report"
        ),
        "contract_id",
        "purged",
    )

    expected = to_multiset(get_current_table(union_changes(state_df, replayable_df)))
    assert (
        to_multiset(get_current_table(union_changes(compacted.rows(), replayable_df)))
        == expected
    )
    assert (
        to_multiset(get_current_table(union_changes(purged.rows(), replayable_df)))
        == expected
    )
    assert set(
        to_multiset(
            maintenance.compact_into(compacted.rows(), recompacted), "rows_dropped"
        )
    ) == {(0,)}
    assert set(purged_by_id.values()) == {True, False}
    dropped_ids = set(tags_by_id(compacted.rows())) - set(tags_by_id(purged.rows()))
    assert dropped_ids == {key for key in purged_by_id if purged_by_id[key]}


def test_delete_orphans_removes_orphans_but_keeps_reused_id(spark, tmp_path, replica):
    changes = [
        record("insert", "A", 1),
        record("insert", "B", 1, 2),
        record("insert", "B", 9),
    ]
    for sequence, (old_id, new_id) in enumerate(["AX", "BY"], 2):
        changes += [
            record("update_before", old_id, sequence, 1),
            record("update_after", new_id, sequence, 2),
        ]
    records_df = create_df(spark, "change_records", changes)
    replica.apply(records_df)
    orphans_df = maintenance.delete_orphans(replica, records_df, f"{tmp_path}/orphans")
    replica.apply(records_df)
    assert to_mapping(orphans_df, "contract_id", "moved_to") == {"A": "X"}
    assert set(tags_by_id(replica.current())) == {"B", "X", "Y"}


@pytest.mark.parametrize("buckets", [4, 65_536])
def test_bucket_checksums_match_python_reference(spark, hostile_tables, buckets):
    reader = TableReader(spark, hostile_tables)
    current_df = get_current_table(
        union_changes(reader.read("replica_state"), reader.read("change_records"))
    )
    totals_by_bucket = defaultdict(lambda: [0, 0, 0, 0])
    for count_index, contracts_df in (
        (0, reader.read("source_contracts")),
        (2, current_df),
    ):
        for row in to_dicts(contracts_df):
            serialized = "".join(
                "N" if value is None else f"{len(value.encode())}:{value}"
                for value in row.values()
            )
            bucket_totals = totals_by_bucket[
                zlib.crc32(row["contract_id"].encode()) % buckets
            ]
            bucket_totals[count_index] += 1
            bucket_totals[count_index + 1] += zlib.crc32(serialized.encode())
    expected = Counter(
        (bucket_id, *totals, totals[:2] == totals[2:])
        for bucket_id, totals in totals_by_bucket.items()
    )
    assert to_multiset(bucket_checksums(spark, hostile_tables, buckets)) == expected
