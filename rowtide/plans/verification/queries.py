"""Replica-to-source reconciliation and change log integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs import verification
from rowtide.operators import compare, integrity, lookups
from rowtide.operators.apply import (
    DumpPosition,
    get_current_table,
    get_live_ids,
    union_changes,
    select_writes,
)
from rowtide.operators.decode import decode_valid_changes
from rowtide.plans.defaults import DUMP_POINT
from rowtide.schema import CONTRACT_COLUMNS, POSITION_COLUMNS
from rowtide.scratch import resolve_work_dir
from rowtide.sources.feed import Feed
from rowtide.sources.replica import Replica
from rowtide.sources.tables import TableReader


def _build_current_state(tables: TableReader) -> DataFrame:
    return union_changes(tables.read("replica_state"), tables.read("change_records"))


def _get_live_topic_ids(tables: TableReader) -> DataFrame:
    return get_live_ids(
        select_writes(decode_valid_changes(tables.messages(), payload=()))
    )


def send_and_verify(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dump_position: DumpPosition = DUMP_POINT,
) -> DataFrame:
    """Publish the dump as inserts, replicate them into a copy of the replica, and look up every id that was sent."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    replica = Replica.copy_of(tables.read("replica_state"), f"{base_dir}/replica")
    feed = Feed("text", f"{base_dir}/feed")
    report_path = f"{base_dir}/reconciliation"
    return verification.send_and_verify(
        tables.read("source_contracts"), dump_position, feed, replica, report_path
    ).verdicts


def reconcile_replica(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check whether each id in the sender's log is live after applying the topic, and save the totals."""
    tables = TableReader(spark, data_dir)
    report_path = f"{resolve_work_dir(spark, work_dir)}/reconciliation"
    return verification.reconcile(
        tables.read("sent_contracts"), _get_live_topic_ids(tables), report_path
    ).verdicts


def reconcile_send_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live and missing ids per sender run after applying the topic, to identify the runs to retry."""
    tables = TableReader(spark, data_dir)
    return lookups.summarize_presence_by_run(
        tables.read("sent_contracts"), _get_live_topic_ids(tables)
    )


def diff_replica_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that differ between the dump and the replica with the archive applied."""
    tables = TableReader(spark, data_dir)
    return compare.diff_against_dump(
        _build_current_state(tables), tables.read("source_contracts")
    )


def resync_from_dump(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dump_position: DumpPosition = DUMP_POINT,
) -> DataFrame:
    """Derive, publish and apply the changes that sync the stale replica with the dump, and return them."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    replica = Replica.copy_of(tables.read("replica_state"), f"{base_dir}/replica")
    feed = Feed("text", f"{base_dir}/feed")
    report_path = f"{base_dir}/resync"
    label = f"resync-{dump_position.log_sequence}"
    resync = verification.resync_replica(
        tables.read("source_contracts"),
        dump_position,
        feed,
        replica,
        report_path,
        label,
    )
    return resync.changes.select(*POSITION_COLUMNS, "event_type", *CONTRACT_COLUMNS)


def bucket_checksums(
    spark: SparkSession, data_dir: str, num_buckets: int = 65_536
) -> DataFrame:
    """Compare the dump and the caught-up replica by checksums per bucket of ids, without exchanging rows."""
    tables = TableReader(spark, data_dir)
    return compare.compare_checksums(
        source=compare.compute_bucket_checksums(
            tables.read("source_contracts"), num_buckets
        ),
        replica=compare.compute_bucket_checksums(
            get_current_table(_build_current_state(tables)), num_buckets
        ),
    )


def arrival_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that diverge when the topic is applied in arrival order instead of log order."""
    return compare.arrival_order_drift(
        decode_valid_changes(TableReader(spark, data_dir).messages())
    )


def suspect_contract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived ids that are blank, too long, padded or near-duplicates of another id."""
    return integrity.find_suspect_ids(
        TableReader(spark, data_dir).read("change_records")
    )


def before_image_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived before images that do not match their contract's previous write, which suggests lost changes."""
    return integrity.before_image_mismatches(
        TableReader(spark, data_dir).read("change_records")
    )


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid transitions masked by upserts: inserts over live contracts, and updates or deletes of deleted ones."""
    return integrity.lifecycle_violations(
        TableReader(spark, data_dir).read("change_records")
    )


def position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log positions in the archive that have more than one change."""
    return integrity.position_conflicts(
        TableReader(spark, data_dir).read("change_records")
    )
