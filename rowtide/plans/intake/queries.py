"""Queries for ingesting, decoding, validating, auditing and publishing changes."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.records import is_valid
from rowtide.jobs import intake
from rowtide.operators import apply, decode
from rowtide.operators.apply import DumpPosition
from rowtide.plans.defaults import DUMP_POINT
from rowtide.schema import (
    KEY_COLUMN,
    MESSAGE_ID_COLUMNS,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
)
from rowtide.scratch import resolve_work_dir
from rowtide.sources.feed import Feed
from rowtide.sources.outputs import AuditTable, Quarantine
from rowtide.sources.results import new_run
from rowtide.sources.tables import TableReader


def read_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the raw topic partitioned by day, so it can be replayed after broker retention expires."""
    messages = TableReader(spark, data_dir).read("change_topic")
    landed_df = intake.land_messages(
        messages, f"{resolve_work_dir(spark, work_dir)}/landing"
    )
    return landed_df.select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "arrival_day", "message_key", "message_value"
    )


def skip_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages to decode, filtering out schema announcements and empty messages."""
    return decode.skip_control_messages(
        TableReader(spark, data_dir).read("change_topic")
    ).select(*MESSAGE_ID_COLUMNS, "message_value")


def decode_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode well-formed messages into typed records and quarantine the malformed ones."""
    base_dir = resolve_work_dir(spark, work_dir)
    messages = TableReader(spark, data_dir).read("change_topic")
    return intake.decode_messages(
        messages, f"{base_dir}/records", Quarantine(spark, f"{base_dir}/quarantine")
    )


def validate_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the valid archived records. Invalid ones are quarantined, or fail the job if ``strict`` is set."""
    quarantine_path = (
        None if strict else f"{resolve_work_dir(spark, work_dir)}/rejected_records"
    )
    return intake.validate_records(
        TableReader(spark, data_dir).read("change_records"), quarantine_path
    )


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add tracing identifiers to each valid archived record."""
    tagged_df = decode.tag_changes(
        TableReader(spark, data_dir).read("change_records").filter(is_valid())
    )
    return tagged_df.select(
        KEY_COLUMN, *POSITION_COLUMNS, "change_key", "process_id", "event_name"
    )


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation (insert, update or delete) and row for each archived write."""
    return apply.route_changes(TableReader(spark, data_dir).read("change_records"))


def project_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the contract row from each valid archived record, including before images."""
    return apply.project_contracts(
        TableReader(spark, data_dir).read("change_records").filter(is_valid())
    )


def rows_to_inserts(
    spark: SparkSession, data_dir: str, dump_position: DumpPosition = DUMP_POINT
) -> DataFrame:
    """Convert the source dump to an initial-load feed that later changes override."""
    return apply.rows_to_inserts(
        TableReader(spark, data_dir).read("source_contracts"), dump_position
    )


def publish_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the archive's valid records as JSON lines, and return each message as replication decodes it."""
    with new_run(spark, f"{resolve_work_dir(spark, work_dir)}/feed") as run_dir:
        feed = Feed("text", run_dir)
        feed.publish(
            TableReader(spark, data_dir).read("change_records").filter(is_valid())
        )
    return decode.select_decoded_records(
        decode.classify_messages(feed.read(spark))
    ).select(*RECORD_COLUMNS, "message_value")


def audit_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record each message's outcome, identifiers and original text in the audit table. Reruns are idempotent."""
    audit = AuditTable(spark, f"{resolve_work_dir(spark, work_dir)}/audit")
    intake.audit_messages(TableReader(spark, data_dir).read("change_topic"), audit)
    return audit.read().drop(KEY_COLUMN)


def merge_archive_and_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the overlapping archive and topic into one deduplicated log. Reruns are idempotent."""
    tables = TableReader(spark, data_dir)
    merged_log = intake.MergedLog(
        spark, f"{resolve_work_dir(spark, work_dir)}/merged_log"
    )
    merged_log.merge(tables.read("change_records"), tables.messages())
    return merged_log.read()


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover changes rejected only for a misformatted number or event type, and return them as a feed to apply."""
    base_dir = resolve_work_dir(spark, work_dir)
    rejected_df = decode.select_rejected_rows(
        decode.classify_messages(TableReader(spark, data_dir).messages(), payload=())
    )
    return intake.recover_messages(
        rejected_df,
        f"{base_dir}/recovered",
        Quarantine(spark, f"{base_dir}/quarantine"),
    )
