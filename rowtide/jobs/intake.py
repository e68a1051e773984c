"""Ingestion jobs that land, decode, validate, audit and merge changes before they are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import filesystem
from rowtide.functions.records import is_valid
from rowtide.functions.times import utc_day
from rowtide.jobs.replication import fail_if_rejected
from rowtide.operators.decode import (
    build_audit_rows,
    classify_messages,
    classify_records,
    deduplicate_messages,
    select_rejected_rows,
    repair_messages,
    skip_control_messages,
    decode_valid_changes,
    require_offsets,
)
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    MESSAGE_ID_COLUMNS,
    RECORD_COLUMNS,
    TOPIC_COLUMNS,
    build_ddl,
)
from rowtide.scratch import cached
from rowtide.sources.batch_table import BatchTable
from rowtide.sources.outputs import AuditTable, Quarantine
from rowtide.sources.results import save_result

_ROWS_PER_SLICE = 1_000_000


def read_landed_messages(spark: SparkSession, landing: str) -> DataFrame:
    """Read the messages in a landing directory, including the ``arrival_day`` partition column."""
    return spark.read.schema(build_ddl(*TOPIC_COLUMNS, arrival_day="date")).parquet(
        landing
    )


def land_messages(messages: DataFrame, landing: str) -> DataFrame:
    """Append new, deduplicated messages to ``landing``, partitioned by UTC day, and return all landed messages.

    Message values are shuffled once, by day and hash bucket, which co-locates duplicates and limits the file count.
    Only partitions within the input's date range are checked for existing messages.
    """
    spark = messages.sparkSession
    incoming = messages.select(
        *TOPIC_COLUMNS, utc_day("arrived_at").alias("arrival_day")
    )
    first_day, last_day, max_daily_rows, max_duplicates = (
        incoming.groupBy("arrival_day", *MESSAGE_ID_COLUMNS)
        .count()
        .groupBy("arrival_day")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("copies"))
        .selectExpr(
            "min(arrival_day)",
            "max(arrival_day)",
            "ifnull(max(rows), 0)",
            "ifnull(max(copies), 0)",
        )
        .first()
    )
    if max_duplicates > _ROWS_PER_SLICE:
        # A heavily duplicated message would skew its bucket, which justifies an extra shuffle with map-side deduplication.
        incoming = deduplicate_messages(incoming)
    key_columns = ["topic_offset", "topic_partition", "arrival_day", "slice"]
    hash_bucket = F.pmod(
        F.xxhash64(*MESSAGE_ID_COLUMNS), F.lit(max_daily_rows // _ROWS_PER_SLICE + 1)
    )
    bucketed = require_offsets(incoming).withColumns(
        {"slice": hash_bucket, "is_landed": F.lit(False)}
    )
    if filesystem.exists(spark, landing):
        existing = read_landed_messages(spark, landing).filter(
            F.col("arrival_day").between(first_day, last_day)
        )
        existing_keys = existing.withColumn("slice", hash_bucket).selectExpr(
            *key_columns, "true AS is_landed"
        )
        bucketed = bucketed.unionByName(existing_keys, allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name) for name in bucketed.columns if name not in key_columns
    )
    new_messages = (
        bucketed.repartition("arrival_day", "slice")
        .groupBy(*key_columns)
        .agg(*agg_exprs)
        .filter("NOT is_landed")
    )
    new_messages.select(*TOPIC_COLUMNS, "arrival_day").write.parquet(
        landing, mode="append", partitionBy="arrival_day"
    )
    return read_landed_messages(spark, landing)


def decode_messages(
    messages: DataFrame, output: str, quarantine: Quarantine
) -> DataFrame:
    """Write well-formed messages to ``output`` as typed records, and quarantine malformed ones.

    Both are written to ``output`` with a ``malformed`` flag, which avoids caching or parsing twice.
    """
    classified = classify_messages(
        deduplicate_messages(skip_control_messages(messages))
    )
    flagged = classified.selectExpr(
        *ARRIVAL_ORDER_COLUMNS,
        "record.*",
        "if(record IS NULL, message_value, NULL) AS message_value",
        "record IS NULL AS malformed",
    )
    stored = save_result(flagged, output)
    quarantine.add(
        stored.filter("malformed").selectExpr(
            *ARRIVAL_ORDER_COLUMNS, "message_value", "'malformed' AS reason"
        )
    )
    return stored.filter("NOT malformed").select(*MESSAGE_ID_COLUMNS, *RECORD_COLUMNS)


def validate_records(records: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Return valid records unchanged, and write invalid ones to ``quarantine`` with their rejection reason.

    Without a quarantine, validation is strict: it raises on an invalid record and writes nothing.
    """
    rejected = select_rejected_rows(classify_records(records))
    if quarantine:
        save_result(rejected.hint("rebalance"), quarantine)
    else:
        fail_if_rejected(rejected)
    return records.filter(is_valid())


def audit_messages(messages: DataFrame, audit: AuditTable) -> None:
    """Record the outcome of each message not already in ``audit``. Only new messages are parsed."""
    audit.append(
        build_audit_rows(
            classify_messages(
                audit.unseen(deduplicate_messages(messages), MESSAGE_ID_COLUMNS)
            )
        )
    )


def recover_messages(
    rejected: DataFrame, output: str, quarantine: Quarantine
) -> DataFrame:
    """Repair ``rejected`` messages, write the recovered records to ``output``, and quarantine the rest."""
    with cached(repair_messages(deduplicate_messages(rejected))) as repaired:
        quarantine.add(repaired.filter("record IS NULL"))
        return save_result(
            repaired.filter("record IS NOT NULL").select(
                *MESSAGE_ID_COLUMNS, "record.*"
            ),
            output,
        )


class MergedLog(BatchTable):
    """Deduplicated valid records from the archive and the topic, with a presence flag for each source."""

    resolved_batches = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            build_ddl(*RECORD_COLUMNS, in_archive="boolean", in_topic="boolean"),
        )

    def resolve(self, rows: DataFrame) -> DataFrame:
        return _merge_flags_by_record(rows, "in_archive", "in_topic")

    def merge(self, archive: DataFrame, messages: DataFrame) -> None:
        """Append records that are new, or that appear in either source for the first time."""
        combined = (
            archive.filter(is_valid())
            .selectExpr(*RECORD_COLUMNS, "true AS in_archive", "false AS in_topic")
            .union(
                decode_valid_changes(messages).selectExpr(
                    *RECORD_COLUMNS, "false", "true"
                )
            )
            .selectExpr("*", "false AS was_in_archive", "false AS was_in_topic")
            .union(
                self.rows().selectExpr(
                    *RECORD_COLUMNS, "false", "false", "in_archive", "in_topic"
                )
            )
        )
        merged = _merge_flags_by_record(
            combined, "in_archive", "in_topic", "was_in_archive", "was_in_topic"
        )
        self.append(
            merged.filter(
                "(in_archive AND NOT was_in_archive) OR (in_topic AND NOT was_in_topic)"
            )
        )


def _merge_flags_by_record(rows: DataFrame, *flags: str) -> DataFrame:
    return rows.groupBy(*RECORD_COLUMNS).agg(
        *(F.bool_or(flag).alias(flag) for flag in flags)
    )
