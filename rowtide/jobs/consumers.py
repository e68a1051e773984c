"""Offset-based consumers for a landed topic, with progress tracked per partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.replication import Replicator
from rowtide.operators.decode import (
    select_accepted_records,
    classify_messages,
    drop_accepted_text,
    select_rejected_rows,
)
from rowtide.operators.joins import join_lookup
from rowtide.operators.traffic import get_pending_messages
from rowtide.schema import MESSAGE_ID_COLUMNS, WRITE_OUTCOMES
from rowtide.scratch import materialize, spooled
from rowtide.sources.batch_table import KeyedTable
from rowtide.sources.outputs import Quarantine
from rowtide.sources.replica import Target

log = logging.getLogger(__name__)

_OFFSET_SCHEMA = "topic_partition bigint, next_offset bigint"


class OffsetTable(KeyedTable):
    """Stores the next offset to process for each partition."""

    resolved_batches = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _OFFSET_SCHEMA, ["topic_partition"])


class StrictProgress(KeyedTable):
    """Stores each partition's next offset, blocking invalid message (if any) and message counts."""

    def __init__(self, spark: SparkSession, path: str):
        error_ddl = "stop_offset bigint, reason string, message_value string"
        counts_ddl = "consumed bigint, writes bigint, pending bigint"
        super().__init__(
            spark,
            path,
            f"{_OFFSET_SCHEMA}, {error_ddl}, {counts_ddl}",
            ["topic_partition"],
        )


def resume_from_offsets(
    messages: DataFrame,
    starting_offsets: DataFrame,
    replicator: Replicator,
    progress: OffsetTable,
) -> None:
    """Replicate a stopped consumer's unprocessed messages, then commit the new offsets.

    ``starting_offsets`` holds that consumer's ``next_offset`` per partition. It seeds ``progress`` on the first
    run; later runs resume from the committed offsets.
    """
    if progress.is_new():
        progress.append(starting_offsets)
    pending = get_pending_messages(messages, progress.read())
    replicator.process(classify_messages(pending))
    progress.append(
        pending.groupBy("topic_partition").agg(
            (F.max("topic_offset") + 1).alias("next_offset")
        )
    )


def replicate_until_error(
    messages: DataFrame,
    target: Target,
    progress: StrictProgress,
    quarantine: Quarantine,
) -> None:
    """Replicate each partition up to its first invalid message, and write that message to ``quarantine``.

    An invalid message blocks only its own partition. The offset never advances past it, so every run stops there
    until the message is fixed or removed. The stop offset is found by aggregation rather than a sequential scan.
    """
    previous_progress = progress.read()
    pending = (
        messages
        if progress.is_new()
        else get_pending_messages(messages, previous_progress)
    )
    with spooled(drop_accepted_text(classify_messages(pending))) as classified:
        first_invalid = F.min(
            F.struct("topic_offset", "arrived_at", "reason", "message_value")
        ).alias("first")
        blocking_messages = materialize(
            select_rejected_rows(classified)
            .groupBy("topic_partition")
            .agg(first_invalid)
            .select("topic_partition", "first.*")
        )
        stop_offsets = blocking_messages.selectExpr(
            "topic_partition", "topic_offset AS stop_offset", "reason", "message_value"
        )
        with_stop_offset = join_lookup(
            classified,
            stop_offsets.select("topic_partition", "stop_offset"),
            ["topic_partition"],
            "left",
        )
        flagged = with_stop_offset.withColumn(
            "is_consumed", F.expr("stop_offset IS NULL OR topic_offset < stop_offset")
        )
        target.apply(select_accepted_records(flagged.filter("is_consumed")))
        quarantine.add(blocking_messages)
        progress.append(_compute_progress(previous_progress, flagged, stop_offsets))
    if blocked_count := blocking_messages.count():
        log.error(
            "%d partitions are blocked by an invalid message; the texts are in %s.",
            blocked_count,
            quarantine.path,
        )


def _compute_progress(
    previous_progress: DataFrame, flagged: DataFrame, stop_offsets: DataFrame
) -> DataFrame:
    """Compute updated progress rows for the partitions that had pending messages."""
    is_consumed = F.col("is_consumed")
    counts = (
        flagged.select(
            *MESSAGE_ID_COLUMNS,
            "is_consumed",
            F.col("outcome").isin(*WRITE_OUTCOMES).alias("is_write"),
        )
        .distinct()
        .groupBy("topic_partition")
        .agg(
            F.count_if(is_consumed).alias("newly_consumed"),
            F.count_if(is_consumed & F.col("is_write")).alias("new_writes"),
            F.count_if(~is_consumed).alias("pending"),
            F.max("topic_offset").alias("last_offset"),
        )
    )
    return (
        counts.join(stop_offsets, "topic_partition", "left")
        .join(
            previous_progress.select("topic_partition", "consumed", "writes"),
            "topic_partition",
            "left",
        )
        .withColumns(
            {
                "next_offset": F.expr("ifnull(stop_offset, last_offset + 1)"),
                "consumed": F.expr("ifnull(consumed, 0) + newly_consumed"),
                "writes": F.expr("ifnull(writes, 0) + new_writes"),
            }
        )
    )
