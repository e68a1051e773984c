"""Queries for each topic replication mode. A rerun with the same ``work_dir`` resumes where the last run stopped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs import consumers
from rowtide.jobs.replication import Replicator, bootstrap_replica
from rowtide.operators.apply import DumpPosition
from rowtide.operators.decode import classify_messages
from rowtide.operators.traffic import get_latest_commits
from rowtide.plans.defaults import DUMP_POINT
from rowtide.schema import CONTRACT_COLUMNS, KEY_COLUMN, WRITE_OUTCOMES
from rowtide.scratch import resolve_work_dir
from rowtide.sources.outputs import AuditTable, Quarantine, ResultTable
from rowtide.sources.replica import ArrivalOrderReplica, Replica, Target
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader
from rowtide.streaming.evolution import EvolvingReplica
from rowtide.streaming.runtime import run_with_restarts
from rowtide.streaming.transactions import TransactionBuffer


def _build_quarantining_replicator(
    spark: SparkSession, base_dir: str, target: Target, audit: AuditTable | None = None
) -> Replicator:
    return Replicator(
        target, "quarantine", Quarantine(spark, f"{base_dir}/quarantine"), audit
    )


def stream_whole_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate only transactions confirmed complete by their commit markers, and return every transaction's status."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    transaction_buffer = TransactionBuffer(spark, f"{base_dir}/transactions")
    replicator = _build_quarantining_replicator(
        spark, base_dir, Replica(spark, f"{base_dir}/replica")
    )
    messages = tables.replay("change_topic", base_dir)
    markers = tables.replay("commit_markers", base_dir)
    transaction_buffer.follow(
        messages, markers, replicator, f"{base_dir}/checkpoint"
    ).awaitTermination()
    return transaction_buffer.read()


def evolve_replica_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
    topic: str = "change_topic",
) -> DataFrame:
    """Replicate the topic, applying announced schema changes, and return the live contracts in the latest schema.

    ``renames`` maps old column names to new ones. Values incompatible with a column's type are saved as ``unfit_values``.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    replica = EvolvingReplica(spark, f"{base_dir}/evolving_replica", renames)
    replica.follow(
        TableReader(spark, data_dir).replay(topic, base_dir), f"{base_dir}/checkpoint"
    ).awaitTermination()
    lineage = replica.lineage()
    save_result(replica.unfit_values(lineage), f"{base_dir}/unfit_values")
    return replica.current(lineage)


def replicate_migrating_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the source whose announcements give each migration's log position, and return its current contracts."""
    return evolve_replica_schema(spark, data_dir, work_dir, topic="evolving_topic")


def replicate_in_arrival_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the table a single consumer produces by applying changes in arrival order, ignoring log position."""
    base_dir = resolve_work_dir(spark, work_dir)
    replica = ArrivalOrderReplica(spark, f"{base_dir}/arrival_order_replica")
    _build_quarantining_replicator(spark, base_dir, replica).process(
        classify_messages(TableReader(spark, data_dir).messages())
    )
    return replica.current()


def replicate_until_error(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate each partition up to its first invalid message, and report where it is blocked and why."""
    base_dir = resolve_work_dir(spark, work_dir)
    progress = consumers.StrictProgress(spark, f"{base_dir}/progress")
    replica = Replica(spark, f"{base_dir}/replica")
    quarantine = Quarantine(spark, f"{base_dir}/errors")
    consumers.replicate_until_error(
        TableReader(spark, data_dir).messages(), replica, progress, quarantine
    )
    return progress.read().drop("next_offset")


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    consumer_group: str = "replica",
) -> DataFrame:
    """Resume from a stopped consumer's last committed offsets, and return the rows and tombstones from its backlog."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    replica = Replica(spark, f"{base_dir}/replica")
    offset_table = consumers.OffsetTable(spark, f"{base_dir}/offsets")
    start_offsets = get_latest_commits(tables.read("offset_commits"), consumer_group)
    consumers.resume_from_offsets(
        tables.read("change_topic"),
        start_offsets,
        _build_quarantining_replicator(spark, base_dir, replica),
        offset_table,
    )
    return replica.read()


def bootstrap_and_catch_up(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dump_position: DumpPosition = DUMP_POINT,
) -> DataFrame:
    """Bootstrap a replica from the dump and catch up with the topic; return the live contracts with their ``origin``."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    replica = Replica(spark, f"{base_dir}/replica")
    quarantine = Quarantine(spark, f"{base_dir}/quarantine")
    bootstrap_replica(
        tables.read("source_contracts"),
        dump_position,
        tables.messages(),
        replica,
        quarantine,
    )
    origin = F.when(
        F.col("log_sequence") > dump_position.log_sequence, "topic"
    ).otherwise("dump")
    return (
        replica.read()
        .filter("NOT is_deleted")
        .select(*CONTRACT_COLUMNS, origin.alias("origin"))
    )
