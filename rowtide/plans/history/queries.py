"""Queries over the change log's history: versions, updates and transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import compare, history, transactions, updates
from rowtide.operators.apply import to_state, union_changes
from rowtide.plans.defaults import RESTORE_SEQUENCES, ROLLBACK_SEQUENCE
from rowtide.scratch import resolve_work_dir
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader


def contract_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every archived version of each contract with its validity range in the log (SCD Type 2)."""
    versions = history.contract_history(
        TableReader(spark, data_dir).read("change_records")
    )
    return save_result(versions, f"{resolve_work_dir(spark, work_dir)}/history")


def table_as_of_position(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sequences: Sequence[int] = RESTORE_SEQUENCES,
) -> DataFrame:
    """Write a full table snapshot as of each of ``sequences``, partitioned by ``as_of_sequence``."""
    reader = TableReader(spark, data_dir)
    writes = union_changes(reader.read("replica_state"), reader.read("change_records"))
    snapshots = history.tables_as_of(writes, sequences)
    return save_result(
        snapshots,
        f"{resolve_work_dir(spark, work_dir)}/restored",
        partition_by=["as_of_sequence"],
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's net changes to the stored replica, at most one per contract, for downstream replicas."""
    reader = TableReader(spark, data_dir)
    return compare.net_changes(
        reader.read("replica_state"), to_state(reader.read("change_records"))
    )


def undo_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rollback_sequence: int = ROLLBACK_SEQUENCE,
) -> DataFrame:
    """Write the inverse change feed that rolls the archive back to ``rollback_sequence``, newest change first."""
    inverse_feed = history.inverse_feed(
        TableReader(spark, data_dir).read("change_records"), rollback_sequence
    )
    return save_result(
        inverse_feed, f"{resolve_work_dir(spark, work_dir)}/inverse_feed"
    )


def daily_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the live contract count changes with each daily archive file."""
    reader = TableReader(spark, data_dir)
    return history.daily_table_size(
        reader.read("replica_state"), reader.read("change_records")
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each archived update, with their old and new values."""
    return updates.get_column_changes(
        TableReader(spark, data_dir).read("change_records")
    )


def product_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each archived update added to or removed from its contract."""
    return updates.product_list_changes(
        TableReader(spark, data_dir).read("change_records")
    )


def resolve_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived key change through all later ones to the contract's final id."""
    return updates.key_lineage(TableReader(spark, data_dir).read("change_records"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions from the archive's row images and flag incomplete ones."""
    return transactions.summarize_transactions(
        TableReader(spark, data_dir).read("change_records")
    )


def source_failovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous segments of the archived log written by each server."""
    return transactions.find_server_segments(
        TableReader(spark, data_dir).read("change_records")
    )


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of contracts that can be replayed or restored independently without splitting a transaction."""
    return transactions.compute_replay_groups(
        TableReader(spark, data_dir).read("change_records")
    )
