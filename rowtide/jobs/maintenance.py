"""Replica maintenance: compaction, tombstone purging and orphan cleanup."""

from pyspark.sql import DataFrame

from rowtide.operators.apply import (
    assess_tombstones,
    compact_state,
    get_latest_rows,
    build_tombstones,
)
from rowtide.operators.updates import find_orphaned_rows
from rowtide.schema import KEY_COLUMN
from rowtide.sources.batch_table import BatchTable
from rowtide.sources.replica import Replica
from rowtide.sources.results import save_result


def compact_into(state: DataFrame, destination: Replica) -> DataFrame:
    """Write one row per contract to a new replica, and return those rows with their ``rows_dropped`` count.

    The old state is not modified and the new one is committed atomically, so readers can switch any time afterwards.
    """
    compacted = compact_state(state)
    # The count is stored as an extra column, which readers of the replica do not select.
    return BatchTable(destination.spark, destination.path, compacted.schema).append(
        compacted
    )


def purge_tombstones_into(
    state: DataFrame, replayable: DataFrame, destination: Replica, report_path: str
) -> DataFrame:
    """Copy the state to a new replica, purging tombstones for contracts that no ``replayable`` change can recreate.

    Writes and returns the purge decision for each tombstone.
    """
    purge_decisions = save_result(assess_tombstones(state, replayable), report_path)
    destination.append(
        get_latest_rows(state).join(
            purge_decisions.filter("purged"), KEY_COLUMN, "left_anti"
        )
    )
    return purge_decisions


def delete_orphans(
    replica: Replica, records: DataFrame, report_path: str, label: str | None = None
) -> DataFrame:
    """Delete rows orphaned by key changes in ``records``. Writes and returns a report of those rows.

    Each tombstone takes the key change's log position, so a later reuse of the old id supersedes it. Rerunning with
    the ``label`` of the replica's last batch reports the same rows and appends nothing to the replica.
    """
    orphans = save_result(
        find_orphaned_rows(replica.rows(without=label), records), report_path
    )
    replica.append(build_tombstones(orphans), label)
    return orphans
