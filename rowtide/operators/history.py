"""Table history: row versions, point-in-time snapshots, rollbacks and daily row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import has_full_position, is_valid, is_write, position
from rowtide.operators.apply import max_row_per_key, to_state
from rowtide.operators.ordered import following, scan_in_order, sum_after, sum_before
from rowtide.schema import (
    CONTRACT_COLUMNS,
    KEY_COLUMN,
    PAYLOAD_COLUMNS,
    POSITION_COLUMNS,
    PRECEDENCE_COLUMNS,
)
from rowtide.scratch import materialize

_INVERSE_EVENT_TYPE = {
    "insert": "delete",
    "delete": "insert",
    "update_before": "update_after",
    "update_after": "update_before",
}


def deduplicate_writes_by_position(records: DataFrame) -> DataFrame:
    """Keep the highest-precedence write for each contract and full log position."""
    return max_row_per_key(
        to_state(records).filter(has_full_position()),
        [*POSITION_COLUMNS, KEY_COLUMN],
        ["is_deleted", *PAYLOAD_COLUMNS],
    )


def to_versions(writes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert writes with an ``ends`` position to version rows. A delete closes a version without opening one."""
    return writes.filter("NOT is_deleted").selectExpr(
        KEY_COLUMN,
        *extra_columns,
        "log_sequence AS from_sequence",
        "event_number AS from_event",
        "ends.log_sequence AS to_sequence",
        "ends.event_number AS to_event",
        "ends IS NULL AS is_current",
        *PAYLOAD_COLUMNS,
    )


def contract_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every contract version, with its number and validity range in the log."""
    scans = {
        "ends": following(position()),
        "earlier_versions": sum_before(F.expr("int(NOT is_deleted)")),
    }
    writes = scan_in_order(
        materialize(deduplicate_writes_by_position(records)),
        [KEY_COLUMN],
        POSITION_COLUMNS,
        scans,
    )
    return to_versions(
        writes.withColumn("version_number", F.col("earlier_versions") + 1),
        "version_number",
    )


def tables_as_of(state: DataFrame, sequences: Sequence[int]) -> DataFrame:
    """Build a full table snapshot as of each of ``sequences``, in a single pass over all writes.

    Writes without a sequence predate the log and apply to every snapshot.
    """
    write = F.struct(*PRECEDENCE_COLUMNS)
    sequence = F.col("log_sequence")
    snapshots = [
        F.struct(
            F.lit(as_of).cast("bigint").alias("as_of_sequence"),
            F.max(F.when(sequence.isNull() | (sequence <= as_of), write)).alias(
                "winner"
            ),
        )
        for as_of in sorted(set(sequences))
    ]
    return (
        state.filter(sequence.isNull() | (sequence <= max(sequences)))
        .groupBy(KEY_COLUMN)
        .agg(F.array(*snapshots).alias("restores"))
        .select(KEY_COLUMN, F.inline("restores"))
        .filter("NOT winner.is_deleted")
        .select(
            "as_of_sequence",
            KEY_COLUMN,
            *(f"winner.{name}" for name in PAYLOAD_COLUMNS),
        )
    )


def inverse_feed(records: DataFrame, rollback_sequence: int) -> DataFrame:
    """Invert the event types of changes after ``rollback_sequence``, numbering them newest first in ``undo_order``.

    They form one compensating transaction after all ``records``, so they take precedence when applied in log order.
    ``undone_sequence`` and ``undone_event`` hold the position of each original change.
    """
    order_columns = [*POSITION_COLUMNS, "event_type", KEY_COLUMN]
    changes_to_undo = records.filter(
        is_valid() & (F.col("log_sequence") > rollback_sequence)
    )
    distinct_changes = materialize(
        changes_to_undo.select(*order_columns, *PAYLOAD_COLUMNS).distinct()
    )
    (next_sequence,) = records.selectExpr("ifnull(max(log_sequence), 0) + 1").first()
    return (
        scan_in_order(
            distinct_changes,
            [],
            order_columns,
            {"later_changes": sum_after(F.lit(1))},
            ties=PAYLOAD_COLUMNS,
        )
        .selectExpr(
            "later_changes + 1 AS undo_order",
            f"{next_sequence}L AS log_sequence",
            "int(later_changes + 1) AS event_number",
            "event_type",
            *CONTRACT_COLUMNS,
            "log_sequence AS undone_sequence",
            "event_number AS undone_event",
        )
        .replace(_INVERSE_EVENT_TYPE, subset="event_type")
    )


def daily_table_size(state: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the live contracts after each daily file, and the contracts that the file added and removed.

    Both windows run over one row per calendar day, so their size does not depend on the volume of changes.
    """
    initial_rows = state.select(
        KEY_COLUMN,
        F.lit(None).cast("date").alias("file_day"),
        F.struct(*POSITION_COLUMNS, "is_deleted"),
    )
    # Keep non-write rows under a null id, so that days without writes are still reported.
    write = F.struct(*POSITION_COLUMNS, F.expr("event_type = 'delete' AS is_deleted"))
    archived_rows = archive.select(
        F.when(is_write(), F.col(KEY_COLUMN)), "file_day", F.when(is_write(), write)
    )

    contract_window = Window.partitionBy(KEY_COLUMN).orderBy("file_day")
    daily_deltas = (
        initial_rows.union(archived_rows)
        .toDF(KEY_COLUMN, "file_day", "write")
        .groupBy(KEY_COLUMN, "file_day")
        .agg(F.max("write").alias("write"))
        .withColumn(
            "live", (~F.max("write").over(contract_window)["is_deleted"]).cast("int")
        )
        .withColumn(
            "step", F.col("live") - F.lag("live", default=0).over(contract_window)
        )
        .groupBy("file_day")
        .agg(
            F.expr("count_if(step > 0) AS appeared"),
            F.expr("count_if(step < 0) AS vanished"),
        )
    )
    live_count = F.sum(F.col("appeared") - F.col("vanished")).over(
        Window.orderBy("file_day")
    )
    return daily_deltas.select(
        "file_day", live_count.alias("live_contracts"), "appeared", "vanished"
    ).filter("file_day IS NOT NULL")
