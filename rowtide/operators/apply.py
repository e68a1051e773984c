"""Apply CDC changes by resolving the latest write for each contract.

Each replica operation is a single aggregation that takes the maximum write per contract by ``PRECEDENCE_COLUMNS``.
Map-side partial aggregation means a hot key contributes only one row per task to the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import is_write, position
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    COLUMN_TYPES,
    CONTRACT_COLUMNS,
    KEY_COLUMN,
    PAYLOAD_COLUMNS,
    POSITION_COLUMNS,
    PRECEDENCE_COLUMNS,
    RECORD_COLUMNS,
    STATE_COLUMNS,
)


class DumpPosition(NamedTuple):
    """The source log position and timestamp at which a table dump was taken."""

    log_sequence: int
    epoch_seconds: int


def project_contracts(records: DataFrame) -> DataFrame:
    """Drop the CDC envelope, keeping only the contract table's columns."""
    return records.select(*CONTRACT_COLUMNS)


def route_changes(records: DataFrame) -> DataFrame:
    """Return each write's ``action``, log position and contract columns. Drop before images and invalid records."""
    action = F.expr("if(event_type = 'update_after', 'update', event_type)")
    return records.filter(is_write()).select(
        action.alias("action"), *POSITION_COLUMNS, *CONTRACT_COLUMNS
    )


def images_to_records(images: DataFrame, dump_position: DumpPosition) -> DataFrame:
    """Convert row images with an event type and number to change records at the dump's log position and timestamp."""
    envelope = {"log_domain": None, "server_id": None, **dump_position._asdict()}
    literals = {
        name: F.lit(value).cast(COLUMN_TYPES[name]) for name, value in envelope.items()
    }
    return images.withColumns(literals).select(*RECORD_COLUMNS)


def rows_to_inserts(contracts: DataFrame, dump_position: DumpPosition) -> DataFrame:
    """Convert a dump to initial-load inserts at the dump's log position, so later changes override them."""
    return images_to_records(
        contracts.withColumns(
            {"event_type": F.lit("insert"), "event_number": F.lit(1)}
        ),
        dump_position,
    )


def select_writes(records: DataFrame) -> DataFrame:
    """Select the records that modify the replica and add ``is_deleted``."""
    return records.filter(is_write()).withColumn(
        "is_deleted", F.expr("event_type = 'delete'")
    )


def to_state(records: DataFrame) -> DataFrame:
    """Convert write records to replica state rows. Deletes become tombstones."""
    return select_writes(records).select(*STATE_COLUMNS)


def union_changes(state: DataFrame, records: DataFrame) -> DataFrame:
    """Union the stored replica state with a feed's writes, without deduplicating."""
    return state.select(*STATE_COLUMNS).union(to_state(records))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns per key (nulls sort lowest), plus any ``aggregates``."""
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_winner"), *aggregates
    )
    return grouped.select("*", "_winner.*").drop("_winner")


def get_latest_rows(state: DataFrame) -> DataFrame:
    """Return the latest row for each contract, including tombstones."""
    return max_row_per_key(state, [KEY_COLUMN], PRECEDENCE_COLUMNS).select(
        *STATE_COLUMNS
    )


def get_latest_positions(state: DataFrame) -> DataFrame:
    """Like :func:`get_latest_rows`, but omit the payload to avoid reading or shuffling it."""
    return max_row_per_key(state, [KEY_COLUMN], [*POSITION_COLUMNS, "is_deleted"])


def get_latest_messages(writes: DataFrame) -> DataFrame:
    """Return each contract's latest write with its source message, breaking ties by latest arrival."""
    return max_row_per_key(
        writes,
        [KEY_COLUMN],
        [*PRECEDENCE_COLUMNS, *ARRIVAL_ORDER_COLUMNS, "message_value"],
    )


def get_current_table(state: DataFrame) -> DataFrame:
    """Return the current values of all non-deleted contracts."""
    return project_contracts(get_latest_rows(state).filter("NOT is_deleted"))


def get_live_ids(state: DataFrame) -> DataFrame:
    """Return the ids of all non-deleted contracts."""
    return get_latest_positions(state).filter("NOT is_deleted").select(KEY_COLUMN)


def compact_state(state: DataFrame) -> DataFrame:
    """Keep the latest row for each contract, with the number of superseded rows in ``rows_dropped``."""
    rows_dropped = (F.count("*") - 1).alias("rows_dropped")
    return max_row_per_key(
        state, [KEY_COLUMN], PRECEDENCE_COLUMNS, rows_dropped
    ).select(*STATE_COLUMNS, "rows_dropped")


def apply_partial_images(records: DataFrame) -> DataFrame:
    """Build the current table from a feed of partial updates, where null means "unchanged".

    Each column takes its latest non-null value since the contract's last delete. Among writes that set the same
    columns, only the latest matters, so each contract is first reduced to one write per set of non-null columns
    plus one delete: at most 129 rows, regardless of how often it changed.
    """
    non_null_mask = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(PAYLOAD_COLUMNS)
    )
    state_with_mask = to_state(records).withColumn(
        "shape", F.expr(f"if(is_deleted, -1, {non_null_mask})")
    )
    write_struct = F.struct(*PRECEDENCE_COLUMNS)
    return (
        max_row_per_key(state_with_mask, [KEY_COLUMN, "shape"], PRECEDENCE_COLUMNS)
        .groupBy(KEY_COLUMN)
        .agg(
            F.sort_array(F.collect_list(write_struct), asc=False).alias("writes"),
            F.max(F.when(F.col("is_deleted"), write_struct)).alias("last_delete"),
        )
        .selectExpr(
            KEY_COLUMN,
            "filter(writes, write -> last_delete IS NULL OR write > last_delete) AS writes",
        )
        .filter("size(writes) > 0")
        .selectExpr(
            KEY_COLUMN,
            *(
                f"get(array_compact(writes.{name}), 0) AS {name}"
                for name in PAYLOAD_COLUMNS
            ),
        )
    )


def assess_tombstones(state: DataFrame, replayable_records: DataFrame) -> DataFrame:
    """Return each deleted contract's tombstone position and whether it can be ``purged``.

    A tombstone must be retained while ``replayable_records`` contains an insert or update that it suppresses.
    """
    oldest_upserts = (
        to_state(replayable_records)
        .filter("NOT is_deleted")
        .groupBy(KEY_COLUMN)
        .agg(F.min(position()).alias("oldest_upsert"))
    )
    can_purge = F.coalesce(F.col("oldest_upsert") > position(), F.lit(True))
    tombstones = get_latest_positions(state).filter("is_deleted")
    return tombstones.join(oldest_upserts, KEY_COLUMN, "left").select(
        KEY_COLUMN, *POSITION_COLUMNS, can_purge.alias("purged")
    )


def build_tombstones(positions: DataFrame) -> DataFrame:
    """Build a tombstone with a null payload for each contract id and position."""
    null_payload = {name: F.lit(None).cast("string") for name in PAYLOAD_COLUMNS}
    return positions.withColumns({**null_payload, "is_deleted": F.lit(True)}).select(
        *STATE_COLUMNS
    )
