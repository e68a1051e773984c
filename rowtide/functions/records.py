"""Expressions over the columns of change records and replica rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.schema import (
    EVENT_TYPES,
    KEY_COLUMN,
    OUTCOME_BY_EVENT_TYPE,
    PAYLOAD_COLUMNS,
    POSITION_COLUMNS,
    WRITE_TYPES,
)

WRITE_RANK_LENGTH = 27


def is_valid() -> Column:
    """Check whether the record has a non-null key and a known event type. No other fields are validated."""
    return F.col(KEY_COLUMN).isNotNull() & F.col("event_type").isin(*EVENT_TYPES)


def is_write() -> Column:
    """Check whether the record modifies the replica: it is valid and not a before image."""
    return F.col(KEY_COLUMN).isNotNull() & F.col("event_type").isin(*WRITE_TYPES)


def has_full_position() -> Column:
    """Check whether both components of the record's source log position are non-null."""
    return F.expr("log_sequence IS NOT NULL AND event_number IS NOT NULL")


def in_transaction() -> Column:
    """Check whether the record identifies its source transaction."""
    return F.expr("server_id IS NOT NULL AND log_sequence IS NOT NULL")


def position() -> Column:
    """Return the log position as a sortable struct. Null components sort first."""
    return F.struct(*POSITION_COLUMNS)


def write_rank() -> Column:
    """Encode the log position and ``is_deleted`` as a sort key of ``WRITE_RANK_LENGTH`` characters, nulls first.

    Flipping the sign bit makes negative numbers sort first in hexadecimal.
    """
    return F.expr("""
        concat(
            if(log_sequence IS NULL, repeat('0', 17), '1' || lpad(hex(log_sequence ^ shiftleft(1L, 63)), 16, '0')),
            if(event_number IS NULL, repeat('0', 9), '1' || lpad(hex(event_number + shiftleft(1L, 31)), 8, '0')),
            if(is_deleted, '1', '0'))
    """)


def classify_outcome(event_type: Column, contract_id: Column) -> Column:
    """Return the rejection reason for an invalid record, or the replication action for a valid one."""
    action = F.create_map(
        *(F.lit(item) for pair in OUTCOME_BY_EVENT_TYPE.items() for item in pair)
    )[event_type]
    return (
        F.when(action.isNull(), "bad_event_type")
        .when(contract_id.isNull(), "null_key")
        .otherwise(action)
    )


def process_id() -> Column:
    """Build a trace id from the event type and contract id, such as ``insert-C1``."""
    return F.concat_ws("-", "event_type", KEY_COLUMN)


def change_key() -> Column:
    """The identifier that traces one change, such as ``7-1-1700000000-insert-C1``. Missing numbers read ``null``."""
    numeric_parts = (
        F.expr(f"ifnull(string({name}), 'null')")
        for name in (*POSITION_COLUMNS, "epoch_seconds")
    )
    return F.concat_ws("-", *numeric_parts, process_id())


def differing_columns(left: str, right: str) -> Column:
    """Return the names of the payload columns that differ between two structs, comma-separated in schema order."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')")
            for name in PAYLOAD_COLUMNS
        ),
    )


def canonical_text(columns: Sequence[str]) -> Column:
    """Serialize columns to one unambiguous string: each is ``N`` if null, otherwise ``<byte length>:<value>``."""
    parts = (
        f"ifnull(concat(octet_length(string({name})), ':', {name}), 'N')"
        for name in columns
    )
    return F.expr(f"concat({', '.join(parts)})")


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 digest to use in place of wide columns in equality comparisons."""
    return F.unhex(F.sha2(canonical_text(columns), 256))
