"""Decode raw messages into change records. All but ``deduplicate_messages`` are stateless and support streaming."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import with_pushdown_barrier
from rowtide.functions.messages import (
    decode_record_lenient,
    decode_record,
    is_announcement,
    is_control_message,
    may_have_event_type,
)
from rowtide.functions.records import change_key, is_valid, classify_outcome, process_id
from rowtide.schema import (
    KEY_COLUMN,
    MESSAGE_ID_COLUMNS,
    NUMBER_FIELDS,
    PAYLOAD_COLUMNS,
    RECORD_COLUMNS,
    REJECT_REASONS,
    VALID_OUTCOMES,
    Field,
)


def require_offsets(messages: DataFrame) -> DataFrame:
    """Raise an error on null offsets. Text input has no offsets, so all its lines would count as one message."""
    offset = F.coalesce(
        "topic_offset", F.raise_error("Messages without offsets cannot be told apart.")
    )
    return messages.withColumn("topic_offset", offset)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by offset and partition. Broker redeliveries are identical, so any copy can be kept."""
    # The offset goes first because Spark's sort is fastest when the leading column has high cardinality.
    return require_offsets(messages).dropDuplicates(["topic_offset", "topic_partition"])


def skip_control_messages(messages: DataFrame) -> DataFrame:
    """Drop schema announcements and empty messages."""
    return messages.filter(~is_control_message())


def classify_messages(
    messages: DataFrame, payload: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Parse each message once, adding its ``record`` (null unless well-formed) and its ``outcome``.

    The outcome is the first match among ``skipped``, ``malformed``, ``bad_event_type`` and ``null_key``, or
    otherwise the action: ``ignored``, ``inserted``, ``updated`` or ``deleted``. ``payload`` lists the payload
    columns to decode.
    """
    record = F.when(~is_announcement(), decode_record("message_value", payload))
    outcome = (
        F.when(
            F.col("record").isNotNull(),
            classify_outcome(F.col("record.event_type"), F.col(f"record.{KEY_COLUMN}")),
        )
        .when(is_control_message(), "skipped")
        .otherwise("malformed")
    )
    return messages.select(
        "*", with_pushdown_barrier(record).alias("record")
    ).withColumn("outcome", outcome)


def is_rejected() -> Column:
    """Return a predicate matching classified rows that are invalid."""
    return F.col("outcome").isin(*REJECT_REASONS)


def drop_accepted_text(classified: DataFrame) -> DataFrame:
    """Keep the raw text of invalid messages only, which halves the data a job has to cache."""
    return classified.withColumn(
        "message_value", F.when(is_rejected(), F.col("message_value"))
    ).drop("message_key")


def select_decoded_records(classified: DataFrame) -> DataFrame:
    """Return well-formed messages, valid or not, with their records flattened into columns."""
    return (
        classified.filter("record IS NOT NULL")
        .select("*", "record.*")
        .drop("record", "outcome")
    )


def select_accepted_records(classified: DataFrame) -> DataFrame:
    """Return valid messages with their records flattened into columns."""
    return select_decoded_records(classified).filter(is_valid())


def select_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return invalid messages or records with their rejection ``reason``."""
    return (
        classified.filter(is_rejected())
        .drop("record")
        .withColumnRenamed("outcome", "reason")
    )


def decode_valid_changes(
    messages: DataFrame, payload: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Decode messages and keep the valid ones, for jobs that rely on replication to handle invalid messages."""
    return select_accepted_records(classify_messages(messages, payload))


def decode_changes_of_type(
    messages: DataFrame, event_type: str, payload: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Decode the valid changes of one event type. Most other messages are filtered out before parsing."""
    return decode_valid_changes(
        messages.filter(may_have_event_type(event_type)), payload
    ).filter(F.col("event_type") == event_type)


def classify_records(records: DataFrame) -> DataFrame:
    """Add the ``outcome`` to records that are already typed, such as archived records."""
    return records.withColumn(
        "outcome", classify_outcome(F.col("event_type"), F.col(KEY_COLUMN))
    )


def tag_changes(records: DataFrame) -> DataFrame:
    """Add the tracing identifiers ``change_key``, ``process_id`` and ``event_name`` to valid records."""
    return records.withColumns(
        {
            "change_key": change_key(),
            "process_id": process_id(),
            "event_name": F.col("event_type"),
        }
    )


def build_audit_rows(classified: DataFrame) -> DataFrame:
    """Build an audit row with each message's outcome and raw text. Only valid messages have tracing identifiers."""
    is_accepted = F.col("outcome").isin(*VALID_OUTCOMES)
    return classified.select("*", "record.*").select(
        *MESSAGE_ID_COLUMNS,
        "outcome",
        F.when(is_accepted, change_key()).alias("change_key"),
        F.when(is_accepted, process_id()).alias("process_id"),
        F.when(is_accepted, F.col(KEY_COLUMN)).alias(KEY_COLUMN),
        "message_value",
    )


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Add a normalized ``record`` to each rejected message, or null if the record is still invalid.

    Only two unambiguous formatting errors are repaired: an integer written as ``"7"`` or ``7.0``, and an event
    type in the wrong case or padded with spaces. Names, ids and payloads are not modified.
    """
    numeric_columns = {
        field.column: _variant_to_integer(field) for field in NUMBER_FIELDS
    }
    event_type = F.translate(
        F.trim("loose.event_type"), ascii_uppercase, ascii_lowercase
    )
    values = (
        {name: F.col(f"loose.{name}") for name in RECORD_COLUMNS}
        | numeric_columns
        | {"event_type": event_type}
    )
    repaired_record = F.struct(*(value.alias(name) for name, value in values.items()))

    all_casts_succeeded = " AND ".join(
        f"(mended.{name} IS NOT NULL OR loose.{name} IS NULL OR is_variant_null(loose.{name}))"
        for name in numeric_columns
    )
    has_valid_outcome = classify_outcome(
        F.col("mended.event_type"), F.col(f"mended.{KEY_COLUMN}")
    ).isin(*VALID_OUTCOMES)
    return (
        rejected.select(
            "*",
            with_pushdown_barrier(decode_record_lenient("message_value")).alias(
                "loose"
            ),
        )
        .withColumn("mended", repaired_record)
        .select(
            *rejected.columns,
            F.when(
                has_valid_outcome & F.expr(all_casts_succeeded), F.col("mended")
            ).alias("record"),
        )
    )


def _variant_to_integer(field: Field) -> Column:
    """Cast a leniently decoded field to an integer, or null. Serializing a variant drops an all-zero fraction."""
    json_value = F.to_json(f"loose.{field.column}")
    return F.regexp_extract(json_value, r'^"?(-?[0-9]+)"?\z', 1).try_cast(
        field.sql_type
    )
