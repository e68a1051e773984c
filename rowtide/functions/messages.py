"""Expressions over the ``message_value`` text of topic messages."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.json_text import parse_object
from rowtide.schema import (
    ANNOUNCEMENT_PREFIX,
    NUMBER_FIELDS,
    PAYLOAD_COLUMNS,
    RECORD_FIELDS,
    Field,
)

_EMPTY_MESSAGE_PATTERN = r"^[ \t\r\n]*+(?:null[ \t\r\n]*+)?\z"
_UNICODE_ESCAPE_PREFIXES = (r"\u005", r"\u006", r"\u007")


def is_announcement() -> Column:
    """Check whether the message is a source schema announcement. The prefix must match exactly, including spaces."""
    return F.col("message_value").startswith(ANNOUNCEMENT_PREFIX)


def is_control_message() -> Column:
    """Check whether the message has no change data: it is a schema announcement, blank or ``null``."""
    text = F.col("message_value")
    return text.isNull() | F.when(text.startswith("{"), is_announcement()).otherwise(
        text.rlike(_EMPTY_MESSAGE_PATTERN)
    )


def may_have_event_type(event_type: str) -> Column:
    """Build a prefilter for ``event_type`` that is much cheaper than parsing and has no false negatives.

    The event type either appears verbatim, or has a Unicode-escaped lowercase letter or underscore.
    """
    text = F.col("message_value")
    return reduce(
        or_,
        (
            text.contains(substring)
            for substring in (event_type, *_UNICODE_ESCAPE_PREFIXES)
        ),
    )


def decode_record(
    text: Column | str, payload_columns: Sequence[str] = PAYLOAD_COLUMNS
) -> Column:
    """Parse ``text`` into a change record struct, or null if it is malformed.

    Payload columns not in ``payload_columns`` are checked for syntax but not unescaped, which is cheaper.
    """
    fields = [
        field
        for field in RECORD_FIELDS
        if field.column in payload_columns or field.column not in PAYLOAD_COLUMNS
    ]
    return _parse_fields(text, fields)


def decode_record_lenient(text: Column | str) -> Column:
    """Like :func:`decode_record`, but numeric fields accept any JSON value and are returned as variants."""
    fields = [
        field._replace(sql_type="variant") if field in NUMBER_FIELDS else field
        for field in RECORD_FIELDS
    ]
    return _parse_fields(text, fields)


def _parse_fields(text: Column | str, fields: Sequence[Field]) -> Column:
    json_ddl = ", ".join(f"`{field.json_name}` {field.sql_type}" for field in fields)
    record_ddl = ", ".join(f"{field.column} {field.sql_type}" for field in fields)
    return parse_object(text, f"struct<{json_ddl}>").cast(f"struct<{record_ddl}>")


def encode_record() -> Column:
    """Serialize the record columns as a single line of JSON, omitting null fields."""
    return F.to_json(
        F.struct(
            *(F.col(field.column).alias(field.json_name) for field in RECORD_FIELDS)
        )
    )


def parse_message_fields() -> Column:
    """Parse the message's top-level fields into a map. Non-string values are returned as JSON text."""
    return parse_object("message_value", "map<string, string>")


def extract_extra_fields() -> Column:
    """Return the message fields that are not in the record schema, as an array of (key, value)."""
    known_fields = [field.json_name for field in RECORD_FIELDS]
    return F.filter(
        F.map_entries(parse_message_fields()),
        lambda entry: ~entry["key"].isin(known_fields),
    )
