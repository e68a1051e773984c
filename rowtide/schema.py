"""Column names, types and wire format constants shared across the library."""

from typing import NamedTuple


class Field(NamedTuple):
    """One field of a change record."""

    column: str
    json_name: str
    sql_type: str


# Change message fields in wire order: six envelope fields followed by the eight table columns.
RECORD_FIELDS = (
    Field("log_domain", "domain", "int"),
    Field("server_id", "server_id", "int"),
    Field("log_sequence", "sequence", "bigint"),
    Field("event_number", "event_number", "int"),
    Field("epoch_seconds", "timestamp", "bigint"),
    Field("event_type", "event_type", "string"),
    Field("contract_id", "Contract_ID", "string"),
    Field("product_ids", "Product_IDs", "string"),
    Field("service_ids", "Service_IDs", "string"),
    Field("contract_info_assets", "ContractInfoAssets", "string"),
    Field("contract_operations", "ContractOperations", "string"),
    Field("channels", "Channels", "string"),
    Field("applicable_location", "ApplicableLocation", "string"),
    Field("tags", "Tags", "string"),
)
NUMBER_FIELDS = tuple(field for field in RECORD_FIELDS if field.sql_type != "string")

# The exact prefix of a schema announcement emitted by the CDC tool.
ANNOUNCEMENT_PREFIX = '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", "name": "ChangeRecord", "fields":'

# Maps each wire event type to the replication outcome for a valid record.
OUTCOME_BY_EVENT_TYPE = {
    "insert": "inserted",
    "update_before": "ignored",
    "update_after": "updated",
    "delete": "deleted",
}
EVENT_TYPES = tuple(OUTCOME_BY_EVENT_TYPE)
WRITE_TYPES = ("insert", "update_after", "delete")
VALID_OUTCOMES = tuple(OUTCOME_BY_EVENT_TYPE.values())
WRITE_OUTCOMES = tuple(OUTCOME_BY_EVENT_TYPE[event_type] for event_type in WRITE_TYPES)
REJECT_REASONS = ("malformed", "bad_event_type", "null_key")

RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)
KEY_COLUMN = "contract_id"
PAYLOAD_COLUMNS = RECORD_COLUMNS[RECORD_COLUMNS.index(KEY_COLUMN) + 1 :]
CONTRACT_COLUMNS = (KEY_COLUMN, *PAYLOAD_COLUMNS)
POSITION_COLUMNS = ("log_sequence", "event_number")
TRANSACTION_KEY_COLUMNS = ("server_id", "log_sequence")

# Replica row columns. A row with is_deleted set is a tombstone, which prevents late writes from recreating the contract.
STATE_COLUMNS = (*CONTRACT_COLUMNS, *POSITION_COLUMNS, "is_deleted")

# Writes to a contract are ordered by these columns, nulls lowest. This is a total order, so the selected write
# does not depend on arrival order, batching or duplicates.
PRECEDENCE_COLUMNS = (*POSITION_COLUMNS, "is_deleted", *PAYLOAD_COLUMNS)

MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")
ARRIVAL_ORDER_COLUMNS = ("arrived_at", *MESSAGE_ID_COLUMNS)
TOPIC_COLUMNS = (*MESSAGE_ID_COLUMNS, "arrived_at", "message_key", "message_value")

COLUMN_TYPES = {field.column: field.sql_type for field in RECORD_FIELDS} | {
    "is_deleted": "boolean",
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "arrived_at": "timestamp",
    "message_key": "string",
    "message_value": "string",
}


def build_ddl(*columns: str, **extra_columns: str) -> str:
    """Build a DDL schema from ``columns`` in ``COLUMN_TYPES``, followed by ``extra_columns`` given as ``name=type``."""
    types = {name: COLUMN_TYPES[name] for name in columns} | extra_columns
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
