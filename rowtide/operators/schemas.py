"""Detection of schema drift between the source table and the fixed record schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import with_pushdown_barrier, parse_object
from rowtide.functions.messages import extract_extra_fields, is_announcement
from rowtide.operators.apply import get_latest_messages, select_writes
from rowtide.operators.decode import (
    classify_messages,
    select_decoded_records,
    deduplicate_messages,
    decode_valid_changes,
)
from rowtide.operators.ordered import previous, scan_in_order
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    KEY_COLUMN,
    MESSAGE_ID_COLUMNS,
    build_ddl,
)

ANNOUNCEMENT_SCHEMA = build_ddl(
    *ARRIVAL_ORDER_COLUMNS,
    sequence="bigint",
    columns="array<struct<name string, real_type string, length bigint>>",
    renamed_from="array<string>",
)


def parse_announcements(messages: DataFrame) -> DataFrame:
    """Return each parseable schema announcement with its ordered list of table ``columns``.

    Envelope fields have no ``real_type`` and are dropped. For duplicate names, the first is kept. Some sources also
    provide the log ``sequence`` at which the schema takes effect and each column's former name in ``renamed_from``.
    """
    parsed = parse_object(
        "message_value", "struct<fields array<variant>, sequence variant>"
    )
    sequence_sql = r"try_cast(regexp_extract(to_json(parsed.sequence), r'^-?[0-9]+\z', 0) AS bigint) AS sequence"
    fields_sql = """
        filter(transform(parsed.fields, field -> struct(
            try_variant_get(field, '$.name', 'string') AS name,
            try_variant_get(field, '$.real_type', 'string') AS real_type,
            try_variant_get(field, '$.length', 'bigint') AS length,
            try_variant_get(field, '$.renamed_from', 'string') AS renamed_from)
        ), c -> c.name IS NOT NULL AND c.real_type IS NOT NULL) AS listed
    """
    columns_sql = "transform(listed, c -> struct(c.name AS name, c.real_type AS real_type, c.length AS length)) AS columns"
    return (
        deduplicate_messages(messages.filter(is_announcement()))
        .select(*ARRIVAL_ORDER_COLUMNS, with_pushdown_barrier(parsed).alias("parsed"))
        .filter("parsed.fields IS NOT NULL")
        .selectExpr(*ARRIVAL_ORDER_COLUMNS, sequence_sql, fields_sql)
        .withColumn(
            "listed",
            F.expr(
                "filter(listed, (c, i) -> array_position(listed.name, c.name) = i + 1)"
            ),
        )
        .selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            "sequence",
            columns_sql,
            "listed.renamed_from AS renamed_from",
        )
    )


def get_schema_versions(announcements: DataFrame) -> DataFrame:
    """Return the announcements that change the schema, with the previous column list as ``prior_columns``."""
    scans = {"prior_columns": previous(F.col("columns"))}
    return scan_in_order(announcements, [], ARRIVAL_ORDER_COLUMNS, scans).filter(
        "NOT (columns <=> prior_columns)"
    )


def schema_changes(announcements: DataFrame) -> DataFrame:
    """Return one row for each column that an announcement ``added``, ``removed`` or ``altered``."""
    old_map_sql, new_map_sql = (
        f"map_from_arrays({columns}.name, {columns})"
        for columns in ("ifnull(prior_columns, slice(columns, 1, 0))", "columns")
    )
    column_pairs_sql = f"explode(map_zip_with({old_map_sql}, {new_map_sql}, (name, old, new) -> struct(old, new))) AS (column_name, sides)"
    return (
        get_schema_versions(announcements)
        .selectExpr(*ARRIVAL_ORDER_COLUMNS, column_pairs_sql)
        .select("*", "sides.*")
        .filter("NOT (old <=> new)")
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "arrived_at",
            "column_name",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'altered' END AS change_kind",
            "old.real_type AS old_type",
            "old.length AS old_length",
            "new.real_type AS new_type",
            "new.length AS new_length",
        )
    )


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Summarize each JSON field that decoding drops: message count, non-null count, and first and last arrival."""
    with_extras = messages.select(
        "*", with_pushdown_barrier(extract_extra_fields()).alias("extras")
    ).filter("size(extras) > 0")
    return (
        select_decoded_records(classify_messages(with_extras, payload=()))
        .select(*ARRIVAL_ORDER_COLUMNS, F.inline("extras"))
        .groupBy(*ARRIVAL_ORDER_COLUMNS, F.col("key").alias("field_name"))
        .agg(F.expr("any(value IS NOT NULL) AS is_filled"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_filled").alias("filled"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def extract_added_column_values(messages: DataFrame) -> DataFrame:
    """Extract the fields that decoding dropped from each live contract's latest write, reparsing only those writes."""
    return (
        get_latest_messages(select_writes(decode_valid_changes(messages)))
        .filter("NOT is_deleted")
        .select(KEY_COLUMN, F.inline(extract_extra_fields()))
        .groupBy(KEY_COLUMN, F.col("key").alias("field_name"))
        .agg(F.max("value").alias("field_value"))
    )
