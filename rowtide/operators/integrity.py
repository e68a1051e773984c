"""Integrity checks for change log errors that replication silently accepts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import (
    differing_columns,
    fingerprint,
    has_full_position,
    is_valid,
    is_write,
)
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import previous, scan_in_order
from rowtide.schema import KEY_COLUMN, PAYLOAD_COLUMNS, POSITION_COLUMNS
from rowtide.scratch import materialize

_PREVIOUS_POSITION = (
    "prior.log_sequence AS previous_sequence",
    "prior.event_number AS previous_event",
)


def before_image_mismatches(records: DataFrame) -> DataFrame:
    """Find before images and deletes that differ from the contract's previous write, indicating a lost change."""
    event_type = F.col("event_type")
    payload = F.struct(*PAYLOAD_COLUMNS)
    images_by_position = (
        records.filter(is_valid() & has_full_position())
        .groupBy(*POSITION_COLUMNS, KEY_COLUMN)
        .agg(
            F.max(F.when(event_type == "update_before", payload)).alias("before_image"),
            F.max(F.when(event_type == "delete", payload)).alias("deleted_row"),
            F.max(F.when(event_type.isin("insert", "update_after"), payload)).alias(
                "written_row"
            ),
        )
    )
    after_image = F.expr("if(deleted_row IS NULL, written_row, NULL) AS row_left")
    write = F.when(
        F.expr("deleted_row IS NOT NULL OR written_row IS NOT NULL"),
        F.struct(*POSITION_COLUMNS, after_image),
    )
    before_images = "stack(2, 'update_before', before_image, 'delete', deleted_row) AS (event_type, image)"
    return (
        scan_in_order(
            materialize(images_by_position),
            [KEY_COLUMN],
            POSITION_COLUMNS,
            {"prior": previous(write)},
        )
        .selectExpr(
            KEY_COLUMN,
            *POSITION_COLUMNS,
            before_images,
            *_PREVIOUS_POSITION,
            "prior.row_left",
        )
        .filter("image != row_left")
        .withColumn("differing_columns", differing_columns("image", "row_left"))
        .drop("image", "row_left")
    )


def lifecycle_violations(records: DataFrame) -> DataFrame:
    """Find invalid transitions between a contract's consecutive writes, such as an insert over a live contract."""
    writes = (
        records.filter(is_write() & has_full_position())
        .groupBy(KEY_COLUMN, *POSITION_COLUMNS)
        .agg(
            F.expr("any(event_type = 'delete') AS deletes"),
            F.expr("every(event_type = 'insert') AS inserts"),
        )
    )
    violation = """
        CASE
            WHEN inserts THEN if(NOT prior.deletes, 'insert_over_live', NULL)
            WHEN prior.deletes THEN if(deletes, 'double_delete', 'update_of_deleted')
        END AS violation
    """
    return (
        scan_in_order(
            writes,
            [KEY_COLUMN],
            POSITION_COLUMNS,
            {"prior": previous(F.struct(*POSITION_COLUMNS, "deletes"))},
        )
        .selectExpr(KEY_COLUMN, *POSITION_COLUMNS, violation, *_PREVIOUS_POSITION)
        .filter("violation IS NOT NULL")
    )


def position_conflicts(records: DataFrame) -> DataFrame:
    """Find log positions with multiple distinct changes. Tie-breaking only applies where ``same_contract`` is true."""
    return (
        records.filter(is_valid() & has_full_position())
        .groupBy(
            *POSITION_COLUMNS, KEY_COLUMN, fingerprint(["event_type", *PAYLOAD_COLUMNS])
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct(KEY_COLUMN).alias("contracts"),
            F.sum("copies").alias("filed_rows"),
        )
        .filter("variants > 1")
        .withColumn("same_contract", F.col("variants") > F.col("contracts"))
    )


def find_suspect_ids(records: DataFrame, max_length: int = 30) -> DataFrame:
    """Find ids that are blank, too long for the source key column, padded, or duplicates ignoring case and padding."""
    ids = (
        records.filter(is_valid())
        .select(KEY_COLUMN)
        .distinct()
        .withColumn(
            "folded_id",
            F.translate(F.trim(KEY_COLUMN), ascii_lowercase, ascii_uppercase),
        )
    )
    collisions = (
        ids.groupBy("folded_id")
        .agg((F.count("*") - 1).alias("lookalikes"))
        .filter("lookalikes > 0")
    )
    return (
        join_lookup(ids, materialize(collisions), ["folded_id"], "left")
        .selectExpr(
            KEY_COLUMN,
            "folded_id",
            "folded_id = '' AS is_blank",
            f"char_length({KEY_COLUMN}) > {max_length} AS is_too_long",
            f"{KEY_COLUMN} != trim({KEY_COLUMN}) AS is_padded",
            "ifnull(lookalikes, 0) AS lookalikes",
        )
        .filter("is_blank OR is_too_long OR is_padded OR lookalikes > 0")
    )
