"""Update analysis that pairs each before image with the after image following it in the same transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import with_pushdown_barrier
from rowtide.functions.payloads import extract_product_ids
from rowtide.functions.records import differing_columns, has_full_position, position
from rowtide.operators.apply import max_row_per_key, get_latest_positions
from rowtide.operators.graphs import follow_chains
from rowtide.operators.ordered import following, scan_in_order
from rowtide.schema import CONTRACT_COLUMNS, KEY_COLUMN, POSITION_COLUMNS
from rowtide.scratch import materialize

UPDATE_KEY_COLUMNS = ("log_sequence", "before_event")


def extract_update_images(
    records: DataFrame, columns: Sequence[str] = CONTRACT_COLUMNS
) -> DataFrame:
    """Return each image as a ``before`` or ``after`` struct of ``columns``, keyed by its update's ``before_event``.

    ``columns`` must be a prefix of the contract columns, so that the structs sort consistently with full images.
    """
    is_before = F.col("event_type") == "update_before"
    image = F.struct(*columns)
    images = records.filter(
        f"{KEY_COLUMN} IS NOT NULL AND event_type IN ('update_before', 'update_after')"
    )
    return images.filter(has_full_position()).select(
        "log_sequence",
        (
            F.col("event_number").cast("bigint") - F.when(is_before, 0).otherwise(1)
        ).alias("before_event"),
        F.when(is_before, image).alias("before"),
        F.when(~is_before, image).alias("after"),
    )


def aggregate_update_images(images: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each update's maximum ``before`` and ``after`` image (either may be null), plus any ``aggregates``.

    Uses a single aggregation rather than a self-join, and supports streaming.
    """
    return images.groupBy(*UPDATE_KEY_COLUMNS).agg(
        F.max("before").alias("before"), F.max("after").alias("after"), *aggregates
    )


def pair_update_images(
    records: DataFrame, columns: Sequence[str] = CONTRACT_COLUMNS
) -> DataFrame:
    """Return the updates that have both images, using the before image's log position."""
    return (
        aggregate_update_images(extract_update_images(records, columns))
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .selectExpr(
            "log_sequence",
            "try_cast(before_event AS int) AS event_number",
            "before",
            "after",
        )
    )


def add_pairing_status(updates: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Label the output of :func:`aggregate_update_images` as ``paired``, ``before_only`` or ``after_only``.

    Paired updates also list their changed columns.
    """
    before, after = F.col("before"), F.col("after")
    status = (
        F.when(after.isNull(), "before_only")
        .when(before.isNull(), "after_only")
        .otherwise("paired")
    )
    return updates.select(
        *UPDATE_KEY_COLUMNS,
        status.alias("status"),
        before[KEY_COLUMN].alias("old_id"),
        after[KEY_COLUMN].alias("new_id"),
        F.when(status == "paired", differing_columns("before", "after")).alias(
            "changed_columns"
        ),
        *passthrough_columns,
    )


def get_column_changes(records: DataFrame) -> DataFrame:
    """Return one row per update and changed column, with the old and new values."""
    stack_args = ", ".join(
        f"'{name}', before.{name}, after.{name}" for name in CONTRACT_COLUMNS
    )
    unpivot_sql = f"stack({len(CONTRACT_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    return (
        pair_update_images(records)
        .selectExpr(*POSITION_COLUMNS, f"after.{KEY_COLUMN}", unpivot_sql)
        .filter("NOT (old_value <=> new_value)")
    )


def product_list_changes(records: DataFrame) -> DataFrame:
    """Return the products that each update ``added`` or ``removed``, skipping updates with an unparseable list."""
    product_lists = F.struct(
        extract_product_ids("before.product_ids").alias("old"),
        extract_product_ids("after.product_ids").alias("new"),
    )
    diff_sql = """
        stack(2, 'added', array_except(lists.new, lists.old), 'removed', array_except(lists.old, lists.new))
        AS (direction, products)
    """
    return (
        pair_update_images(records, [KEY_COLUMN, "product_ids"])
        .filter("before.product_ids != after.product_ids")
        .select(
            *POSITION_COLUMNS,
            f"after.{KEY_COLUMN}",
            with_pushdown_barrier(product_lists).alias("lists"),
        )
        .selectExpr(*POSITION_COLUMNS, KEY_COLUMN, diff_sql)
        .selectExpr(
            *POSITION_COLUMNS,
            KEY_COLUMN,
            "explode(products) AS product_id",
            "direction",
        )
    )


def find_key_changes(records: DataFrame) -> DataFrame:
    """Return the updates that changed a contract's id from ``old_id`` to ``new_id``."""
    id_pairs = pair_update_images(records, [KEY_COLUMN]).selectExpr(
        *POSITION_COLUMNS,
        f"before.{KEY_COLUMN} AS old_id",
        f"after.{KEY_COLUMN} AS new_id",
    )
    return id_pairs.filter("old_id != new_id")


def find_orphaned_rows(state: DataFrame, records: DataFrame) -> DataFrame:
    """Return the live rows whose id changed after their last write, with the new id and the key change's position.

    Orphans occur because before images are not applied: a key change inserts the new row without deleting the old one.
    """
    key_changes = find_key_changes(records).withColumnsRenamed(
        {"old_id": KEY_COLUMN, "new_id": "moved_to"}
    )
    last_writes = (
        get_latest_positions(state)
        .filter("NOT is_deleted")
        .select(KEY_COLUMN, position().alias("written_at"))
    )
    return (
        max_row_per_key(key_changes, [KEY_COLUMN], [*POSITION_COLUMNS, "moved_to"])
        .join(last_writes, KEY_COLUMN)
        .filter(position() > F.col("written_at"))
        .select(KEY_COLUMN, "moved_to", *POSITION_COLUMNS)
    )


def key_lineage(records: DataFrame) -> DataFrame:
    """Resolve each key change through later key changes to its ``final_id``, with the chain length in ``hops``."""
    key_changes = materialize(find_key_changes(records))
    # Emit each key change under both ids. The successor of a change to an id is the next change from that id.
    id_events = key_changes.selectExpr("*", "explode(array(old_id, new_id)) AS visited")
    outgoing_position = F.when(F.col("visited") == F.col("old_id"), position())
    edges = (
        scan_in_order(
            id_events,
            ["visited"],
            POSITION_COLUMNS,
            {"successor": following(outgoing_position)},
        )
        .filter("visited = new_id")
        .select(
            position().alias("node"),
            "successor",
            F.col("new_id").alias("end_value"),
            "old_id",
            "new_id",
        )
    )
    return follow_chains(edges).selectExpr(
        "node.*", "old_id", "new_id", "end_value AS final_id", "hops"
    )
