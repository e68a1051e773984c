"""Source transactions and server failovers, inferred from row images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import in_transaction, is_valid
from rowtide.operators.graphs import connected_components
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import following, previous, scan_in_order, sum_before
from rowtide.schema import KEY_COLUMN, TRANSACTION_KEY_COLUMNS
from rowtide.scratch import materialize


def summarize_transactions(records: DataFrame) -> DataFrame:
    """Count each transaction's contracts and distinct events by type, and set ``looks_whole`` if it appears complete.

    The log has no commit marker, so only gaps below the highest event number can be detected.
    """
    return (
        records.filter(is_valid() & in_transaction())
        .select(*TRANSACTION_KEY_COLUMNS, "event_number", "event_type", KEY_COLUMN)
        .distinct()
        .withColumn("place", F.expr("if(event_number > 0, event_number, NULL)"))
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            F.expr("count_if(event_type = 'insert') AS inserts"),
            F.expr("count_if(event_type = 'update_before') AS before_images"),
            F.expr("count_if(event_type = 'update_after') AS after_images"),
            F.expr("count_if(event_type = 'delete') AS deletes"),
            F.count_distinct(KEY_COLUMN).alias("contracts"),
            F.expr("ifnull(max(place), 0) - count(DISTINCT place) AS missing_events"),
            F.expr("every(event_number IS NOT NULL) AS all_numbered"),
        )
        .withColumn(
            "looks_whole",
            F.expr(
                "missing_events = 0 AND all_numbered AND before_images = after_images"
            ),
        )
        .drop("all_numbered")
    )


def find_server_segments(records: DataFrame) -> DataFrame:
    """Return the contiguous log segments written by a single server. Each segment after the first marks a failover."""
    server = F.col("server_id")
    order = ["log_sequence"]
    transactions = (
        records.filter(in_transaction())
        .groupBy(*order)
        .agg(F.min(server).alias("server_id"))
    )
    scans = {
        "before": previous(server),
        "after": following(server),
        "place": sum_before(F.lit(1)),
    }
    # Keep only the first and last transaction of each segment before numbering the segments.
    segment_boundaries = materialize(
        scan_in_order(transactions, [], order, scans)
        .filter("NOT (server_id <=> before AND server_id <=> after)")
        .selectExpr(
            *TRANSACTION_KEY_COLUMNS, "place", "NOT (server_id <=> after) AS closes"
        )
    )
    return (
        scan_in_order(
            segment_boundaries,
            [],
            order,
            {"closed": sum_before(F.col("closes").cast("int"))},
        )
        .groupBy((F.col("closed") + 1).alias("stretch_number"), "server_id")
        .agg(
            F.min("log_sequence").alias("first_sequence"),
            F.max("log_sequence").alias("last_sequence"),
            F.expr("max(place) - min(place) + 1 AS transactions"),
        )
    )


def compute_replay_groups(records: DataFrame) -> DataFrame:
    """Split the contracts into the smallest groups that no transaction spans, each identified by its minimum id.

    Each contract in a transaction is linked only to that transaction's minimum id, so the edge count is linear
    rather than quadratic in transaction size.
    """
    valid_records = records.filter(is_valid())
    transaction_contracts = valid_records.filter(in_transaction()).select(
        *TRANSACTION_KEY_COLUMNS, KEY_COLUMN
    )
    min_ids = materialize(
        transaction_contracts.groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(F.min(KEY_COLUMN).alias("anchor"), F.max(KEY_COLUMN).alias("highest"))
        .filter("anchor != highest")
        .drop("highest")
    )
    edges = (
        join_lookup(transaction_contracts, min_ids, TRANSACTION_KEY_COLUMNS)
        .selectExpr("anchor AS a", f"{KEY_COLUMN} AS b")
        .filter("a != b")
    )
    components = connected_components(edges.distinct())
    groups = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("lowest"), F.count("*").alias("size")
        )
    )
    return (
        valid_records.select(KEY_COLUMN)
        .distinct()
        .join(
            join_lookup(components, groups, ["component"]).withColumnRenamed(
                "node", KEY_COLUMN
            ),
            KEY_COLUMN,
            "left",
        )
        .selectExpr(
            KEY_COLUMN,
            f"ifnull(lowest, {KEY_COLUMN}) AS group_id",
            "ifnull(size, 1) AS group_size",
        )
    )
