"""Quarantine, audit and result tables that replication writes alongside the replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    KEY_COLUMN,
    MESSAGE_ID_COLUMNS,
    RECORD_COLUMNS,
    build_ddl,
)
from rowtide.sources.batch_table import BatchTable


class Quarantine(BatchTable):
    """Invalid messages with their raw text, rejection reason and occurrence count (``copies``).

    Messages from text files have no partition or offset, so they are identified by ``source_file`` and text instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_ddl(
            *ARRIVAL_ORDER_COLUMNS,
            "message_value",
            reason="string",
            source_file="string",
            copies="bigint",
        )
        super().__init__(spark, path, schema)

    def add(self, rejected_df: DataFrame, label: str | None = None) -> None:
        """Append a micro-batch idempotently by ``label``. Without a label, append only messages not yet stored."""
        if "source_file" not in rejected_df.columns:
            rejected_df = rejected_df.withColumn(
                "source_file", F.lit(None).cast("string")
            )
        if label is None:
            dedup_keys = [*MESSAGE_ID_COLUMNS, "source_file", "message_value"]
            counts_df = rejected_df.groupBy(*dedup_keys, "arrived_at", "reason").agg(
                F.count("*").alias("copies")
            )
            rejected_df = self.unseen(counts_df, dedup_keys)
        else:
            rejected_df = rejected_df.withColumn("copies", F.lit(1).cast("bigint"))
        # Rejected rows are rare, so rebalance to avoid writing one small file per parsing task.
        self.append(rejected_df.hint("rebalance"), label)


class AuditTable(BatchTable):
    """The processing outcome of every message, with its identifiers and raw text."""

    def __init__(self, spark: SparkSession, path: str):
        audit_ddl = "outcome string, change_key string, process_id string"
        super().__init__(
            spark,
            path,
            f"{build_ddl(*MESSAGE_ID_COLUMNS)}, {audit_ddl}, {build_ddl(KEY_COLUMN, 'message_value')}",
        )


class ResultTable(BatchTable):
    """Every processed record, including before images, for downstream consumers."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"change_key string, process_id string, {build_ddl(*RECORD_COLUMNS)}",
        )
