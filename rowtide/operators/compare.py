"""Compare two states of the contract table. Both sides are resolved in a single aggregation, without a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import canonical_text, differing_columns
from rowtide.operators.apply import DumpPosition, images_to_records, select_writes
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    CONTRACT_COLUMNS,
    KEY_COLUMN,
    PAYLOAD_COLUMNS,
    PRECEDENCE_COLUMNS,
)


def _live_payload(write_col: str) -> Column:
    """Return the payload of the struct column ``write_col``, or null if the write is null or a delete."""
    return F.expr(
        f"if(NOT {write_col}.is_deleted, struct({', '.join(f'{write_col}.{name}' for name in PAYLOAD_COLUMNS)}), NULL)"
    )


def _pair_old_and_new(
    old_rows: DataFrame, new_rows: DataFrame, cumulative: bool
) -> DataFrame:
    """Return each contract's ``old`` and ``new`` live payload. If ``cumulative``, the new side includes the old rows."""
    combined = old_rows.withColumn("is_old", F.lit(True)).unionByName(
        new_rows.withColumn("is_old", F.lit(False)), allowMissingColumns=True
    )
    write = F.struct(*PRECEDENCE_COLUMNS)
    is_old = F.col("is_old")
    latest_writes = combined.groupBy(KEY_COLUMN).agg(
        F.max(F.when(is_old, write)).alias("old"),
        F.max(F.when(~is_old, write)).alias("new"),
    )
    if cumulative:
        latest_writes = latest_writes.withColumn("new", F.greatest("old", "new"))
    return latest_writes.select(
        KEY_COLUMN, _live_payload("old").alias("old"), _live_payload("new").alias("new")
    )


def _find_mismatches(state: DataFrame, dump: DataFrame) -> DataFrame:
    dump_rows = dump.select(*CONTRACT_COLUMNS, F.lit(False).alias("is_deleted"))
    return _pair_old_and_new(state, dump_rows, cumulative=False).filter(
        "NOT (old <=> new)"
    )


def classify_write_effects(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` to ``state`` and label each resulting row ``created``, ``changed`` or ``unchanged``."""
    effect = "CASE WHEN old IS NULL THEN 'created' WHEN old <=> new THEN 'unchanged' ELSE 'changed' END AS effect"
    return (
        _pair_old_and_new(state, writes, cumulative=True)
        .filter("new IS NOT NULL")
        .selectExpr(KEY_COLUMN, "new.*", effect)
    )


def net_changes(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Compact ``writes`` into at most one change per contract with the same net effect on ``state``."""
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action"
    return (
        _pair_old_and_new(state, writes, cumulative=True)
        .filter("NOT (old <=> new)")
        .selectExpr(action, KEY_COLUMN, "coalesce(new, old) AS image")
        .select("action", KEY_COLUMN, "image.*")
    )


def diff_against_dump(state: DataFrame, dump: DataFrame) -> DataFrame:
    """Return contracts that are ``missing`` from the replica, ``extra`` in it, or ``different`` from the dump."""
    status = F.expr(
        "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra' ELSE 'different' END"
    )
    diff_columns = F.when(status == "different", differing_columns("old", "new"))
    return _find_mismatches(state, dump).select(
        KEY_COLUMN, status.alias("status"), diff_columns.alias("differing_columns")
    )


def build_repair_feed(
    state: DataFrame, dump: DataFrame, dump_position: DumpPosition
) -> DataFrame:
    """Build the change records that reconcile the replica with the dump, at the dump's log position."""
    images = """
        inline(CASE
            WHEN old IS NULL THEN array(struct(1, 'insert', new AS image))
            WHEN new IS NULL THEN array(struct(1, 'delete', old AS image))
            ELSE array(struct(1, 'update_before', old AS image), struct(2, 'update_after', new AS image))
        END) AS (event_number, event_type, image)
    """
    return images_to_records(
        _find_mismatches(state, dump)
        .selectExpr(KEY_COLUMN, images)
        .select("*", "image.*"),
        dump_position,
    )


def compute_bucket_checksums(
    contracts: DataFrame, num_buckets: int = 65_536
) -> DataFrame:
    """Bucket one site's contracts by id hash and compute each bucket's ``row_count`` and sum of row CRC-32 values."""
    bucket = (F.crc32(F.col(KEY_COLUMN).cast("binary")) % num_buckets).cast("int")
    row_checksum = F.crc32(canonical_text(CONTRACT_COLUMNS).cast("binary"))
    return contracts.groupBy(bucket.alias("bucket_number")).agg(
        F.count("*").alias("row_count"), F.sum(row_checksum).alias("checksum")
    )


def compare_checksums(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two sites' :func:`compute_bucket_checksums`. Only buckets not ``in_sync`` need their rows transferred."""
    return (
        source.toDF("bucket_number", "source_rows", "source_checksum")
        .join(
            replica.toDF("bucket_number", "replica_rows", "replica_checksum"),
            "bucket_number",
            "full",
        )
        .fillna(0)
        .withColumn(
            "in_sync",
            F.expr("source_rows = replica_rows AND source_checksum = replica_checksum"),
        )
    )


def arrival_order_drift(changes: DataFrame) -> DataFrame:
    """Find contracts left ``revived``, ``lost`` or ``stale`` by applying ``changes`` in arrival rather than log order."""
    log_payload = _live_payload("newest")
    arrival_payload = _live_payload("latest")
    drift = (
        F.when(log_payload.isNull(), "revived")
        .when(arrival_payload.isNull(), "lost")
        .otherwise("stale")
    )
    return (
        select_writes(changes)
        .groupBy(KEY_COLUMN)
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("newest"),
            F.max(F.struct(*ARRIVAL_ORDER_COLUMNS, *PRECEDENCE_COLUMNS)).alias(
                "latest"
            ),
        )
        .filter(~log_payload.eqNullSafe(arrival_payload))
        .select(
            KEY_COLUMN,
            drift.alias("drift"),
            F.col("newest.log_sequence").alias("newest_sequence"),
            F.col("latest.log_sequence").alias("last_sequence"),
        )
    )
