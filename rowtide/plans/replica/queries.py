"""Queries for writing, maintaining and reading a stored replica. Input tables are read-only; writes go to a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs import maintenance
from rowtide.jobs.intake import validate_records
from rowtide.jobs.replication import split_by_day
from rowtide.operators import apply, lookups, sketches
from rowtide.operators.compare import classify_write_effects
from rowtide.scratch import materialize, resolve_work_dir
from rowtide.sources.replica import Replica
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader


def _read_changes_by_type(tables: TableReader, event_type: str) -> DataFrame:
    return tables.read("change_records").filter(F.col("event_type") == event_type)


def _upsert_and_compare(
    spark: SparkSession, data_dir: str, work_dir: str | None, event_type: str
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    replica = Replica.copy_of(
        tables.read("replica_state"), f"{resolve_work_dir(spark, work_dir)}/replica"
    )
    return classify_write_effects(
        tables.read("replica_state"),
        replica.apply(_read_changes_by_type(tables, event_type)),
    )


def apply_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the archive, merge its inserts, updates and deletes into the replica, and return the live contracts."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    changes = validate_records(
        tables.read("change_records"), f"{base_dir}/rejected_records"
    )
    replica = Replica.copy_of(tables.read("replica_state"), f"{base_dir}/replica")
    replica.apply(changes)
    return replica.current()


def apply_inserts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's inserts, overwriting existing ids, and return the ``effect`` on each live contract."""
    return _upsert_and_compare(spark, data_dir, work_dir, "insert")


def apply_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's after images, inserting missing ids, and return the ``effect`` on each live contract."""
    return _upsert_and_compare(spark, data_dir, work_dir, "update_after")


def apply_deletes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the archive's deletes as tombstones, even for missing ids, and return the remaining contracts."""
    tables = TableReader(spark, data_dir)
    replica = Replica.copy_of(
        tables.read("replica_state"), f"{resolve_work_dir(spark, work_dir)}/replica"
    )
    replica.apply(_read_changes_by_type(tables, "delete"))
    return replica.current()


def write_replica(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Write the archive to a new replica in batches of days, and return the stored rows and tombstones.

    The first batch is replayed at the end to simulate a rewind. Writes are idempotent, so the result is unchanged.
    """
    replica = Replica(spark, f"{resolve_work_dir(spark, work_dir)}/replica")
    batches = split_by_day(
        TableReader(spark, data_dir).read("change_records"), num_batches
    )
    for batch in [*batches, batches[0]]:
        replica.apply(batch)
    return replica.read()


def apply_partial_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from the archive, treating nulls in a row image as unchanged columns."""
    return apply.apply_partial_images(
        TableReader(spark, data_dir).read("change_records")
    )


def compact_replica(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the replica with one row per contract, and count the dropped rows."""
    destination = Replica(
        spark, f"{resolve_work_dir(spark, work_dir)}/compacted_replica"
    )
    return maintenance.compact_into(
        TableReader(spark, data_dir).read("replica_state"), destination
    )


def purge_tombstones(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the replica, purging tombstones not needed to replay the archive, and report on every tombstone."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    destination = Replica(spark, f"{base_dir}/purged_replica")
    return maintenance.purge_tombstones_into(
        tables.read("replica_state"),
        tables.read("change_records"),
        destination,
        f"{base_dir}/tombstones",
    )


def retire_orphaned_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the archive to the replica, then delete and return the rows orphaned by key changes."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    records = tables.read("change_records")
    replica = Replica.copy_of(tables.read("replica_state"), f"{base_dir}/replica")
    replica.apply(records, "archive")
    return maintenance.delete_orphans(
        replica, records, f"{base_dir}/orphans", "retirement"
    )


def lookup_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every requested contract that is live in the stored replica."""
    tables = TableReader(spark, data_dir)
    return lookups.lookup_contracts(
        tables.read("replica_state"), tables.read("lookup_requests")
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's contract as of the requested log position."""
    tables = TableReader(spark, data_dir)
    writes = apply.union_changes(
        tables.read("replica_state"), tables.read("change_records")
    )
    return lookups.lookup_as_of(writes, tables.read("lookup_requests"))


def approx_membership_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the live ids, and use only the filter to check which requested ids may exist."""
    tables = TableReader(spark, data_dir)
    live_ids = materialize(apply.get_live_ids(tables.read("replica_state")))
    bloom_filter = save_result(
        sketches.build_membership_filter(live_ids),
        f"{resolve_work_dir(spark, work_dir)}/membership_filter",
    )
    return sketches.probe_membership_filter(
        bloom_filter, tables.read("lookup_requests")
    )
