"""Merge-on-read Parquet replicas of the contract table.

A write appends the batch's latest row per contract and never touches existing data, so its cost depends only on
the batch size. Readers select the latest row across all batches; compaction keeps that cheap.
"""

from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.apply import (
    get_current_table,
    max_row_per_key,
    get_latest_rows,
    to_state,
    select_writes,
)
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    CONTRACT_COLUMNS,
    KEY_COLUMN,
    MESSAGE_ID_COLUMNS,
    PAYLOAD_COLUMNS,
    STATE_COLUMNS,
    build_ddl,
)
from rowtide.sources.batch_table import BatchTable


class Target(Protocol):
    """A sink that replication can write to."""

    def apply(self, changes_df: DataFrame, label: str | None = None) -> object:
        """Apply a batch of change records. Must be idempotent for a given ``label``."""


class ReadableTarget(Target, Protocol):
    """A target whose contracts can be read back."""

    def rows(self) -> DataFrame:
        """Return the stored rows, including tombstones. The latest row per contract takes precedence."""

    def current(self) -> DataFrame:
        """Return the current contracts, excluding tombstones."""


class Replica(BatchTable):
    """A replica that applies changes in log order, regardless of arrival order, batching or duplicates.

    :meth:`read` returns one row per contract, including tombstones; :meth:`current` returns the consumer-facing view.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_ddl(*STATE_COLUMNS))

    @classmethod
    def copy_of(cls, state_df: DataFrame, path: str) -> Self:
        """Return the replica at ``path``, bootstrapping it from ``state_df`` if it has no batches yet."""
        replica = cls(state_df.sparkSession, path)
        if replica.is_new():
            replica.append(state_df, "initial-state")
        return replica

    def resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df)

    def apply(self, changes_df: DataFrame, label: str | None = None) -> DataFrame:
        """Apply change records as upserts and deletes, and return the stored batch."""
        return self.append(get_latest_rows(to_state(changes_df)), label)

    def current(self) -> DataFrame:
        """Return the current contracts, excluding tombstones."""
        return get_current_table(self.rows())


class ArrivalOrderReplica(BatchTable):
    """A replica that models a single naive consumer: the last write to arrive wins, even if it is stale."""

    resolved_batches = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            build_ddl(
                KEY_COLUMN, *ARRIVAL_ORDER_COLUMNS, "is_deleted", *PAYLOAD_COLUMNS
            ),
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, [KEY_COLUMN], [*ARRIVAL_ORDER_COLUMNS, "is_deleted", *PAYLOAD_COLUMNS]
        )

    def apply(self, changes_df: DataFrame, label: str | None = None) -> DataFrame:
        """Apply decoded messages as upserts and deletes, and return the stored batch."""
        return self.append(self.resolve(select_writes(changes_df)), label)

    def current(self) -> DataFrame:
        """Return the current contracts, each with the ID of the message that wrote it."""
        return (
            self.read()
            .filter("NOT is_deleted")
            .select(*CONTRACT_COLUMNS, *MESSAGE_ID_COLUMNS)
        )
