"""The version history (SCD Type 2) of every contract, maintained incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.records import position
from rowtide.operators.apply import max_row_per_key
from rowtide.operators.decode import decode_valid_changes
from rowtide.operators.history import to_versions, deduplicate_writes_by_position
from rowtide.operators.joins import MAX_FILTER_LITERALS, any_of, join_lookup
from rowtide.operators.ordered import following, scan_in_order
from rowtide.schema import (
    KEY_COLUMN,
    PAYLOAD_COLUMNS,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    STATE_COLUMNS,
    build_ddl,
)
from rowtide.scratch import cached, temporary_tables
from rowtide.session import settings
from rowtide.sources.batch_table import BatchTable
from rowtide.streaming.runtime import start_stream

_VERSION_KEY_COLUMNS = [*POSITION_COLUMNS, KEY_COLUMN]
# Let AQE coalesce cached partitions. Otherwise even a tiny batch's heads are cached, then written, in one part
# per shuffle partition.
_CACHE_COALESCING_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class _VersionWriteTable(BatchTable):
    """Writes deduplicated by contract and log position."""

    def resolve(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, _VERSION_KEY_COLUMNS, ["is_deleted", *PAYLOAD_COLUMNS]
        )


class _VersionHeadTable(BatchTable):
    """The log position of each contract's latest write, whose version is still open."""

    cluster_by = KEY_COLUMN

    def resolve(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, [KEY_COLUMN], POSITION_COLUMNS)


class _VersionLinkTable(BatchTable):
    """The end position (``ends``) of each superseded write. Late writes can only lower it, so the minimum is kept."""

    cluster_by = KEY_COLUMN

    def resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_VERSION_KEY_COLUMNS).agg(F.min("ends").alias("ends"))


class VersionHistory:
    """Stores versions in three tables: ``writes`` holds the payloads, and the narrow ``heads`` and ``links`` order them.

    An in-order write only closes its contract's head. Links are read only for late writes, and only those for the
    same contract that end after the late write. Updates never read or rewrite stored payloads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.writes = _VersionWriteTable(
            spark, f"{path}/writes", build_ddl(*STATE_COLUMNS)
        )
        self.heads = _VersionHeadTable(
            spark, f"{path}/heads", build_ddl(*_VERSION_KEY_COLUMNS)
        )
        self.links = _VersionLinkTable(
            spark,
            f"{path}/links",
            build_ddl(
                *_VERSION_KEY_COLUMNS, ends=f"struct<{build_ddl(*POSITION_COLUMNS)}>"
            ),
        )

    def follow(
        self,
        messages_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of the topic into the history."""
        return start_stream(
            decode_valid_changes(messages_df).select(*RECORD_COLUMNS),
            self.apply,
            checkpoint,
            trigger_interval,
        )

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Merge change records into the history and link them to their predecessors and successors."""
        spark = self.writes.spark
        new_keys_df = self.writes.append(
            deduplicate_writes_by_position(changes_df), label
        ).select(*_VERSION_KEY_COLUMNS)
        contracts_df = max_row_per_key(
            new_keys_df,
            [KEY_COLUMN],
            POSITION_COLUMNS,
            F.min(position()).alias("earliest"),
        )
        # Cache only the batch's own IDs and positions, since the neighbouring versions can grow with the history.
        with settings(spark, _CACHE_COALESCING_CONFIG), cached(new_keys_df), cached(
            contracts_df
        ), temporary_tables(spark) as materialize:
            positions_df = new_keys_df.withColumn("is_new", F.lit(True))
            if not self.heads.is_new():
                num_contracts = contracts_df.count()
                heads_df = materialize(
                    self._stored_heads(contracts_df, num_contracts, label)
                )
                neighbours_df = materialize(
                    heads_df.select(*_VERSION_KEY_COLUMNS).union(
                        self._overtaking(heads_df, num_contracts, label)
                    )
                )
                positions_df = positions_df.union(
                    neighbours_df.withColumn("is_new", F.lit(False))
                )
            self.links.append(_build_new_links(positions_df), label)
            self.heads.append(contracts_df, label)

    def read(self) -> DataFrame:
        """Return every version with its validity interval in the log."""
        return to_versions(
            self.writes.read().join(self.links.read(), _VERSION_KEY_COLUMNS, "left")
        )

    def _stored_heads(
        self, contracts_df: DataFrame, num_contracts: int, label: str | None
    ) -> DataFrame:
        """Return each contract's head from before this batch, if any, along with its ``earliest`` new position."""
        candidates_df = self.heads.rows_near(contracts_df, without=label)
        stored_df = join_lookup(
            candidates_df,
            contracts_df.select(KEY_COLUMN, "earliest"),
            [KEY_COLUMN],
            lookup_size=num_contracts,
        )
        return max_row_per_key(stored_df, [KEY_COLUMN, "earliest"], POSITION_COLUMNS)

    def _overtaking(
        self, heads_df: DataFrame, num_contracts: int, label: str | None
    ) -> DataFrame:
        """For contracts with a late write, return the stored positions whose versions end after the ``earliest`` new one.

        Contracts with the oldest late writes get individual predicates, so they do not widen the scan for the rest.
        """
        late_df = heads_df.filter(F.col("earliest") < position()).select(
            KEY_COLUMN, "earliest"
        )
        end_sequence = F.col("ends.log_sequence")
        oldest_rows = (
            late_df.select(KEY_COLUMN, "earliest.log_sequence")
            .orderBy("log_sequence")
            .take(MAX_FILTER_LITERALS + 1)
        )
        predicates = [
            (F.col(KEY_COLUMN) == key) & (end_sequence >= min_sequence)
            for key, min_sequence in oldest_rows[:MAX_FILTER_LITERALS]
        ]
        predicates += [
            end_sequence >= min_sequence
            for _, min_sequence in oldest_rows[MAX_FILTER_LITERALS:]
        ]
        candidates_df = self.links.rows(without=label).filter(any_of(predicates))
        return (
            join_lookup(candidates_df, late_df, [KEY_COLUMN], lookup_size=num_contracts)
            .filter("ends > earliest")
            .select(*_VERSION_KEY_COLUMNS)
        )


def _build_new_links(positions_df: DataFrame) -> DataFrame:
    """Link each position to the next one for its contract, keeping only links where either side ``is_new``.

    Positions may be duplicated. The new row sorts last, and only the last duplicate is followed by a later position.
    """
    successor = following(F.struct(position().alias("ends"), "is_new"))
    linked_df = scan_in_order(
        positions_df,
        [KEY_COLUMN],
        POSITION_COLUMNS,
        {"next": successor},
        ties=["is_new"],
    )
    return (
        linked_df.filter(F.col("next.ends") > position())
        .filter("is_new OR next.is_new")
        .select(*_VERSION_KEY_COLUMNS, "next.ends")
    )
