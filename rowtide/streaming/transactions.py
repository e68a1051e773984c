"""Transactionally consistent replication: readers see only complete source transactions."""

from dataclasses import replace
from functools import partial
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.jobs.replication import Replicator
from rowtide.operators.decode import classify_messages
from rowtide.operators.joins import join_lookup, build_data_skipping_filter
from rowtide.schema import RECORD_COLUMNS, build_ddl
from rowtide.scratch import temporary_tables
from rowtide.sources.batch_table import BatchTable, KeyedTable
from rowtide.sources.replica import Target
from rowtide.streaming.runtime import start_stream

_SEQUENCE_COLUMN = "log_sequence"
_IS_FROM_SOURCE = "(log_domain IS NOT NULL OR server_id IS NOT NULL)"
_IS_RELEASED = "status IN ('released', 'partly_released')"
_IS_EVENT_RELEASED = "ifnull(ifnull(event_number, 0) <= released_events, false)"


class _TransactionStatusTable(KeyedTable):
    """Store the status and event counts of each transaction."""

    cluster_by = _SEQUENCE_COLUMN

    def __init__(self, spark: SparkSession, path: str):
        schema = build_ddl(
            _SEQUENCE_COLUMN,
            status="string",
            event_count="int",
            highest_event="int",
            missing_events="bigint",
        )
        super().__init__(spark, path, schema, [_SEQUENCE_COLUMN])


class _BufferedChangeTable(BatchTable):
    """Store buffered changes. Compaction drops those that have been permanently released."""

    cluster_by = _SEQUENCE_COLUMN

    def __init__(
        self, spark: SparkSession, path: str, status_table: _TransactionStatusTable
    ):
        super().__init__(spark, path, build_ddl(*RECORD_COLUMNS))
        self.ledger = status_table

    def resolve(self, rows: DataFrame) -> DataFrame:
        return _split(
            rows,
            self.ledger.settled().filter(
                build_data_skipping_filter(rows, _SEQUENCE_COLUMN)
            ),
        )[1]


class TransactionBuffer:
    """Buffer changes until their transaction's commit marker and all expected events have arrived.

    There are no timeouts, so the output depends only on the data received, never on arrival order or batching.
    Each transaction has one of these statuses:

    ``unmarked``         the commit marker has not arrived, so more events may follow
    ``incomplete``       some of the events counted by the marker are missing
    ``released``         all expected events have been applied in a single batch
    ``partly_released``  all expected events have been applied, but events beyond the marker's count remain buffered

    A transaction stays buffered until its missing data is resent. Changes with neither domain nor server come from
    a non-transactional bulk producer and bypass the buffer. Source changes without a sequence remain buffered.
    The tables are clustered by sequence, so each batch reads only the ranges around its own transactions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = _TransactionStatusTable(spark, f"{path}/ledger")
        self.held = _BufferedChangeTable(spark, f"{path}/held", self.ledger)

    def follow(
        self,
        messages: DataFrame,
        markers: DataFrame,
        replicator: Replicator,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start ``replicator`` on a stream of ``messages``, using commit ``markers`` to detect complete transactions."""

        def process_batch(batch: DataFrame, label: str) -> None:
            new_markers = batch.filter("marker IS NOT NULL").select("marker.*")
            buffered_target = SimpleNamespace(
                apply=partial(self.release, replicator.target, new_markers)
            )
            replace(replicator, target=buffered_target).process(
                classify_messages(batch.filter("marker IS NULL")), label
            )

        marker_structs = markers.select(
            F.struct(_SEQUENCE_COLUMN, "event_count").alias("marker")
        )
        return start_stream(
            messages.unionByName(marker_structs, allowMissingColumns=True),
            process_batch,
            checkpoint,
            interval,
        )

    def release(
        self, target: Target, markers: DataFrame, changes: DataFrame, label: str
    ) -> None:
        """Apply completed transactions to ``target`` and buffer the rest. ``changes`` is read several times."""
        source_changes = changes.filter(_IS_FROM_SOURCE).select(*RECORD_COLUMNS)
        new_metadata = source_changes.selectExpr(
            _SEQUENCE_COLUMN, "event_number AS highest_event"
        ).unionByName(markers, allowMissingColumns=True)
        with temporary_tables(self.ledger.spark) as materialize:
            batch_txns = materialize(
                _merge_transaction_metadata(
                    new_metadata.dropna(subset=_SEQUENCE_COLUMN).withColumn(
                        "was_released", F.lit(False)
                    )
                )
            )
            txn_count = batch_txns.count()
            stored_txns = materialize(
                self.ledger.lookup(batch_txns, without=label).withColumn(
                    "was_released", F.expr(_IS_RELEASED)
                )
            )
            pending_txns = stored_txns.filter("NOT was_released").select(
                _SEQUENCE_COLUMN
            )
            buffered_changes = join_lookup(
                self.held.rows_near(pending_txns, without=label),
                pending_txns,
                [_SEQUENCE_COLUMN],
                "left_semi",
                txn_count,
            )
            metadata = _merge_transaction_metadata(
                batch_txns.unionByName(stored_txns.select(*batch_txns.columns))
            )
            statuses = self.ledger.append(
                _compute_transaction_status(
                    metadata, source_changes.unionByName(buffered_changes), txn_count
                ),
                label,
            )

            released_changes, _ = _split(
                source_changes.unionByName(buffered_changes), statuses, txn_count
            )
            target.apply(
                released_changes.union(
                    changes.filter(f"NOT {_IS_FROM_SOURCE}").select(*RECORD_COLUMNS)
                ),
                label,
            )
        self.held.append(
            _split(source_changes, statuses, txn_count)[1].hint("rebalance"), label
        )

    def read(self) -> DataFrame:
        """Return each known transaction's status, expected event count, highest event number and missing event count."""
        return self.ledger.read()

    def waiting(self) -> DataFrame:
        """Return the currently buffered changes."""
        return _split(self.held.rows(), self.ledger.rows())[1]


def _merge_transaction_metadata(metadata: DataFrame) -> DataFrame:
    columns = ("event_count", "highest_event", "was_released")
    return metadata.groupBy(_SEQUENCE_COLUMN).agg(
        *(F.max(name).alias(name) for name in columns)
    )


def _compute_transaction_status(
    metadata: DataFrame, changes: DataFrame, txn_count: int
) -> DataFrame:
    """Return a status row per transaction in ``metadata``. ``changes`` must include all changes of unreleased ones."""
    metadata = metadata.withColumn(
        "expected", F.expr("greatest(ifnull(event_count, highest_event), 0)")
    )
    events = join_lookup(
        changes.select(_SEQUENCE_COLUMN, "event_number"),
        metadata,
        [_SEQUENCE_COLUMN],
        lookup_size=txn_count,
    )
    events_by_txn = events.filter("event_number BETWEEN 1 AND expected").groupBy(
        _SEQUENCE_COLUMN
    )
    status_expr = """
        CASE
            WHEN event_count IS NULL THEN 'unmarked'
            WHEN missing_events > 0 THEN 'incomplete'
            WHEN highest_event > event_count THEN 'partly_released'
            ELSE 'released'
        END
    """
    return (
        metadata.join(
            events_by_txn.agg(F.count_distinct("event_number").alias("present")),
            _SEQUENCE_COLUMN,
            "left",
        )
        .withColumn(
            "missing_events",
            F.expr("if(was_released, 0, expected - ifnull(present, 0))"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def _split(
    changes: DataFrame, statuses: DataFrame, txn_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``changes`` into released and pending DataFrames according to the transaction ``statuses``."""
    released_txns = (
        statuses.filter(_IS_RELEASED)
        .selectExpr(_SEQUENCE_COLUMN, "event_count AS released_events")
        .distinct()
    )
    joined = join_lookup(changes, released_txns, [_SEQUENCE_COLUMN], "left", txn_count)
    return joined.filter(_IS_EVENT_RELEASED).select(*RECORD_COLUMNS), joined.filter(
        f"NOT {_IS_EVENT_RELEASED}"
    ).select(*RECORD_COLUMNS)
