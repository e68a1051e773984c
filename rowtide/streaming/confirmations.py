"""Confirm that the inserts logged by a sender were delivered to the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.times import is_within, time_bucket
from rowtide.operators.decode import decode_changes_of_type
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import following, scan_in_order
from rowtide.schema import KEY_COLUMN
from rowtide.sources.batch_table import BatchTable
from rowtide.streaming.runtime import start_stream

_SEND_KEY_COLUMNS = ["send_id", "run_id", KEY_COLUMN]
_SEND_SCHEMA = f"send_id bigint, run_id bigint, {KEY_COLUMN} string"


class _ConfirmationTable(BatchTable):
    """The earliest confirmation of each send across all batches."""

    def resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_SEND_KEY_COLUMNS).agg(
            F.min("confirmed_at").alias("confirmed_at")
        )


class SendConfirmations:
    """Matches each send to the first insert for its contract that arrives within ``timeout`` of the send.

    A stream-stream join would pair every send for a hot key with every nearby insert, and would need a watermark
    to report a send as unconfirmed. Instead, both streams are unioned into one timeline and each send is compared
    with the next insert only. A send is reported immediately and confirmed once its insert has been read,
    regardless of which is read first.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(minutes=2)
    ):
        event_schema = (
            f"{_SEND_SCHEMA}, moment timestamp, is_insert boolean, slot bigint"
        )
        self.events = BatchTable(spark, f"{path}/events", event_schema)
        self.verdicts = _ConfirmationTable(
            spark, f"{path}/verdicts", f"{_SEND_SCHEMA}, confirmed_at timestamp"
        )
        self.patience = timeout

    def follow(
        self,
        sends_df: DataFrame,
        messages_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that reconciles the sender's log with the topic."""
        inserts_df = decode_changes_of_type(messages_df, "insert", payload=())
        events_df = sends_df.selectExpr(
            *_SEND_KEY_COLUMNS, "sent_at AS moment", "false AS is_insert"
        ).unionByName(
            inserts_df.selectExpr(
                KEY_COLUMN, "arrived_at AS moment", "true AS is_insert"
            ),
            allowMissingColumns=True,
        )
        bucketed_df = events_df.withColumn("slot", time_bucket("moment", self.patience))
        return start_stream(bucketed_df, self._take, checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return every send seen so far with its confirmation status and timestamp."""
        return self.verdicts.read().selectExpr(
            *_SEND_KEY_COLUMNS, "confirmed_at IS NOT NULL AS confirmed", "confirmed_at"
        )

    def _take(self, events_df: DataFrame, label: str) -> None:
        new_events_df = self.events.append(events_df.distinct(), label)
        timeline_df = scan_in_order(
            new_events_df.unionByName(self._stored_near(new_events_df, label)),
            keys=[KEY_COLUMN],
            order=["moment", "is_insert", "send_id"],
            scans={
                "next_insert": following(F.when(F.col("is_insert"), F.col("moment")))
            },
        )
        confirmed_at = F.when(
            is_within("moment", "next_insert", self.patience), F.col("next_insert")
        )
        self.verdicts.append(
            timeline_df.filter("NOT is_insert").withColumn(
                "confirmed_at", confirmed_at
            ),
            label,
        )

    def _stored_near(self, new_events_df: DataFrame, label: str) -> DataFrame:
        """Return prior batches' events for these contracts in the same or adjacent time buckets. Skips other files."""
        min_bucket, max_bucket, num_events = new_events_df.selectExpr(
            "min(slot) - 1", "max(slot) + 1", "count(*)"
        ).first()
        lookup_keys_df = new_events_df.selectExpr(
            KEY_COLUMN, "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        stored_df = self.events.rows(without=label).filter(
            F.col("slot").between(min_bucket, max_bucket)
        )
        return join_lookup(
            stored_df,
            lookup_keys_df,
            [KEY_COLUMN, "slot"],
            "left_semi",
            lookup_size=3 * num_events,
        )
