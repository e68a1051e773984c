"""Sessionize each contract's writes into bursts to detect spikes in write activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.times import is_within, time_bucket
from rowtide.operators.apply import select_writes
from rowtide.operators.decode import decode_valid_changes
from rowtide.schema import KEY_COLUMN, build_ddl
from rowtide.scratch import cached
from rowtide.sources.batch_table import KeyedTable
from rowtide.streaming.runtime import start_stream

_BURST_COLUMN_TYPES = {
    "first_arrival": "timestamp",
    "last_arrival": "timestamp",
    "writes": "bigint",
    "deletes": "bigint",
}


class ChangeBursts(KeyedTable):
    """Per-contract bursts: sessions in which consecutive writes are at most ``gap`` apart.

    Spark's session windows would either drop late writes or emit every session in every batch. Instead, each batch
    is merged with nearby stored bursts. A burst that is merged into another is deleted by writing a tombstone
    with ``writes = 0``.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(
            spark,
            path,
            build_ddl(KEY_COLUMN, **_BURST_COLUMN_TYPES),
            [KEY_COLUMN, "first_arrival"],
        )
        self.gap = gap

    def read(self, without: str | None = None) -> DataFrame:
        return super().read(without).filter("writes > 0")

    def follow(
        self,
        messages_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that keeps the bursts up to date, including those still open."""
        changes_df = decode_valid_changes(messages_df, payload=()).select(
            KEY_COLUMN, "event_type", "arrived_at"
        )
        return start_stream(changes_df, self.apply, checkpoint, trigger_interval)

    def apply(self, changes_df: DataFrame, label: str) -> None:
        """Merge a batch of decoded messages into the stored bursts."""
        with cached(self._pieces(changes_df)) as partial_bursts_df:
            stored_df = self._stored_near(partial_bursts_df, label).withColumn(
                "was_stored", F.lit(True)
            )
            bursts_df = partial_bursts_df.withColumn(
                "was_stored", F.lit(False)
            ).unionByName(stored_df)
            self.append(self._fuse(bursts_df), label)

    def _pieces(self, changes_df: DataFrame) -> DataFrame:
        """Pre-aggregate writes by contract and ``gap``-sized time bucket. Writes in one bucket always share a burst.

        This bounds the row count per contract by elapsed time, regardless of write volume.
        """
        return (
            select_writes(changes_df)
            .groupBy(KEY_COLUMN, time_bucket("arrived_at", self.gap))
            .agg(
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
                F.count("*").alias("writes"),
                F.count_if("is_deleted").alias("deletes"),
            )
            .select(KEY_COLUMN, *_BURST_COLUMN_TYPES)
        )

    def _stored_near(self, partial_bursts_df: DataFrame, label: str) -> DataFrame:
        """Return stored bursts for the batch's contracts that end no earlier than ``gap`` before the batch starts.

        A burst's end time never decreases, so the filter can be applied before resolving, where it skips old files.
        """
        cutoff_seconds = partial_bursts_df.select(
            F.unix_seconds(F.min("first_arrival") - F.lit(self.gap))
        ).first()[0]
        recent_df = self.rows(without=label).filter(
            F.col("last_arrival") >= F.timestamp_seconds(F.lit(cutoff_seconds))
        )
        return (
            self.resolve(recent_df.join(partial_bursts_df, KEY_COLUMN, "left_semi"))
            .filter("writes > 0")
            .drop("batch_number")
        )

    def _fuse(self, bursts_df: DataFrame) -> DataFrame:
        """Merge adjacent bursts. Return those that gained writes, plus tombstones for superseded stored bursts."""
        arrival_window = Window.partitionBy(KEY_COLUMN).orderBy(
            "first_arrival", F.desc("was_stored")
        )
        previous_end = F.max("last_arrival").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_burst_start = ~F.coalesce(
            is_within(previous_end, "first_arrival", self.gap), F.lit(False)
        )
        burst_window = Window.partitionBy(KEY_COLUMN, "burst")
        totals = {
            name: F.when(F.col("opens"), F.sum(name).over(burst_window)).otherwise(0)
            for name in ("writes", "deletes")
        }
        return (
            bursts_df.withColumn("opens", is_burst_start)
            .withColumn("burst", F.count_if("opens").over(arrival_window))
            .withColumns(
                {
                    **totals,
                    "last_arrival": F.max("last_arrival").over(burst_window),
                    "is_unchanged": F.bool_and("was_stored").over(burst_window),
                }
            )
            .filter("NOT is_unchanged AND (opens OR was_stored)")
        )
