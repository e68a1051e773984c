"""Streaming heavy-hitter detection for contracts, using a fixed-size sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.decode import decode_valid_changes
from rowtide.operators.sketches import find_heavy_hitters, merge_load_summary
from rowtide.schema import KEY_COLUMN, build_ddl
from rowtide.scratch import cached
from rowtide.sources.batch_table import BatchTable
from rowtide.streaming.runtime import start_stream


class _LoadSummaryTable(BatchTable):
    """Sketch snapshots. Each batch supersedes the previous one, so compaction is a no-op."""

    def compact(self, since: int = 0) -> None:
        return None


class HotContracts:
    """Track contracts that account for at least ``share`` of all valid deliveries.

    The sketch uses ``4 / share`` counters. It has no false negatives, never reports a contract below three quarters
    of the threshold, and estimates loads to within one eighth of the threshold.
    """

    def __init__(self, spark: SparkSession, path: str, share: float = 0.002):
        self.summaries = _LoadSummaryTable(
            spark,
            path,
            build_ddl(KEY_COLUMN, load="bigint", slack="bigint", total_load="bigint"),
        )
        self.share = share
        self.counters = math.ceil(4 / share)

    def follow(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the sketch."""
        return start_stream(
            decode_valid_changes(messages, payload=()).select(KEY_COLUMN),
            self.apply,
            checkpoint,
            interval,
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        """Compute exact, distributed per-key counts for a batch of valid records and merge them into the latest sketch."""
        with cached(
            changes.groupBy(KEY_COLUMN).agg(F.count("*").alias("load"))
        ) as key_counts:
            self.summaries.append(
                merge_load_summary(
                    self.summaries.latest(without=label), key_counts, self.counters
                ),
                label,
            )

    def read(self) -> DataFrame:
        """Return the hot contracts with their ``estimated_load`` and the exact ``total_load``."""
        return find_heavy_hitters(self.summaries.latest(), self.share)
