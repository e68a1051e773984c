"""Helpers to start streaming queries, label their micro-batches and restart them after failures."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.scratch import is_local_mode
from rowtide.session import SHUFFLE_PARTITIONS, settings
from rowtide.sources.batch_table import BatchTable

log = logging.getLogger(__name__)

# State without a watermark outgrows the heap, so default to RocksDB on disk unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_BACKOFF_SECONDS = 300


def start_stream(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle_batch(batch, label)`` for each micro-batch, committing progress only after it returns.

    Labels are stable across replays and unique across checkpoints. With a trigger ``interval`` such as
    ``"30 seconds"`` the query runs until stopped; without one it processes all available data and terminates.
    """
    query_id: Future[str] = Future()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        df.writeStream.foreachBatch(
            lambda batch, batch_id: handle_batch(
                batch, f"{query_id.result()}-{batch_id}"
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(str(query.id))
    return query


def start_stateful_stream(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    state_stores: int | None = None,
) -> StreamingQuery:
    """Start a stateful query in update output mode. See :func:`start_stream`.

    Spark commits state only if ``handle_batch`` evaluates the full batch, even one it has already written.
    State is split across ``state_stores`` partitions, which defaults to the session's shuffle partition count.
    In local mode this is capped at the number of cores, since each store adds overhead to every batch.
    """
    spark = df.sparkSession
    num_partitions = state_stores or SHUFFLE_PARTITIONS.get(spark)
    if is_local_mode(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    overrides = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    overrides[SHUFFLE_PARTITIONS.name] = str(num_partitions)
    # A streaming query clones the session on start, so the overrides are only needed until then.
    with settings(spark, overrides):
        return start_stream(df, handle_batch, checkpoint, interval, "update")


def append_or_compute(table: BatchTable, batch: DataFrame, label: str) -> None:
    """Append a stateful query's batch to ``table`` exactly once. Replayed batches are evaluated but not rewritten."""
    if table.holds(label):
        batch.write.format("noop").mode("append").save()
    else:
        table.append(batch, label)


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    max_retries: int = 5,
    backoff_seconds: float = 1.0,
) -> None:
    """Run a streaming query to completion, restarting it from its checkpoint on failure.

    Uses exponential backoff capped at five minutes. The error is re-raised after ``max_retries`` consecutive
    restarts complete no batch, which distinguishes a persistent failure from a transient outage.
    Set ``max_retries=-1`` to retry indefinitely.
    """
    failures, delay = 0, backoff_seconds
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as error:
            if any(progress.numInputRows for progress in query.recentProgress):
                failures, delay = 0, backoff_seconds
            if failures == max_retries:
                raise
            log.warning(
                "The stream failed and will be restarted in %.0f s. %s", delay, error
            )
            time.sleep(delay)
            failures, delay = failures + 1, min(2 * delay, _MAX_BACKOFF_SECONDS)
