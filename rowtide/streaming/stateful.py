"""Streaming deduplication and error rates, backed by Spark's state store."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.json_text import with_pushdown_barrier
from rowtide.functions.records import fingerprint
from rowtide.operators.decode import classify_messages, decode_valid_changes
from rowtide.operators.traffic import compute_error_rates
from rowtide.schema import RECORD_COLUMNS, build_ddl
from rowtide.sources.batch_table import BatchTable, KeyedTable
from rowtide.streaming.runtime import append_or_compute, start_stateful_stream


class DeduplicatedFeed(BatchTable):
    """Deduplicate the topic's valid records, appending each in the batch where it first appears."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_ddl(*RECORD_COLUMNS))

    def follow(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the deduplication query. The state holds only a 32-byte fingerprint per record."""

        @F.arrow_udf("boolean")
        def is_first_in_chunk(fingerprints: pa.Array) -> pa.Array:
            return pc.equal(
                pc.index_in(fingerprints, fingerprints), np.arange(len(fingerprints))
            )

        records = decode_valid_changes(messages).select(
            *RECORD_COLUMNS,
            with_pushdown_barrier(fingerprint(RECORD_COLUMNS)).alias("fingerprint")
        )
        # Streaming deduplication has no map-side combine, so a burst of duplicates would otherwise all go to one task.
        prefiltered = records.filter(
            is_first_in_chunk.asNondeterministic()("fingerprint")
        )
        deduplicated = prefiltered.dropDuplicates(["fingerprint"])
        return start_stateful_stream(
            deduplicated, partial(append_or_compute, self), checkpoint, interval
        )


class ErrorRates(KeyedTable):
    """Track throughput and the invalid message rate over one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "window_start timestamp, deliveries bigint, skipped bigint, invalid bigint, error_rate double"
        super().__init__(spark, path, schema, ["window_start"])

    def follow(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the metrics query. Each batch upserts the windows it affects, regardless of their age."""
        rates = compute_error_rates(classify_messages(messages, payload=()))
        # State grows by only 96 rows a day regardless of volume, so one store per shuffle partition is unnecessary.
        return start_stateful_stream(
            rates,
            partial(append_or_compute, self),
            checkpoint,
            interval,
            state_stores=4,
        )
