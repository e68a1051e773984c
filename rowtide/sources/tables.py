"""Reader for a folder of input tables, each a Parquet file or folder named ``NAME.parquet``."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from rowtide import filesystem
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    CONTRACT_COLUMNS,
    RECORD_COLUMNS,
    STATE_COLUMNS,
    TOPIC_COLUMNS,
    build_ddl,
)
from rowtide.sources.batch_table import BatchTable

TABLE_SCHEMAS = {
    "change_topic": build_ddl(*TOPIC_COLUMNS),
    "change_records": build_ddl(*RECORD_COLUMNS, file_day="date"),
    "replica_state": build_ddl(*STATE_COLUMNS),
    "source_contracts": build_ddl(*CONTRACT_COLUMNS),
    "sent_contracts": "send_id bigint, run_id bigint, contract_id string, sent_at timestamp",
    "lookup_requests": "request_id bigint, contract_id string, as_of_sequence bigint",
    "offset_commits": "topic_partition bigint, consumer_group string, next_offset bigint, committed_at timestamp",
    "commit_markers": "log_sequence bigint, event_count int, arrived_at timestamp",
    "evolving_topic": build_ddl(*TOPIC_COLUMNS),
}
_REPLAY_ORDER = {
    "change_topic": ARRIVAL_ORDER_COLUMNS,
    "evolving_topic": ARRIVAL_ORDER_COLUMNS,
    "sent_contracts": ("sent_at", "send_id"),
    "commit_markers": ("arrived_at", "log_sequence"),
}

# Sizes in compressed bytes: the minimum input that justifies a separate parsing task, Spark's minimum file split,
# and the maximum input per core in a replay micro-batch.
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024**2
_BATCH_BYTES_PER_CORE = 256 * 1024**2


class TableReader:
    """Reads the tables in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a full table."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return filesystem.size_in_bytes(self.spark, self._path(name))

    def messages(self) -> DataFrame:
        """Read the change topic for jobs that start by parsing every message.

        Parsing is far more expensive than reading, so a topic too small to give each core a split is repartitioned
        first. Larger topics are parsed without a shuffle.
        """
        topic_df = self.read("change_topic")
        size_bytes = self.size("change_topic")
        num_tasks = self._tasks_for(size_bytes)
        return (
            topic_df.repartition(num_tasks)
            if num_tasks > 1 and size_bytes < num_tasks * _MIN_SPLIT_BYTES
            else topic_df
        )

    def replay(self, name: str, work_dir: str, min_batches: int = 3) -> DataFrame:
        """Replay a table as a time-ordered stream of at least ``min_batches`` micro-batches, given enough rows.

        Regardless of its layout, the table is first range-partitioned into files under ``work_dir``. This happens
        only once, so a restarted stream finds the files recorded in its checkpoint.
        """
        size_bytes = self.size(name)
        min_batches = max(
            min_batches, math.ceil(size_bytes / (self._cores() * _BATCH_BYTES_PER_CORE))
        )
        path, num_files = self._split(
            name,
            f"{work_dir}/replayed_{name}",
            min_batches * self._tasks_for(size_bytes // min_batches),
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        return reader.option(
            "maxFilesPerTrigger", max(1, num_files // min_batches)
        ).parquet(path)

    def _split(self, name: str, path: str, max_files: int) -> tuple[str, int]:
        """Stage a table as at most ``max_files`` files that stream in time order. Return their folder and count."""
        staging_table = BatchTable(self.spark, path, TABLE_SCHEMAS[name])
        staging_table.append(
            self.read(name).repartitionByRange(max_files, *_REPLAY_ORDER[name]), "split"
        )
        (folder,) = staging_table.folders()
        part_files = [
            file_name
            for file_name in filesystem.list_names(self.spark, folder)
            if file_name.endswith(".parquet")
        ]
        for mtime_seconds, file_name in enumerate(
            part_files, int(time.time()) - len(part_files)
        ):
            filesystem.set_modification_time(
                self.spark, f"{folder}/{file_name}", 1000 * mtime_seconds
            )
        return folder, len(part_files)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _tasks_for(self, size_bytes: int) -> int:
        return min(size_bytes // _MIN_BYTES_PER_TASK + 1, self._cores())
