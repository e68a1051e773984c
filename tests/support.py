"""Test data builders and helpers for comparing results."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.schema import (
    ANNOUNCEMENT_PREFIX,
    PAYLOAD_COLUMNS,
    RECORD_FIELDS,
    WRITE_TYPES,
)
from rowtide.session import settings
from rowtide.sources.feed import Feed
from rowtide.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def record(event_type, contract_id, log_sequence=1, event_number=1, **others):
    """Build a change record as a dict."""
    envelope = {
        "server_id": 1,
        "log_sequence": log_sequence,
        "event_number": event_number,
    }
    return {**envelope, "event_type": event_type, "contract_id": contract_id, **others}


def as_json(change, **extra_fields):
    """Serialize a change record as a JSON message."""
    fields = {
        field.json_name: change[field.column]
        for field in RECORD_FIELDS
        if field.column in change
    }
    return json.dumps({**fields, **extra_fields})


def announcement(*columns, sequence=None):
    """Build a schema announcement message from (name, real_type, length[, renamed_from]) tuples."""
    fields = [{"name": "sequence", "type": "int"}]
    fields += [
        dict(
            zip(("name", "real_type", "length", "renamed_from"), column), type="string"
        )
        for column in columns
    ]
    sequence_json = "" if sequence is None else f', "sequence": {sequence}'
    return f"{ANNOUNCEMENT_PREFIX} {json.dumps(fields)}{sequence_json}}}"


def marker(log_sequence, event_count):
    """Build a transaction commit marker."""
    return {
        "log_sequence": log_sequence,
        "event_count": event_count,
        "arrived_at": START,
    }


def make_delivery(message, offset, partition=0, seconds=None):
    """Build a topic row from raw text or a record, arriving ``seconds`` (default: ``offset``) after ``START``."""
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "arrived_at": START + timedelta(seconds=offset if seconds is None else seconds),
        "message_value": as_json(message) if isinstance(message, dict) else message,
    }


def deliveries(*messages, first_offset=0):
    """Build topic rows from raw text or records, at consecutive offsets in one partition."""
    return [
        make_delivery(message, offset)
        for offset, message in enumerate(messages, first_offset)
    ]


def create_arrow_table(name, rows):
    """Create an Arrow table from dicts with the schema of input table ``name``. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def create_df(spark, name, rows):
    """Create a DataFrame from dicts with the schema of input table ``name``."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


class StreamInputDir:
    """A streaming source directory, read one file per micro-batch in write order."""

    def __init__(self, spark, folder, table="change_topic"):
        self.spark = spark
        self.folder = Path(folder)
        self.table = table
        self.folder.mkdir()

    def put(self, *batches):
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            staging_path = self.folder / "_unfinished"
            pq.write_table(create_arrow_table(self.table, rows), staging_path)
            os.utime(staging_path, (START.timestamp() + file_index,) * 2)
            staging_path.rename(self.folder / f"{file_index}.parquet")
        return self

    def stream(self):
        options = {"maxFilesPerTrigger": "1"}
        if self.table == "change_topic":
            return Feed("parquet", str(self.folder), options).stream(self.spark)
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[self.table])
            .options(**options)
            .parquet(str(self.folder))
        )


def get_committed_batch_ids(checkpoint):
    """Return the sorted ids of the micro-batches committed to a checkpoint."""
    return sorted(int(path.name) for path in Path(checkpoint).glob("commits/[0-9]*"))


def drop_last_checkpoint_commit(checkpoint):
    """Simulate a crash between the last batch's writes and its checkpoint commit."""
    last_batch_id = get_committed_batch_ids(checkpoint)[-1]
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink(missing_ok=True)


def to_dicts(data):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def to_multiset(data, *columns):
    """Return the rows as a multiset of tuples, projected to ``columns`` if given."""
    return Counter(
        tuple(row[name] for name in columns or row) for row in to_dicts(data)
    )


def to_mapping(data, key_column, value_column):
    """Return a dict mapping ``key_column`` to ``value_column``. Keys must be unique."""
    pairs = [(row[key_column], row[value_column]) for row in to_dicts(data)]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def tags_by_id(contracts):
    return to_mapping(contracts, "contract_id", "tags")


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def apply_sequentially(changes):
    """Apply writes one at a time in log order and return the reference table as an id-to-payload dict."""

    def sort_key(change):
        values = [
            change["log_sequence"],
            change["event_number"],
            change["event_type"] == "delete",
        ]
        values += [
            change.get(name) and change[name].encode() for name in PAYLOAD_COLUMNS
        ]
        return [
            (0,) if value is None else (1, b"" if value == "" else value)
            for value in values
        ]

    table = {}
    for change in sorted(changes, key=sort_key):
        if change["event_type"] == "delete":
            table.pop(change["contract_id"], None)
        elif change["event_type"] in WRITE_TYPES and change["contract_id"] is not None:
            table[change["contract_id"]] = tuple(
                change.get(name) for name in PAYLOAD_COLUMNS
            )
    return table


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class EventLog:
    """Reads task metrics from the Spark session's event log."""

    def __init__(self, spark):
        self.spark = spark
        (self.file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def tasks_of(self, action):
        """Run ``action`` and return the stage id and metrics of each task."""
        start_offset = self._size()
        action()
        with self.file.open("rb") as log:
            log.seek(start_offset)
            lines = log.read(self._size() - start_offset).splitlines()
        task_end_events = [
            json.loads(line)
            for line in lines
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
        return [
            (event["Stage ID"], event["Task Metrics"])
            for event in task_end_events
            if "Task Metrics" in event
        ]

    def rows_read(self, action):
        """Return the number of rows that ``action`` reads from files."""
        return sum(
            metrics["Input Metrics"]["Records Read"]
            for _, metrics in self.tasks_of(action)
        )

    def most_bytes_read(self, action):
        """Return the maximum bytes that any task of ``action`` reads from files or the cache."""
        # Vectored reads run on other threads, so task metrics do not count them.
        with settings(self.spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            return max(
                metrics["Input Metrics"]["Bytes Read"]
                for _, metrics in self.tasks_of(action)
            )

    def _size(self):
        self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return self.file.stat().st_size
