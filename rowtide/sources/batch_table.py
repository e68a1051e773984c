"""Append-only Parquet tables with atomic, idempotent batch writes.

Each write goes to a new subfolder and is committed once Spark writes its ``_SUCCESS`` marker. Readers never see
a partial batch, and nothing is ever overwritten or deleted. A table supports one writer at a time.

Compaction is automatic and tiered: every 16 batches are merged into a snapshot, every 16 snapshots into a larger
one, and so on. The number of folders listed and read, and write amplification, are logarithmic in the batch count.
"""

import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide import filesystem
from rowtide.operators.joins import build_data_skipping_filter

_BATCHES_PER_GROUP = 16
_ROWS_PER_CLUSTERED_PAGE = 1024
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<first>\d+)-(?P<last>\d+)-(?P<label>{_LABEL_PATTERN.pattern})-[0-9a-f]+"
)


class _BatchFolder(NamedTuple):
    """A folder containing batches ``first`` through ``last``: either a single batch or a compacted snapshot."""

    first: int
    last: int
    label: str
    folder: str


class BatchTable:
    """An append-only, merge-on-read table. Subclasses override :meth:`resolve` to define how rows are merged."""

    # Whether each batch is already resolved, so a single-batch table can be read without a shuffle.
    resolved_batches = False
    # The column that files are sorted by, which enables data skipping in :meth:`rows_near`.
    cluster_by: str | None = None

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def resolve(self, df: DataFrame) -> DataFrame:
        """Merge the rows of any range of consecutive batches into an equivalent set of rows with the same schema."""
        return df

    def read(self, without: str | None = None) -> DataFrame:
        """Return the resolved table. Pass the latest batch's label as ``without`` to read the state before it."""
        batches = list(self._live(without))
        df = self._load(batches)
        return df if self.resolved_batches and len(batches) == 1 else self.resolve(df)

    def rows(self, without: str | None = None) -> DataFrame:
        """Like :meth:`read`, but return the stored rows without resolving them."""
        return self._load(self._live(without))

    def rows_near(self, keys: DataFrame, without: str | None = None) -> DataFrame:
        """Return the :meth:`rows` whose ``cluster_by`` value appears in ``keys``. May include false positives."""
        batches = list(self._live(without))
        return (
            self._load(batches).filter(
                build_data_skipping_filter(keys, self.cluster_by)
            )
            if batches
            else self._load([])
        )

    def latest(self, without: str | None = None) -> DataFrame:
        """Return only the rows of the latest batch."""
        return self._load(islice(self._live(without, snapshots=False), 1))

    def settled(self) -> DataFrame:
        """Return the stored rows of all batches except the latest, which is the only one a stream can still replay."""
        return self._load(islice(self._live(), 1, None))

    def folders(self) -> list[str]:
        """Return the table's active data folders, newest first."""
        return [batch.folder for batch in self._live()]

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not any(self._live())

    def holds(self, label: str) -> bool:
        """Return True if a recent batch was committed with this label. Checks at least the last 16 batches."""
        return any(
            self._is_finished(attempt)
            for attempt in self._recent_attempts()
            if attempt.label == label
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``df`` as one batch unless the table already :meth:`holds` ``label``. Return the stored batch."""
        label = label or uuid.uuid4().hex
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A batch label holds only letters, digits, '_' and '-', unlike {label!r}."
            )
        attempts = self._recent_attempts()
        batch = next(
            (
                attempt
                for attempt in attempts
                if attempt.label == label and self._is_finished(attempt)
            ),
            None,
        )
        if batch is None:
            batch_number = next(
                (
                    attempt.last + 1
                    for attempt in attempts
                    if self._is_finished(attempt)
                ),
                0,
            )
            batch = self._write(df, batch_number, batch_number, label)
            compaction_span = 1
            while (
                batch_number
                and batch_number % (compaction_span * _BATCHES_PER_GROUP) == 0
            ):
                compaction_span *= _BATCHES_PER_GROUP
            if compaction_span > 1:
                self.compact(since=batch_number - compaction_span)
        return self._load([batch])

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table yet, using a null-safe anti join."""
        if self.is_new():
            return df
        existing_keys_df = self.rows().select(*keys).distinct()
        return df.join(
            existing_keys_df,
            [df[key].eqNullSafe(existing_keys_df[key]) for key in keys],
            "left_anti",
        )

    def compact(self, since: int = 0) -> None:
        """Compact all batches from number ``since`` onward, except the latest, into one resolved snapshot.

        The latest batch is excluded because it may still be replayed, so compaction is safe while a stream runs.
        """
        batches = list(
            takewhile(lambda batch: batch.first >= since, islice(self._live(), 1, None))
        )
        if len(batches) > 1:
            self._write(
                self.resolve(self._load(batches)),
                batches[-1].first,
                batches[0].last,
                uuid.uuid4().hex,
            )

    def _group(self, group: int) -> str:
        """Return the path of a batch group. A snapshot is stored in the group of its last batch."""
        return f"{self.path}/{group:08d}"

    def _last_group(self) -> int:
        """Return the last group number. Numbers are contiguous, so a binary search avoids listing every group."""

        def is_missing(group: int) -> bool:
            return not filesystem.exists(self.spark, self._group(group))

        low, high = -1, 0
        while not is_missing(high):
            low, high = high, 2 * high + 1
        return bisect_left(range(high), True, lo=low + 1, key=is_missing) - 1

    def _attempts(self, group: int) -> list[_BatchFolder]:
        """List a group's write attempts, committed or not, newest first. A snapshot precedes the batches it covers."""
        group_path = self._group(group)
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                filesystem.list_names(self.spark, group_path),
            ),
        )
        attempts = (
            _BatchFolder(
                int(match["first"]),
                int(match["last"]),
                match["label"],
                f"{group_path}/{match[0]}",
            )
            for match in matches
        )
        return sorted(attempts, key=lambda attempt: (-attempt.last, attempt.first))

    def _recent_attempts(self) -> list[_BatchFolder]:
        last_group = self._last_group()
        return [
            attempt
            for group in (last_group, last_group - 1)
            if group >= 0
            for attempt in self._attempts(group)
        ]

    def _is_finished(self, attempt: _BatchFolder) -> bool:
        return filesystem.exists(self.spark, f"{attempt.folder}/_SUCCESS")

    def _live(
        self, without: str | None = None, snapshots: bool = True
    ) -> Iterator[_BatchFolder]:
        """Yield committed folders covering each batch once, newest first. Groups a snapshot spans are not listed."""
        group, covered_from = self._last_group(), math.inf
        while group >= 0:
            for attempt in self._attempts(group):
                if (
                    attempt.last < covered_from
                    and (snapshots or attempt.first == attempt.last)
                    and self._is_finished(attempt)
                ):
                    covered_from = attempt.first
                    if attempt.label != without:
                        yield attempt
            group = (
                min(covered_from, group * _BATCHES_PER_GROUP) - 1
            ) // _BATCHES_PER_GROUP

    def _write(self, df: DataFrame, first: int, last: int, label: str) -> _BatchFolder:
        folder = f"{self._group(last // _BATCHES_PER_GROUP)}/{first}-{last}-{label}-{uuid.uuid4().hex[:8]}"
        batch = _BatchFolder(first, last, label, folder)
        self._save(df, batch)
        return batch

    def _save(self, df: DataFrame, batch: _BatchFolder) -> None:
        df = df.select(*self.schema.names)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.cluster_by:
            df = (df.sort if batch.first < batch.last else df.sortWithinPartitions)(
                self.cluster_by
            )
            options["parquet.page.row.count.limit"] = str(_ROWS_PER_CLUSTERED_PAGE)
        df.write.options(**options).parquet(batch.folder)

    def _load(self, batches: Iterable[_BatchFolder]) -> DataFrame:
        folders = [batch.folder for batch in batches]
        if not folders:
            # limit(0) tells Catalyst the relation is empty, so it can prune downstream joins and unions.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable(BatchTable):
    """An upsert table with last-write-wins semantics. Each batch contains at most one row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, batch_number bigint")
        self.keys = list(keys)

    def resolve(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_df = df.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch_number").alias(name) for name in value_columns)
        )
        return latest_df.select(*self.schema.names)

    def read(self, without: str | None = None) -> DataFrame:
        return super().read(without).drop("batch_number")

    def lookup(self, keys: DataFrame, without: str | None = None) -> DataFrame:
        """Return the current rows for the given keys, filtering by key before resolving."""
        df = self.rows_near(keys, without) if self.cluster_by else self.rows(without)
        return self.resolve(df.join(keys, self.keys, "left_semi")).drop("batch_number")

    def _save(self, df: DataFrame, batch: _BatchFolder) -> None:
        super()._save(
            df.withColumn("batch_number", F.lit(batch.last).cast("bigint")), batch
        )
