"""Core replication job: decode messages, handle invalid ones, and apply the rest to a replica."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.apply import DumpPosition, rows_to_inserts, to_state
from rowtide.operators.decode import (
    select_accepted_records,
    build_audit_rows,
    classify_messages,
    drop_accepted_text,
    is_rejected,
    select_rejected_rows,
    tag_changes,
)
from rowtide.scratch import spooled
from rowtide.sources.batch_table import BatchTable
from rowtide.sources.feed import Feed
from rowtide.sources.outputs import AuditTable, Quarantine, ResultTable
from rowtide.sources.replica import Replica, Target

ErrorMode = Literal["fail", "quarantine"]
ERROR_MODES = ("fail", "quarantine")


class InvalidChangeError(ValueError):
    """Raised when a strict job encounters a message or record that it cannot apply."""


def fail_if_rejected(rejected: DataFrame) -> None:
    """Raise :class:`InvalidChangeError` with the first row of ``rejected``, unless it is empty."""
    first_rejected = rejected.orderBy(*rejected.columns).first()
    if first_rejected is not None:
        raise InvalidChangeError(
            f"Invalid change ({first_rejected['reason']}): {first_rejected.asDict()}"
        )


@dataclass(frozen=True)
class Replicator:
    """Replicates one batch of messages to a target. Shared by batch and streaming jobs.

    With ``on_error="fail"``, an invalid message fails the batch before anything is written. With
    ``"quarantine"``, it is written to ``quarantine`` and the rest are applied. ``audit`` and ``results`` are optional
    and are written after the target. Changes at or before ``after_sequence`` are skipped, for targets
    bootstrapped from a dump taken at that log sequence.
    """

    target: Target
    on_error: ErrorMode = "fail"
    quarantine: Quarantine | None = None
    audit: AuditTable | None = None
    results: ResultTable | None = None
    after_sequence: int | None = None

    def __post_init__(self) -> None:
        if self.on_error not in ERROR_MODES:
            raise ValueError(
                f"Unknown error mode {self.on_error!r}; choose one of {ERROR_MODES}."
            )
        if self.on_error == "quarantine" and self.quarantine is None:
            raise ValueError("The quarantine mode needs a quarantine to write to.")

    def process(self, classified: DataFrame, label: str | None = None) -> None:
        """Replicate classified messages. Writes are idempotent per ``label``, so a batch can be safely replayed.

        Messages are parsed once and spooled. Each output then reads only its own columns, in splits of bounded size.
        """
        with self._spooled(classified, label) as batch:
            if self.on_error == "fail":
                fail_if_rejected(select_rejected_rows(batch))
            else:
                self.quarantine.add(select_rejected_rows(batch), label)

            changes = select_accepted_records(batch)
            if self.after_sequence is not None:
                changes = changes.filter(F.col("log_sequence") > self.after_sequence)
            self.target.apply(changes, label)

            if self.audit:
                self.audit.append(build_audit_rows(batch), label)
            if self.results:
                self.results.append(tag_changes(changes), label)

    def _spooled(
        self, classified: DataFrame, label: str | None
    ) -> AbstractContextManager[DataFrame]:
        """Spool a batch, storing invalid messages separately. A batch already committed to all outputs is not read."""
        outputs = [
            output
            for output in (self.target, self.quarantine, self.audit, self.results)
            if output is not None
        ]
        if label and all(
            isinstance(output, BatchTable) and output.holds(label) for output in outputs
        ):
            return nullcontext(classified)
        return spooled(
            classified if self.audit else drop_accepted_text(classified),
            apart=is_rejected(),
        )


def replicate_files(
    spark: SparkSession,
    input_dir: str,
    target_path: str,
    on_error: ErrorMode = "fail",
    quarantine: str | None = None,
) -> Replica:
    """Merge a directory of JSON Lines files into the replica at ``target_path``. The merge is idempotent."""
    replica = Replica(spark, target_path)
    replicator = Replicator(
        replica, on_error, Quarantine(spark, quarantine) if quarantine else None
    )
    replicator.process(classify_messages(Feed("text", input_dir).read(spark)))
    return replica


def split_by_day(archive: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the archive evenly into consecutive ``file_day`` ranges. Each filter is pushed down to the scan."""
    first_day, last_day = archive.select(F.min("file_day"), F.max("file_day")).first()
    if first_day is None:
        return [archive]
    num_days = (last_day - first_day).days + 1
    boundaries = [
        first_day + timedelta(days=num_days * i // num_batches)
        for i in range(num_batches + 1)
    ]
    day = F.col("file_day")
    return [
        archive.filter((day >= start) & (day < end))
        for start, end in pairwise(boundaries)
    ]


def bootstrap_replica(
    dump: DataFrame,
    dump_position: DumpPosition,
    messages: DataFrame,
    replica: Replica,
    quarantine: Quarantine,
) -> None:
    """Initialize ``replica`` from a dump, then apply the ``messages`` after the dump's log position."""
    replica.append(
        to_state(rows_to_inserts(dump, dump_position)),
        f"dump-{dump_position.log_sequence}",
    )
    replicator = Replicator(
        replica, "quarantine", quarantine, after_sequence=dump_position.log_sequence
    )
    replicator.process(classify_messages(messages))
