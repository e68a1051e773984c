"""A replica with schema evolution driven by the source's schema announcements."""

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.json_text import with_pushdown_barrier
from rowtide.functions.messages import parse_message_fields
from rowtide.operators.apply import (
    max_row_per_key,
    get_latest_messages,
    project_contracts,
    select_writes,
)
from rowtide.operators.decode import (
    select_accepted_records,
    classify_messages,
    select_rejected_rows,
)
from rowtide.operators.lineage import (
    AnnouncedColumn,
    ColumnLineage,
    build_column_lineage,
)
from rowtide.operators.schemas import (
    ANNOUNCEMENT_SCHEMA,
    parse_announcements,
    get_schema_versions,
)
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    KEY_COLUMN,
    PRECEDENCE_COLUMNS,
    RECORD_FIELDS,
    build_ddl,
)
from rowtide.scratch import spooled
from rowtide.sources.batch_table import BatchTable
from rowtide.sources.outputs import Quarantine
from rowtide.streaming.runtime import start_stream

log = logging.getLogger(__name__)

# Schema versions determine the output columns, so they are collected to the driver. Exceeding this raises an error.
_MAX_VERSIONS = 10_000
_KNOWN_COLUMNS = {field.json_name: field.column for field in RECORD_FIELDS}


class _LatestMessageTable(BatchTable):
    """The latest write for each contract, with its full raw message."""

    def resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_messages(df)


class EvolvingReplica:
    """A replica of the contract table in the source's latest announced schema.

    Rows are stored as raw messages and the schema is applied on read. Adding, retyping, renaming or dropping a
    column therefore rewrites no data, and works even if rows arrive before their schema announcement.

    Values carry over to a renamed column only if the rename is declared: by ``renamed_from`` in the announcement,
    or in ``renames``, which maps old names to new ones for sources that do not announce renames.
    """

    def __init__(
        self, spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
    ):
        self.rows = _LatestMessageTable(
            spark,
            f"{path}/rows",
            build_ddl(
                KEY_COLUMN, *PRECEDENCE_COLUMNS, *ARRIVAL_ORDER_COLUMNS, "message_value"
            ),
        )
        self.announced = BatchTable(spark, f"{path}/announcements", ANNOUNCEMENT_SCHEMA)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.renames = renames or {}

    def follow(
        self,
        messages_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that replicates rows and schema announcements. Invalid messages are quarantined."""
        return start_stream(
            classify_messages(messages_df), self.process, checkpoint, trigger_interval
        )

    def process(self, classified_df: DataFrame, label: str | None = None) -> None:
        """Process a batch of classified messages. The batch is spooled because it holds both raw and parsed data."""
        with spooled(classified_df) as batch_df:
            self.quarantine.add(select_rejected_rows(batch_df), label)
            self.announced.append(parse_announcements(batch_df), label)
            self.rows.append(
                get_latest_messages(select_writes(select_accepted_records(batch_df))),
                label,
            )

    def lineage(self) -> ColumnLineage:
        """Build the lineage of the source's current columns, logging any possible undeclared renames.

        If any announcements specify an effective ``sequence``, only those are used as schema versions, in that
        order. Otherwise the versions are the announcements that changed the schema, in arrival order.
        """
        announcements_df = self.announced.rows().distinct()
        sequenced_df = announcements_df.filter("sequence IS NOT NULL")
        if in_log_order := not sequenced_df.isEmpty():
            versions_df = max_row_per_key(
                sequenced_df,
                ["sequence"],
                [*ARRIVAL_ORDER_COLUMNS, "columns", "renamed_from"],
            )
        else:
            versions_df = get_schema_versions(announcements_df).withColumn(
                "sequence", F.unix_micros("arrived_at")
            )
        ordered_df = versions_df.select("sequence", "columns", "renamed_from").orderBy(
            "sequence", *ARRIVAL_ORDER_COLUMNS
        )
        if len(rows := ordered_df.take(_MAX_VERSIONS + 1)) > _MAX_VERSIONS:
            raise ValueError(
                f"Over {_MAX_VERSIONS} schema versions; start a new replica from a dump."
            )
        schema_versions = [
            (
                start,
                [
                    AnnouncedColumn(*column, old_name)
                    for column, old_name in zip(columns, old_names, strict=True)
                ],
            )
            for start, columns, old_names in rows
        ]
        lineage = build_column_lineage(schema_versions, in_log_order, self.renames)
        for old_name, new_name in lineage.doubtful_steps:
            log.warning(
                "%s took the place, type and length of %s. If that was a rename, declare it.",
                new_name,
                old_name,
            )
        return lineage

    def current(self, lineage: ColumnLineage | None = None) -> DataFrame:
        """Return the current contracts. Values that fail any of their column's casts are null; see :meth:`unfit_values`."""
        lineage = lineage or self.lineage()
        if not lineage.columns:
            return project_contracts(self.rows.read().filter("NOT is_deleted"))
        columns = (
            typed_value.alias(name)
            for name, (_, typed_value) in _build_column_expressions(lineage).items()
        )
        return self._live_fields().select(KEY_COLUMN, *columns)

    def unfit_values(self, lineage: ColumnLineage | None = None) -> DataFrame:
        """Return the ``column_name`` and raw ``written_value`` of each failed cast in the current contracts."""
        failure_exprs = [
            F.when(
                raw_value.isNotNull() & typed_value.isNull(),
                F.struct(F.lit(name).alias("name"), raw_value.alias("written")),
            )
            for name, (raw_value, typed_value) in _build_column_expressions(
                lineage or self.lineage()
            ).items()
        ]
        cast_failures = F.array(*failure_exprs).cast(
            "array<struct<column_name string, written_value string>>"
        )
        return self._live_fields().select(
            KEY_COLUMN, F.inline(F.array_compact(cast_failures))
        )

    def _live_fields(self) -> DataFrame:
        current_df = self.rows.read().filter("NOT is_deleted")
        return current_df.select(
            KEY_COLUMN,
            "log_sequence",
            "arrived_at",
            with_pushdown_barrier(parse_message_fields()).alias("fields"),
        )


def _build_column_expressions(
    lineage: ColumnLineage,
) -> dict[str, tuple[Column, Column]]:
    """Map each non-key replica column name to expressions for its raw text and its current typed value."""
    expressions = {}
    for column in lineage.columns:
        if _KNOWN_COLUMNS.get(column.name) != KEY_COLUMN:
            expressions[
                _resolve_column_name(column.name, [KEY_COLUMN, *expressions])
            ] = lineage.written(column), lineage.value(column)
    return expressions


def _resolve_column_name(json_name: str, existing_names: Iterable[str]) -> str:
    snake_case_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", json_name).lower()
    name = _KNOWN_COLUMNS.get(json_name, snake_case_name)
    while not name or name in existing_names:
        name += "_"
    return name
