"""Track column lineage across source schema versions and read old rows using the latest schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps non-string source types to a Spark type and a regex for valid values. All other types remain strings.
_INTEGER_TYPE_RULE = ("bigint", "-?[0-9]{1,18}")
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_RULES = {
    **dict.fromkeys(
        ("tinyint", "smallint", "mediumint", "int", "bigint"), _INTEGER_TYPE_RULE
    ),
    **dict.fromkeys(("float", "double"), ("double", "[-+.0-9eE]+")),
    **dict.fromkeys(
        ("datetime", "timestamp"), ("timestamp_ntz", f"{_DATE_PATTERN}[ T][0-9:.]+")
    ),
    "date": ("date", _DATE_PATTERN),
}


class AnnouncedColumn(NamedTuple):
    """A column definition from one schema version."""

    name: str
    real_type: str
    length: int | None
    renamed_from: str | None = None


@dataclass
class ColumnVersion:
    """The range of writes ``[since, until)`` over which a column had one name and type. None means unbounded.

    ``types`` lists that type and all later types of the column. Values from this version must be valid for each.
    """

    name: str
    types: list[str]
    since: int | None
    until: int | None = None


@dataclass
class SourceColumn:
    """A column's latest definition, with its version history in ``eras``, oldest first."""

    name: str
    real_type: str
    length: int | None
    eras: list[ColumnVersion]


class ColumnLineage(NamedTuple):
    """The current source columns. Column versions are bounded by log sequences or arrival times in microseconds.

    ``doubtful_steps`` lists possible undeclared renames as (old name, new name) pairs, where a new column has a
    dropped column's position, type and length. Such columns are treated as unrelated.
    """

    columns: list[SourceColumn]
    in_log_order: bool
    doubtful_steps: list[tuple[str, str]]

    def written(self, column: SourceColumn) -> Column:
        """Return the column's raw text from the message's ``fields`` map."""
        return F.coalesce(*map(self._written_in, column.eras))

    def value(self, column: SourceColumn) -> Column:
        """Cast the raw text through each type the column has had since the write. Return null if any cast fails."""
        cast_values = (
            reduce(_cast_to_source_type, version.types, self._written_in(version))
            for version in column.eras
        )
        return F.coalesce(*cast_values).try_cast(
            _TYPE_RULES.get(column.real_type.lower(), ("string",))[0]
        )

    def _written_in(self, version: ColumnVersion) -> Column:
        position = (
            F.col("log_sequence") if self.in_log_order else F.unix_micros("arrived_at")
        )
        has_started = (
            F.lit(True) if version.since is None else position >= version.since
        )
        has_ended = (
            F.lit(False)
            if version.until is None
            else position.isNotNull() & (position >= version.until)
        )
        return F.when(has_started & ~has_ended, F.col("fields")[version.name])


def build_column_lineage(
    schema_versions: Iterable[tuple[int, Sequence[AnnouncedColumn]]],
    in_log_order: bool,
    renames: Mapping[str, str],
) -> ColumnLineage:
    """Build column lineage from ``schema_versions``, given as (start position, columns) pairs, oldest first.

    In log order, a write has exactly the columns of its schema version, and writes before the first version use
    that version. Arrival order only approximates a write's version, so a name maps to the same column version until
    it is reassigned.
    """
    columns: list[SourceColumn] = []
    latest_by_name: dict[str, ColumnVersion] = {}
    possible_renames = []
    for schema_index, (start, announced) in enumerate(schema_versions):
        predecessors = _match_previous_columns(columns, announced, renames)
        matched_names = {column.name for column in predecessors.values()}
        possible_renames += [
            (old.name, new.name)
            for old, new in zip(columns, announced, strict=False)
            if old.name not in matched_names
            and new.name not in predecessors
            and new[1:3] == (old.real_type, old.length)
        ]
        for column in columns if in_log_order else ():
            column.eras[-1].until = start

        columns = []
        for name, real_type, length, _ in announced:
            column_versions = predecessors[name].eras if name in predecessors else []
            if column_versions and (
                column_versions[-1].name,
                column_versions[-1].types,
            ) == (name, [real_type]):
                column_versions[-1].until = None
            else:
                for version in column_versions:
                    version.types += [real_type] * (version.types[-1] != real_type)
                if name in latest_by_name and latest_by_name[name].until is None:
                    latest_by_name[name].until = start
                has_lower_bound = (
                    schema_index > 0 if in_log_order else name in latest_by_name
                )
                latest_by_name[name] = ColumnVersion(
                    name, [real_type], start if has_lower_bound else None
                )
                column_versions.append(latest_by_name[name])
            columns.append(SourceColumn(name, real_type, length, column_versions))
    return ColumnLineage(columns, in_log_order, possible_renames)


def _match_previous_columns(
    columns: Sequence[SourceColumn],
    announced: Sequence[AnnouncedColumn],
    renames: Mapping[str, str],
) -> dict[str, SourceColumn]:
    """Map each announced name to its column in the previous schema, if any. Each column is matched at most once."""
    unmatched = {column.name: column for column in columns}
    names = [entry.name for entry in announced]
    rename_pairs = [(entry.renamed_from, entry.name) for entry in announced]
    rename_pairs += [
        (old, new)
        for old, new in renames.items()
        if old not in names and new in names and new not in unmatched
    ]
    matches = {}
    for old, new in [*rename_pairs, *zip(names, names, strict=True)]:
        if old in unmatched and new not in matches:
            matches[new] = unmatched.pop(old)
    return matches


def _cast_to_source_type(text: Column, real_type: str) -> Column:
    """Cast ``text`` to the source type and back to a string. Return null if it is invalid for that type."""
    if real_type.lower() not in _TYPE_RULES:
        return text
    spark_type, pattern = _TYPE_RULES[real_type.lower()]
    return (
        F.regexp_extract(text, rf"^{pattern}\z", 0).try_cast(spark_type).cast("string")
    )
