"""Tests for replica schema evolution."""

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date

import pytest

from rowtide.operators.lineage import AnnouncedColumn, build_column_lineage
from rowtide.plans.catalog import with_shared_terms
from rowtide.plans.replication.queries import (
    evolve_replica_schema,
    replicate_migrating_source,
)
from rowtide.schema import CONTRACT_COLUMNS
from rowtide.sources.results import read_result
from rowtide.streaming.evolution import EvolvingReplica
from tests.support import (
    StreamInputDir,
    announcement,
    as_json,
    to_multiset,
    deliveries,
    to_dicts,
    drop_last_checkpoint_commit,
    record,
    run_sql,
    write_tables,
)


def table(*columns, sequence=None):
    return announcement(("Contract_ID", "varchar", 30), *columns, sequence=sequence)


def insert(key, log_sequence=1, **fields):
    return as_json(record("insert", key, log_sequence), **fields)


@pytest.mark.parametrize(
    ("later", "renames", "names", "doubtful"),
    [
        ([("A", "int", 4), ("C", "int", 4)], {}, ["A", "C"], [("B", "C")]),
        ([("A", "int", 4), ("C", "int", 4)], {"B": "C"}, ["A", "BC"], []),
        ([("C", "text", 9, "B"), ("B", "int", 4)], {}, ["BC", "B"], []),
        ([("B", "int", 4, "A"), ("A", "int", 4, "B")], {}, ["AB", "BA"], []),
        ([("A", "int", 4), ("C", "text", 4)], {"A": "C"}, ["A", "C"], []),
        ([("B", "int", 4), ("A", "text", 9)], {}, ["B", "AA"], []),
    ],
)
def test_only_declared_renames_preserve_column_lineage(later, renames, names, doubtful):
    versions = [
        [AnnouncedColumn(*column) for column in version]
        for version in ([("A", "int", 4), ("B", "int", 4)], later)
    ]
    lineage = build_column_lineage(enumerate(versions), True, renames)
    assert [
        "".join(column_version.name for column_version in column.eras)
        for column in lineage.columns
    ] == names
    assert lineage.doubtful_steps == doubtful


def test_columns_are_added_retyped_renamed_replaced_dropped_and_recreated(
    spark, tmp_path
):
    replica = EvolvingReplica(
        spark, f"{tmp_path}/replica", renames={"RiskBand": "Grade"}
    )
    input_dir = StreamInputDir(spark, tmp_path / "topic")
    offsets = iter(range(0, 100, 10))

    def process_batch(*messages):
        input_dir.put(deliveries(*messages, first_offset=next(offsets)))
        replica.follow(input_dir.stream(), f"{tmp_path}/checkpoint").awaitTermination()
        drop_last_checkpoint_commit(tmp_path / "checkpoint")
        return {row.pop("contract_id"): row for row in to_dicts(replica.current())}

    assert list(process_batch(insert("A", RiskBand="7"))["A"]) == list(
        CONTRACT_COLUMNS[1:]
    )
    added = process_batch(
        table(("RiskBand", "varchar", 8)), insert("B", RiskBand="high")
    )
    assert added == {"A": {"risk_band": "7"}, "B": {"risk_band": "high"}}
    assert process_batch(table(("RiskBand", "int", 4))) == {
        "A": {"risk_band": 7},
        "B": {"risk_band": None},
    }
    assert list(to_multiset(replica.unfit_values())) == [("B", "risk_band", "high")]
    renamed = process_batch(
        table(("Grade", "int", 4)), record("delete", "B"), insert("C", Grade=2)
    )
    assert renamed == {"A": {"grade": 7}, "C": {"grade": 2}}
    assert process_batch(table(("Floor", "int", 4))) == {
        "A": {"floor": None},
        "C": {"floor": None},
    }
    assert replica.lineage().doubtful_steps == [("Grade", "Floor")]
    assert process_batch(table()) == {"A": {}, "C": {}}
    recreated = process_batch(table(("Grade", "int", 4)), insert("D", Grade=5))
    assert recreated == {"A": {"grade": None}, "C": {"grade": None}, "D": {"grade": 5}}


def test_write_uses_schema_at_its_log_position_regardless_of_arrival_order(
    spark, tmp_path
):
    topic_rows = deliveries(
        table(("Term", "varchar", 9), ("Old", "varchar", 9), sequence=30),
        insert("after all", 30, Term="007", Old="new"),
        table(("Term", "bigint", -1, "Old"), sequence=20),
        table(("Old", "varchar", 9), sequence=10),
        insert("padded", 19, Old="007", Term="unannounced"),
        insert("unfit", 5, Old=" 7"),
        insert("unplaced", None, Old="-0"),
        insert("number", 20, Term=8, Old="unannounced"),
    )
    contracts_df = replicate_migrating_source(
        spark, write_tables(tmp_path, evolving_topic=topic_rows)
    )
    assert set(to_multiset(contracts_df, "contract_id", "term", "old")) == {
        ("after all", "007", "new"),
        ("padded", "7", None),
        ("unfit", None, None),
        ("unplaced", "0", None),
        ("number", "8", None),
    }


def reference_cast(value, real_type):
    if value is None or real_type not in ("bigint", "date"):
        return None if value is None else str(value)
    pattern, parse = (
        (r"-?\d{1,18}", int)
        if real_type == "bigint"
        else (r"\d{4}-\d\d-\d\d", date.fromisoformat)
    )
    with suppress(ValueError):
        return (
            parse(str(value)) if re.fullmatch(pattern, str(value), re.ASCII) else None
        )


def migrate_row(row, columns, renamed_from):
    """Migrate a row to the schema in ``columns``. The row maps column names to (raw value, current value) pairs."""
    renamed = {new: row.pop(old) for new, old in renamed_from.items() if old}
    cells = [
        (column, *(row | renamed).get(column["name"], (None, None)))
        for column in columns
    ]
    return {
        column["name"]: (raw, reference_cast(value, column["real_type"]))
        for column, raw, value in cells
    }


def test_schema_migration_matches_sequential_reference(spark, medium_tables, tmp_path):
    def query_messages(query):
        result = run_sql(
            with_shared_terms(query, "SELECT * FROM evolving_topic"), medium_tables
        )
        return [json.loads(row["message_value"]) for row in to_dicts(result)]

    announcements = query_messages(
        "SELECT message_value FROM messages WHERE is_announcement AND json_valid(message_value)"
    )
    versions = sorted(
        {
            version["sequence"]: version["fields"][6:] for version in announcements
        }.items()
    )
    expected, cast_failures = Counter(), 0
    latest_writes_sql = """
        SELECT DISTINCT ON (contract_id) * FROM topic_writes
        ORDER BY write_rank DESC, arrived_at DESC, topic_partition DESC, topic_offset DESC
    """
    for write in query_messages(
        f"SELECT message_value FROM ({latest_writes_sql}) WHERE NOT is_deleted"
    ):
        version_index = max(
            sum(start <= (write.get("sequence") or 0) for start, _ in versions) - 1, 0
        )
        row = migrate_row(
            {name: (value, value) for name, value in write.items()},
            versions[version_index][1],
            {},
        )
        for _, columns in versions[version_index + 1 :]:
            row = migrate_row(
                row,
                columns,
                {column["name"]: column.get("renamed_from") for column in columns},
            )
        expected[tuple(value for _, value in row.values())] += 1
        cast_failures += sum(
            raw is not None and value is None for raw, value in row.values()
        )
    assert (
        to_multiset(replicate_migrating_source(spark, medium_tables, str(tmp_path)))
        == expected
    )
    assert read_result(spark, f"{tmp_path}/unfit_values").count() == cast_failures > 0
