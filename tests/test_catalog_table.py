"""Tests for the catalog replica, limited to what runs without a table format that supports MERGE INTO."""

import pytest
from pyspark.errors import UnsupportedOperationException

from rowtide.operators.apply import get_current_table, get_latest_rows, to_state
from rowtide.sources.catalog_table import MERGE_UPDATE_CONDITION, CatalogReplica
from rowtide.sources.tables import TableReader
from tests.support import to_multiset


def test_merge_condition_matches_exactly_the_superseded_rows(spark, hostile_tables):
    reader = TableReader(spark, hostile_tables)
    target_df = get_latest_rows(reader.read("replica_state"))
    source_df = get_latest_rows(to_state(reader.read("change_records")))
    replaced_df = (
        target_df.alias("kept")
        .join(source_df.alias("incoming"), "contract_id")
        .filter(MERGE_UPDATE_CONDITION)
        .select("kept.*")
    )
    assert to_multiset(replaced_df) and to_multiset(replaced_df) == to_multiset(
        target_df
    ) - to_multiset(get_latest_rows(target_df.union(source_df)))


def test_merge_is_valid_but_unsupported_on_plain_parquet(
    spark, hostile_tables, tmp_path
):
    reader = TableReader(spark, hostile_tables)
    get_latest_rows(reader.read("replica_state")).write.option(
        "path", str(tmp_path)
    ).saveAsTable("plain_contracts")
    replica = CatalogReplica(spark, "default.plain_contracts")
    assert to_multiset(replica.current()) == to_multiset(
        get_current_table(reader.read("replica_state"))
    )
    with pytest.raises(
        UnsupportedOperationException, match="does not support MERGE INTO"
    ):
        replica.apply(reader.read("change_records"))
