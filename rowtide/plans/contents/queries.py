"""Queries for schema drift and payload contents."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import payloads, schemas
from rowtide.operators.apply import get_current_table, union_changes
from rowtide.scratch import materialize, resolve_work_dir
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader


def _read_current_contracts(reader: TableReader) -> DataFrame:
    return get_current_table(
        union_changes(reader.read("replica_state"), reader.read("change_records"))
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when source columns were added, removed or altered, based on the topic's schema announcements."""
    return schemas.schema_changes(
        materialize(
            schemas.parse_announcements(
                TableReader(spark, data_dir).read("change_topic")
            )
        )
    )


def unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's JSON fields that the fixed record schema silently drops, and when they first appeared."""
    return schemas.unknown_fields(TableReader(spark, data_dir).messages())


def recover_added_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the current values of fields outside the fixed record schema to a side table of the replica."""
    values = schemas.extract_added_column_values(
        TableReader(spark, data_dir).messages()
    )
    return save_result(values, f"{resolve_work_dir(spark, work_dir)}/added_columns")


def profile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payload column in the archive, including its parseable value count and maximum size."""
    return payloads.profile_payloads(
        TableReader(spark, data_dir).read("change_records")
    )


def unpack_products_and_services(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a bridge table for looking up the up-to-date replica's contracts by product or service."""
    links = payloads.explode_id_lists(
        _read_current_contracts(TableReader(spark, data_dir))
    )
    return save_result(links, f"{resolve_work_dir(spark, work_dir)}/contract_links")


def unpack_operation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which operations each contract in the up-to-date replica allows."""
    return payloads.explode_operation_flags(
        _read_current_contracts(TableReader(spark, data_dir))
    )
