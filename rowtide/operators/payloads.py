"""Profiling and flattening of the payload columns, which replication passes through unparsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import with_pushdown_barrier, is_json_object
from rowtide.functions.payloads import (
    extract_product_ids,
    extract_service_ids,
    extract_operation_flags,
)
from rowtide.operators.apply import select_writes
from rowtide.schema import KEY_COLUMN, PAYLOAD_COLUMNS

_VALUE_KINDS = (
    "null_values",
    "empty_values",
    "nul_values",
    "json_objects",
    "other_values",
)


def profile_payloads(records: DataFrame) -> DataFrame:
    """Profile each payload column of inserts and after images: counts by value kind, distinct count and maximum size.

    Values are grouped before they are classified, so each distinct string is parsed once.
    """
    value = F.col("value")
    kind = (
        F.when(value.isNull(), "null_values")
        .when(value == "", "empty_values")
        .when(value == "\0", "nul_values")
        .when(is_json_object(value), "json_objects")
        .otherwise("other_values")
    )
    profile = (
        select_writes(records)
        .filter("NOT is_deleted")
        .unpivot([], list(PAYLOAD_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
        .select("*", with_pushdown_barrier(kind).alias("kind"))
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{name}', copies, 0)) AS {name}")
                for name in _VALUE_KINDS
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.octet_length(value)).cast("bigint").alias("max_bytes"),
        )
    )
    column_names_df = records.sparkSession.tvf.explode(
        F.lit(list(PAYLOAD_COLUMNS))
    ).toDF("column_name")
    return column_names_df.join(profile, "column_name", "left").fillna(
        0, [*_VALUE_KINDS, "distinct_values"]
    )


def explode_id_lists(contracts: DataFrame) -> DataFrame:
    """Build a bridge table from contracts to their products and services, counting occurrences in ``times_listed``."""
    ids_by_kind = F.create_map(
        F.lit("product"), extract_product_ids(), F.lit("service"), extract_service_ids()
    )
    return (
        contracts.select(KEY_COLUMN, F.explode(ids_by_kind).alias("list_kind", "ids"))
        .select(KEY_COLUMN, "list_kind", F.explode("ids").alias("listed_id"))
        .groupBy(KEY_COLUMN, "list_kind", "listed_id")
        .agg(F.count("*").alias("times_listed"))
    )


def explode_operation_flags(contracts: DataFrame) -> DataFrame:
    """Return one row per contract and operation. ``allowed`` is null unless the flag is exactly ``true`` or ``false``."""
    return (
        contracts.select(
            KEY_COLUMN,
            F.explode(extract_operation_flags()).alias("operation_name", "flag_text"),
        )
        .groupBy(KEY_COLUMN, "operation_name")
        .agg(F.max("flag_text").alias("flag_text"))
        .withColumn(
            "allowed",
            F.expr("CASE flag_text WHEN 'true' THEN true WHEN 'false' THEN false END"),
        )
    )
