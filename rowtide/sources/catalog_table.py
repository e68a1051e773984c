"""A replica of the contract table, backed by a catalog table whose format supports ``MERGE INTO``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.apply import get_latest_rows, project_contracts, to_state
from rowtide.schema import KEY_COLUMN, PRECEDENCE_COLUMNS, STATE_COLUMNS


def _precedence_struct_sql(table_alias: str) -> str:
    return (
        f"struct({', '.join(f'{table_alias}.{name}' for name in PRECEDENCE_COLUMNS)})"
    )


MERGE_UPDATE_CONDITION = (
    f"{_precedence_struct_sql('incoming')} > {_precedence_struct_sql('kept')}"
)

_MERGE_SQL = f"""
    MERGE INTO IDENTIFIER(:target) AS kept
    USING {{winners}} AS incoming ON kept.{KEY_COLUMN} = incoming.{KEY_COLUMN}
    WHEN MATCHED AND {MERGE_UPDATE_CONDITION} THEN UPDATE SET *
    WHEN NOT MATCHED THEN INSERT *
"""


@dataclass
class CatalogReplica:
    """Stores one row per contract, including tombstones, in an existing ``table`` with the replica schema.

    Writes are more expensive than in the Parquet replica, but reads need no deduplication.
    """

    spark: SparkSession
    table: str

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Merge change records as upserts and deletes. A stored row is replaced only by one with higher precedence."""
        changes_df.sparkSession.sql(
            _MERGE_SQL,
            args={"target": self.table},
            winners=get_latest_rows(to_state(changes_df)),
        )

    def read(self) -> DataFrame:
        """Return one row per contract, including tombstones."""
        return self.spark.table(self.table).select(*STATE_COLUMNS)

    def rows(self) -> DataFrame:
        """Return the stored rows, which are already deduplicated."""
        return self.read()

    def current(self) -> DataFrame:
        """Return the current contracts, excluding tombstones."""
        return project_contracts(self.read().filter("NOT is_deleted"))
