"""Scratch storage under the cluster's ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from rowtide import filesystem
from rowtide.session import IntSetting, settings

_MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES = IntSetting("parquet.block.size", 128 * 1024**2)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/rowtide"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no executors outside the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if provided, otherwise a unique path under the scratch root."""
    return work_dir or f"{get_scratch_root(spark)}/{uuid.uuid4().hex}"


def write_new_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. An existing table is never overwritten."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to truncate their lineage. The table is kept until the application exits."""
    spark = rows.sparkSession
    return write_new_table(
        rows, f"{filesystem.create_temp_dir(spark, get_scratch_root(spark))}/table"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with filesystem.temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        yield lambda rows, *partition_by: write_new_table(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", partition_by
        )


@contextmanager
def spooled(rows: DataFrame, apart: Column | None = None) -> Iterator[DataFrame]:
    """Spool ``rows`` to a table that is deleted when the context exits. Like :func:`cached`, but for data of any size.

    If given, the ``apart`` predicate partitions the table, so a filter for matching rows skips the other files.
    """
    spark = rows.sparkSession
    with temporary_tables(spark) as write_temp_table:
        if apart is None:
            yield write_temp_table(rows)
        else:
            # Allow a spare writer so Spark does not sort the rows. The two active writers each get half the usual buffer.
            with settings(
                spark,
                {
                    _MAX_OPEN_WRITERS_KEY: "3",
                    _ROW_GROUP_BYTES.name: str(_ROW_GROUP_BYTES.get(spark) // 2),
                },
            ):
                stored_df = write_temp_table(
                    rows.withColumn("is_set_apart", apart), "is_set_apart"
                )
            yield stored_df.drop("is_set_apart")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
