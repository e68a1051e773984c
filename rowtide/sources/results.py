"""Versioned job outputs that are fully recomputed on every run, such as reports and models.

Each run writes to a new folder under the result path, and readers use the latest successful run. A job can be
rerun against the same path, after a crash or with newer input, without overwriting anything.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide import filesystem
from rowtide.scratch import write_new_table

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-[0-9a-f]+")


@contextmanager
def new_run(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new run path under ``path``. If the block succeeds, commit it so :func:`get_latest_run_path` finds it."""
    run_number = max(
        (int(run_match[1]) + 1 for run_match in _list_runs(spark, path)), default=0
    )
    run_path = f"{path}/run-{run_number:08d}-{uuid.uuid4().hex[:8]}"
    yield run_path
    filesystem.touch(spark, f"{run_path}/_SUCCESS")


def get_latest_run_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest successful run under ``path``."""
    for run_match in reversed(_list_runs(spark, path)):
        if filesystem.exists(spark, f"{path}/{run_match[0]}/_SUCCESS"):
            return f"{path}/{run_match[0]}"
    raise FileNotFoundError(f"No run has finished under {path}.")


def save_result(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new run under ``path`` and return a DataFrame that reads the written data."""
    with new_run(df.sparkSession, path) as run_path:
        return write_new_table(df, run_path, partition_by)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of the latest successful run under ``path``."""
    return spark.read.parquet(get_latest_run_path(spark, path))


def _list_runs(spark: SparkSession, path: str) -> list[re.Match]:
    return list(
        filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, filesystem.list_names(spark, path))
        )
    )
