"""Recommended Spark session configuration and tuning settings read by the jobs. No setting affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting in the session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
# Minimum average number of rows per slice when splitting a hot key.
MIN_ROWS_PER_SLICE = IntSetting("spark.rowtide.minRowsPerSlice", 100)
# Maximum row count for broadcasting a table of ids and numbers; about 25 MB at the default.
MAX_BROADCAST_ROWS = IntSetting("spark.rowtide.maxBroadcastRows", 250_000)

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of each expression costs milliseconds, and streams build plans in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default cache size of 100 generated classes, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rowtide").config(
        map={**RECOMMENDED_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
