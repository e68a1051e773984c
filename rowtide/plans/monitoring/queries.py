"""Health and load metrics for the topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import sketches, traffic
from rowtide.operators.decode import decode_valid_changes
from rowtide.scratch import resolve_work_dir
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each topic partition."""
    return traffic.offset_gaps(TableReader(spark, data_dir).read("change_topic"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at each of its offset commits."""
    tables = TableReader(spark, data_dir)
    return traffic.consumer_lag(
        tables.read("offset_commits"), tables.read("change_topic")
    )


def late_and_repeated_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's redelivered, resent and out-of-order writes per day."""
    return traffic.late_and_repeated_writes(
        decode_valid_changes(TableReader(spark, data_dir).messages())
    )


def hot_contracts(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Rank the contracts with the most archived writes."""
    return traffic.hot_contracts(
        TableReader(spark, data_dir).read("change_records"), top_n
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from source commit to arrival on the topic."""
    return traffic.compute_lag_quantiles(
        decode_valid_changes(TableReader(spark, data_dir).messages(), payload=())
    )


def approx_changed_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save daily sketches of written ids and use them to estimate distinct contracts per day, per week and overall."""
    daily_sketches = sketches.build_daily_id_sketches(
        decode_valid_changes(TableReader(spark, data_dir).messages(), payload=())
    )
    return sketches.estimate_changed_contracts(
        save_result(
            daily_sketches, f"{resolve_work_dir(spark, work_dir)}/daily_sketches"
        )
    )
