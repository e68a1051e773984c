"""Streaming queries that maintain tables derived from the topic.

Each query processes all available messages. A rerun with the same ``work_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.scratch import resolve_work_dir
from rowtide.sources.tables import TableReader
from rowtide.streaming.bursts import ChangeBursts
from rowtide.streaming.confirmations import SendConfirmations
from rowtide.streaming.history import VersionHistory
from rowtide.streaming.hot_keys import HotContracts
from rowtide.streaming.pairs import UpdatePairs
from rowtide.streaming.products import ProductCounts
from rowtide.streaming.stateful import DeduplicatedFeed, ErrorRates

# Compressed topic bytes per state shard (about 1,000 messages), so shard size stays constant as the topic grows.
_TOPIC_BYTES_PER_SHARD = 64 * 1024


def _stream_topic_to_table(
    table_class: type,
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    **options,
) -> DataFrame:
    base_dir = resolve_work_dir(spark, work_dir)
    table = table_class(spark, f"{base_dir}/table", **options)
    messages = TableReader(spark, data_dir).replay("change_topic", base_dir)
    table.follow(messages, f"{base_dir}/checkpoint").awaitTermination()
    return table.read()


def stream_deduplicate_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed so each change appears once, no matter how late it is delivered or resent."""
    return _stream_topic_to_table(DeduplicatedFeed, spark, data_dir, work_dir)


def stream_error_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute throughput and the invalid message rate over a one-hour sliding window."""
    return _stream_topic_to_table(ErrorRates, spark, data_dir, work_dir)


def stream_pair_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pair each update's before and after images as they arrive, and return the pairs and unmatched images."""
    return _stream_topic_to_table(UpdatePairs, spark, data_dir, work_dir)


def stream_change_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each contract's writes into bursts, with at most 30 minutes between consecutive writes."""
    return _stream_topic_to_table(ChangeBursts, spark, data_dir, work_dir)


def stream_contract_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each contract's version history, inserting late-arriving changes in log order."""
    return _stream_topic_to_table(VersionHistory, spark, data_dir, work_dir)


def stream_product_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count live contracts per product, applying retractions on updates and deletes."""
    num_shards = (
        TableReader(spark, data_dir).size("change_topic") // _TOPIC_BYTES_PER_SHARD + 1
    )
    return _stream_topic_to_table(
        ProductCounts, spark, data_dir, work_dir, shards=num_shards
    )


def approx_hot_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters (contracts with at least 0.2% of the topic's load) using a fixed number of counters."""
    return _stream_topic_to_table(HotContracts, spark, data_dir, work_dir)


def stream_confirm_sends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check whether each insert in the sender's log reached the topic within two minutes."""
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    confirmations = SendConfirmations(spark, f"{base_dir}/table")
    sends = tables.replay("sent_contracts", base_dir)
    messages = tables.replay("change_topic", base_dir)
    confirmations.follow(sends, messages, f"{base_dir}/checkpoint").awaitTermination()
    return confirmations.read()
