"""Topic and consumer health metrics: offset gaps, lag, duplicates, error rates and hot keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import fingerprint, is_write, position
from rowtide.functions.times import utc_day
from rowtide.operators.decode import deduplicate_messages, is_rejected
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import max_before, previous, scan_in_order
from rowtide.schema import ARRIVAL_ORDER_COLUMNS, KEY_COLUMN, RECORD_COLUMNS
from rowtide.scratch import materialize

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the arrival times of the messages on either side."""
    received = messages.select(*ARRIVAL_ORDER_COLUMNS).distinct()
    scans = {"prior": previous(F.struct("topic_offset", "arrived_at"))}
    return (
        scan_in_order(received, ["topic_partition"], ["topic_offset"], scans)
        .filter("prior.topic_offset + 1 < topic_offset")
        .selectExpr(
            "topic_partition",
            "prior.topic_offset + 1 AS first_missing",
            "topic_offset - 1 AS last_missing",
            "topic_offset - 1 - prior.topic_offset AS missing_messages",
            "prior.arrived_at AS arrived_before",
            "arrived_at AS arrived_after",
        )
    )


def get_latest_commits(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return the group's last committed ``next_offset`` per partition, which may not be the highest after a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    group_commits = commits.filter(F.col("consumer_group") == consumer_group)
    return group_commits.groupBy("topic_partition").agg(
        latest_offset.alias("next_offset")
    )


def get_pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages at or after their partition's ``next_offset``. Partitions not in ``offsets`` are kept whole."""
    start_offsets = offsets.select("topic_partition", "next_offset")
    return (
        join_lookup(messages, start_offsets, ["topic_partition"], "left")
        .filter("next_offset IS NULL OR topic_offset >= next_offset")
        .drop("next_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each commit with the partition's ``end_offset`` at commit time and the group's lag in offsets."""
    commit_columns = [
        "consumer_group",
        "topic_partition",
        "committed_at",
        "next_offset",
    ]
    arrivals = messages.groupBy(
        "topic_partition", F.col("arrived_at").alias("committed_at")
    ).agg(F.max("topic_offset").alias("topic_offset"))
    # Arrivals have a null next_offset, so they sort before commits with the same timestamp.
    timeline = scan_in_order(
        commits.select(*commit_columns)
        .distinct()
        .unionByName(arrivals, allowMissingColumns=True),
        keys=["topic_partition"],
        order=["committed_at", "next_offset"],
        scans={"highest_offset": max_before(F.col("topic_offset"))},
    )
    return (
        timeline.filter("next_offset IS NOT NULL")
        .selectExpr(*commit_columns, "highest_offset + 1 AS end_offset")
        .withColumn(
            "offsets_behind",
            F.expr("if(end_offset < next_offset, 0, end_offset - next_offset)"),
        )
    )


def late_and_repeated_writes(changes: DataFrame) -> DataFrame:
    """Count a decoded topic's writes per day as ``deliveries``, distinct ``messages``, ``resent`` and ``overtaken``.

    A write is ``resent`` (a duplicate) if an identical record arrived earlier, and ``overtaken`` (out of order)
    if a newer write to the same contract arrived earlier.
    """
    writes = materialize(
        changes.filter(is_write())
        .groupBy(
            *ARRIVAL_ORDER_COLUMNS,
            KEY_COLUMN,
            position().alias("position"),
            fingerprint(RECORD_COLUMNS).alias("fingerprint"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    day = utc_day("arrived_at").alias("arrival_day")
    first_seen_counts = (
        writes.groupBy("fingerprint")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(day)
        .agg(F.count("*").alias("originals"))
    )
    return (
        scan_in_order(
            writes.drop("fingerprint"),
            [KEY_COLUMN],
            ARRIVAL_ORDER_COLUMNS,
            {"newest": max_before(F.col("position"))},
        )
        .groupBy(day)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_if(F.col("position") < F.col("newest")).alias("overtaken"),
        )
        .join(first_seen_counts, "arrival_day", "left")
        .selectExpr(
            "arrival_day",
            "deliveries",
            "messages",
            "messages - ifnull(originals, 0) AS resent",
            "overtaken",
        )
    )


def hot_contracts(archive: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` contracts by write count, including duplicates, with their share of all writes."""
    writes = archive.filter(is_write())
    sort_order = [F.desc("writes"), F.asc(KEY_COLUMN)]
    top_contracts = (
        writes.groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("writes"),
            F.count_distinct("file_day").alias("active_days"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    share = F.col("writes") / writes.agg(F.count("*")).scalar()
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_contracts.select(
        rank.alias("place"),
        KEY_COLUMN,
        "writes",
        share.alias("write_share"),
        "active_days",
    )


def compute_error_rates(
    classified: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute delivery counts and the share of invalid ones per sliding window of arrival time. Supports streaming."""
    return (
        classified.groupBy(
            F.window("arrived_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("outcome") == "skipped").alias("skipped"),
            F.count_if(is_rejected()).alias("invalid"),
        )
        .withColumn("error_rate", F.col("invalid") / F.col("deliveries"))
    )


def compute_lag_quantiles(
    changes: DataFrame, quantiles: Mapping[str, float] = LAG_QUANTILES
) -> DataFrame:
    """Compute the daily ``quantiles`` and maximum of the lag from source commit to arrival, in milliseconds.

    Quantiles have a rank error of at most 0.02%. Records with no server id, or whose ``epoch_seconds`` is not a
    positive 32-bit integer, have no usable lag and are excluded.
    """
    timestamped = changes.filter(
        f"server_id IS NOT NULL AND epoch_seconds BETWEEN 1 AND {2**31 - 1}"
    )
    lags = deduplicate_messages(
        timestamped.selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            "unix_millis(arrived_at) - 1000 * epoch_seconds AS lag_ms",
        )
    )
    daily_stats = lags.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("messages"),
        F.percentile_approx("lag_ms", list(quantiles.values()), accuracy=5_000).alias(
            "quantiles"
        ),
        F.max("lag_ms").alias("max_ms"),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return daily_stats.select("arrival_day", "messages", *quantile_columns, "max_ms")
