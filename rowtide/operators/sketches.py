"""Sketches for approximate distinct counts, membership tests and heavy hitters over contract ids."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import is_write
from rowtide.functions.times import utc_day
from rowtide.schema import KEY_COLUMN

# 2^14 registers make a sketch of about 8 KB with a standard error of 0.8%.
_REGISTER_BITS = 14

# 16 filter bits and 8 hashes per id give a false positive rate of about 0.2%.
_IDS_PER_BLOCK = 16
_BLOCK_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_WORD = 2
_MIN_BLOCKS_PER_FILE = 4096
_MAX_BROADCAST_BLOCKS = 2**19
# At this many ids, the largest broadcast filter has a false positive rate of about one third.
MAX_BLOOM_FILTER_IDS = 4 * _IDS_PER_BLOCK * _MAX_BROADCAST_BLOCKS


def build_daily_id_sketches(changes: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the contracts written on each arrival day."""
    # Hash the ids first because the sketch ignores the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64(KEY_COLUMN), _REGISTER_BITS)
    return (
        changes.filter(is_write())
        .groupBy(utc_day("arrived_at").alias("day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_changed_contracts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct contracts written per day, per week (starting Monday) and overall from daily sketches."""
    periods_sql = "stack(3, 'day', day, 'week', date_sub(day, weekday(day)), 'all', NULL) AS (grain, period)"
    return (
        sketches.selectExpr("day", "sketch", periods_sql)
        .groupBy("grain", "period")
        .agg(
            F.min("day").alias("first_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contracts"),
        )
        .selectExpr("grain", "ifnull(period, first_day) AS period_start", "contracts")
    )


def _block_index(num_blocks: int, key: str = KEY_COLUMN) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _word_bitmask(word: str, key: str) -> Column:
    bits = (
        f"shiftleft(1L, int(xxhash64({key}, '{word}', {bit}) & 63))"
        for bit in range(_BITS_PER_WORD)
    )
    return F.expr(" | ".join(bits))


def _build_bloom_blocks(
    ids: DataFrame, num_blocks: int, key: str = KEY_COLUMN
) -> DataFrame:
    words = (F.bit_or(_word_bitmask(word, key)).alias(word) for word in _BLOCK_WORDS)
    return ids.groupBy(_block_index(num_blocks, key).alias("block")).agg(*words)


def _has_all_bits(key: str = KEY_COLUMN) -> Column:
    masks = {word: _word_bitmask(word, key) for word in _BLOCK_WORDS}
    return reduce(
        and_,
        (F.col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()),
    )


def build_membership_filter(ids: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over distinct ``ids``, using 2.5 bytes per id. ``ids`` is read twice.

    The filter is a table of 256-bit blocks, so no single node has to hold all of it to build or probe it.
    """
    num_blocks = max(1, math.ceil(ids.count() / _IDS_PER_BLOCK))
    bloom = _build_bloom_blocks(ids, num_blocks).withColumn(
        "blocks", F.lit(num_blocks).cast("bigint")
    )
    return bloom.coalesce(math.ceil(num_blocks / _MIN_BLOCKS_PER_FILE))


def probe_membership_filter(bloom: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each distinct id with a ``maybe_present`` flag. False positives are possible; false negatives are not."""
    metadata = bloom.select("blocks").first()
    return (
        ids.select(KEY_COLUMN)
        .dropna()
        .distinct()
        .withColumn("block", _block_index(metadata["blocks"] if metadata else 1))
        .join(bloom, "block", "left")
        .select(KEY_COLUMN, _has_all_bits().alias("maybe_present"))
    )


def split_by_ids(
    df: DataFrame, ids: DataFrame, id_count: int, key: str = KEY_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``ids`` and rows whose ``key`` is not.

    The broadcast Bloom filter is capped in size, so its normally low false positive rate rises beyond 8 million ids.
    """
    num_blocks = min(id_count // _IDS_PER_BLOCK + 1, _MAX_BROADCAST_BLOCKS)
    bloom = F.broadcast(_build_bloom_blocks(ids, num_blocks, key))
    maybe_present = _has_all_bits(key)
    probed = df.withColumn("block", _block_index(num_blocks, key)).join(
        bloom, "block", "left"
    )
    return probed.filter(maybe_present).select(*df.columns), probed.filter(
        ~maybe_present
    ).select(*df.columns)


def merge_load_summary(
    summary: DataFrame, loads: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact per-contract ``loads`` into a heavy hitters summary. ``loads`` is read twice.

    This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable summaries", 2012): sum the counts, keep
    the largest, and subtract the largest count that did not fit from each. Every row also has ``total_load``
    and ``slack``, the maximum undercount, which never exceeds ``total_load / (num_counters + 1)``.
    """
    previous_slack, previous_total = summary.selectExpr(
        "ifnull(max(slack), 0)", "ifnull(max(total_load), 0)"
    ).first()
    total = previous_total + loads.selectExpr("ifnull(sum(load), 0)").first()[0]
    sort_order = [F.desc("load"), F.asc(KEY_COLUMN)]
    top_contracts = (
        summary.select(KEY_COLUMN, "load")
        .unionByName(loads)
        .groupBy(KEY_COLUMN)
        .agg(F.sum("load").alias("load"))
        .orderBy(*sort_order)
        .limit(num_counters + 1)
    )
    full_frame = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("load", num_counters + 1).over(full_frame), F.lit(0)
    )
    return top_contracts.select(
        KEY_COLUMN,
        (F.col("load") - decrement).alias("load"),
        (decrement + previous_slack).alias("slack"),
        F.lit(total).cast("bigint").alias("total_load"),
    )


def find_heavy_hitters(summary: DataFrame, share: float) -> DataFrame:
    """Return the contracts that may have at least ``share`` of the load. ``share`` must exceed ``1 / num_counters``."""
    heavy_hitters = summary.filter(
        f"load + slack >= total_load * CAST({share} AS decimal(12, 11))"
    )
    return heavy_hitters.selectExpr(
        KEY_COLUMN, "load + slack DIV 2 AS estimated_load", "total_load"
    )
