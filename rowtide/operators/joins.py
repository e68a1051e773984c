"""Skew-resistant joins and data skipping filters for lookup tables with one row per key."""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowtide.operators.sketches import MAX_BLOOM_FILTER_IDS, split_by_ids
from rowtide.session import MAX_BROADCAST_ROWS, MIN_ROWS_PER_SLICE, SHUFFLE_PARTITIONS

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Capped because each literal in a filter is compared with every scanned row.
MAX_FILTER_LITERALS = 100


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``join_keys`` without sending all rows of a hot key to one task.

    ``lookup`` must be narrow. It is counted, unless ``lookup_size`` gives an upper bound on its rows, and broadcast
    if small enough. Otherwise this falls back to :func:`join_salted`. Either side may be read twice.
    """
    if (
        lookup.count() if lookup_size is None else lookup_size
    ) <= MAX_BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return join_salted(df, lookup, join_keys, how)


def join_sparse(
    df: DataFrame, lookup: DataFrame, join_key: str, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Join like :func:`join_lookup`, for a wide ``df`` in which most rows have no match.

    If ``lookup`` is too large to broadcast but a Bloom filter of its keys is not, only the rows that pass the
    filter are shuffled. The rest bypass the shuffle, at the cost of one extra scan.
    """
    lookup_size = lookup.count()
    if (
        not MAX_BROADCAST_ROWS.get(df.sparkSession)
        < lookup_size
        <= MAX_BLOOM_FILTER_IDS
    ):
        return join_lookup(df, lookup, [join_key], how, lookup_size)
    candidates, unmatched = split_by_ids(df, lookup, lookup_size, join_key)
    return join_salted(candidates, lookup, [join_key], how).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``join_keys``, salting the hot keys of ``df``. ``df`` is read twice.

    Adaptive query execution alone is not enough: it does not split a skewed join when an upstream or downstream
    aggregation shares its partitioning.
    """
    # Identify keys by hash, so that the null key is salted like any other.
    left, right = (
        side.withColumn("_key", F.xxhash64(*join_keys)) for side in (df, lookup)
    )
    hot_keys = F.broadcast(_find_hot_keys(left))
    # Salting by input partition also spreads exact duplicates, and gives the same salt when a task is retried.
    left = _with_salt(left, hot_keys, "spark_partition_id() % ifnull(_salts, 1)")
    right = _with_salt(right, hot_keys, "explode(sequence(0, ifnull(_salts, 1) - 1))")
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def build_data_skipping_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate matching every non-null ``column`` value in ``keys``, to skip data in a table sorted by it.

    The lowest values are matched by equality, and any others by an open-ended range. This suits log sequences,
    where a batch has a few late arrivals followed by a dense range of new values.
    """
    distinct_keys = keys.select(column).dropna().distinct()
    lowest_values = [
        value
        for (value,) in distinct_keys.orderBy(column).take(MAX_FILTER_LITERALS + 1)
    ]
    filter_col = F.col(column)
    # Parquet skips data using each equality predicate, but only the min and max of an IN list.
    predicates = [filter_col == value for value in lowest_values[:MAX_FILTER_LITERALS]]
    return any_of(
        predicates
        + [filter_col >= value for value in lowest_values[MAX_FILTER_LITERALS:]]
    )


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR, using a balanced tree to keep the optimiser's recursion shallow."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return any_of(predicates[: len(predicates) // 2]) | any_of(
        predicates[len(predicates) // 2 :]
    )


def _with_salt(df: DataFrame, hot_keys: DataFrame, salt_expr: str) -> DataFrame:
    return (
        df.join(hot_keys, "_key", "left")
        .withColumn("_salt", F.expr(salt_expr))
        .drop("_key", "_salts")
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return the keys to salt, with each key's number of salt values in ``_salts``.

    The number of keys is capped at the shuffle partition count, so no key beyond the cap exceeds an average partition.
    """
    spark = df.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.get(spark)
    rows_per_salt = MIN_ROWS_PER_SLICE.get(spark)
    hot_keys = (
        df.groupBy("_key")
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {rows_per_salt}")
        .orderBy(F.desc("_rows"))
        .selectExpr(
            "_key",
            f"int(least(ceil(_rows / {rows_per_salt}), {num_partitions})) AS _salts",
        )
    )
    # Embed the keys as a literal, so they are computed once and are identical on both sides of the join.
    hot_keys_json = json.dumps([row.asDict() for row in hot_keys.take(num_partitions)])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(hot_keys_json), ArrayType(hot_keys.schema)))
    )
