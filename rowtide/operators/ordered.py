"""Skew-resistant ordered window calculations.

A plain window sorts all rows of a key in one task, and a single contract or topic partition may hold a third
of the data. :func:`scan_in_order` range-partitions such skewed keys into slices, evaluates the window within
each slice, and combines the results using one summary row per slice. The output matches the plain window for
any choice of boundaries. A row's slice depends only on its values, so task retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.session import MIN_ROWS_PER_SLICE, SHUFFLE_PARTITIONS

# With these two values, a key is sliced once it has about half as many rows as an average shuffle partition.
_BOUNDARIES_PER_SHUFFLE_PARTITION = 8
_MIN_BOUNDARIES_PER_KEY = 4
_MAX_BOUNDARIES = 65_536


class Scan(NamedTuple):
    """A window calculation over a key's other rows that can be computed per slice and then merged."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """The window function, applied both to rows and to slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Aggregates a slice into its summary, given the value and the row's sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a row's slice with the carryover from other slices."""


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def following(value: Column) -> Scan:
    """Build a scan for the first non-null ``value`` in the following rows."""
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    return Scan(
        value,
        over=lambda column, window: F.call_function(
            "lead", column, offset, default, ignore_nulls
        ).over(window),
        summarize=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` in the preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, sort_key: F.max(column),
        combine=F.greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the preceding rows, defaulting to 0."""
    return _sum_scan(
        value, lambda column, window: F.sum(column).over(_preceding_rows_frame(window))
    )


def sum_after(value: Column) -> Scan:
    """Build a scan that sums a non-null ``value`` over the following rows, defaulting to 0."""

    def sum_following_rows(column: Column, window: WindowSpec) -> Column:
        # Subtract the running sum from the total: Spark takes quadratic time on a current-row-to-end frame.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(full_frame) - F.sum(column).over(running_frame)

    return _sum_scan(value, sum_following_rows)


def _sum_scan(value: Column, over: Callable[[Column, WindowSpec], Column]) -> Scan:
    return Scan(
        value,
        over,
        summarize=lambda column, sort_key: F.sum(column),
        combine=lambda local_sum, carryover: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry of ``scans``, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Rows with a null key are dropped. If ``keys`` is empty, the whole table is one sequence. ``ties`` are tie-breaker
    columns that are too wide to use in slice boundaries. Sampling the boundaries triggers a job over ``df``, so
    materialize it first if it is expensive to compute.
    """
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    sort_columns = [*order, *ties]
    boundaries = _sample_slice_boundaries(df, keys, order)
    if boundaries.num_rows == 0:
        key_window = Window.partitionBy(*keys).orderBy(*sort_columns)
        return df.withColumns(
            {
                name: scan.combine(scan.over(scan.value, key_window), F.lit(None))
                for name, scan in scans.items()
            }
        )

    sliced = _assign_slices(df, keys, order, boundaries)
    carryover = _compute_slice_carryover(
        sliced.filter("_first_slice IS NOT NULL"), keys, sort_columns, scans
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*sort_columns)
    results = (
        scan.combine(F.col(name), F.col(f"_carried.{name}")).alias(name)
        for name, scan in scans.items()
    )
    return (
        sliced.withColumns(
            {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
        )
        .join(carryover, ["_slice", *keys], "left")
        .select(*df.columns, *results)
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table:
    """Return each skewed key with its sorted boundaries in ``_cuts``, up to ``_MAX_BOUNDARIES`` boundaries in total.

    Rows are hashed into a fixed number of buckets, and one boundary is sampled from each. A key therefore gets
    boundaries in proportion to its row count, concentrated where its rows are dense.
    """
    rows_per_slice = MIN_ROWS_PER_SLICE.get(df.sparkSession)
    num_buckets = min(
        _BOUNDARIES_PER_SHUFFLE_PARTITION * SHUFFLE_PARTITIONS.get(df.sparkSession),
        _MAX_BOUNDARIES,
    )
    return (
        df.select(
            F.xxhash64(*keys, *order).alias("_draw"),
            *keys,
            F.struct(*order).alias("_cut"),
        )
        .filter(f"_draw % {rows_per_slice} = 0")
        .groupBy(F.expr(f"pmod(_draw DIV {rows_per_slice}, {num_buckets})"))
        .agg(F.min(F.struct("_draw", *keys, "_cut")).alias("drawn"))
        .select("drawn.*")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .filter(f"size(_cuts) >= {_MIN_BOUNDARIES_PER_KEY}")
        .toArrow()
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Add a ``_slice`` id. Each skewed key's slices are numbered in order from its unique ``_first_slice``.

    Other keys get a negative hash, so sorting by slice first resolves most comparisons on a single integer.
    """
    num_bits = max(
        len(key_boundaries) for key_boundaries in boundaries["_cuts"]
    ).bit_length()
    first_slice_ids = pa.array(
        range(0, boundaries.num_rows << num_bits, 1 << num_bits), pa.int64()
    )
    boundaries_df = df.sparkSession.createDataFrame(
        boundaries.append_column("_first_slice", first_slice_ids)
    )
    if keys:
        df = df.join(F.broadcast(boundaries_df), list(keys), "left")
    else:
        df = df.withColumns(
            {"_cuts": boundaries_df.select("_cuts").scalar(), "_first_slice": F.lit(0)}
        )

    # A binary search with one projection per bit stays within whole-stage codegen. Never filter on its result:
    # Catalyst would inline the steps into one expression that doubles in size with each step.
    df = df.withColumns({"_place": F.struct(*order), "_passed": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(num_bits))):
        increment_sql = f"if(get(_cuts, _passed + {step - 1}) <= _place, {step}, 0)"
        df = df.withColumn("_passed", F.expr(f"_passed + {increment_sql}"))
    fallback_slice_id = F.xxhash64(F.lit(0), *keys).bitwiseOR(-(2**63))
    slice_id = F.coalesce(F.col("_first_slice") + F.col("_passed"), fallback_slice_id)
    return df.withColumn("_slice", slice_id).drop("_cuts", "_place", "_passed")


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """For each slice, evaluate every scan over the key's other slices and return the results as struct ``_carried``."""
    sort_key = F.struct(*sort_columns)
    summaries = sliced.groupBy("_slice").agg(
        *(F.first(key).alias(key) for key in keys),
        *(
            scan.summarize(scan.value, sort_key).alias(name)
            for name, scan in scans.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = F.struct(
        *(
            scan.over(F.col(name), key_window).alias(name)
            for name, scan in scans.items()
        )
    )
    return summaries.select("_slice", *keys, carryover.alias("_carried"))
