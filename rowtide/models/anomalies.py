"""Detect abnormally large transactions, such as an accidental mass delete.

The model is the empirical tail distribution of each size measure. It is nonparametric, and a few outliers in the
training data do not mask later ones, because their tail probability remains low.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rowtide.operators.joins import join_lookup
from rowtide.operators.transactions import summarize_transactions
from rowtide.schema import TRANSACTION_KEY_COLUMNS

# Ties in rarity are broken in favor of the measure listed first.
MEASURES = ("deletes", "inserts", "after_images", "contracts")

# Sizes are binned on a log scale, two classes per doubling, which limits the model to 128 rows per measure.
_NUM_SIZE_CLASSES = 128


def _size_class(size: Column) -> Column:
    return F.floor(2 * F.log2(size + 1)).cast("int")


def fit_size_model(records: DataFrame) -> DataFrame:
    """Compute ``tail_share``, the fraction of transactions at or above each ``size_class``, per ``measure``."""
    measure_window = Window.partitionBy("measure")
    tail_count = F.sum("count").over(measure_window.orderBy(F.desc("size_class")))
    return (
        summarize_transactions(records)
        .unpivot([], list(MEASURES), "measure", "size")
        .groupBy("measure", _size_class(F.col("size")).alias("size_class"))
        .count()
        .select(
            "measure",
            "size_class",
            (tail_count / F.sum("count").over(measure_window)).alias("tail_share"),
        )
    )


def flag_transactions(
    records: DataFrame, model: DataFrame, max_rarity: float = 0.002
) -> DataFrame:
    """Return each transaction with its sizes, ``rarest_measure``, that measure's ``rarity`` and ``is_unusual``.

    Rarity is the fraction of training transactions that were at least as large. An empty model flags nothing.
    """
    model_rows = model.take(len(MEASURES) * _NUM_SIZE_CLASSES)
    rarities = [
        F.struct(
            _rarity(measure, model_rows).alias("rarity"),
            F.lit(index).alias("place"),
            F.lit(measure).alias("measure"),
        )
        for index, measure in enumerate(MEASURES)
    ]
    return (
        summarize_transactions(records)
        .withColumn("rarest", F.least(*rarities))
        .selectExpr(
            *TRANSACTION_KEY_COLUMNS,
            *MEASURES,
            "rarest.measure AS rarest_measure",
            "rarest.rarity",
            f"rarest.rarity <= {max_rarity} AS is_unusual",
        )
    )


def _rarity(measure: str, model_rows: Sequence[Row]) -> Column:
    """Look up the tail share of the smallest fitted size class at or above the row's, or 0 if there is none."""
    tail_shares = {
        row["size_class"]: row["tail_share"]
        for row in model_rows
        if row["measure"] == measure
    }
    if not tail_shares:
        return F.lit(1.0)
    rarity_by_class = [
        max(share for size_class, share in tail_shares.items() if size_class >= i)
        for i in range(max(tail_shares) + 1)
    ]
    return F.coalesce(
        F.get(F.lit(rarity_by_class), _size_class(F.col(measure))), F.lit(0.0)
    )


def split_by_verdict(
    records: DataFrame, predictions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those safe to apply and those from anomalous transactions.

    ``predictions`` should be a materialized table.
    """
    anomalies = predictions.filter("is_unusual").select(
        *TRANSACTION_KEY_COLUMNS, "is_unusual"
    )
    joined = join_lookup(records, anomalies, TRANSACTION_KEY_COLUMNS, "left")
    return tuple(
        joined.filter(condition).select(*records.columns)
        for condition in ("is_unusual IS NULL", "is_unusual")
    )
