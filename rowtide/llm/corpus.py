"""Helpers for reading the corpus and joining operator results back to its documents.

A document is keyed by its ``doc_id`` and a hash of its ``text``, so results join to the correct row even when
ids are null or reused. Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import filesystem
from rowtide.operators.joins import join_sparse
from rowtide.session import SHUFFLE_PARTITIONS

# Matches a word including its punctuation: a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The minimum compressed text size that justifies a separate task, and the size of a small Parquet row group.
_MIN_PARTITION_BYTES = 512 * 1024
_SMALL_ROW_GROUP_BYTES = 4 * 1024**2

_COPIES_PER_CHUNK = 65_536


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning by its first column if it is too small to give each core an input split."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = filesystem.size_in_bytes(spark, path)
    num_partitions = min(
        size_bytes // _MIN_PARTITION_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, df[0])
        if num_partitions > 1 and size_bytes < num_partitions * _SMALL_ROW_GROUP_BYTES
        else df
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(_raw_text()).alias("text")


def document_key_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` columns that identify a document in operator results."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(_raw_text()).alias("text_hash"),
    ]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on the document key, preserving all columns of ``docs``."""
    excluded_keys = _with_document_key(excluded).select("document")
    return join_sparse(_wrap_rows(docs), excluded_keys, "document", "left_anti").select(
        "row.*"
    )


def lookup_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one matching row of ``docs`` per row of ``selection``, with the latter's non-key columns appended.

    The appended columns replace any columns of ``docs`` with the same names.
    """
    keyed_selection = _with_document_key(selection)
    extra_columns = [name for name in keyed_selection.columns if name != "document"]
    joined = (
        _wrap_rows(docs).dropDuplicates(["document"]).join(keyed_selection, "document")
    )
    doc_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in extra_columns
    ]
    return joined.select(*doc_columns, *extra_columns)


def expand_copies(results: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column. Counts must be positive; large ones span many tasks."""
    chunks = results.withColumn(
        "_made", F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
    )
    # Set the partition count explicitly: the chunks are small in bytes, so AQE would otherwise coalesce them.
    repartitioned = chunks.repartition(
        SHUFFLE_PARTITIONS.get(results.sparkSession),
        F.spark_partition_id(),
        *chunks.columns,
    )
    copy_index = F.expr(
        f"explode(sequence(1, least(copies - _made, {_COPIES_PER_CHUNK})))"
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        "copies", "_made", "_copy"
    )


def _raw_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _with_document_key(results: DataFrame) -> DataFrame:
    return results.withColumn("document", _key("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid clashes with internal columns."""
    return docs.select(
        _key(*document_key_columns()).alias("document"), F.struct("*").alias("row")
    )


def _key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """Build a struct join key that matches even when the id is null.

    Both sides are cast to the same type here, because a cast in the join condition would shuffle the texts again.
    """
    return F.struct(doc_id, text_hash).cast("struct<doc_id: bigint, text_hash: bigint>")
