"""Count tokens by tokenizing each distinct pre-token once instead of tokenizing the full corpus.

A pre-token is a text span whose boundaries no vocabulary piece can cross, so a document's token count is the sum of
frequency times piece count over its pre-tokens. Piece counts for the most common pre-tokens are broadcast and joined
map-side, which covers all hot keys and most rows. The remaining frequencies are shuffled by pre-token and then joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import iter_text_chunks
from rowtide.llm.corpus import expand_copies, sanitized_text
from rowtide.llm.pretokens import Vocabulary
from rowtide.scratch import materialize

# Longer pre-tokens are excluded from the broadcast to bound its size in bytes.
_MAX_COMMON_PRETOKEN_LENGTH = 32
_CHUNK_BYTES = 4 * 1024**2


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_pretokens: int = 250_000
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Counts match the tokenizer exactly, excluding BOS and EOS tokens. Null text is treated as empty. Rows that share
    an ID, including null, are distinguished by a text checksum, and duplicate rows get identical results.
    ``broadcast_pretokens`` limits the broadcast size and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    lookup = docs.sparkSession.sparkContext.broadcast(
        _tokenize_common_pretokens(texts, vocabulary, broadcast_pretokens)
    )
    ids_are_unique = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    # Skip checksums when IDs are unique: they do not compress and would make up a quarter of the shuffle data.
    checksum = F.lit(0) if ids_are_unique else F.xxhash64("text")
    frequencies = _count_rare_pretokens(
        texts.withColumn("checksum", checksum.cast("bigint")), vocabulary, lookup
    )
    # Salt long pre-tokens and the summary rows of duplicate documents, which can be hot keys but are not broadcast.
    salt = F.expr(
        f"if(length(pretoken) <= {_MAX_COMMON_PRETOKEN_LENGTH}, 0, xxhash64(doc_id, checksum, spark_partition_id()))"
    )
    joined = _with_piece_counts(
        frequencies.repartition("pretoken", salt).sortWithinPartitions("pretoken"),
        vocabulary,
    )
    counts = (
        joined.selectExpr(
            "doc_id", "checksum", "n_bytes", "frequency * ifnull(pieces, 1) AS tokens"
        )
        .groupBy("doc_id", "checksum")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("rows"),
            F.sum("tokens").alias("tokens"),
        )
        .selectExpr(
            "doc_id", "n_bytes", "tokens DIV rows AS n_tokens", "rows AS copies"
        )
    )
    return counts.drop("copies") if ids_are_unique else expand_copies(counts)


def _tokenize_common_pretokens(
    texts: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Return piece counts for up to ``limit`` short pre-tokens, ranked by how often they repeat within batches."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pretokens = [
                vocabulary.split(chunk).values
                for _, chunk in iter_text_chunks(batch["text"])
            ]
            distinct, counts = pc.value_counts(pa.chunked_array(pretokens)).flatten()
            eligible = (counts.to_numpy() > 1) & (
                pc.utf8_length(distinct).to_numpy() <= _MAX_COMMON_PRETOKEN_LENGTH
            )
            yield pa.record_batch(
                {"pretoken": distinct.cast(pa.string()), "frequency": counts}
            ).filter(eligible)

    batch_counts = texts.select("text").mapInArrow(
        count_repeats, "pretoken string, frequency bigint"
    )
    ranked = (
        batch_counts.groupBy("pretoken")
        .agg(F.sum("frequency").alias("total"))
        .orderBy(F.desc("total"), "pretoken")
    )
    # Materialize the ranking first, or Catalyst moves the limit above the Python UDF, where the ordering is lost.
    return (
        _with_piece_counts(
            materialize(ranked.limit(limit).select("pretoken")), vocabulary
        )
        .toArrow()
        .combine_chunks()
    )


def _count_rare_pretokens(
    texts: DataFrame, vocabulary: Vocabulary, lookup: Broadcast
) -> DataFrame:
    """Return the per-document ``frequency`` of each ``pretoken`` missing from the broadcast ``lookup``.

    Each document also gets a summary row with a null pre-token, containing ``n_bytes`` and the total token count of
    its common pre-tokens.
    """

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                pretoken_lists = vocabulary.split(chunk)
                keys = batch[row_slice].drop_columns("text")
                encoded = pretoken_lists.values.dictionary_encode()
                packed = (
                    pretoken_lists.value_parent_indices().to_numpy() << 32
                    | encoded.indices.to_numpy()
                )
                packed, frequencies = np.unique(packed, return_counts=True)
                doc_idx = packed >> 32
                codes = packed & 0xFFFFFFFF
                distinct = encoded.dictionary.cast(pa.string())
                piece_counts = lookup.value["pieces"].take(
                    pc.index_in(distinct, lookup.value["pretoken"])
                )

                rare = np.flatnonzero(piece_counts.is_null().to_numpy()[codes])
                null_sizes = pa.nulls(len(rare), pa.int64())
                yield _build_frequency_batch(
                    keys.take(doc_idx[rare]),
                    distinct.take(codes[rare]),
                    frequencies[rare],
                    null_sizes,
                )
                subtotals = np.bincount(
                    doc_idx,
                    frequencies * piece_counts.fill_null(0).to_numpy()[codes],
                    len(keys),
                )
                sizes = pc.binary_length(batch["text"][row_slice]).cast(pa.int64())
                yield _build_frequency_batch(
                    keys,
                    pa.nulls(len(keys), pa.string()),
                    subtotals.astype(np.int64),
                    sizes,
                )

    return texts.mapInArrow(
        count_pretokens,
        "doc_id bigint, checksum bigint, pretoken string, frequency bigint, n_bytes bigint",
    )


def _build_frequency_batch(
    keys: pa.RecordBatch, pretokens: pa.Array, frequencies: np.ndarray, sizes: pa.Array
) -> pa.RecordBatch:
    names = [*keys.column_names, "pretoken", "frequency", "n_bytes"]
    return pa.record_batch(
        [*keys.columns, pretokens, pa.array(frequencies), sizes], names
    )


def _with_piece_counts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``pieces`` column with each pre-token's piece count, tokenizing each distinct value once per batch."""

    @F.arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = vocabulary.load()
        for pretokens in batches:
            encoded = pretokens.dictionary_encode()
            yield pa.array(count_fn(encoded.dictionary.to_pylist()), pa.int64()).take(
                encoded.indices
            )

    # Marked non-deterministic only to stop Catalyst from removing the preceding sort, which does not affect results.
    return df.withColumn("pieces", count_pieces.asNondeterministic()("pretoken"))
