"""Document scoring by cross-entropy difference (Moore and Lewis, 2010): target loss minus background loss.

The two n-gram models share the same order, smoothing and vocabulary, and use exact counts over the whole corpus.
Both stay distributed: documents are partitioned into blocks and n-grams into shards. Each block sends its distinct
n-grams and their local counts to the owning shards, which aggregate them and respond with the global totals that
the block uses to score its tokens. Even the most frequent n-gram therefore costs only one entry per block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import varints
from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    WordHasher,
    sizes_to_offsets,
    iter_text_chunks,
    mix64,
)
from rowtide.llm.corpus import expand_copies, sanitized_text
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize
from rowtide.session import MIN_ROWS_PER_SLICE

# Sentinel hashes for the empty n-gram, the end-of-text token, and the first start-of-text context.
_EMPTY, _END, _START = 1, 2, 3

_REQUEST_SCHEMA = (
    "shard bigint, block bigint, size bigint, key_steps binary, counts binary"
)
_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary"
_SCORE_SCHEMA = "doc_id bigint, copies bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


class _NgramBlock(NamedTuple):
    """Documents encoded as n-grams. ``grams[k, i]`` is the index in ``keys`` of the k-gram ending at token ``i``."""

    doc_ids: pa.ChunkedArray
    copies: np.ndarray
    in_target: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    grams: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    backoff: float = 0.4,
    block_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Score each row of ``docs``. A lower ``score`` means the text is more similar to the target set.

    The target model is trained on the documents whose ``doc_id`` is in ``target_ids`` (``in_target``), and the
    background model on the rest. ``target_loss`` and ``background_loss`` are in bits per token, and ``score`` is
    their difference. Scoring is leave-one-out, so a document's own counts cannot bias its score.

    Tokens are case-insensitive alphanumeric runs, punctuation runs, and an end-of-text token, which is a null text's
    only token. The vocabulary is every token in the corpus. Each order is interpolated with the next lower one, down
    to the uniform distribution. The lower order has weight ``backoff``, or 1 if the context is unseen, so a model with
    no training documents is uniform. Duplicate rows count as separate documents, and a null id is never in the target.

    ``block_bytes`` is the amount of text a task holds at once, using about 40 times that in memory. It does not affect
    the result; larger blocks shuffle fewer n-grams. Skewed ids, including null, are salted across blocks.
    """
    if order < 1 or not 0 < backoff < 1:
        raise ValueError("The order must be positive, and the backoff between 0 and 1.")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    vocabulary_size, total_bytes = _compute_corpus_stats(texts)
    num_partitions = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    target_flags = (
        target_ids.selectExpr("bigint(doc_id) AS doc_id", "true AS marked")
        .dropna()
        .distinct()
    )
    hot_ids = (
        texts.groupBy("doc_id")
        .count()
        .filter(F.col("count") > MIN_ROWS_PER_SLICE.get(docs.sparkSession))
    )
    has_skew = not hot_ids.isEmpty()
    keyed = (
        _assign_salted_block_keys(hot_ids, texts, target_flags)
        if has_skew
        else _assign_block_keys(texts, target_flags)
    )
    blocks = (
        keyed.withColumn("block", F.pmod("lot", F.lit(num_partitions)))
        .drop("lot")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        lambda rows: _build_count_requests(rows, order, num_partitions), _REQUEST_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, _RESPONSE_SCHEMA
    )
    losses = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        lambda rows, totals: _score_block(
            _build_ngram_block(rows, order), totals, vocabulary_size, backoff
        ),
        _SCORE_SCHEMA,
    )
    scores = losses.withColumn("score", F.expr("target_loss - background_loss"))
    return expand_copies(scores) if has_skew else scores.drop("copies")


def _assign_block_keys(texts: DataFrame, target_flags: DataFrame) -> DataFrame:
    """Add the block partitioning key ``lot``. Target ids are unioned in as rows with null text to avoid a join."""
    documents = texts.selectExpr("doc_id", "text", "false AS marked", "1L AS copies")
    return documents.unionByName(target_flags, allowMissingColumns=True).withColumn(
        "lot", F.xxhash64("doc_id")
    )


def _assign_salted_block_keys(
    hot_ids: DataFrame, texts: DataFrame, target_flags: DataFrame
) -> DataFrame:
    """Like :func:`_assign_block_keys`, but give each distinct text of a hot id its own key, flag and ``copies``."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("doc_id").alias("name")
    hot_keys = materialize(
        hot_ids.join(target_flags, "doc_id", "left").select(
            join_key, F.expr("marked IS NOT NULL AS marked")
        )
    )
    keyed = texts.select(join_key, "*")
    salted = (
        join_lookup(keyed, hot_keys, ["name"])
        .groupBy("doc_id", "text", "marked")
        .agg(F.count("*").alias("copies"))
        .withColumn("lot", F.xxhash64("doc_id", "text"))
    )
    return _assign_block_keys(
        join_lookup(keyed, hot_keys, ["name"], "left_anti"), target_flags
    ).unionByName(salted)


def _compute_corpus_stats(texts: DataFrame) -> tuple[int, int]:
    """Return the shared vocabulary size and the in-memory size in bytes of all texts, including empty ones."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_words = WordHasher(punctuation=True)
        for batch in batches:
            chunk_words = [
                pc.unique(hash_words(chunk).hashes.view(np.int64))
                for _, chunk in iter_text_chunks(batch["text"])
            ]
            words = pc.unique(pa.chunked_array([pa.array([_END]), *chunk_words]))
            # Record the batch's byte size on its first row only, so it is summed once.
            yield pa.record_batch(
                {"word": words, "bytes": np.pad([batch.nbytes], (0, len(words) - 1))}
            )

    words = texts.select("text").mapInArrow(
        extract_distinct_words, "word bigint, bytes bigint"
    )
    return words.selectExpr("count(DISTINCT word)", "ifnull(sum(bytes), 0)").first()


def _build_ngram_block(rows: pa.Table, order: int) -> _NgramBlock:
    documents = rows.filter(rows["text"].is_valid())
    target_flags = rows.filter(rows["marked"])
    in_target = pc.is_in(
        documents["doc_id"], target_flags["doc_id"].combine_chunks()
    ).to_numpy()
    hash_words = WordHasher(punctuation=True)
    tokens = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for _, chunk in iter_text_chunks(documents["text"]):
        words = hash_words(chunk)
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END))
        sizes.append(np.diff(words.bounds) + 1)
    tokens = np.concatenate(tokens)
    sizes = np.concatenate(sizes)

    hashes = np.empty((order, len(tokens)), np.uint64)
    hashes[0] = mix64(tokens)
    for level in range(order - 1):
        contexts = np.roll(hashes[level], 1)
        contexts[sizes_to_offsets(sizes)[:-1]] = _START + level
        hashes[level + 1] = mix64(contexts * GOLDEN_RATIO_64 + tokens)
    keys, key_indices = np.unique(
        np.append((hashes >> 1).view(np.int64), _EMPTY), return_inverse=True
    )
    grams = np.vstack(
        [np.full(len(tokens), key_indices[-1]), key_indices[:-1].reshape(hashes.shape)],
        dtype=np.int32,
    )
    return _NgramBlock(
        documents["doc_id"],
        documents["copies"].to_numpy(),
        in_target,
        sizes,
        keys,
        grams,
    )


def _build_count_requests(rows: pa.Table, order: int, num_shards: int) -> pa.Table:
    """Build one request per shard the block needs, with that shard's n-grams and their target and background counts."""
    block = _build_ngram_block(rows, order)
    in_background = np.repeat(~block.in_target, block.sizes)
    weights = np.tile(
        np.repeat(block.copies.astype(float), block.sizes), len(block.grams)
    )
    counts = np.bincount(
        (2 * block.grams + in_background).ravel(), weights, 2 * len(block.keys)
    ).astype(np.int64)
    # Shards are hash ranges, so the sorted keys are already ordered by shard.
    shard_ids = block.keys // ((2**63 - 2) // num_shards + 1)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(shard_ids))
    # Delta-encode the keys to save bytes. The first key of each request is stored in full.
    deltas = np.diff(block.keys, prepend=0)
    deltas[starts] = block.keys[starts]
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": pa.repeat(rows["block"][0], len(starts)),
            "size": np.diff(offsets),
            "key_steps": varints.pack(deltas, offsets),
            "counts": varints.pack(counts, 2 * offsets),
        }
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return the corpus-wide n-gram counts for each request to a shard, preserving the request's key order."""
    sizes = requests["size"].to_numpy()
    deltas = varints.unpack(requests["key_steps"])
    offsets = sizes_to_offsets(sizes)
    sums = deltas.cumsum()
    keys, key_indices = np.unique(
        sums - np.repeat((sums - deltas)[offsets[:-1]], sizes), return_inverse=True
    )
    count_indices = (2 * key_indices[:, None] + (0, 1)).ravel()
    totals = np.zeros(2 * len(keys), np.int64)
    np.add.at(totals, count_indices, varints.unpack(requests["counts"]))
    return requests.select(["block", "shard"]).append_column(
        "counts", varints.pack(totals[count_indices], 2 * offsets)
    )


def _score_block(
    block: _NgramBlock, responses: pa.Table, vocabulary_size: int, backoff: float
) -> pa.Table:
    """Compute each document's mean loss under both models, using the corpus counts minus the document's own."""
    totals = varints.unpack(responses.sort_by("shard")["counts"]).reshape(-1, 2)
    bounds = sizes_to_offsets(block.sizes)
    doc_indices = np.repeat(np.arange(len(block.sizes)), block.sizes)
    doc_counts = [
        block.sizes[doc_indices],
        *(
            _count_occurrences(doc_indices * len(block.keys) + grams)
            for grams in block.grams[1:]
        ),
    ]
    columns = {
        "doc_id": block.doc_ids,
        "copies": block.copies,
        "in_target": block.in_target,
        "n_tokens": block.sizes,
    }
    for model, (name, in_model) in enumerate(
        [("target_loss", block.in_target), ("background_loss", ~block.in_target)]
    ):
        counts = [
            totals[grams, model] - own_counts * in_model[doc_indices]
            for grams, own_counts in zip(block.grams, doc_counts, strict=True)
        ]
        probs = np.full(len(doc_indices), 1 / max(vocabulary_size, 1))
        for order in range(1, len(counts)):
            context_counts = counts[0]
            if order > 1:
                # A context's count equals its n-gram count, and the start-of-text count equals the end-of-text count.
                context_counts = np.roll(counts[order - 1], 1)
                context_counts[bounds[:-1]] = counts[1][bounds[1:] - 1]
            interpolated = (1 - backoff) * counts[order] / np.maximum(
                context_counts, 1
            ) + backoff * probs
            probs = np.where(context_counts > 0, interpolated, probs)
        columns[name] = (
            -np.bincount(doc_indices, np.log2(probs), len(block.sizes)) / block.sizes
        )
    return pa.table(columns)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element of ``values``, the number of times it occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
