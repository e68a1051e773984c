"""Temperature-based source mixing: each source is weighted by its share of the tokens, raised to an exponent.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. Each source then fills its
quota of the token budget with blocks of its documents, which are reshuffled every epoch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import (
    WORD_PATTERN,
    lookup_documents,
    document_key_columns,
    sanitized_text,
)
from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import scan_in_order, sum_before
from rowtide.scratch import materialize

_BISECTION_STEPS = 40


@dataclass(frozen=True)
class MixtureConfig:
    """Token budget and sampling settings for a data mixture."""

    # Number of tokens to sample. Defaults to the total token count of the corpus.
    budget: int | None = None
    # Minimum entropy of the weights, as a fraction of the uniform entropy. At 1, only ``max_epochs`` limits balancing.
    target_entropy: float = 0.98
    # Maximum number of passes over a source. Takes precedence over ``target_entropy`` when they conflict.
    max_epochs: float = 4.0
    block_tokens: int = 32_768
    seed: int = 0


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document occurrence. Training order is ``position``, ``source``, ``token_offset``.

    ``n_tokens``              the value of ``token_count``, which defaults to the word count
    ``epoch``                 the number of earlier occurrences of the document
    ``token_offset``          the number of preceding tokens from the same ``source``
    ``position``              the block's relative position in the run, from 0 to 1, to interleave sources evenly
    ``weight``, ``exponent``  the source's normalised weight, and the exponent used to compute all weights

    A source exceeds its quota by less than one document, and repeats a document only after using all the others.
    Null is treated as its own source, duplicate rows count once, and texts without tokens are never sampled.
    """
    n_tokens = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    token_counts_df = materialize(
        docs.select(
            *document_key_columns(), "source", n_tokens.cast("bigint").alias("n_tokens")
        )
    )
    eligible_df = (
        token_counts_df.filter("n_tokens > 0")
        .distinct()
        .withColumn("source_key", F.xxhash64("source"))
    )
    sources_df = materialize(
        eligible_df.groupBy("source_key").agg(F.sum("n_tokens").alias("source_tokens"))
    )

    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text_hash")
    block = F.pmod(doc_hash, F.ceil(F.col("source_tokens") / config.block_tokens))
    doc_blocks_df = join_lookup(
        eligible_df, compute_source_weights(sources_df, config), ["source_key"]
    ).withColumn("block", block)
    block_window = Window.partitionBy("source_key", "block").orderBy(
        doc_hash, "doc_id", "text_hash"
    )
    return (
        doc_blocks_df.withColumn(
            "offset_in_block", F.sum("n_tokens").over(block_window) - F.col("n_tokens")
        )
        .join(_schedule_blocks(doc_blocks_df, config.seed), ["source_key", "block"])
        .withColumn("token_offset", F.expr("block_offset + offset_in_block"))
        .filter("token_offset < quota")
        .withColumn("position", F.expr("block_offset / quota"))
        .select(
            "doc_id",
            "text_hash",
            "source",
            "n_tokens",
            "epoch",
            "token_offset",
            "position",
            "weight",
            "exponent",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Join each row of :func:`plan_mixture` to its document, returning the document columns, then the plan columns."""
    return lookup_documents(docs, plan_mixture(docs, config, token_count))


def compute_source_weights(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the ``exponent``, ``weight`` and token ``quota`` to each source, given its ``source_tokens``.

    The exponent search collects only the distinct source sizes, of which there are fewer than sqrt(2 n) for n tokens.
    """
    histogram = (
        sources_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = histogram["source_tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    budget = int(sizes @ counts) if config.budget is None else config.budget
    exponent = choose_exponent(sizes, counts, budget, config) if len(sizes) else 1.0
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ counts)
    quota = F.round(weight * budget).cast("bigint")
    return sources_df.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the largest exponent that meets the target entropy, increased if needed to respect ``max_epochs``.

    There are ``counts[i]`` sources with ``sizes[i]`` tokens. A higher exponent reduces both entropy and repetition.
    """
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {config.max_epochs} epochs of the corpus."
        )
    if len(sizes) == 1:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts >= config.target_entropy * np.log(
            counts.sum()
        )

    def within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= config.max_epochs

    return max(
        _bisect(meets_target_entropy, safe=0.0, wanted=1.0),
        _bisect(within_max_epochs, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to ``wanted`` that satisfies ``predicate``, which must be true at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _schedule_blocks(doc_blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and ``epoch``, with its ``block_offset`` in the source's token stream."""
    block_epochs_df = materialize(
        doc_blocks_df.filter("quota > 0")
        .groupBy("source_key", "block", F.expr("ceil(quota / source_tokens) AS epochs"))
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.expr("explode(sequence(0, epochs - 1))"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source_key", "block", "epoch"))
    )
    offsets = {"block_offset": sum_before(F.col("size"))}
    scheduled_df = scan_in_order(
        block_epochs_df, ["source_key"], ["epoch", "turn", "block"], offsets
    )
    return scheduled_df.select("source_key", "block", "epoch", "block_offset")
