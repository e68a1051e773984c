"""Benchmark contamination detection in training text, using spaced seeds to tolerate word substitutions.

A seed is the hash of the words that a mask selects from a span of text (Ma, Tromp and Li, 2002). Benchmark seeds
are joined to corpus seeds, and each hit is verified by comparing the surrounding words. A size-capped Bloom filter
first drops corpus seeds that cannot match, so the scan emits few false positives. Text shared by many benchmark
items, such as instructions, is deduplicated and compared only once.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import WordHasher, WordBatch, iter_text_chunks, mix64
from rowtide.llm.corpus import exclude_documents, document_key_columns, sanitized_text
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize

log = logging.getLogger(__name__)

# The Bloom filter uses 64 bits per seed, capped at 32 MB. More seeds add false positives but do not affect the result.
_FILTER_BITS_PER_SEED = 64
_FILTER_ADDRESS_BITS = (16, 28)
_PROBE_MULTIPLIERS = mix64(np.arange(1, 5, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap: ``window`` consecutive words of a benchmark item, of which at most ``substitutions`` differ.

    A shorter item must appear in full, with proportionally fewer substitutions. An item under ``min_words`` words
    must match exactly, and is hashed into a single seed. In a mask, 1 selects a word and 0 skips it. Every other
    overlap must be hit by at least one mask, wherever its substitutions fall.
    """

    window: int = 13
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = ("101111", "1100111", "11101001", "110110001")

    def __post_init__(self):
        for length in range(self.exact_below, self.window + 1):
            shifted_masks = [
                int(mask, 2) << shift
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            for substituted_bits in combinations(
                [1 << position for position in range(length)], self.tolerance(length)
            ):
                if all(
                    mask_bits & sum(substituted_bits) for mask_bits in shifted_masks
                ):
                    raise ValueError(
                        f"The masks would miss some overlaps of {length} words."
                    )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of ``length`` words."""
        return (length >= self.exact_below) * self.substitutions * length // self.window

    @property
    def exact_below(self) -> int:
        """The word count below which an item must match exactly."""
        return min(self.min_words, self.window)

    @property
    def reach(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and ``overlaps`` for each row of ``docs``.

    ``overlaps`` holds the document's sorted :func:`find_overlaps` results. Null and empty texts are never flagged,
    and an empty benchmark flags nothing. Duplicate rows get identical results.
    """
    sorted_overlaps = F.sort_array(
        F.collect_list(F.struct("first_word", "end_word", "item_id"))
    ).alias("overlaps")
    overlaps_by_doc = materialize(
        find_overlaps(docs, benchmark, config).groupBy("document").agg(sorted_overlaps)
    )
    return (
        docs.select(F.struct(*document_key_columns()).alias("document"))
        .join(overlaps_by_doc, "document", "left")
        .selectExpr(
            "document.doc_id",
            "overlaps IS NOT NULL AS contaminated",
            "ifnull(sort_array(array_distinct(overlaps.item_id)), array()) AS item_ids",
            "ifnull(overlaps, array()) AS overlaps",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, unchanged. Rows with null text are kept."""
    verified_hits = _find_verified_hits(
        docs, _extract_benchmark_seeds(benchmark, config), config
    )
    return exclude_documents(
        docs, materialize(verified_hits.select("document.*").distinct())
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``document``, ``item_id`` and alignment with at least one matching window.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are case-insensitive alphanumeric runs, or single
    characters in scripts written without spaces. The matching windows span the document's zero-based word range
    ``[first_word, end_word)``. Logs a warning if the benchmark has any :func:`wordless_items`.
    """
    benchmark_seeds = _extract_benchmark_seeds(benchmark, config)
    verified_hits = materialize(_find_verified_hits(docs, benchmark_seeds, config))
    return (
        join_lookup(
            verified_hits,
            benchmark_seeds.selectExpr("context", "item_id", "place AS item_place"),
            ["context"],
        )
        .groupBy("document", "item_id", F.expr("place - item_place AS alignment"))
        .agg(
            F.expr("min(place + leak.first) AS first_word"),
            F.expr("max(place + leak.end) AS end_word"),
        )
        .drop("alignment")
    )


def wordless_items(benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``benchmark`` that contain no letters or digits and therefore cannot be matched."""
    return benchmark.filter(~sanitized_text().rlike(r"[\p{L}\p{N}]"))


def _extract_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Extract the seeds of all items. Rows with the same ``seed``, ``words`` and ``window`` share a ``context``."""
    if skipped_count := wordless_items(benchmark).count():
        log.warning(
            "%d benchmark rows have no words and are not looked for; see wordless_items.",
            skipped_count,
        )
    seeds = _extract_seeds(
        benchmark.select("item_id", sanitized_text()).distinct(),
        config,
        range(1, config.exact_below),
    )
    windowed = seeds.withColumn("window", F.least("text_length", F.lit(config.window)))
    return materialize(
        windowed.withColumn("context", F.xxhash64("seed", "words", "window"))
    )


def _find_verified_hits(
    docs: DataFrame, benchmark_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each verified hit's ``document``, position (``place``), ``context`` and matching span (``leak``)."""
    contexts = materialize(
        benchmark_seeds.selectExpr(
            "seed", "context", "words AS item_words", "window"
        ).distinct()
    )
    window_counts = dict(contexts.groupBy("window").count().collect())
    context_count = sum(window_counts.values())
    exact_lengths = [size for size in window_counts if size < config.exact_below]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(contexts, context_count)
    )
    texts = docs.select(
        F.struct(*document_key_columns()).alias("document"), sanitized_text()
    )
    candidates = materialize(_extract_seeds(texts, config, exact_lengths, bloom_filter))
    return (
        join_lookup(candidates, contexts, ["seed"], lookup_size=context_count)
        .withColumn(
            "leak",
            _verify_hit(F.col("words"), F.col("item_words"), F.col("window"), config),
        )
        .filter("leak.first IS NOT NULL")
        .select("document", "place", "context", "leak")
    )


def _extract_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    exact_lengths: Sequence[int],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract the seeds that pass the Bloom filter from (key, ``text``) rows, with ``place`` and context ``words``.

    ``exact_lengths`` lists the item lengths that must match exactly. Without a filter, the texts are benchmark items.
    """
    key = texts.schema[0]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words = WordHasher(split_unspaced=True)
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"]):
                words = hash_words(chunk)
                seeds, positions = _compute_spaced_seeds(
                    words,
                    config,
                    exact_lengths,
                    bloom_filter.value if bloom_filter else None,
                )
                text_indices = words.text_of(positions)
                lengths = np.diff(words.bounds)[text_indices]
                columns = {
                    key.name: batch[key.name][row_slice].take(text_indices),
                    "seed": seeds.view(np.int64),
                    "place": positions - words.bounds[text_indices],
                    "text_length": lengths,
                    "words": _get_context_words(words, positions, config),
                }
                yield pa.record_batch(columns)

    schema = f"{key.name} {key.dataType.simpleString()}, seed bigint, place bigint, text_length bigint, words binary"
    return texts.mapInArrow(extract, schema)


def _compute_spaced_seeds(
    words: WordBatch,
    config: OverlapConfig,
    exact_lengths: Sequence[int],
    bloom_filter: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Slide each mask over its eligible texts, returning the seeds that pass the filter and their word positions."""
    all_seeds = []
    all_positions = []
    lengths = np.diff(words.bounds)
    masks = [(mask, lengths >= config.exact_below) for mask in config.masks]
    masks += [
        ("1" * size, lengths == size if bloom_filter is None else lengths >= size)
        for size in exact_lengths
    ]
    for mask, is_eligible in masks:
        count = max(len(words.hashes) - len(mask) + 1, 0)
        multipliers = (
            mix64(np.arange(len(mask), dtype=np.uint64) + (int(mask, 2) << 8)) | 1
        )
        seeds = sum(
            words.hashes[i : i + count] * multipliers[i]
            for i, bit in enumerate(mask)
            if bit == "1"
        )
        positions = (
            np.arange(count)
            if bloom_filter is None
            else _probe_bloom_filter(bloom_filter, seeds)
        )
        text_indices = words.text_of(positions)
        positions = positions[
            is_eligible[text_indices]
            & (positions + len(mask) <= words.bounds[text_indices + 1])
        ]
        all_seeds.append(seeds[positions])
        all_positions.append(positions)
    return np.concatenate(all_seeds), np.concatenate(all_positions)


def _get_context_words(
    words: WordBatch, positions: np.ndarray, config: OverlapConfig
) -> pa.Array:
    """Return the word hashes of all windows that could contain each position's seed, zero-padded outside its text."""
    text_indices = words.text_of(positions)[:, None]
    context_positions = positions[:, None] + np.arange(-config.reach, config.window)
    in_bounds = (context_positions >= words.bounds[text_indices]) & (
        context_positions < words.bounds[text_indices + 1]
    )
    return pa.array(
        [
            row.tobytes()
            for row in words.hashes.take(context_positions, mode="clip") * in_bounds
        ],
        pa.binary(),
    )


def _verify_hit(
    document_words: Column, item_words: Column, window: Column, config: OverlapConfig
) -> Column:
    """Return the start and end of the matching windows as offsets from the hit, or nulls if no window matches."""
    width = config.reach + config.window

    @F.arrow_udf("struct<first: bigint, end: bigint>")
    def compare(
        doc_contexts: pa.Array, item_contexts: pa.Array, windows: pa.Array
    ) -> pa.Array:
        left, right = np.frombuffer(
            b"".join(doc_contexts.to_pylist() + item_contexts.to_pylist()), np.uint64
        ).reshape(2, -1, width)
        # Padding outside either text gets a cost that exceeds any window's tolerance.
        word_costs = np.where((left == 0) | (right == 0), width, left != right)
        prefix_sums = np.pad(word_costs.cumsum(axis=1), ((0, 0), (1, 0)))
        lengths = windows.to_numpy()[:, None]
        starts = np.arange(width)
        ends = starts + lengths
        window_costs = (
            np.take_along_axis(prefix_sums, np.minimum(ends, width), axis=1)
            - prefix_sums[:, :-1]
        )
        is_match = (ends <= width) & (window_costs <= config.tolerance(lengths))
        span = np.where(is_match, starts, width).min(axis=1), np.where(
            is_match, ends, 0
        ).max(axis=1)
        fields = [
            pa.array(bound - config.reach, mask=~is_match.any(axis=1)) for bound in span
        ]
        return pa.StructArray.from_arrays(fields, ["first", "end"])

    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    return compare.asNondeterministic()(document_words, item_words, window)


def _build_bloom_filter(benchmark_seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter of the seeds as a byte array, collecting only its non-zero 64-bit cells to the driver."""
    address_bits = int(
        np.clip(
            (seed_count * _FILTER_BITS_PER_SEED).bit_length(), *_FILTER_ADDRESS_BITS
        )
    )

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "bit": _bloom_bit_index(
                        seeds[:, None], _PROBE_MULTIPLIERS, address_bits
                    ).ravel()
                }
            )

    bits = benchmark_seeds.select("seed").mapInArrow(compute_bit_indices, "bit bigint")
    nonzero_cells = bits.groupBy(F.expr("bit DIV 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    cells = np.zeros(2**address_bits // 64, "<i8")
    collected = nonzero_cells.toArrow()
    cells[collected["cell"].to_numpy()] = collected["bits"].to_numpy()
    return cells.view(np.uint8)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in the filter. Each probe tests only those that passed the last."""
    address_bits = (8 * len(bloom_filter) - 1).bit_length()
    indices = np.arange(len(seeds))
    for multiplier in _PROBE_MULTIPLIERS:
        bits = _bloom_bit_index(seeds, multiplier, address_bits)
        passed = np.flatnonzero(
            (bloom_filter[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        )
        seeds, indices = seeds[passed], indices[passed]
    return indices


def _bloom_bit_index(
    seeds: np.ndarray, multiplier: np.ndarray, address_bits: int
) -> np.ndarray:
    return ((seeds * multiplier) >> (64 - address_bits)).view(np.int64)
