"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates add no search cost. Similar fingerprints must match on some
combination of bands (Manku, Jain and Das Sarma, 2007), which serves as the bucket key. Oversized buckets are split
by banding their remaining bits. Buckets are then partitioned into tiles of bounded size and searched with bit-sliced
counters. Each task emits a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import slice_by_size, sizes_to_offsets, iter_text_chunks
from rowtide.llm.bit_slices import find_hamming_pairs
from rowtide.llm.corpus import lookup_documents, document_key_columns, sanitized_text
from rowtide.operators.graphs import connected_components
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize

_HASH_SEED = 42
_FINGERPRINT_BATCH_SIZE = 500_000
_BUCKET_KEYS = ("bucket", "mask")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Return the document key, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and ``is_representative`` marks that document. Null and blank texts have fingerprint
    zero and are linked as usual. Null IDs sort last, and duplicate rows get identical results. ``tile_size`` limits
    how much of a bucket one task processes and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 31."
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    ranked = fingerprints.withColumn(
        "rank", F.expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
    )
    distinct = materialize(
        ranked.groupBy("fingerprint").agg(
            F.min("rank").alias("leader"), F.count("*").alias("n")
        )
    )
    labels = connected_components(
        link_fingerprints(distinct, max_distance, tile_size)
    ).toDF("fingerprint", "label")
    duplicates = materialize(
        distinct.join(labels, "fingerprint", "left")
        .filter("n > 1 OR label IS NOT NULL")
        .selectExpr("fingerprint", "ifnull(label, fingerprint) AS label", "leader")
    )
    lookup_size = duplicates.count()
    representatives = duplicates.groupBy("label").agg(F.min("leader").alias("leader"))
    lookup = join_lookup(
        duplicates.drop("leader"), representatives, ["label"], lookup_size=lookup_size
    ).drop("label")
    return join_lookup(ranked, lookup, ["fingerprint"], "left", lookup_size).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "ifnull(leader, rank).doc_id AS component_id",
        "ifnull(leader, rank) = rank AS is_representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest ID, unchanged, from each group found by :func:`group_near_duplicates`."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return lookup_documents(
        docs,
        groups.filter("is_representative").select("doc_id", "text_hash").distinct(),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document key and SimHash ``fingerprint``, stored as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. Text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for _, chunk in iter_text_chunks(texts)
            for text in chunk
        ]
        return pa.array(fingerprints, pa.int64())

    return docs.select(
        *document_key_columns(), simhash(sanitized_text()).alias("fingerprint")
    )


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all matching pairs."""
    tiles = (
        assign_buckets(fingerprints, max_distance, tile_size)
        .groupBy(
            "bucket", "tiles", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("tiles > 1 OR size(members) > 1")
    )
    # Pair each tile with itself and every other tile in its bucket. Each pair can run in a separate task.
    tile_pairs = (
        tiles.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .groupBy(
            "bucket", "tiles", F.least("tile", "other"), F.greatest("tile", "other")
        )
        .agg(F.collect_list("members").alias("sides"))
        .selectExpr(
            "flatten(sides) AS members",
            "if(size(sides) = 2, size(sides[0]), 0) AS second_side",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _build_spanning_forest(batch[row_slice], max_distance)

    return tile_pairs.mapInArrow(find_edges, "a bigint, b bigint")


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets so that any two within ``max_distance`` share at least one.

    The result has one row per ``fingerprint`` and ``bucket``, with the bucket's tile count in ``tiles``.
    """
    masks = build_bucket_masks(fingerprints.count(), max_distance, tile_size)
    root_bucket = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.lit(masks).alias("finer_masks")
    )
    return _split_oversized_buckets(
        _subdivide_buckets(root_bucket), max_distance, tile_size
    ).select("fingerprint", "bucket", "tiles")


def _subdivide_buckets(entries: DataFrame) -> DataFrame:
    """Assign each fingerprint to one child bucket per mask in ``finer_masks``, keeping its old bucket as ``parent``."""
    exploded = entries.selectExpr(
        "fingerprint", "bucket AS parent", "explode(finer_masks) AS mask"
    )
    return exploded.withColumn(
        "bucket", F.expr("xxhash64(parent, mask, fingerprint & mask)")
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Recursively split oversized buckets while that at least halves their cost, and add each bucket's tile count."""
    sizes = (
        entries.groupBy(*_BUCKET_KEYS)
        .count()
        .withColumn("tiles", F.ceil(F.col("count") / tile_size))
    )
    oversized = materialize(sizes.filter("tiles > 1"))
    oversized_count, max_tiles = oversized.selectExpr(
        "count(*)", "ifnull(max(tiles), 1)"
    ).first()
    tiled = join_lookup(
        entries, oversized, _BUCKET_KEYS, "left", oversized_count
    ).fillna({"tiles": 1})
    # Splitting replicates each fingerprint once per band, so it cannot halve the cost below this tile count.
    if max_tiles < 2 * (max_distance + 1):
        return tiled
    to_split = materialize(
        _select_buckets_to_split(entries, oversized, max_distance, tile_size)
    )
    if to_split.isEmpty():
        return tiled
    children = materialize(
        _subdivide_buckets(
            join_lookup(entries, to_split, _BUCKET_KEYS, lookup_size=oversized_count)
        )
    )
    unsplit = join_lookup(tiled, to_split, _BUCKET_KEYS, "left_anti", oversized_count)
    return unsplit.unionByName(
        _split_oversized_buckets(children, max_distance, tile_size)
    )


def _select_buckets_to_split(
    entries: DataFrame, oversized: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return the oversized buckets whose cost is at least halved by splitting on their ``finer_masks``.

    Cost is member count times tile count, since each member is replicated to every tile. Members differ only in bits
    outside the bucket's mask. When those bits are divided into ``max_distance + 1`` bands, any two fingerprints
    within ``max_distance`` match on at least one band.
    """
    free_bits = "filter(sequence(0, 63), bit -> getbit(bigint(mask), bit) = 0)"
    finer_masks = f"""transform(sequence(0, {max_distance}), band -> aggregate(
        filter({free_bits}, (bit, i) -> i % {max_distance + 1} = band),
        bigint(mask), (finer, bit) -> finer | shiftleft(1L, bit)))"""
    candidates = oversized.withColumn("finer_masks", F.expr(finer_masks))
    sizes = (
        _subdivide_buckets(join_lookup(entries, candidates, _BUCKET_KEYS))
        .groupBy("parent", "bucket")
        .count()
    )
    cost = sizes.groupBy(F.col("parent").alias("bucket")).agg(
        F.expr(f"sum(count * ceil(count / {tile_size})) AS work")
    )
    return (
        candidates.join(cost, "bucket")
        .filter("2 * work <= count * tiles")
        .select(*_BUCKET_KEYS, "finer_masks")
    )


def build_bucket_masks(
    fingerprint_count: int, max_distance: int, tile_size: int
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Bits are assigned round-robin to ``max_distance + k`` bands, of which ``k`` must match. ``k`` grows with the
    fingerprint count so that random collisions alone do not overflow a tile. Every ``k`` finds the same pairs.
    """
    sufficient_k = (
        k
        for k in range(1, 4)
        if fingerprint_count <= tile_size * 2 ** (64 * k // (max_distance + k))
    )
    matching_bands = next(sufficient_k, 4)
    band_count = max_distance + matching_bands
    bands = [
        sum(1 << bit for bit in range(band, 64, band_count))
        for band in range(band_count)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, matching_bands)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_spanning_forest(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Find matches in each tile pair and return edges linking the matched fingerprints to their union-find roots."""
    members = tile_pairs["members"].flatten().to_numpy()
    sizes = tile_pairs["members"].value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    indices = np.arange(len(members))
    start = np.repeat(offsets[:-1], sizes)
    stop = np.repeat(offsets[1:], sizes)
    tile_boundary = start + np.repeat(tile_pairs["second_side"].to_numpy(), sizes)
    search_start = np.select(
        [tile_boundary == start, indices < tile_boundary],
        [indices + 1, tile_boundary],
        stop,
    )

    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    for left, right in find_hamming_pairs(
        members.view(np.uint64), search_start, stop, max_distance
    ):
        roots = _union_trees(roots, nodes[left], nodes[right])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (``left``, ``right``) node pair and return the root of every node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
