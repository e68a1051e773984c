"""Test SimHash fingerprints, bit-sliced search and near-duplicate groups against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rowtide.llm.bit_slices import find_hamming_pairs
from rowtide.llm.queries import near_duplicates
from rowtide.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    assign_buckets,
    link_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    write_tables,
)
from tests.support import to_multiset


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_near_duplicate_fingerprints(count, seed):
    """Generate fingerprints by flipping up to five bits of randomly chosen earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_search_matches_brute_force(radius):
    values = make_near_duplicate_fingerprints(300, radius)
    rng = random.Random(radius)
    ranges = [
        sorted(rng.choices([0, 63, 64, 65, 128, 300, rng.randrange(300)], k=2))
        for _ in values
    ]
    batches = find_hamming_pairs(
        np.array(values, np.uint64), *np.array(ranges).T, radius
    )
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (i, j)
        for i, span in enumerate(ranges)
        for j in range(*span)
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "masks"), [(10**6, 4), (10**10, 10), (10**13, 20)])
def test_bucket_masks_tolerate_any_three_bit_flips(count, masks):
    bucket_masks = build_bucket_masks(count, 3, 4096)
    assert len(bucket_masks) == masks
    assert all(
        any(not mask & sum(bits) for mask in bucket_masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


def test_tiling_large_buckets_preserves_connected_components(spark, as_if_large):
    values = (
        np.unique(np.array(make_near_duplicate_fingerprints(500, 1), np.uint64))
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    expected_edges = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert reference_connected_components(
        values, to_multiset(link_fingerprints(fingerprints_df, 3, tile_size=6))
    ) == reference_connected_components(values, expected_edges)


def test_skewed_band_has_linear_cost_and_preserves_connected_components(spark):
    rng = random.Random(3)
    hot_band_mask = build_bucket_masks(6000, 3, 16)[3] % 2**64
    samples = [
        rng.getrandbits(64) | (0 if i % 3 else hot_band_mask) for i in range(3000)
    ]
    samples += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 4)))
        for value in samples
    ]
    fingerprints = np.unique(np.array(samples, np.uint64))
    values = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )

    # In a single bucket, the 1,400 fingerprints that share the band would each be replicated to about 90 tiles.
    assert assign_buckets(fingerprints_df, 3, tile_size=16).selectExpr(
        "sum(tiles)"
    ).first()[0] < 5 * len(values)
    neighbour_indices = (
        np.flatnonzero(np.bitwise_count(fingerprints ^ value) <= 3)
        for value in fingerprints
    )
    expected_edges = [
        (value, values[index])
        for value, indices in zip(values, neighbour_indices, strict=True)
        for index in indices
    ]
    assert reference_connected_components(
        values, to_multiset(link_fingerprints(fingerprints_df, 3, tile_size=16))
    ) == reference_connected_components(values, expected_edges)


def test_near_duplicate_groups_match_all_pairs_comparison(spark, tmp_path):
    words, revisions = prose(1, 400).split(), []
    for i in range(0, 400, 10):
        words[i] = "changed"
        revisions.append(" ".join(words))
    texts = [
        *revisions[::-1],
        *EDGE_CASE_TEXTS,
        *[prose(2)] * 20,
        prose(2).upper(),
        "a b c d",
        prose(3, 5000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = reference_connected_components(range(len(texts)), expected_edges)
    assert any(
        (fingerprints[n] ^ fingerprints[min(group)]).bit_count() > 3
        for n, group in groups.items()
    )
    assert sorted(
        to_multiset(
            near_duplicates(
                spark, write_tables(tmp_path, documents=make_documents(texts))
            )
        ).elements()
    ) == [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    id_seed_pairs = [
        (None, 1),
        (7, 1),
        (7, 1),
        (9, 1),
        (7, 2),
        (None, 3),
        (None, 3),
        (None, 4),
    ]
    deduplicated = drop_near_duplicates(
        create_df(
            spark,
            [{"doc_id": doc_id, "text": prose(seed)} for doc_id, seed in id_seed_pairs],
        )
    )
    expected_pairs = [(7, 1), (7, 2), (None, 3), (None, 4)]
    assert to_multiset(deduplicated, "doc_id", "text") == {
        (doc_id, prose(seed)): 1 for doc_id, seed in expected_pairs
    }
