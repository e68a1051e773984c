"""Bit-sliced Hamming distance search that compares a query with 64 fingerprints per machine word."""

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import slice_by_size, concat_ranges

LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
# The number of (query, block) comparisons per batch, and of bit planes processed between pruning passes.
_COMPARISON_BATCH_SIZE = 16_384
_PLANES_PER_PRUNE = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits(((padded >> bit) & 1).astype(np.uint8), bitorder="little")
        for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all pairs ``(i, j)`` with ``starts[i] <= j < stops[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    first_block = starts // LANES
    block_counts = np.where(starts < stops, (stops - 1) // LANES - first_block + 1, 0)
    for batch in slice_by_size(block_counts, _COMPARISON_BATCH_SIZE):
        queries = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = concat_ranges(first_block[batch], block_counts[batch])
        skip_low = np.maximum(starts[queries] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - stops[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        match_indices, lanes = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        yield queries[matches[match_indices]], blocks[
            matches[match_indices]
        ] * LANES + lanes


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's selected lanes. Return the matching comparisons' indices and lane masks.

    ``counters[d]`` holds binary digit ``d`` of 64 distances. The counters are biased so that a lane overflows exactly
    when its distance exceeds the radius. A block is pruned once all its lanes have overflowed.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * ((bias >> digit) & 1))
        for digit in range(num_digits)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        left, right = (
            planes[plane][blocks] ^ -((queries >> plane) & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, so only one carry has to propagate.
        partial_sum = counters[0] ^ left
        counters[0], carry = partial_sum ^ right, (counters[0] & left) | (
            partial_sum & right
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_PRUNE == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return indices, lane_masks
