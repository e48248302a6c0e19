"""Weighted word shingles, their ProbMinHash signatures, and the exact similarity that the signatures estimate.

The similarity is the probability Jaccard index of Moulton and Jiang (2018), which reduces to the standard Jaccard
index for equal weights. The signatures follow Ertl, "ProbMinHash" (2020).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from strongroom.llm.batches import (
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from strongroom.llm.hashing import GOLDEN_GAMMA, RollingHasher, mix

Share = TypeVar("Share", np.ndarray, Column)

_ROUNDING_TOLERANCE = 1e-9
_MAX_MATRIX_CELLS = 1 << 21
_BOUND_MARGIN = 1e-3


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(
    texts: pa.Array, width: int, hasher: RollingHasher
) -> list[ShingleBag]:
    """Build a bag of `width`-word shingles for each text, lowercased and split on ASCII whitespace.

    A text with fewer words, even none, becomes a single shingle, so no bag is empty. A shingle that occurs n times has
    weight 1 + ln n, so that a line repeated throughout two texts doesn't dominate their similarity.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], 0x20)
    offsets = offsets + np.arange(len(offsets))
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    word_counts = np.diff(np.searchsorted(boundaries[::2], offsets))

    # Zero-pad each text so that its shingles don't include words from the next text.
    padded_offsets = sizes_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hasher(
        data + np.uint16(1), boundaries[::2], boundaries[1::2]
    )
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    return [
        _build_bag(shingles)
        for shingles in np.split(
            hasher(word_hashes, starts, starts + width), np.cumsum(shingle_counts)
        )[:-1]
    ]


def signatures(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Compute a signature of `size` shingles per bag. Two bags match in a slot with probability `probability_jaccard`.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival goes to a random slot, and each slot
    keeps the shingle that arrived first. A shingle stops once it can no longer arrive first in any of its bag's slots.
    """
    shingle_counts = np.array([len(bag.shingles) for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), shingle_counts)
    shingles, weights = (np.concatenate(parts) for parts in zip(*bags))
    min_times = np.full(len(bags) * size, np.inf)
    slot_shingles = np.zeros(len(bags) * size, np.uint64)
    rng_state = shingles
    elapsed = np.zeros(len(shingles))
    while len(shingles):
        # Draw more arrivals per pass when few shingles remain. This saves passes without changing the result.
        num_draws = max(1, size * len(find_run_starts(bag_ids)) // len(shingles))
        rng_states = (
            rng_state
            + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        random_bits = mix(rng_states)
        intervals = (
            np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / -weights
        )
        intervals[0] += elapsed
        arrival_times = np.cumsum(intervals, axis=0) if num_draws > 1 else intervals
        slots = bag_ids * size + (
            (random_bits & 0xFFFFFF) * np.uint64(size) >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[slots])
        slot_shingles[slots.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[bag_ids]
        )
        bag_ids, shingles, weights, rng_state, elapsed = (
            array[active]
            for array in (bag_ids, shingles, weights, rng_states[-1], arrival_times[-1])
        )
    return slot_shingles.reshape(-1, size)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    After sorting by x / y, the maximum is the y term before i and the x term after it, so prefix sums suffice.
    """
    right_indices = np.minimum(
        np.searchsorted(right.shingles, left.shingles), len(right.shingles) - 1
    )
    is_shared = right.shingles[right_indices] == left.shingles
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return min(
        1.0,
        float(np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))),
    )


def similarity_upper_bound(left: Share, right: Share) -> Share:
    """Return a strict upper bound on similarity, given the fraction of each bag's weight on shared shingles."""
    return (
        left * right / (left + right - left * right + _ROUNDING_TOLERANCE)
        + _BOUND_MARGIN
    )


def find_spanning_edges(
    bags: Sequence[ShingleBag], cluster_ids: Sequence[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Return (cluster id, minimum cluster id) edges with the same connectivity as all pairs at or above `threshold`."""
    original_ids = np.array(cluster_ids)
    merged_ids = original_ids.copy()
    is_candidate = np.triu(_pairwise_upper_bounds(bags) >= threshold, 1)
    for left, row in enumerate(is_candidate):
        for right in np.flatnonzero(row & (merged_ids != merged_ids[left])).tolist():
            min_id, max_id = sorted((merged_ids[left], merged_ids[right]))
            if (
                min_id != max_id
                and probability_jaccard(bags[left], bags[right])
                >= threshold - _ROUNDING_TOLERANCE
            ):
                merged_ids[merged_ids == max_id] = min_id
    return iter(
        {
            (old, new)
            for old, new in zip(original_ids.tolist(), merged_ids.tolist())
            if old != new
        }
    )


def _build_bag(shingles: np.ndarray) -> ShingleBag:
    shingles = np.sort(shingles)
    run_starts = find_run_starts(shingles)
    if len(run_starts) == len(shingles):
        return ShingleBag(shingles, np.full(len(shingles), 1 / len(shingles)))
    weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
    return ShingleBag(shingles[run_starts], weights / weights.sum())


def _pairwise_upper_bounds(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Compute `similarity_upper_bound` for all pairs of bags by multiplying weight and shingle indicator matrices."""
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingles, weights = (np.concatenate(parts) for parts in zip(*bags))
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    bag_ids = bag_ids[is_shared]
    weights = weights[is_shared]
    column_ids = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]

    shared_weights = np.zeros((len(bags), len(bags)))
    num_columns = np.count_nonzero(doc_freqs > 1)
    block_size = _MAX_MATRIX_CELLS // len(bags) + 1
    for start in range(0, num_columns, block_size):
        in_block = (column_ids >= start) & (column_ids < start + block_size)
        matrix = np.zeros((len(bags), min(block_size, num_columns - start)), np.float32)
        matrix[bag_ids[in_block], column_ids[in_block] - start] = weights[in_block]
        shared_weights += matrix @ np.sign(matrix).T
    return similarity_upper_bound(shared_weights, shared_weights.T)
