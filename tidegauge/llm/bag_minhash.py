"""BagMinHash (Ertl, 2018) over multisets of word shingles, computed within a single task.

Weights are discretised to integer counts. Each unit of an element's weight has a Poisson process of
rate 1. Each point is assigned to one register, which stores its earliest point. Two bags match in a
register if and only if the earliest point of their union lies in their intersection, so the match
probability equals their weighted Jaccard similarity. The units are the leaves of a tree: each
weight range has one process, and is bisected only if its first point is within the time limit.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tidegauge.llm.tasks import offsets, concat_ranges, run_start_mask, split_words

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_POINTS_PER_BATCH = 20_000


class Bags(NamedTuple):
    """Sorted distinct shingles and their counts per text; ``bounds`` holds the per-text offsets."""

    bounds: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The index of the bag that each element belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.diff(offsets(self.weight)[self.bounds])

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        element_idx = concat_ranges(self.bounds[indices], sizes)
        return Bags(offsets(sizes), self.shingle[element_idx], self.weight[element_idx])


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Hash and count n-grams of ``shingle_words`` words. A shorter or empty text is one shingle."""
    text_idx, word_ids, vocabulary = split_words(texts)
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    n_words = np.bincount(text_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    padded_offsets = offsets(n_shingles + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[word_ids]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * _MIX_A + padded[shift : shift + padded_offsets[-1]]
        )

    shingles = rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    bounds = offsets(n_shingles)
    for start, stop in itertools.pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    run_starts = run_start_mask(shingles)
    run_starts[bounds[:-1]] = True
    run_starts = np.flatnonzero(run_starts)
    return Bags(
        np.searchsorted(run_starts, bounds),
        shingles[run_starts],
        np.diff(run_starts, append=bounds[-1]),
    )


def compute_signatures(bags: Bags, size: int, slack: float = 3.0) -> np.ndarray:
    """Compute a signature of ``size`` registers for each bag.

    A signature depends only on its bag; ``slack`` affects only the running time. Points are sampled
    up to a time limit by which all registers are filled with probability ``exp(-exp(-slack))``.
    Bags that still have an empty register are retried with a higher limit.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    time_limit = size * (np.log(size) + slack) / bags.totals
    registers = np.full(len(time_limit) * size, empty_sentinel, np.uint64)
    bag_idx, seed, time = map(
        np.concatenate, zip(*_iter_candidate_units(bags, time_limit))
    )
    n_drawn = 2
    while len(bag_idx):
        n_steps = min(n_drawn, max(1, _POINTS_PER_BATCH // len(bag_idx)))
        bits = _random_bits(
            seed, np.arange(n_drawn, n_drawn + n_steps, dtype=np.uint64)[:, None]
        )
        times = np.vstack((time, _sample_exponential(bits)))
        for step in range(n_steps):
            times[step + 1] += times[step]
        register_idx = bag_idx * size + (
            (bits & _LOW_32_MASK) * np.uint64(size) >> np.uint64(32)
        ).view(np.int64)
        # The high bits order points by time; the low bits come from the seed to distinguish units.
        points = times[:-1].view(np.uint64) & ~_LOW_32_MASK | seed & _LOW_32_MASK
        within_limit = times <= time_limit[bag_idx]
        points[~within_limit[:-1]] = empty_sentinel
        np.minimum.at(registers, register_idx.ravel(), points.ravel())
        active_idx = np.flatnonzero(within_limit[-1])
        bag_idx = bag_idx[active_idx]
        seed = seed[active_idx]
        time = times[-1][active_idx]
        n_drawn = n_drawn + n_steps

    registers = registers.reshape(-1, size)
    unfilled_idx = np.flatnonzero(registers.max(axis=1) == empty_sentinel)
    if len(unfilled_idx):
        registers[unfilled_idx] = compute_signatures(
            bags.take(unfilled_idx), size, slack + 6
        )
    return registers


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded by band index so that bands hash differently."""
    band_hashes = np.arange(n_bands, dtype=np.uint64)
    for row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        band_hashes = _mix_bits(band_hashes * _STEP + row)
    return band_hashes.view(np.int64)


def _iter_candidate_units(
    bags: Bags, time_limit: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag index, seed and first arrival time of units within their bag's time limit.

    The weight ranges (0, 1], (1, 2], (2, 4], ... are the tree roots. When a range is split, one
    half inherits its first point and the other starts a new Poisson process from that time.
    """
    bag_idx = bags.owner
    n_ranges = np.frexp(bags.weight - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    low = 1 << concat_ranges(np.zeros_like(n_ranges), n_ranges) >> 1
    width = np.maximum(low, 1)
    time = np.zeros(len(element_idx))
    needs_sample = True
    while len(element_idx):
        seed = _random_bits(
            bags.shingle[element_idx], (2 * low + width).view(np.uint64)
        )
        time = time + needs_sample * _sample_exponential(_random_bits(seed, 0)) / width
        is_candidate = (low < bags.weight[element_idx]) & (
            time <= time_limit[bag_idx[element_idx]]
        )
        leaf_idx = np.flatnonzero(is_candidate & (width == 1))
        yield bag_idx[element_idx[leaf_idx]], seed[leaf_idx], time[leaf_idx]

        parent_idx = np.repeat(np.flatnonzero(is_candidate & (width > 1)), 2)
        is_upper = np.arange(len(parent_idx)) % 2
        needs_sample = _random_bits(seed[parent_idx], 1).view(np.int64) & 1 == is_upper
        element_idx = element_idx[parent_idx]
        width = width[parent_idx] // 2
        time = time[parent_idx]
        low = low[parent_idx] + is_upper * width


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> np.uint64(30)) * _MIX_A
    bits = (bits ^ bits >> np.uint64(27)) * _MIX_B
    return bits ^ bits >> np.uint64(31)


def _random_bits(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Return the 64 random bits at position ``counter`` in each seed's SplitMix64 stream."""
    return _mix_bits(seed + counter * _STEP)


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) / (1 << 52))
