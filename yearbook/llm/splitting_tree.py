"""Allocate exact block quotas to shards as a global shuffle would, without performing one.

The root of a binary tree holds every source's quota. Each node assigns a multivariate
hypergeometric sample to the left half of its shards and the remainder to the right half. Sampling
is seeded per node, so any task can traverse the tree to its own shards, and all tasks get the same
results for the nodes they share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from yearbook.llm.batches import HASH_MULTIPLIER

_FEISTEL_ROUNDS = 6


def iter_shard_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(shard, offsets, counts)`` for each shard in ``shard_range``.

    For each source, ``offsets`` holds the number of blocks allocated to earlier shards and
    ``counts`` the number allocated to this one. Shard totals differ by at most one.
    """
    total = int(quotas.sum())
    stack = [(0, shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if high <= shard_range.start or shard_range.stop <= low:
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_counts = sample_hypergeometric(
            counts, left_size, np.random.default_rng([seed, low, high])
        )
        stack += [
            (middle, high, offsets + left_counts, counts - left_counts),
            (low, middle, offsets, left_counts),
        ]


def sample_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category.

    NumPy's built-in sampler is limited to a billion items. Bernoulli sampling gives a uniform
    subset of approximately the right size, and adding or removing items the same way until the size
    is exact keeps it uniform.
    """
    sampled = np.zeros_like(counts)
    while deficit := size - int(sampled.sum()):
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map ``indices`` through a seeded permutation of ``range(size)`` without materializing it.

    A Feistel network permutes the range up to the next power of four, and out-of-range values are
    passed through it again (cycle walking).
    """
    half_bits = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys:
            mixed = (right + key) * HASH_MULTIPLIER
            mixed = (mixed ^ mixed >> np.uint64(32)) * HASH_MULTIPLIER
            left, right = right, left ^ mixed >> (np.uint64(64) - half_bits)
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)
