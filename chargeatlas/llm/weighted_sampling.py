"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import numpy as np

from chargeatlas.llm.words import GOLDEN_RATIO_64, mix64

_KEYS_PER_BLOCK = 256
_UNIFORM_BITS = 21


def consistent_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a MinHash signature. Two sets match per sample with probability equal to their weighted Jaccard index."""
    sample_indices = np.arange(num_samples)
    sample_seeds = mix64((sample_indices + 1).astype(np.uint64) * GOLDEN_RATIO_64)[
        :, None
    ]
    min_priority = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _KEYS_PER_BLOCK):
        block = slice(start, start + _KEYS_PER_BLOCK)
        # The random values depend only on the key and sample index, so they are consistent across sets.
        seeds = mix64(keys[block] ^ sample_seeds)
        scale_seeds = mix64(seeds + GOLDEN_RATIO_64)
        step = _gamma(seeds)
        offset = _uniform(seeds, 2)
        scale = _gamma(scale_seeds)
        level = np.floor(np.log(weights[block], dtype=np.float32) / step + offset)
        priority = np.log(scale) - step * (level - offset + 1)
        min_index = sample_indices, priority.argmin(axis=1)
        candidates = mix64(
            seeds[min_index] + level[min_index].astype(np.int64).view(np.uint64)
        )
        samples = np.where(priority[min_index] < min_priority, candidates, samples)
        min_priority = np.minimum(min_priority, priority[min_index])
    return samples


def band_hashes(
    keys: np.ndarray, weights: np.ndarray, num_bands: int, samples_per_band: int
) -> np.ndarray:
    """Return one hash per LSH band of the signature."""
    return (
        consistent_samples(keys, weights, num_bands * samples_per_band)
        .reshape(num_bands, -1)
        .sum(axis=1)
    )


def _uniform(seeds: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of each seed's three independent bit fields to a uniform value in the open interval (0, 1)."""
    bits = (seeds >> (field_index * _UNIFORM_BITS)).astype(np.int32) & (
        (1 << _UNIFORM_BITS) - 1
    )
    return (bits.astype(np.float32) + 0.5) / (1 << _UNIFORM_BITS)


def _gamma(seeds: np.ndarray) -> np.ndarray:
    """Draw one Gamma(2, 1) value per seed."""
    return -np.log(_uniform(seeds, 0) * _uniform(seeds, 1))
