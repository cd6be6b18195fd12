"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

The probability that two sets produce the same sample equals their weighted Jaccard similarity.
"""

import numpy as np

from hearthline.llm.batches import iter_slices
from hearthline.llm.hashing import GOLDEN_GAMMA, mix64

_NUM_RANDOM_STREAMS = 5
_MEMBER_BATCH_SIZE = 128


def consistent_weighted_samples(
    members: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return ``num_samples`` independent samples, each a hash of a member and its quantized log-weight level."""
    multipliers = (
        mix64(
            np.arange(1, _NUM_RANDOM_STREAMS * num_samples + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        | np.uint64(1)
    ).astype(np.uint32)
    multipliers = multipliers.reshape(_NUM_RANDOM_STREAMS, num_samples, 1)
    seeds = mix64(
        members
        + np.arange(1, _NUM_RANDOM_STREAMS + 1, dtype=np.uint64)[:, None, None]
        * GOLDEN_GAMMA
    ).astype(np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    min_keys = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for member_slice in iter_slices(len(members), _MEMBER_BATCH_SIZE):
        uniforms = _bits_to_uniform(seeds[:, :, member_slice] * multipliers)
        step = -np.log(uniforms[0] * uniforms[1])
        scale = -np.log(uniforms[2] * uniforms[3])
        phase = uniforms[4]
        levels = np.floor(log_weights[member_slice] / step + phase)
        keys = np.log(scale) - step * (levels - phase + 1)
        min_indices = np.arange(num_samples), keys.argmin(axis=1)
        candidates = (
            members[member_slice][min_indices[1]]
            + levels[min_indices].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        samples = np.where(keys[min_indices] < min_keys, candidates, samples)
        min_keys = np.minimum(min_keys, keys[min_indices])
    return samples


def compute_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of samples, salted by position so that it also depends on the band index."""
    salted_hashes = mix64(
        mix64(samples) + np.arange(len(samples), dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(num_bands, -1).sum(axis=1)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to uniform floats in (0, 1), using the top 23 bits as the mantissa of a float in [1, 2)."""
    return ((bits >> np.uint32(9)) | np.float32(1).view(np.uint32)).view(
        np.float32
    ) - np.float32(1 - 2**-24)
