"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one bit.
Samples common to two sets cancel in the XOR of their sketches, so its population count measures only
their difference, and is most precise at the high similarities relevant to deduplication.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybox.llm.batches import distinct
from tallybox.llm.words import hash_ngrams, mix_hashes, split_words

N_SAMPLES = 256
SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold matches in no band (LSH false negative rate).
_MISS_PROBABILITY = 1e-5
# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` words produces one shingle; a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    pad_length = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_length), 0)
    shingles = hash_ngrams(padded, shingle_words)
    starts = words.offsets[:-1] + pad_length * np.arange(len(texts))
    counts = np.maximum(words.counts - pad_length, words.counts > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


class MinHasher:
    """MinHash LSH that derives the longest safe band length and the sketch distance limit from a threshold."""

    def __init__(self, threshold: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._orders = rng.integers(2**32, size=N_SAMPLES, dtype=np.uint32) | 1
        self._sample_keys = rng.integers(2**64, size=N_SAMPLES, dtype=np.uint64)

        def meets_recall_target(length: int) -> bool:
            return (1 - threshold**length) ** (N_SAMPLES // length) <= _MISS_PROBABILITY

        self.band_length = max(
            itertools.takewhile(meets_recall_target, range(1, N_SAMPLES + 1)), default=1
        )
        self.n_bands = N_SAMPLES // self.band_length
        self.max_odd_bits = _odd_bits_upper_bound(threshold)

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: its minimum under each permutation, hashed with that permutation's key."""
        min_hashes = np.full((len(sets), N_SAMPLES), np.iinfo(np.uint32).max, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (
                        odd_hashes[start : start + _SHINGLES_PER_BATCH] * self._orders
                    ).min(axis=0),
                    out=row,
                )
        return mix_hashes(mix_hashes(min_hashes + self._sample_keys))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature with the hash of each LSH band."""
        banded = signatures[:, : self.n_bands * self.band_length].reshape(
            -1, self.n_bands, self.band_length
        )
        return banded.sum(axis=2).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one parity bitmap per signature, packed into 64-bit words."""
    bit_indices = (signatures % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return (
        np.packbits(parities.astype(bool)).view(np.int64).reshape(-1, SKETCH_BITS // 64)
    )


def count_odd_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between odd sketches (the population count of their XOR)."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)


def estimate_similarity(n_odd_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the result of :func:`count_odd_bits`."""
    unsaturated = np.maximum(1 - 2 * np.asarray(n_odd_bits) / SKETCH_BITS, 1e-9)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(unsaturated))


def _odd_bits_upper_bound(threshold: float) -> float:
    """Return a high-confidence upper bound on the odd bit count of a pair at the similarity threshold."""
    n_flips = 2 * N_SAMPLES * (1 - threshold)
    slope = math.exp(-2 * n_flips / SKETCH_BITS)
    sampling_var = 4 * N_SAMPLES * threshold * (1 - threshold) * slope**2
    collision_var = max(0.0, SKETCH_BITS * (1 - slope**2) / 4 - n_flips * slope**2)
    # The normal approximation breaks down for thresholds near 1, so always allow a few extra differing samples.
    return (
        SKETCH_BITS * (1 - slope) / 2
        + _STANDARD_ERRORS * math.sqrt(sampling_var + collision_var)
        + 4
    )
