"""b-bit MinHash sketches of word shingles.

See Li and König, "b-Bit Minwise Hashing" (WWW 2010). The probability that two sets share a minimum under a random
permutation equals their Jaccard similarity. Only the lowest bits of each minimum are stored, so 256 minima fit into 64
bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    to_list_array,
    iter_values,
    hash_words,
    iter_chunks,
    split_lowercase_words,
    splitmix64_finalize,
)

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<long>, buckets array<long>"
)

# Maximum LSH false negative rate for a pair exactly at the threshold. The rate is far lower for more similar pairs.
_BAND_MISS_RATE = 1e-5

# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_PREFILTER_STANDARD_ERRORS = 5

_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and sketch size for near-duplicate detection.

    Each text is represented by its set of shingles of ``shingle_words`` lowercased words. A shorter text yields one
    shingle, and a text with no words yields an empty set. Texts are near-duplicates if the Jaccard similarity of their
    sets is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if self.permutations < 64 or self.permutations % 64 or not 1 <= self.bits <= 8:
            raise ValueError("a signature keeps 1 to 8 bits of a multiple of 64 minima")

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that meets the target false negative rate at the threshold."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.permutations // rows)
            for rows in range(1, 17)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= _BAND_MISS_RATE),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair qualifies for an exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - _PREFILTER_STANDARD_ERRORS * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    def sketch(self, text: Column) -> Column:
        """Return a struct with the shingle set's size, digest, packed signature and one LSH bucket per band."""

        @arrow_udf(_SKETCH_SCHEMA)
        def sketch_texts(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks(
                map(self._hashed_shingles, iter_values(texts)), _SHINGLES_PER_CHUNK
            )
            return pa.concat_arrays(
                [self._sketch_sets(shingles, sizes) for shingles, sizes in chunks]
            )

        return sketch_texts(text.cast("binary"))

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``signature`` to each of ``others``, correcting for low-bit collisions."""
        bit_planes = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.permutations // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Return the unhashed shingles of ``text``, including duplicates."""
        words = split_lowercase_words(text)
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words)))),
            strict=False,
        )

    def _hashed_shingles(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(split_lowercase_words(text))
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = splitmix64_finalize(shingles[:-1]) + word_hashes[offset:]
        shingles.sort()
        return np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )

    def _sketch_sets(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
        starts = np.cumsum(sizes) - sizes
        minima = np.zeros((len(sizes), self.permutations), np.uint32)
        minima[sizes > 0] = self._minima(shingles, starts[sizes > 0])
        fingerprints = [
            xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, starts[1:])
        ]
        bit_planes = np.hstack(
            [np.packbits(minima >> bit & 1, axis=1) for bit in range(self.bits)]
        )
        return pa.StructArray.from_arrays(
            [
                sizes,
                fingerprints,
                to_list_array(bit_planes.view(np.int64)),
                to_list_array(self._buckets(minima)),
            ],
            ["n_shingles", "fingerprint", "signature", "buckets"],
        )

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute MinHash values, chaining permutations with an odd multiplier and an xorshift to mix the low bits."""
        hashes = shingles.astype(np.uint32)
        multipliers = (
            splitmix64_finalize(
                np.arange(1, self.permutations + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minima = np.empty((self.permutations, len(starts)), np.uint32)
        for permutation_minima, multiplier in zip(minima, multipliers, strict=True):
            hashes *= multiplier
            hashes ^= hashes >> 16
            np.minimum.reduceat(hashes, starts, out=permutation_minima)
        return minima.T

    def _buckets(self, minima: np.ndarray) -> np.ndarray:
        rows_per_band = self.band_rows
        n_bands = self.permutations // rows_per_band
        buckets = splitmix64_finalize(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            buckets = splitmix64_finalize(
                buckets + minima[:, row * n_bands : (row + 1) * n_bands]
            )
        return buckets.view(np.int64)
