"""MinHash signatures of word shingles, and similarity tests for candidate document pairs.

The sequential test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012), using the variant that verifies unpruned candidates exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tidelake.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    batch_slices,
    segment_sums,
)
from tidelake.llm.words import WHITESPACE_TABLE, Words

# Number of shingles hashed per batch, sized to fit in the CPU cache.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit `hashes`. Text `i` has `sizes[i]` of them."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        hashes, sizes = Words.of(texts, WHITESPACE_TABLE).shingles(shingle_words)
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[:-1][sizes > 0]] = True
        return cls(hashes[is_new], segment_sums(is_new, offsets, np.int64))

    @cached_property
    def bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def shared(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the non-empty set at `index` with each of `others`."""
        hashes = self[index]
        probes = self.hashes[concat_ranges(self.bounds[others], self.sizes[others])]
        is_shared = hashes.take(np.searchsorted(hashes, probes), mode="clip") == probes
        return segment_sums(is_shared, sizes_to_offsets(self.sizes[others]), np.int64)


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how sure the search for them has to be.

    Texts are linked if the Jaccard similarity of their sets of `shingle_words` words reaches
    `threshold`. There are enough bands of `band_hashes` for a pair at the threshold to share none
    with at most `miss_probability`. Signatures are compared `batch_hashes` at a time, and a pair
    is given up once its posterior chance of reaching the threshold is below that probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_hashes: int = 6
    batch_hashes: int = 48

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - self.threshold**self.band_hashes, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """Signature slices, each with the minimum cumulative match count needed to avoid pruning.

        Under a uniform prior, the probability that similarity reaches `t` given `m` matches in `n`
        hashes equals that of at most `m` successes in `n + 1` trials of probability `t`.
        """
        t, batches = self.threshold, []
        for start in range(0, self.hashes, self.batch_hashes):
            end = min(start + self.batch_hashes, self.hashes)
            posterior = accumulate(_binomial_pmf(m, end + 1, t) for m in range(end))
            batches.append(
                (slice(start, end), sum(p < self.miss_probability for p in posterior))
            )
        return batches

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set, with one byte per hash. Empty sets get all zeros.

        Bytes collide with probability 1/256, which can retain extra candidates but never drops one.
        """
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((self.hashes, len(sets.sizes)), np.uint64)
        non_empty = np.flatnonzero(sets.sizes)
        for batch in batch_slices(sets.sizes[non_empty], _CACHED_SHINGLES):
            indices = non_empty[batch]
            starts, end = sets.bounds[indices], sets.bounds[indices[-1] + 1]
            values, starts = (
                sets.hashes[starts[0] : end].astype(np.uint32) | 1,
                starts - starts[0],
            )
            min_hashes[:, indices] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        return np.ascontiguousarray(mix64(min_hashes).astype(np.uint8).T)

    def survivors(
        self, signatures: np.ndarray, index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` not pruned by the sequential test against row `index`."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.batches:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[index, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def confirmed(
        self, sets: ShingleSets, index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return `candidates` whose exact Jaccard similarity to set `index` meets the threshold."""
        threshold = Fraction(self.threshold).limit_denominator()
        intersection = sets.shared(index, candidates)
        union = sets.sizes[index] + sets.sizes[candidates] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]


def _binomial_pmf(successes: int, trials: int, p: float) -> float:
    if p >= 1:
        return float(successes == trials)
    failures = trials - successes
    log_coeff = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    return math.exp(log_coeff + successes * math.log(p) + failures * math.log1p(-p))
