"""Bottom-k sketches of shingle sets, used to cluster a bounded number of texts within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import xxhash


class BottomK:
    """Bottom-k MinHash: sketch a text as its ``k`` smallest shingle hashes under a single hash function.

    The ``k`` smallest hashes across two sketches are a uniform sample of the union of the two sets, and the fraction
    present in both estimates the Jaccard similarity (Broder, "On the resemblance and containment of documents", 1997).
    A pair at ``threshold`` shares fewer than ``min_agreement`` of them with probability at most ``miss_probability``.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        k: int = 128,
        miss_probability: float = 1e-8,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
            )
        self.shingle_words, self.k = shingle_words, k
        self.threshold = p_match = Fraction(threshold).limit_denominator(10_000)
        binomial_cdf = accumulate(
            math.comb(k, hits) * p_match**hits * (1 - p_match) ** (k - hits)
            for hits in range(k)
        )
        self.min_agreement = sum(
            probability <= miss_probability for probability in binomial_cdf
        )
        if not self.min_agreement:
            raise ValueError(
                f"Sketches of {k} values are too small for a threshold of {threshold}."
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word n-grams, lowercasing ASCII only. A text with too few words is a single shingle."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(size)))))

    def sketch(self, shingles: set[bytes]) -> np.ndarray:
        """Return the ``k`` smallest shingle hashes in ascending order."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
        )
        return np.sort(hashes.view(np.int64))[: self.k].copy()

    def links(
        self, texts: Sequence[bytes], components: np.ndarray, block_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar texts, emitting only the edges needed to form the connected components.

        Texts with equal ``components`` are already connected, and texts with equal ``block_ids`` are compared
        elsewhere. Other pairs must pass the sketch estimate, then an exact Jaccard check on their full shingle sets.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(s) for s in shingle_sets])
        min_overlap = np.minimum(
            self.min_agreement,
            [math.ceil(self.threshold * len(s)) for s in shingle_sets],
        )
        hashes, codes = np.unique(
            np.concatenate([self.sketch(s) for s in shingle_sets]), return_inverse=True
        )
        sketches = np.full((len(shingle_sets), self.k), len(hashes))
        sketches[np.arange(self.k) < sizes[:, None]] = codes
        components = components.copy()

        for i, shingles in enumerate(shingle_sets):
            candidates = np.flatnonzero(
                (components[:i] != components[i]) & (block_ids[:i] != block_ids[i])
            )
            if not len(candidates):
                continue
            overlap = self._agreement(
                sketches[i, : len(shingles)], sketches[candidates], len(hashes)
            )
            ranked_indices = np.argsort(-overlap)[
                : np.count_nonzero(overlap >= min_overlap[i])
            ]
            for j in candidates[ranked_indices].tolist():
                if components[j] != components[i] and self._are_similar(
                    shingles, shingle_sets[j]
                ):
                    components[components == components[j]] = components[i]
                    yield i, j

    def _agreement(
        self, sketch: np.ndarray, candidate_sketches: np.ndarray, n_hashes: int
    ) -> np.ndarray:
        """For each candidate, count how many of the union's ``k`` smallest hashes appear in both sketches."""
        rank_by_code = np.zeros(n_hashes + 1, np.int32)
        rank_by_code[sketch] = np.arange(1, len(sketch) + 1)
        ranks = rank_by_code[candidate_sketches]
        in_both = ranks > 0
        rank_in_union = ranks + np.cumsum(~in_both, axis=1, dtype=np.int32)
        return np.count_nonzero(in_both & (rank_in_union <= self.k), axis=1)

    def _are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return (
            n_shared * self.threshold.denominator
            >= (len(left) + len(right) - n_shared) * self.threshold.numerator
        )
