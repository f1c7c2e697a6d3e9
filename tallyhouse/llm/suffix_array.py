"""Vectorized suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", JACM 2006.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64_view


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic suffix order."""
    return (
        _sort_suffixes(data.astype(np.int32) + 1)
        if len(data)
        else np.empty(0, np.int32)
    )


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of suffixes whose first ``length`` bytes (at least 8) match those of the previous suffix."""
    words = sliding_uint64_view(data)
    is_equal = np.arange(len(suffixes)) > 0
    for shift in [*range(0, length - 8, 8), length - 8]:
        prefix_words = words[suffixes + shift]
        is_equal[1:] &= prefix_words[1:] == prefix_words[:-1]
    return is_equal


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers."""
    size = len(symbols)
    text = np.concatenate([symbols, np.zeros(3, np.int32)])
    # The first half of the sample must end in a padded triple, so include the empty suffix when size % 3 == 1.
    sample = np.concatenate(
        [
            np.arange(1, size + 1, 3, dtype=np.int32),
            np.arange(2, size, 3, dtype=np.int32),
        ]
    )
    order, ranks = _argsort_and_dense_rank(
        _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    )
    if ranks[order[-1]] < len(ranks):
        order = _sort_suffixes(ranks)
    sample = sample[order]
    return _merge_nonsample_suffixes(text, sample[sample < size], size)


def _merge_nonsample_suffixes(
    text: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted sample.

    After skipping one or two symbols, both suffixes in a comparison are in the sample, so their ranks break ties.
    A suffix's final position is the total number of smaller suffixes across the three residue classes.
    """
    ranks = np.zeros(len(text), np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    nonsample = np.arange(0, size, 3, dtype=np.int32)
    nonsample = nonsample[
        np.argsort(_pack_sort_keys(text[nonsample], ranks[nonsample + 1]))
    ]

    positions = np.arange(len(nonsample))
    residues = sample % 3
    for step in (1, 2):
        suffixes = np.concatenate([nonsample, sample[residues == step]])
        keys = _pack_sort_keys(
            *(text[suffixes + shift] for shift in range(step)), ranks[suffixes + step]
        )
        positions += np.searchsorted(keys[len(nonsample) :], keys[: len(nonsample)])

    merged = np.full(size, -1, np.int32)
    merged[positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one int64 sort key per row, preserving lexicographic order."""
    keys = first_column.astype(np.int64)
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = _argsort_and_dense_rank(keys)[1].astype(np.int64)
        keys = keys * base + column
    return keys


def _argsort_and_dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and each key's 1-based dense rank."""
    order = np.argsort(keys).astype(np.int32)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0, dtype=np.int32)
    return order, ranks
