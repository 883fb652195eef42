"""Fuzzy keys for bit strings from the binary Golay code of length 23.

The code has 4,096 codewords, any two of them at least 7 bits apart, and every 23-bit word lies
within 3 bits of exactly one. The keys of a word are the indices of all codewords within 4 bits of
it (one or six). Two words at most 2 bits apart share a key: some word lies within one bit of both,
and the codeword within 3 bits of that word is within 4 bits of either.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, read as a polynomial over GF(2), divided by the generator."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


@cache
def near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of up to 4 bits that have it, and how many there are."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(LENGTH), n)], dtype=np.int64)
    by = syndromes(errors)
    order = np.argsort(by, kind="stable")
    counts = np.bincount(by, minlength=1 << CHECK_BITS)
    table = np.full((1 << CHECK_BITS, counts.max()), -1, dtype=np.int64)
    slot = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[by[order], slot] = errors[order]
    return table, counts


def keys(words: np.ndarray) -> np.ndarray:
    """A row of codeword indices for each word, filled up with -1 where it has fewer than six."""
    errors = near_errors()[0][syndromes(words)]
    return np.where(errors >= 0, (words[:, None].astype(np.int64) ^ errors) >> CHECK_BITS, -1)
