"""Word shingles of documents as sets of hashes, and their circulant MinHash signatures."""

from __future__ import annotations

import numpy as np

from homestat.llm.textbytes import lower_ascii, mix64, word_bounds, word_hashes

#: Bits of a shingle's hash; the other 16 hold the document while a run of them is sorted.
HASH_BITS = 48

_FIRST_WORD, _SECOND_WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in ascending order, and the n + 1 offsets into them.

    A-Z count as a-z. A document with fewer words is one shingle of them all;
    one without words has none.
    """
    data = lower_ascii(data)
    starts, ends, firsts = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    value = hashes.copy()
    span = max(len(hashes) - words + 1, 0)
    for i in range(1, words):
        value[:span] = mix64(value[:span] * _FIRST_WORD + _SECOND_WORD + hashes[i: i + span])
    whole = np.zeros(len(hashes), dtype=bool)
    whole[:span] = owner[:span] == owner[words - 1:]
    for document in np.flatnonzero((n_words > 0) & (n_words < words)):
        first = firsts[document]
        value[first] = mix64(np.array([hash(hashes[first: firsts[document + 1]].tobytes()) & (2**64 - 1)], dtype=np.uint64))[0]
        whole[first] = True
    keys = np.unique(owner[whole] << np.uint64(HASH_BITS) | value[whole] >> np.uint64(64 - HASH_BITS))
    bounds = np.searchsorted(keys, np.arange(len(n_words) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def _permute(x: np.ndarray, multiplier: int) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x * np.uint32(multiplier)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x2C1B3C6D)
    x ^= x >> np.uint32(12)
    return x


def circulant_signatures(sets: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures of ``size`` 32-bit coordinates, one row per non-empty set, from two permutations.

    The first permutation scatters the elements. Coordinate k is the least
    value of the second one, shifted by k places around the circle of the
    32-bit numbers.
    """
    full = bounds[:-1][bounds[1:] > bounds[:-1]]
    scattered = _permute((sets ^ (sets >> np.uint64(24))).astype(np.uint32), 0x9E3779B1)
    signatures = np.empty((len(full), size), dtype=np.uint32)
    for k in range(size):
        signatures[:, k] = np.minimum.reduceat(_permute(scattered + np.uint32(k), 0x85EBCA6B), full)
    return signatures
