"""Word boundaries and hashes over whole Arrow text columns, in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions work on the UTF-8 bytes of
many documents at once, so no Python loop runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer single document is taken whole.
CHUNK_BYTES = 1 << 20
#: Most documents in such a run, so that a document's place in it fits 16 bits.
CHUNK_DOCUMENTS = 1 << 16

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWER_CACHE: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _POWER_CACHE.get(base)
    if table is None or len(table) < n:
        table = _powers(base, max(n, 1 << 16))
        _POWER_CACHE[base] = table
    return table


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their stage and share an executor's memory, but
    the allocators of Arrow and of the GNU C library keep what they had.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its n + 1 document offsets; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def document_chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``size`` bytes: first, end, bytes, offsets from 0."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        end = min(end, first + CHUNK_DOCUMENTS)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and all else as it is."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for n documents the n + 1 offsets into the words.

    ``is_word`` tells for each of the 256 bytes whether it belongs to words.
    """
    inside = is_word[data]
    starts = inside.copy()
    ends = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over every prefix, from which ``stretch_hashes`` reads the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each stretch: a polynomial over random byte codes.

    Two different stretches agree with a chance of about 2**-60.
    """
    return mix64((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return stretch_hashes(running_sums(data), starts, ends) if len(starts) else np.zeros(0, np.uint64)


def sum_by_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each document, 0 where it has none."""
    sums = np.zeros(len(offsets) - 1, dtype=values.dtype)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        sums[full] = np.add.reduceat(values, offsets[full])
    return sums
