"""Word hashing over whole Arrow batches of text.

Texts are handled as UTF-8 bytes.  Polynomial prefix hashes modulo 2**64 give
the hash of any byte range from two array reads, so the words of a batch are
hashed without a Python loop.  Batches are cut into blocks of about
``BLOCK_BYTES`` so that working memory does not depend on the batch size; a
document is never split between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A random 64-bit value for each byte value.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values * _MIX
    values ^= values >> np.uint64(32)
    return values * _MIX


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``out[j] - out[i]`` is the hash of ``data[i:j]`` times ``base ** i``; ``data``
    holds bytes or other whole numbers."""
    out = np.zeros(len(data) + 1, np.uint64)
    values = BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
    np.cumsum(values * powers(_BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``starts[i]:ends[i]``; equal bytes give equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(_BASE_INVERSE, len(prefix))[starts])


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole documents: the row number of the
    first, all bytes, and the offset where each document begins (one more offset
    ends the last). Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block, A-Z lower-cased. Returns the hashes and, for
    each document, where its words begin (one more offset ends the last)."""
    solid = ~IS_SPACE[data]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[inner] = solid[inner]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    before = inner[inner > 0] - 1
    stops[before] = solid[before]
    starts = np.flatnonzero(begins)
    hashes = range_hashes(prefix_hashes(ASCII_LOWER[data]), starts, np.flatnonzero(stops) + 1)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one document, in text order; a
    document with fewer words has one, of its whole word sequence."""
    if len(words) < size:
        words = np.concatenate([words, np.zeros(size - len(words), np.uint64)]) if len(words) else words
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(_BASE, size + 1)[1:]):
        out += words[i : i + n] * factor
    return mix(out)
