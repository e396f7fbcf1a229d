"""Texts as flat byte arrays, so that numpy hashes many documents in one pass.

A polynomial prefix hash over a block of concatenated texts gives the hash of
any substring in constant time: with ``S[i]`` the sum of ``code(byte_j) * B**j``
over ``j < i`` modulo 2**64, a substring ``[p, q)`` hashes to
``(S[q] - S[p]) * B**-p``, wherever it stands in the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
LONG_WORD = 256
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``S`` of the module's docstring: one value more than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each substring ``[start, end)``; equal strings have equal hashes."""
    return (sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start]


def byte_blocks(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about ``most`` bytes: first row, bytes, offsets of its rows.

    A null counts as an empty text. A text is never cut: one longer than ``most`` is a block of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without ASCII whitespace, and the first word of each row.

    The third array has one entry more than there are rows: row ``r`` has the words ``first[r]`` to ``first[r + 1]``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITESPACE[data]
    opens = inside[1:] & ~inside[:-1]
    shuts = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word that would run on into the next row
    opens[cuts] = shuts[cuts] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(shuts)
    return start, end, np.searchsorted(start, offsets)


def hashes_between(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word ``[start, end)``.

    Modulo a power of two some different strings of about a thousand letters have equal polynomials whatever the base,
    so long words get a digest of their bytes instead.
    """
    hashes = substring_hashes(prefix_hashes(data), start, end)
    for at in np.flatnonzero(end - start >= LONG_WORD).tolist():
        word = data[start[at] : end[at]].tobytes()
        hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of a block, and the first word of each row."""
    start, end, first = words(data, offsets)
    return hashes_between(data, start, end), first


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and the first shingle of each row.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(hashes))
    last = first[1:][row]
    at = at[(at + size <= last) | (at == first[:-1][row])]
    last = last[at]
    total = np.zeros(len(at), np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for k in range(size):
        total = (total + np.where(at + k < last, padded[at + k], np.uint64(k + 1))) * np.uint64(BASE)
        total ^= total >> np.uint64(32)
    return mix(total), np.searchsorted(at, first)
