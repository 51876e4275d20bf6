"""Numpy views of Arrow text columns: word positions, lengths and hashes.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. These are all ASCII, so cutting the UTF-8
bytes gives the same words as cutting the characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
# Positions are counted in steps of this many bytes, so that tables of powers stay small.
_STEP_BITS = 16
_STEP = 1 << _STEP_BITS


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = np.full(n, base % (1 << 64), np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


_WITHIN = _powers(_BASE, _STEP)
_WITHIN_INVERSE = _powers(_BASE_INVERSE, _STEP)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes``.

    Yields the index of the first text, the bytes and the bounds. A longer
    text forms a block of its own.
    """
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


@dataclass
class Words:
    """The words of a block: byte range, the text each belongs to, and a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges: polynomials in the bytes, taken from one running sum over the block.

    The sum is the only array as long as the block, as workers keep little memory for each task.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _LOWER_CODES if lower else _CODES
    steps = len(data) // _STEP + 1
    for k, power in enumerate(_powers(pow(_BASE, _STEP, 1 << 64), steps)):
        part = codes[data[k * _STEP : (k + 1) * _STEP]]
        part *= _WITHIN[: len(part)]
        part *= power
        own = sums[k * _STEP + 1 : k * _STEP + 1 + len(part)]
        np.cumsum(part, out=own)
        own += sums[k * _STEP]
    inverse = _powers(pow(_BASE_INVERSE, _STEP, 1 << 64), steps)[start >> _STEP_BITS] * _WITHIN_INVERSE[start & (_STEP - 1)]
    return mix((sums[end] - sums[start]) * inverse)


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of a block; ``lower`` makes A-Z equal a-z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    change = inside[1:] != inside[:-1]
    # A text may start right after the last word of the one before.
    seams = bounds[1:-1]
    seams = np.unique(seams[(seams > 0) & (seams < len(data))])
    seams = seams[inside[seams] & inside[seams + 1]]
    edges = np.flatnonzero(change)
    if len(seams):
        edges = np.sort(np.concatenate([edges, seams, seams]))
    start, end = edges[::2], edges[1::2]
    hashed = span_hashes(data, start, end, lower)
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(start, end, text, hashed, first)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)
