"""Vectorized word hashing of Arrow text columns.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z in lower
case. All functions work on the UTF-8 buffers of a slice of documents at once, so
no Python object is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Text bytes hashed together; a longer document is a slice of its own."""

_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
BLOCK = 1 << 18
"""Bytes whose hash sums are computed at once, and entries of the tables of powers."""


@functools.cache
def _powers(base: int) -> np.ndarray:
    """``base`` to the power of 0 up to BLOCK, modulo 2**64."""
    table = np.full(BLOCK + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: two multiply and xor-shift steps."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive runs of documents of about
    SLICE_BYTES; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and where each document's words begin
    (one entry more than documents)."""
    inside = _IN_WORD[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    inner = offsets[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return mix(_word_sums(data, starts, ends)), np.searchsorted(starts, offsets)


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per word the sum of its letters times BASE to the power of their place in the word.

    Sums run over all of ``data`` and are taken at both ends of each word. They are computed
    block by block, so that a very long text needs no table of its own length.
    """
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    before, scale = np.uint64(0), np.ones(1, np.uint64)
    powers, shifts = _powers(_BASE), []
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_LOWER[block] * powers[: len(block)], out=sums[1:])
        sums = sums * scale + before
        first, last = np.searchsorted(starts, [at, at + len(block)])
        at_start[first:last] = sums[starts[first:last] - at]
        first, last = np.searchsorted(ends, [at + 1, at + len(block) + 1])
        at_end[first:last] = sums[ends[first:last] - at]
        before, scale = sums[-1], scale * powers[BLOCK]
        shifts.append(pow(_INVERSE, at, 1 << 64))
    back = _powers(_INVERSE)[starts % BLOCK] * np.array(shifts, np.uint64)[starts // BLOCK]
    return (at_end - at_start) * back


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per document the sorted distinct hashes of its runs of ``words`` words.

    A document with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        hashes, begins = word_hashes(data, offsets)
        total = max(0, len(hashes) - words + 1)
        runs = np.zeros(total, np.uint64)
        for k in range(words):
            runs += hashes[k : k + total] * factors[k]
        runs = mix(runs)
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            elif end > begin:
                whole = (hashes[begin:end] * factors[: end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(end - begin)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
