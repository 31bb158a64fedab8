"""Words of a column of texts as 64-bit hashes, computed over whole Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the UTF-8 bytes, so no Python string
is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the memory
# a task needs by the longest single text rather than by the Arrow batch.
SLICE_BYTES = 1 << 18
WORD_BASE = 0x9E3779B97F4A7C15
GRAM_BASE = 0xC2B2AE3D27D4EB4F


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _byte_values(lower_ascii: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower_ascii:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = {flag: _byte_values(flag) for flag in (False, True)}
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64, for i below ``length`` at least."""
    held = _powers.get(base)
    if held is None or len(held[0]) < length:
        size = max(length, SLICE_BYTES + 1)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        held = np.cumprod(up), np.cumprod(down)
        if length <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash per range of ``values``; equal ranges have equal hashes wherever they lie."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordSlice:
    """The words of consecutive texts of a batch.

    ``first`` is the first text's row in the batch. Text i has the words
    ``bounds[i]:bounds[i + 1]``; ``starts`` and ``ends`` are byte positions in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, their first words, and bounds by text."""
        counts = np.maximum(np.diff(self.bounds) - (size - 1), 0)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return range_hashes(self.hashes, first, first + size, GRAM_BASE), first, bounds


def word_slices(texts: pa.Array, lower_ascii: bool = False, between: np.ndarray = _SPACE) -> Iterator[WordSlice]:
    """Hash the words of ``texts`` slice by slice; a null counts as an empty text.

    ``between`` holds, for each byte value, whether it lies between words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        low, high = offsets[row], offsets[end]
        part, edges = data[low:high], offsets[row:end + 1] - low
        inside = np.zeros(len(part) + 1, dtype=bool)
        inside[:-1] = ~between[part]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[edges] |= inside[edges]
        begin = np.flatnonzero(starts)
        stops = np.zeros(len(part) + 1, dtype=bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        stops[edges[1:]] |= np.where(edges[1:] > 0, inside[edges[1:] - 1], False)
        finish = np.flatnonzero(stops)
        hashes = range_hashes(_BYTES[lower_ascii][part], begin, finish, WORD_BASE)
        yield WordSlice(row, np.searchsorted(begin, edges), hashes, begin, finish, part)
        row = end
