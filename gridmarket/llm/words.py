"""Vectorised splitting of UTF-8 text into words and 64-bit word codes.

Words are runs of anything but space, tab, newline, vertical tab, form feed
and carriage return; A-Z count as a-z. All functions take the texts of one
Arrow column as one flat array of bytes and the offsets of the texts in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
EXACT = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
_powers: dict[int, np.ndarray] = {}


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold ``most`` bytes, or are one longer text."""
    for batch in batches:
        ends = flat_text(batch.column(text))[1][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each text (one entry more than texts)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit code of each word's bytes, the same wherever the word stands.

    ``letters`` is ``FOLDED`` to count A-Z as a-z, or ``EXACT``.
    """
    codes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # a stretch of words at a time, so that memory follows the piece, not the text
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + PIECE_BYTES, "right")))
        first, last = starts[low], ends[high - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(letters[data[first:last]] * _power(_MULTIPLIER, last - first), out=sums[1:])
        at = starts[low:high] - first
        codes[low:high] = (sums[ends[low:high] - first] - sums[at]) * _power(_INVERSE, last - first + 1)[at]
        low = high
    return mix(codes + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of many stretches, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class KeyIndex:
    """Positions of distinct non-negative keys, looked up many at a time in a hash table."""

    def __init__(self, slots: np.ndarray):
        """``slots`` holds (key, position) per slot, as :meth:`build` returns it."""
        self.keys, self.positions = slots[0], slots[1]
        self.shift = np.uint64(64 - (len(self.keys).bit_length() - 1))

    @staticmethod
    def build(keys: np.ndarray) -> np.ndarray:
        slots = np.full((2, 1 << max(4, (len(keys) * 4).bit_length())), -1, np.int64)
        index, left = KeyIndex(slots), np.arange(len(keys))
        at = index._slot(keys)
        while len(left):  # keys that find their slot taken try the next one
            free = slots[0, at[left]] < 0
            slots[0, at[left[free]]] = keys[left[free]]
            placed = slots[0, at[left]] == keys[left]
            slots[1, at[left[placed]]] = left[placed]
            left = left[~placed]
            at[left] = (at[left] + 1) & (slots.shape[1] - 1)
        return slots

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(_MULTIPLIER)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 if it is absent."""
        at = self._slot(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.positions[at], -1)
        left = np.flatnonzero((there != keys) & (there >= 0))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            there = self.keys[at[left]]
            hit = there == keys[left]
            found[left[hit]] = self.positions[at[left[hit]]]
            left = left[~hit & (there >= 0)]
        return found
