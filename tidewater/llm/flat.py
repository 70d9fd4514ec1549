"""Vectorised text work over one flat byte buffer that holds many documents.

A column of texts arrives from Spark as Arrow: one byte buffer and the offset of each
text. Words, lines and substrings are spans of that buffer, and all of them are hashed
at once with prefix sums of a polynomial hash, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: A prime below 2 ** 31, so that a product of two remainders fits 64 bits.
_PRIME = (1 << 31) - 1
_BASES = (1_289_706_101, 716_353_429)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64)

#: Bytes that belong to words: digits, letters and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0"):ord("9") + 1] = WORD_BYTES[ord("a"):ord("z") + 1] = True
WORD_BYTES[ord("A"):ord("Z") + 1] = WORD_BYTES[128:] = True
#: Lower case of A-Z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of text that are worked on at once. Hashing takes over a hundred bytes of memory for each,
#: and a Python worker keeps most of that until it ends.
RUN_BYTES = 1 << 17

_powers: dict[int, np.ndarray] = {}


def _folded(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder: 2 ** 31 leaves 1."""
    return (x & U64(_PRIME)) + (x >> U64(31))


def _table(base: int, size: int) -> np.ndarray:
    """Remainders of ``base ** 0 .. base ** (size - 1)``, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        have = np.ones(1, U64)
        while len(have) < max(size, 1 << 16):
            have = np.concatenate([have, have * U64(pow(base, len(have), _PRIME)) % U64(_PRIME)])
        _powers[base] = have
    return have[:size]


def forget_tables() -> None:
    """Drop the kept powers, which would else travel with functions sent to the executors."""
    _powers.clear()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(33)
    x *= U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


class SpanHash:
    """Hashes of arbitrary spans of a sequence: equal spans, equal hashes.

    Two polynomial hashes modulo a prime make up the 62 bits. Modulo a power of two, some
    different texts would share a hash whatever the base.
    """

    def __init__(self, values: np.ndarray):
        self.lanes = [(np.zeros(len(values) + 1, U64), _table(pow(base, -1, _PRIME), len(values) + 1)) for base in _BASES]
        powers = [_table(base, len(values)) for base in _BASES]
        for at in range(0, len(values), 1 << 14):  # blocks that stay in the processor's cache
            block = values[at:at + (1 << 14)]
            halves = block & U64(_PRIME), block * U64(0x9E3779B97F4A7C15) >> U64(33)
            for (prefix, _), power, half in zip(self.lanes, powers, halves):
                half *= power[at:at + len(half)]
                sums = prefix[at + 1:at + 1 + len(half)]
                np.cumsum(_folded(half), out=sums)
                sums += prefix[at]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        high, low = (self._remainder(prefix[end] - prefix[start], back[start]) for prefix, back in self.lanes)
        return high << U64(31) | low

    @staticmethod
    def _remainder(total: np.ndarray, back: np.ndarray) -> np.ndarray:
        x = _folded(_folded(_folded(_folded(total)) * back))
        return _folded(x + U64(1)) - U64(1)  # the prime itself leaves 0


def span_hash_of_bytes(data: np.ndarray) -> SpanHash:
    return SpanHash(BYTE_VALUES[data])


class FlatTexts:
    """The bytes of consecutive texts, and where each text begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word."""
        inside = WORD_BYTES[self.data]
        if not inside.any():
            return (np.zeros(0, np.int64),) * 3
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.offsets[:-1]
        edges = edges[edges < len(inside)]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        ends = self.offsets[1:]
        ends = ends[ends > 0] - 1
        last[ends] = inside[ends]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1


def flat_texts(column: pa.Array, max_bytes: int = RUN_BYTES, max_rows: int = 1_000) -> Iterator[tuple[int, FlatTexts]]:
    """Cut a text column into runs of about ``max_bytes`` at most and yield (first row, texts).

    A null text counts as empty. A text longer than ``max_bytes`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        stop = min(stop, rows, at + max_rows)
        yield at, FlatTexts(data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
        at = stop
    # Else an idle worker holds what Arrow has freed, also while Spark works without Python.
    pa.default_memory_pool().release_unused()


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each element and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    return group, np.arange(len(group)) - begins[group]


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
