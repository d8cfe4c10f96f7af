"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes of word runs.

A batch is handled in slices of about half a megabyte, so a task's memory depends on its longest text and not on its number
of rows. A null text counts as empty. Hashes have 64 bits, are the same in every process, and stand for the texts
themselves: two different runs of words get the same hash with a probability of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (the SplitMix64 finaliser)."""
    x = np.asarray(x).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        steps = [np.full(size, x, np.uint64) for x in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return _powers


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``codes[start:end]``; equal runs get equal hashes wherever they stand."""
    up, down = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    starts = np.arange(max(0, len(words) - size + 1))
    return run_hashes(words, starts, starts + size)


class Texts:
    """Some rows' texts: ``data`` holds their UTF-8 bytes, text i being ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def split(self, ends_word: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words start and end, and each text's first word (one more entry for the end)."""
        inside = ~ends_word[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[:-1][np.diff(self.offsets) > 0]  # a text's end also ends a word
        first[cuts] = inside[cuts]
        last[cuts[1:] - 1] = inside[cuts[1:] - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def words(self, lower: bool = False, ends_word: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and each text's first word (one more entry for the end)."""
        starts, ends, texts = self.split(ends_word)
        return run_hashes(BYTE_CODES[LOWER[self.data] if lower else self.data], starts, ends), texts


def cut(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes add up to about ``most``, or one larger row."""
    group = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        for part in cut(batch, pc.binary_length(batch[text]), SLICE_BYTES):
            yield part, Texts(part[text])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def binaries(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow text or binary column whose rows are consecutive runs of ``data`` with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    large = {pa.string(): pa.large_string(), pa.binary(): pa.large_binary()}[kind]
    column = pa.Array.from_buffers(large, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(kind)
