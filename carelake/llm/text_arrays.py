"""Texts of an Arrow batch as flat NumPy byte arrays: words, lines and their 64-bit hashes.

Operators on whole texts work on slices of a batch: the UTF-8 bytes of many texts in one array,
each text followed by one space, so that words never run over a text's end. Every function here is
a handful of array operations per slice; none loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1] - 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # row of the batch that text 0 comes from

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets, self.first)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``size`` bytes, never within a text. NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at, rows = 0, len(column)
    while at < rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        own = ends[at:to + 1]
        offsets = own - own[0] + np.arange(to - at + 1)
        joined = np.full(offsets[-1], 0x20, np.uint8)
        text = np.ones(offsets[-1], bool)
        text[offsets[1:] - 1] = False
        joined[text] = raw[own[0]:own[-1]]
        yield Texts(joined, offsets, at)
        at = to


@dataclass
class Words:
    """Words of a slice; the words of text ``i`` are ``of_text[i]:of_text[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.of_text) - 1), self.counts())


def words(texts: Texts) -> Words:
    inside = ~SPACE[texts.data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


class SegmentHash:
    """64-bit polynomial hash of any stretch of a byte array, from one running sum.

    Bytes are first replaced by random 64-bit values; ``seed`` selects an independent function.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 64, 256, np.uint64)
        self.base = int(rng.integers(0, 1 << 62)) * 4 + 5
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            def power(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            self.powers, self.inverse = power(self.base), power(pow(self.base, -1, 1 << 64))

    def running(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=total[1:])
        return total

    def of(self, running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((running[ends] - running[starts]) * self.inverse[starts]
                   + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=8)
def segment_hash(seed: int) -> SegmentHash:
    return SegmentHash(seed)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: Texts, found: Words, seed: int = 1) -> np.ndarray:
    hasher = segment_hash(seed)
    return hasher.of(hasher.running(texts.data), found.starts, found.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, text ends ignored; ``len - size + 1`` rows.

    Runs are put together by doubling, so the cost grows with log(size).
    """
    base = 0x9E3779B97F4A7C15
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    block, width, out, done, rest = hashes, 1, None, 0, size
    while True:
        if rest & 1:
            if out is None:
                out, done = block, width
            else:
                factor = np.uint64(pow(base, width, 1 << 64))
                tail = block[done:]
                out = out[:len(tail)] * factor + tail
                done += width
        rest >>= 1
        if not rest:
            return mix(out[:len(hashes) - size + 1])
        factor = np.uint64(pow(base, width, 1 << 64))
        block = block[:-width] * factor + block[width:]
        width *= 2


def whole_windows(found: Words, size: int) -> np.ndarray:
    """First words of the windows that lie within one text."""
    counts = np.maximum(found.counts() - size + 1, 0)
    skipped = found.of_text[:-1] - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(skipped, counts)


def spread(marks_from: np.ndarray, marks_to: np.ndarray, size: int) -> np.ndarray:
    """True for each position that lies in one of the stretches ``from:to``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, marks_from, 1)
    np.add.at(change, marks_to, -1)
    return np.cumsum(change[:-1]) > 0


def repeats(keys: np.ndarray) -> np.ndarray:
    """True for every value that occurs more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    return again[at] == keys


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """True for one occurrence of every value."""
    first = ~repeats(keys)
    several = np.flatnonzero(~first)
    first[several[np.unique(keys[several], return_index=True)[1]]] = True
    return first


def byte_grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A ``bits``-bit hash of the ``size`` bytes (8 at most) from each position; past the end are zeros."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    packed = np.ndarray(len(data), "<u8", padded, strides=(1,))
    packed = packed & np.uint64((1 << 8 * size) - 1)
    return (packed * np.uint64(0x9E3779B97F4A7C15 + 2 * size) >> np.uint64(64 - bits)).astype(np.int32)


def whole_grams(offsets: np.ndarray, size: int) -> np.ndarray:
    """True for the positions whose ``size`` bytes lie in one text, the space behind it included."""
    return np.arange(offsets[-1]) + size <= np.repeat(offsets[1:], np.diff(offsets))
