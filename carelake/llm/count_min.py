"""Count-min sketches that partitions build, executors merge and one bounded broadcast shares.

The sketch answers one question: may this 64-bit value occur more than once in the whole table? Its
counters stop at two, so a counter is two bits while partitions are merged and one bit when shared.
A value that does occur twice is always found; one that does not is let through with a probability
that depends on the sketch's width. The width follows the number of values up to ``MAX_WIDTH``;
past it the sketch stays correct and lets more single values through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 2
MAX_WIDTH = 1 << 29  # counters per row: with two rows at one bit, at most 128 MB are broadcast
CHUNK = 1 << 22  # counters merged in one group


def width_for(values: int, most: int = MAX_WIDTH) -> int:
    """Counters per row, a power of two: about three to six for each value, ``most`` at most."""
    return int(min(most, max(CHUNK, 1 << int(3 * max(values, 1)).bit_length())))


def cells(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The counter of each value, row by row of the sketch."""
    yield (values & np.uint64(width - 1)).astype(np.uint32)
    yield ((values >> np.uint64(32)) & np.uint64(width - 1)).astype(np.uint32) + np.uint32(width)


def pack(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences of seven bits a byte; the high bit marks that more follow."""
    gaps = np.diff(numbers.astype(np.int64), prepend=0)
    length = 1 + sum((gaps >= 1 << (7 * k)).astype(np.int64) for k in range(1, 5))
    at = np.cumsum(length) - length
    out = np.zeros(int(length.sum()), np.uint8)
    for k in range(5):
        more = length > k
        if not more.any():
            break
        out[at[more] + k] = (gaps[more] >> (7 * k) & 127) | np.where(length[more] > k + 1, 128, 0)
    return out.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], data[:-1] < 128]))
    place = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))
    return np.cumsum(np.add.reduceat((data & 127).astype(np.int64) << (7 * place), first))


def repeated_cells(rows: DataFrame, values_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   width: int) -> bytes:
    """Bits of the counters that reach two over all of ``rows``; ``values_of`` hashes a batch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for row in range(ROWS):
                own = np.concatenate(gathered[row::ROWS])
                own.sort()
                new = np.concatenate([[True], own[1:] != own[:-1]])
                again = np.unique(own[~new])
                own = own[new]
                first, last = int(own[0]) // CHUNK, int(own[-1]) // CHUNK
                cuts = np.arange(first, last + 2, dtype=np.int64) * CHUNK
                one, two = np.searchsorted(own, cuts), np.searchsorted(again, cuts)
                out = [(first + i, pack(own[one[i]:one[i + 1]] - cuts[i]),
                        pack(again[two[i]:two[i + 1]] - cuts[i]))
                       for i in range(len(cuts) - 1) if one[i] < one[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int32()),
                     pa.array([x[1] for x in out], pa.binary()),
                     pa.array([x[2] for x in out], pa.binary())], ["chunk", "once", "again"])
            gathered.clear()

        for batch in batches:
            for values in values_of(batch):
                if len(values):
                    gathered.extend(cells(values, width))
                    held += len(values)
                if held > 8_000_000:
                    yield from flush()
                    held = 0
        if gathered:
            yield from flush()

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(CHUNK, bool), np.zeros(CHUNK, bool)
        for part in parts:
            for once, twice in zip(part["once"], part["again"], strict=True):
                own = unpack(once.as_py())
                again[own[seen[own]]] = True
                seen[own] = True
                again[unpack(twice.as_py())] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(again).tobytes()])],
            ["chunk", "bits"])

    merged = (rows.mapInArrow(sketch, "chunk int, once binary, again binary")
              .groupBy("chunk").applyInArrow(merge, "chunk int, bits binary"))
    bits = np.zeros(ROWS * width // 8, np.uint8)
    for chunk, part in merged.toLocalIterator(prefetchPartitions=False):
        bits[chunk * (CHUNK // 8):(chunk + 1) * (CHUNK // 8)] = np.frombuffer(part, np.uint8)
    return bits.tobytes()  # a worker loads bytes with a single copy, an array with two


def maybe_repeated(values: np.ndarray, shared: bytes, width: int) -> np.ndarray:
    """False only for values that occur once in the table that the sketch was built over."""
    bits = np.frombuffer(shared, np.uint8)
    found = np.ones(len(values), bool)
    for own in cells(values, width):
        found &= (bits[own >> np.uint32(3)] >> (7 - (own & np.uint32(7))).astype(np.uint8) & 1) > 0
    return found
