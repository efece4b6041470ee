"""Texts inside Spark tasks: byte buffers, words and rolling hashes, vectorised over many rows.

Words are runs of bytes other than space and the control characters 9 to 13, so
they do not depend on a locale. Nulls read as empty texts. Every function works
on slices of whole texts of a few MB, which bounds the memory of a task by its
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 21


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; one more entry ends the last row."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data if data is not None else b"", dtype=np.uint8), bounds


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, row after the last, bytes and bounds of consecutive groups of whole texts."""
    if not len(column):
        return
    data, bounds = buffers(column)
    start, rows = 0, len(bounds) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        own = bounds[start : stop + 1]
        yield start, stop, data[own[0] : own[-1]], own - own[0]
        start = stop


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; no word crosses from one text into the next."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    ink = ~SPACES[data]
    before, after = np.zeros_like(ink), np.zeros_like(ink)
    before[1:], after[:-1] = ink[:-1], ink[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(ink & ~before)
    ends = np.flatnonzero(ink & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any stretch of a sequence from running sums, with an odd multiplier."""

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)
        self.bytes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE))

    def sums(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) >= len(self.up):
            size = len(codes) + (len(codes) >> 2) + 2
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)])
                for b in (self.BASE, self.INVERSE)
            )
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=total[1:])
        return total

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` up to ``ends``."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.of(self.sums(self.bytes[data]), starts, ends)

    def windows(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` codes, by start."""
        if len(codes) < width:
            return np.zeros(0, dtype=np.uint64)
        sums = self.sums(codes)
        n = len(codes) - width + 1
        return mix((sums[width:] - sums[:n]) * self.down[:n])


def lowest(codes: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` codes, where its lowest code stands (the first of equals).

    Equal stretches choose the same place, wherever they occur.
    """
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    place = np.uint64((1 << 28) - 1)
    ranked = (codes & ~place) | np.arange(len(codes), dtype=np.uint64)
    blocks = np.full(-(-len(codes) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(codes)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & place).astype(np.int64)


def lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    """A list column from values ordered by row."""
    ends = np.searchsorted(rows, np.arange(n_rows + 1), "left").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def batch(schema: str, *columns) -> pa.RecordBatch:
    """A record batch with the column names of a Spark schema string such as ``"a long, b int"``."""
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
