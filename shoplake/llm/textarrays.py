"""Texts of an Arrow batch as flat byte arrays: word and line spans with 64-bit hashes, without a Python loop per text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Texts of one numpy pass together hold at most this many bytes (a longer text passes alone),
# so that a task's memory follows the longest text and not the batch.
PASS_BYTES = 2 << 20
PASS_ROWS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches small enough for an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PASS_ROWS))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PASS_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= PASS_BYTES + 1:
            _powers[base] = table
    return table[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums over 64-bit values from which ``run_hashes`` takes the hash of any run of them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the run of ``length`` values from each start; equal runs have equal hashes."""
    return (sums[starts + length] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts]


@dataclass
class Texts:
    """Some rows' texts: UTF-8 bytes end to end, with the offset at which each row begins (and the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Row number, from 0 within these texts, of each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Prefix sums from which ``span_hashes`` takes the hash of any span."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(self.data)), out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span's bytes; equal bytes give equal hashes wherever they stand."""
        inverse = _power_table(_BASE_INVERSE, len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def window_hashes(self, size: int) -> np.ndarray:
        """What ``span_hashes`` gives for every span of ``size`` bytes, of which there must be one."""
        sums = self.hashes()
        found = sums[size:] - sums[:-size]
        found *= _power_table(_BASE_INVERSE, len(found))
        found += np.uint64(size)
        return mix(found)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes other than space and \\t \\n \\v \\f \\r, in order."""
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line; a text has one line more than it has line feeds."""
        feeds = np.flatnonzero(self.data == 10)
        return np.sort(np.concatenate([self.offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, self.offsets[1:]]))

    def counted(self, wanted: np.ndarray) -> np.ndarray:
        """Prefix counts of the bytes for which ``wanted`` (a table of 256 booleans) is true."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(wanted[self.data], out=sums[1:])
        return sums


def passes(column: pa.Array | pa.ChunkedArray, most: int = PASS_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of at most ``most`` bytes and PASS_ROWS rows; NULL counts as an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + PASS_ROWS, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
