"""Whole texts of an Arrow batch as byte arrays, for vectorised work in tasks.

A batch is cut at row boundaries into slices of about ``SLICE_BYTES`` of text,
so memory follows the slice and not the number of rows; a longer text forms a
slice of its own.  Positions are byte offsets into the slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class TextSlice:
    """Some rows of a batch: their columns, UTF-8 bytes and ``len(rows) + 1`` bounds."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def texts(self) -> list[bytes]:
        raw, b = self.data.tobytes(), self.bounds.tolist()
        return [raw[i:j] for i, j in zip(b, b[1:])]


@dataclass
class Words:
    """Words of a slice: byte span, row, and ``first[row]`` as each row's first word."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    first: np.ndarray


def cut(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of one batch.  A null text counts as an empty one."""
    col = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = col.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(col) + 1, col.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(col):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield TextSlice(batch.slice(at, to - at), raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def map_slices(df: DataFrame, work: Callable[[TextSlice], pa.RecordBatch | None], schema: str,
               column: str = "text") -> DataFrame:
    """Apply ``work`` to every slice of ``df``; its batches have the columns of ``schema``."""

    def run(batches):
        for batch in batches:
            for part in cut(batch, column):
                out = work(part)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def find_words(part: TextSlice, separator: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes that are no separators; rows never share a word."""
    inside = ~separator[part.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = part.bounds[:-1][part.bounds[:-1] < len(inside)]
    starts[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    start = np.flatnonzero(starts)
    first = np.searchsorted(start, part.bounds)
    return Words(start, np.flatnonzero(ends) + 1, np.repeat(np.arange(len(first) - 1), np.diff(first)), first)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def name_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name of the ordered pair (a, b), the same wherever the pair occurs."""
    return scramble(a * np.uint64(0xA0761D6478BD642F) + scramble(b + np.uint64(0x8EBC6AF09C88C6E3)))


def name_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit name of every word, equal for equal bytes in any slice."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=total[1:])
    return scramble((total[words.stop] - total[words.start]) * inverse[words.start])
