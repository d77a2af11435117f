"""A set of 64-bit names as a bitmap of fixed size, to drop most rows before a shuffle.

A name that is in the set is always found.  Others are found by chance, more
often the fuller the bitmap is, so an exact comparison follows everywhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_bitmap(names: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the column ``name`` with 2 ** bits bits.  At most 2 ** (bits - 6) rows reach the driver."""
    unused = 64 - bits
    cells = names.groupBy(F.shiftrightunsigned("name", unused + 6).alias("cell")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(name, {unused}) & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    found = cells.toArrow()
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether each name may be in the set."""
    bit = name >> np.uint64(64 - (len(bitmap).bit_length() - 1) - 6)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
