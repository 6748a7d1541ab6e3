"""Assign rows to contiguous ranges of a 64-bit key."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RANGE_START = -(1 << 63)


def find_range_start(key: Column, range_starts: Collection[int]) -> Column:
    """Find the largest range start <= ``key`` by binary search, defaulting to ``MIN_RANGE_START``."""
    sorted_starts = sorted({MIN_RANGE_START, *range_starts})
    bounds = F.expr(f"array({', '.join(f'{start}L' for start in sorted_starts)})")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(F.get(bounds, index + stride) <= key, index + stride).otherwise(
            index
        )

    strides = F.lit(
        [1 << power for power in reversed(range(len(sorted_starts).bit_length()))]
    )
    return bounds[F.aggregate(strides, F.lit(0), advance)]
