"""Spark expression helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``; Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add or replace columns from the fields of a struct, without a temporary column whose name could collide."""
    return df.withColumn(names[0], struct).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def positions_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return F.array_remove(
        F.transform(
            values, lambda value, idx: F.when(predicate(value), idx).otherwise(-1)
        ),
        -1,
    )


def total(numbers: Column) -> Column:
    """Sum an array as a double; 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Each pass doubles the stride (Hillis-Steele scan), which is O(n log n); appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, idx: combine(x, F.coalesce(F.get(acc, idx - stride), F.lit(0))),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)
