"""Strict numeric parsing and arithmetic helpers shared across jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from motormart.functions.text import as_column, trimmed_match

# A plain cast would also accept "2.0d", hexadecimal floats and "Infinity".
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite; null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and yields NaN for the rest, so an expensive ``value``
    is evaluated only once.
    """
    return F.nanvl(as_column(value) % math.inf, F.lit(None))


def to_number(text: Column | str) -> Column:
    """Parse trimmed text in decimal or scientific notation as a double; null if invalid or not finite."""
    return finite_or_null(trimmed_match(text, _NUMBER_PATTERN).try_cast("double"))


def to_cents(value: Column | str) -> Column:
    """Round half to even at two decimal places, using binary floating-point arithmetic.

    ``bround`` uses the decimal representation and rounds 1.015 to 1.02, whereas the stored history has 1.01.
    """
    return finite_or_null(F.rint(as_column(value) * 100) / 100)


def has_multiple_values(value: str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a computed variance."""
    return F.min(value) < F.max(value)


def stable_mean(value: str) -> Column:
    """Compute a group's mean, avoiding summation error when all values are equal."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def safe_corr(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation; null if either column is constant, where ``corr`` would raise."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
