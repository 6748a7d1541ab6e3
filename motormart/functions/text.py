"""Column expressions for cleaning, formatting and matching text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim removes only plain spaces by default, and is slower than a regex when given all whitespace characters.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_extract(
        text, rf"(?s)\A{_WHITESPACE_PATTERN}*+(.*[^{_WHITESPACE_PATTERN}])", 1
    )


def trimmed_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches a regular expression, otherwise an empty string.

    Parsers built on this reference their input only once, so Spark does not evaluate it twice.
    """
    return F.regexp_extract(
        text, rf"\A{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z", 1
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, or is empty or ``NaN`` after trimming. Never returns null."""
    return F.coalesce(
        is_full_match(text, f"{_WHITESPACE_PATTERN}*+(?:NaN)?{_WHITESPACE_PATTERN}*+"),
        F.lit(True),
    )


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the whole text matches a regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def latin1_only(text: Column | str) -> Column:
    """Remove characters outside Latin-1, which an encoder would replace with ``?``."""
    return F.regexp_replace(text, r"[^\x00-\xFF]", "")


def matches_key_pattern(key: Column | str, pattern: Column | str) -> Column:
    """Check whether a dot-separated series key matches a pattern whose empty segments are wildcards.

    Both must have the same number of segments. Returns false if either is null.
    """
    segment_matches = F.zip_with(
        F.split(key, r"\."),
        F.split(pattern, r"\."),
        lambda segment, expected: segment.isNotNull()
        & expected.isin(F.lit(""), segment),
    )
    return F.coalesce(
        F.forall(segment_matches, lambda is_match: is_match), F.lit(False)
    )
