"""Column expressions for period labels, date keys and month names, based on a shared calendar."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from motormart.functions.text import as_column, ascii_lower, trimmed, trimmed_match
from motormart.periods import to_date_key

CALENDAR_START = date(1990, 1, 1)
CALENDAR_END = date(2039, 12, 31)

_YEAR = r"(?!0000)[0-9]{4}"
# Pattern that follows the year for each grain: 2024-03 or 2024-M03, 2024-Q2 or 2024q2, 2024, 2024-03-05.
PERIOD_PATTERNS = {
    "month": r"-M?[0-9]{2}",
    "quarter": r"-?[Qq][1-4]",
    "year": "",
    "day": r"-[0-9]{2}-[0-9]{2}",
}
# Applied in order to convert a period label to an ISO format that Spark casts to the period's start date.
_ISO_REPLACEMENTS = {
    "month": {"M": ""},
    "quarter": {
        "q": "Q",
        "-Q": "Q",
        "Q1": "-01",
        "Q2": "-04",
        "Q3": "-07",
        "Q4": "-10",
    },
}

# The Italian month names, as they appear in report file names and sheet headers.
MONTH_NAMES = (
    "gennaio",
    "febbraio",
    "marzo",
    "aprile",
    "maggio",
    "giugno",
    "luglio",
    "agosto",
    "settembre",
    "ottobre",
    "novembre",
    "dicembre",
)


def period_start(
    text: Column | str, grains: Collection[str] = tuple(PERIOD_PATTERNS)
) -> Column:
    """Parse a trimmed period label to its start date; null unless it is a valid period in one of ``grains``."""
    label = trimmed_match(
        text, f"{_YEAR}(?:{'|'.join(PERIOD_PATTERNS[grain] for grain in grains)})"
    )
    for grain in grains:
        for token, replacement in _ISO_REPLACEMENTS.get(grain, {}).items():
            label = F.replace(label, F.lit(token), F.lit(replacement))
    return label.try_cast("date")


def period_grain(text: Column | str) -> Column:
    """Infer the grain from the trimmed label's format, or return null. Does not check that the period exists."""
    return F.coalesce(
        *(
            F.when(trimmed_match(text, _YEAR + pattern) != "", grain)
            for grain, pattern in PERIOD_PATTERNS.items()
        )
    )


def in_calendar(day: Column | str) -> Column:
    """Check whether the date is within the range of the date dimension."""
    return as_column(day).between(
        date_literal(CALENDAR_START), date_literal(CALENDAR_END)
    )


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of time zone settings."""
    return F.expr(f"DATE '{day}'")


def month_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def parse_compact_date(text: Column | str) -> Column:
    """Parse trimmed yyyyMMdd text as a date; null if invalid."""
    return F.regexp_replace(
        trimmed_match(text, "[0-9]{8}"), "(....)(..)(..)", "$1-$2-$3"
    ).try_cast("date")


def date_key_to_date(key: str) -> Column:
    """Convert the yyyyMMdd integer column ``key`` to a date; null if invalid or outside the calendar.

    An invalid month or day rolls over into another month, so it can be detected
    without parsing a string or raising an error.
    """
    bounded_key = f"IF({key} BETWEEN {to_date_key(CALENDAR_START)} AND {to_date_key(CALENDAR_END)}, {key}, NULL)"
    month = f"INT({key} DIV 100 % 100)"
    day = f"date_add(add_months(make_date(INT({bounded_key} DIV 10000), 1, 1), {month} - 1), {key} % 100 - 1)"
    return F.expr(f"IF(month({day}) = {month}, {day}, NULL)")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, so consecutive months differ by one even across year boundaries."""
    return F.year(day) * 12 + F.month(day) - 1


def index_to_month_key(index_expr: str) -> Column:
    """Convert a month index, given as a SQL expression, to a yyyyMM integer."""
    return F.expr(f"INT(({index_expr}) DIV 12 * 100 + ({index_expr}) % 12 + 1)")


def explode_months(start: date, end: date) -> Column:
    """Generate one row with the first day of each month, from the month of ``start`` through that of ``end``."""
    return F.expr(
        f"explode(sequence(DATE '{start.replace(day=1)}', DATE '{end}', INTERVAL 1 MONTH))"
    )


def quarter_label(day: Column | str) -> Column:
    """Return the date's quarter as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def quarter_last_month(day: Column | str) -> Column:
    """Return the first day of the last month in the date's quarter."""
    return F.add_months(F.trunc(day, "quarter"), 2)


def month_number(name: Column | str) -> Column:
    """Map an Italian month name to 1-12, ignoring case and surrounding whitespace; null if unknown."""
    map_entries = ", ".join(
        f"'{month}', {number}" for number, month in enumerate(MONTH_NAMES, start=1)
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), ascii_lower(trimmed(name)))


def month_name(day: Column | str) -> Column:
    """Return the capitalised Italian name of the date's month."""
    names = ", ".join(f"'{month.capitalize()}'" for month in MONTH_NAMES)
    return F.try_element_at(F.expr(f"array({names})"), F.month(day))
