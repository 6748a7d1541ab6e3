"""Shared DuckDB SQL expressions for parsing raw text.

The ``_sql`` modules are minimal reference implementations of each rule. They share no code or constants
with the Spark jobs, so a bug in either implementation shows up as a result mismatch.
"""

from __future__ import annotations

IN_CALENDAR_RANGE = "BETWEEN DATE '1990-01-01' AND DATE '2039-12-31'"
IN_CLOSED_MONTHS = "BETWEEN DATE '2023-01-01' AND DATE '2025-09-30'"
EVERY_CLOSED_MONTH = "unnest(generate_series(DATE '2023-01-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE"
EVERY_CALENDAR_DAY = "unnest(generate_series(DATE '1990-01-01', DATE '2039-12-31', INTERVAL 1 DAY))::DATE"
# SQL list literal, in calendar order.
ITALIAN_MONTH_NAMES = """['gennaio', 'febbraio', 'marzo', 'aprile', 'maggio', 'giugno',
    'luglio', 'agosto', 'settembre', 'ottobre', 'novembre', 'dicembre']"""


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether the text is null, empty or NaN."""
    return f"({text} IS NULL OR {trimmed(text)} IN ('', 'NaN'))"


def number(text: str) -> str:
    """Return SQL that parses the text as a finite number, or null if invalid."""
    value = f"try_cast({trimmed(text)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def is_loadable(text: str) -> str:
    """Return SQL that checks whether the text is blank or a finite number."""
    return f"({is_blank(text)} OR {number(text)} IS NOT NULL)"


def parse_period_start(text: str, *grains: str) -> str:
    """Return SQL for a period's start date, or null if it matches none of ``grains`` (all by default)."""
    label = trimmed(text)
    formats = {
        "year": ("[0-9]{4}", f"{label} || '-01-01'"),
        "quarter": (
            "[0-9]{4}-?[Qq][1-4]",
            f"{label}[:4] || ['-01-01', '-04-01', '-07-01', '-10-01'][try_cast({label}[-1] AS INT)]",
        ),
        "month": ("[0-9]{4}-M?[0-9]{2}", f"replace({label}, 'M', '') || '-01'"),
        "day": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", label),
    }
    when_clauses = " ".join(
        f"WHEN regexp_full_match({label}, '{formats[grain][0]}') THEN {formats[grain][1]}"
        for grain in grains or formats
    )
    return (
        f"try_cast(CASE WHEN {label} LIKE '0000%' THEN NULL {when_clauses} END AS DATE)"
    )


def date_key(date_expr: str) -> str:
    """Return SQL that converts a date to a yyyyMMdd integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def month_key(date_expr: str) -> str:
    """Return SQL that converts a date to a yyyyMM integer key."""
    return f"strftime({date_expr}, '%Y%m')::INT"


def date_from_key(key: str) -> str:
    """Return SQL that parses a yyyyMMdd key as a date, or null if invalid."""
    digits = f"{key}::VARCHAR"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{8}}') THEN try_strptime({digits}, '%Y%m%d')::DATE END"


def month_number(text: str) -> str:
    """Return SQL that maps an Italian month name to its number, or null if unrecognized."""
    return f"list_position({ITALIAN_MONTH_NAMES}, lower({trimmed(text)}))"
