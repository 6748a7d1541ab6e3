"""The result type, validation rules and reject handling shared by all feed normalizers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.functions.dates import CALENDAR_END, CALENDAR_START, date_key
from motormart.functions.numbers import to_number
from motormart.functions.text import is_blank, trimmed
from motormart.operators.frames import union_by_name, with_computed_columns
from motormart.schemas import OBSERVATION_COLUMNS

# Marker that statistical offices use for an unavailable value.
NOT_AVAILABLE = ".."

PERIOD_REJECT_REASON_SQL = f"""CASE WHEN first_day IS NULL THEN 'bad_period'
    WHEN first_day NOT BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}' THEN 'outside_calendar' END"""


class NormalizedFeed(NamedTuple):
    """A feed's ``observations`` (one per indicator, date and vehicle type) and its ``rejects``."""

    observations: DataFrame
    rejects: DataFrame


def union_feeds(feeds: Sequence[NormalizedFeed]) -> NormalizedFeed:
    """Union feeds, adding each feed's index as ``feed_rank`` so later feeds can take precedence on duplicate keys."""
    ranked_observations = (
        feed.observations.selectExpr(*OBSERVATION_COLUMNS, f"{rank} AS feed_rank")
        for rank, feed in enumerate(feeds)
    )
    return NormalizedFeed(
        union_by_name(ranked_observations),
        union_by_name(feed.rejects for feed in feeds),
    )


def is_not_available(column_name: str) -> Column:
    """Check whether the trimmed value equals the ``NOT_AVAILABLE`` marker. The result is never null."""
    return F.contains(column_name, F.lit(NOT_AVAILABLE)) & trimmed(
        column_name
    ).eqNullSafe(NOT_AVAILABLE)


def parse_and_validate(
    df: DataFrame, first_day: Column, value_column: str
) -> DataFrame:
    """Parse each row's period and value once, adding ``first_day``, ``date_key``, ``number`` and ``reason``.

    ``reason`` is null for valid rows; otherwise it is ``period_problem``, falling back to ``value_problem``.
    Blank values are valid and load as null. Any other non-numeric text is rejected, so that a typo
    cannot overwrite a stored value with null.
    """
    parsed = with_computed_columns(
        df, first_day=first_day, number=to_number(value_column)
    )
    value_reject_reason = (
        F.when(F.expr("number IS NOT NULL") | is_blank(value_column), None)
        .when(is_not_available(value_column), "not_available")
        .otherwise("bad_value")
    )
    return parsed.withColumns(
        {
            "date_key": date_key("first_day"),
            "period_problem": F.expr(PERIOD_REJECT_REASON_SQL),
            "value_problem": value_reject_reason,
        }
    ).selectExpr("*", "coalesce(period_problem, value_problem) AS reason")


def to_rejects(
    df: DataFrame, feed_sql: str, evidence_columns: Sequence[str]
) -> DataFrame:
    """Project rows with a reject ``reason`` onto the quarantine table schema shared by all feeds.

    ``feed_sql`` is a SQL expression for the feed name. ``evidence_columns`` identify the source record and hold
    its raw values; they are serialized as JSON.
    """
    return df.where("reason IS NOT NULL").selectExpr(
        f"{feed_sql} AS feed",
        "area",
        "indicator_id",
        "reason",
        f"to_json(struct({', '.join(evidence_columns)})) AS evidence",
    )
