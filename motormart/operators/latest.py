"""Identify the latest period of a fact table, per series or across the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_date_key(series_cols: Sequence[str]) -> Column:
    """Return the maximum date key in each row's series.

    A fact table has at most one row per series and day, so the calendar bounds the window partition size.
    """
    return F.expr(f"max(date_key) OVER (PARTITION BY {', '.join(series_cols)})")


def is_latest_in_series(series_cols: Sequence[str]) -> Column:
    """Return a predicate matching the latest row of each series, even if it is stale or its value is null."""
    return F.col("date_key") == latest_date_key(series_cols)


def in_latest_month(fact_df: DataFrame) -> Column:
    """Return a predicate matching rows in the table's latest month. Requires a second scan of ``fact_df``."""
    return (
        F.expr("date_key DIV 100")
        == fact_df.selectExpr("max(date_key) DIV 100").scalar()
    )
