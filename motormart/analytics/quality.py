"""Data quality checks for the indicator fact table: gaps, freshness, outliers and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.analytics.values import (
    SERIES_WINDOW,
    get_dated_values,
    get_finite_values,
)
from motormart.functions.dates import index_to_month_key
from motormart.functions.numbers import is_finite
from motormart.operators.frames import summarize
from motormart.schemas import OBSERVATION_COLUMNS, SERIES_KEY

MONTHLY_FEEDS = ("commodity", "price", "rolling", "month", "ytd")

# Report indicators are numbered consecutively from 12, ordered by basis and then by measure.
FIRST_EFFECT_NO = 12
EFFECT_BASES = ("rolling", "month", "ytd")
EFFECT_MEASURES = ("revenue_change", "volume_effect", "mix_effect", "price_effect")

# Makes the median absolute deviation (MAD) comparable to a standard deviation (Iglewicz-Hoaglin modified z-score).
_NORMAL_CONSISTENCY = 0.6745


def find_missing_months(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find interior gaps in monthly series, returning one row per range of months without a finite value."""
    return (
        get_dated_values(fact, indicators, f"feed IN {MONTHLY_FEEDS}")
        .selectExpr(
            *SERIES_KEY,
            "month",
            f"month - lag(month) OVER ({SERIES_WINDOW} ORDER BY month) - 1 AS months_missing",
        )
        .where("months_missing > 0")
        .withColumns(
            {
                "first_month": index_to_month_key("month - months_missing"),
                "last_month": index_to_month_key("month - 1"),
            }
        )
        .select(*SERIES_KEY, "first_month", "last_month", "months_missing")
    )


def check_freshness(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count indicators per area and feed that were never loaded or lag behind the same indicator in another area."""
    latest_dates = summarize(
        fact.where("obs_value IS NOT NULL"), ["indicator_id"], "max(date_key) AS newest"
    )
    freshness = indicators.join(latest_dates, "indicator_id", "left")
    latest_across_areas = summarize(
        freshness, ["indicator_no"], "max(newest) AS newest_anywhere"
    )
    return summarize(
        freshness.join(latest_across_areas, "indicator_no"),
        ["area", "feed"],
        "count(*) AS indicator_count",
        "count_if(newest IS NULL) AS never_loaded",
        "count_if(newest < newest_anywhere) AS behind",
        "min(newest) AS oldest_date_key",
        "max(newest) AS newest_date_key",
    )


def with_robust_score(values: DataFrame) -> DataFrame:
    """Add the exact ``series_median``, MAD (``deviation``) and modified z-score (``score``, null if the MAD is 0)."""
    return (
        values.selectExpr(
            "*",
            f"median(obs_value) OVER ({SERIES_WINDOW}) AS series_median",
            f"count(*) OVER ({SERIES_WINDOW}) AS series_length",
        )
        .selectExpr(
            "*",
            f"median(abs(obs_value - series_median)) OVER ({SERIES_WINDOW}) AS deviation",
        )
        .selectExpr(
            "*",
            f"try_divide({_NORMAL_CONSISTENCY}D * (obs_value - series_median), deviation) AS score",
        )
    )


def find_outliers(
    fact: DataFrame, threshold: float = 3.5, min_length: int = 8
) -> DataFrame:
    """Find outliers in each series by modified z-score, such as a fraction entered as a percentage."""
    return (
        with_robust_score(fact.where(is_finite("obs_value")))
        .where(f"series_length >= {min_length} AND abs(score) > {threshold}")
        .select("value_id", *OBSERVATION_COLUMNS, "series_median", "deviation", "score")
    )


def find_unreconciled_effects(
    fact: DataFrame, indicators: DataFrame, tolerance: float = 0.00025
) -> DataFrame:
    """Find report months where the volume, mix and price effects do not sum to the revenue change.

    The default tolerance allows for the report rounding to four decimal places.
    """
    num_measures = len(EFFECT_MEASURES)
    last_no = FIRST_EFFECT_NO + num_measures * len(EFFECT_BASES) - 1
    effects = get_finite_values(
        fact, indicators, f"indicator_no BETWEEN {FIRST_EFFECT_NO} AND {last_no}"
    ).selectExpr(
        "*",
        f"get(array{EFFECT_BASES}, INT((indicator_no - {FIRST_EFFECT_NO}) DIV {num_measures})) AS basis",
        f"(indicator_no - {FIRST_EFFECT_NO}) % {num_measures} AS measure",
    )
    pivot_exprs = (
        f"max(obs_value) FILTER (WHERE measure = {i}) AS {name}"
        for i, name in enumerate(EFFECT_MEASURES)
    )
    return (
        summarize(effects, ["area", "basis", "vehicle_type", "date_key"], *pivot_exprs)
        .selectExpr(
            "*",
            "revenue_change - (volume_effect + mix_effect + price_effect) AS residual",
        )
        .where(f"abs(residual) > {tolerance}")
    )
