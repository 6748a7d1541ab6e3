"""Normalize commodity prices from the panel dataset and from manually downloaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.feeds.screening import (
    PERIOD_REJECT_REASON_SQL,
    NormalizedFeed,
    to_rejects,
    parse_and_validate,
)
from motormart.feeds.series import to_observations, deduplicate_lines
from motormart.functions.dates import date_key, period_start
from motormart.functions.numbers import to_cents
from motormart.operators.frames import (
    conform_to_schema,
    greatest_per_key,
    build_bloom_filter,
    summarize,
    with_computed_columns,
)
from motormart.operators.merge import find_new_rows
from motormart.schemas import OBSERVATIONS
from motormart.sources.csv_files import read_csv_files
from motormart.storage.scratch import materialize

# The first year for which the panel is requested.
FIRST_PANEL_YEAR = 2000

_MONTHLY_USD_FILTER = "freq = 'M' AND unit_measure = 'USD'"
_COMMODITY_KEY = ["area", "commodity"]
_CSV_COLUMNS = {
    "indicator.id": "commodity",
    "time_period": "time_period",
    "obs_value": "obs_value",
}


def _get_commodity_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.where("feed = 'commodity'").selectExpr(
        "indicator_id", "area", "series_key AS commodity"
    )


def get_monthly_usd_lines(prices: DataFrame) -> DataFrame:
    """Return monthly USD rows with a ``date_key``, and a reject ``reason`` for invalid or out-of-range periods."""
    parsed = with_computed_columns(
        prices.where(_MONTHLY_USD_FILTER),
        first_day=period_start("time_period", ["month"]),
    )
    return parsed.withColumns(
        {"date_key": date_key("first_day"), "reason": F.expr(PERIOD_REJECT_REASON_SQL)}
    )


def normalize_prices(
    prices: DataFrame, indicators: DataFrame, years: tuple[int, int] | None = None
) -> NormalizedFeed:
    """Convert monthly USD prices to observations in whole cents, keeping the latest line per key.

    ``years`` optionally restricts the observations to an inclusive year range.
    """
    lines = get_monthly_usd_lines(prices)
    if years:
        lines = lines.where(
            f"reason IS NOT NULL OR year(first_day) BETWEEN {years[0]} AND {years[1]}"
        )
    commodity_indicators = _get_commodity_indicators(indicators)
    valid_lines = lines.where("reason IS NULL").withColumn(
        "number", to_cents("obs_value")
    )
    latest_lines = deduplicate_lines(valid_lines, [*_COMMODITY_KEY, "date_key"]).join(
        commodity_indicators, _COMMODITY_KEY
    )
    commodity_keys = (
        prices.where(_MONTHLY_USD_FILTER).select(*_COMMODITY_KEY).distinct()
    )
    reject_candidates = lines.where(
        F.expr("reason IS NOT NULL")
        | build_bloom_filter(
            find_new_rows(commodity_keys, commodity_indicators, _COMMODITY_KEY)
        )
    )
    validated = reject_candidates.join(
        commodity_indicators, _COMMODITY_KEY, "left"
    ).withColumn("reason", F.expr("IF(indicator_id IS NULL, 'unmapped', reason)"))
    return NormalizedFeed(
        to_observations(latest_lines),
        to_rejects(
            validated,
            "'commodity'",
            ["line_id", "commodity", "time_period", "obs_value"],
        ),
    )


def _filter_panel_years(prices: DataFrame, years: tuple[int, int]) -> DataFrame:
    parsed = with_computed_columns(
        prices.where(_MONTHLY_USD_FILTER), first_day=period_start("time_period")
    )
    return parsed.where(f"year(first_day) BETWEEN {years[0]} AND {years[1]}")


def slice_panel(
    prices: DataFrame, indicators: DataFrame, years: tuple[int, int]
) -> DataFrame:
    """Return the distinct raw monthly USD rows in a year range for commodities mapped to an indicator."""
    lines = _filter_panel_years(prices, years).select(
        "line_id", "fetched_at", *_COMMODITY_KEY, "time_period", "obs_value"
    )
    return (
        lines.distinct()
        .join(_get_commodity_indicators(indicators), _COMMODITY_KEY, "left_semi")
        .select(*lines.columns)
    )


def summarize_availability(
    prices: DataFrame, indicators: DataFrame, years: tuple[int, int]
) -> DataFrame:
    """Return the period count and date range of each mapped commodity's monthly USD prices within ``years``."""
    availability = summarize(
        _filter_panel_years(prices, years),
        _COMMODITY_KEY,
        "count(DISTINCT first_day) AS periods",
        date_key(F.min("first_day")).alias("first_date_key"),
        date_key(F.max("first_day")).alias("last_date_key"),
    )
    return availability.join(
        _get_commodity_indicators(indicators), _COMMODITY_KEY, "left_semi"
    )


def read_price_files(
    landed: DataFrame, indicators: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse manually downloaded price files into typed rows with indicator ids, plus record and file rejects."""
    parsed = read_csv_files(
        landed, "commodity_csv", _CSV_COLUMNS, tidy_header=True, required=True
    )
    records = materialize(
        parsed.select("file_id", "record_no", "area", "problem", *_CSV_COLUMNS.values())
    )
    validated = (
        parse_and_validate(records, period_start("time_period", ["month"]), "obs_value")
        .join(_get_commodity_indicators(indicators), _COMMODITY_KEY, "left")
        .withColumn(
            "reason",
            F.expr("coalesce(problem, IF(indicator_id IS NULL, 'unmapped', reason))"),
        )
    )
    valid_rows = validated.where("reason IS NULL").selectExpr(
        "file_id",
        "record_no",
        "indicator_id",
        "commodity",
        "date_key",
        "number AS obs_value",
    )
    return valid_rows, to_rejects(
        validated, "'commodity_csv'", ["file_id", "record_no", *_CSV_COLUMNS.values()]
    )


def normalize_price_files(landed: DataFrame, indicators: DataFrame) -> NormalizedFeed:
    """Convert price files to observations in whole cents, keeping the latest file's last record per key."""
    valid_rows, rejects = read_price_files(landed, indicators)
    latest_rows = greatest_per_key(
        valid_rows, ["indicator_id", "date_key"], ["file_id", "record_no"]
    )
    return NormalizedFeed(
        conform_to_schema(
            latest_rows.withColumn("obs_value", to_cents("obs_value")), OBSERVATIONS
        ),
        rejects,
    )
