"""Queries on the long-format feeds: statistical series, rates and commodity prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motormart.feeds import commodities, series
from motormart.periods import RunPeriods
from motormart.queries.settings import RUN_PERIODS, create_store, quarantine_rejects
from motormart.sources.inputs import Inputs


def _read_lines_and_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs["series_observations"], inputs["indicators"]


def slice_series_by_key(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1)
) -> DataFrame:
    """Publish the rows matching each configured series key, partitioned by indicator number."""
    matched_df = series.slice_series(
        *_read_lines_and_indicators(spark, data_dir), start
    )
    return create_store(spark, "slices").publish_table(
        "series_slices", matched_df, split_by=["indicator_no"]
    )


def normalize_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize yearly, quarterly and monthly series, keeping the last row per key and quarantining invalid rows."""
    return quarantine_rejects(
        series.normalize_macro(*_read_lines_and_indicators(spark, data_dir))
    )


def normalize_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize central-bank rate changes by day, quarantining mislabelled batches and invalid rows."""
    return quarantine_rejects(
        series.normalize_rates(*_read_lines_and_indicators(spark, data_dir))
    )


def normalize_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize monthly USD prices, rounding to cents and quarantining unmapped codes and invalid periods."""
    inputs = Inputs(spark, data_dir)
    return quarantine_rejects(
        commodities.normalize_prices(inputs["commodity_prices"], inputs["indicators"])
    )


def scan_commodity_panel(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Filter the raw panel to monthly USD rows for the configured commodity codes and years."""
    inputs = Inputs(spark, data_dir)
    year_range = (commodities.FIRST_PANEL_YEAR, periods.report_month.year)
    return commodities.slice_panel(
        inputs["commodity_prices"], inputs["indicators"], year_range
    )


def commodity_availability(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Summarize which configured commodities are available in the monthly USD panel."""
    inputs = Inputs(spark, data_dir)
    year_range = (commodities.FIRST_PANEL_YEAR, periods.report_month.year)
    return commodities.summarize_availability(
        inputs["commodity_prices"], inputs["indicators"], year_range
    )


def period_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's year, quarter, month or day label to a date key and calendar attributes."""
    return series.describe_periods(Inputs(spark, data_dir)["series_observations"])


def series_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rejected series rows with their rejection reasons."""
    rejected_df = series.find_rejected_lines(
        *_read_lines_and_indicators(spark, data_dir)
    )
    return create_store(spark, "quarantine").publish_table(
        "rejected_lines", rejected_df
    )


def ambiguous_series_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods for which a wildcard request returned conflicting values in one batch."""
    return series.find_ambiguous_periods(*_read_lines_and_indicators(spark, data_dir))


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each macro observation, including those an upsert would overwrite."""
    return series.build_revision_history(*_read_lines_and_indicators(spark, data_dir))
