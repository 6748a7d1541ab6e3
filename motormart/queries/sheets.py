"""Queries on parsed spreadsheets: the monthly report, the freight workbook and the crosstabs.

Each normalization query reads all files in its feed and quarantines rejected cells.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motormart.feeds import crosstabs, reports
from motormart.feeds.freight import freight_cells
from motormart.feeds.screening import NormalizedFeed
from motormart.feeds.sheets import Layout, filter_latest_files, normalize_sheets
from motormart.periods import RunPeriods
from motormart.queries.settings import (
    RUN_PERIODS,
    RUN_DAY,
    create_store,
    quarantine_rejects,
)
from motormart.schemas import OBSERVATION_COLUMNS, REJECTED_OBSERVATIONS
from motormart.sources.inputs import Inputs
from motormart.storage.store import WriteSpec

# Sentinel quarter label for full-year observations.
FULL_YEAR_LABEL = "0"


def _read_and_normalize(
    spark: SparkSession, data_dir: str, layout: Layout
) -> NormalizedFeed:
    inputs = Inputs(spark, data_dir)
    return normalize_sheets(inputs["sheet_rows"], inputs["indicators"], [layout])


def newest_file_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the most recently modified file for each area and feed."""
    latest_df = filter_latest_files(Inputs(spark, data_dir)["sheet_rows"])
    return latest_df.select(
        "area", "feed", "sheet", "row_idx", "file_name", "modified_at", "cells"
    )


def scan_report_for_period(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Return the rows of the latest report file for the reporting month, omitting areas without one."""
    report_df = Inputs(spark, data_dir)["sheet_rows"].where(
        reports.is_report_for_month(periods.report_month)
    )
    return filter_latest_files(report_df).select(
        "area", "sheet", "row_idx", "file_name", "modified_at", "cells"
    )


def select_monthly_reports(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Return the reporting periods and report file, if any, for each area and monthly run in the year to date."""
    inputs = Inputs(spark, data_dir)
    run_dates = [
        date(periods.run_date.year, month, RUN_DAY)
        for month in range(1, periods.run_date.month + 1)
    ]
    return reports.select_reports(inputs["sheet_rows"], inputs["indicators"], run_dates)


def check_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has all seven sheets, with headers and labels where the loader expects them."""
    return reports.check_layout(Inputs(spark, data_dir)["sheet_rows"])


def normalize_freight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the freight sheets into one weekly series per route."""
    return quarantine_rejects(_read_and_normalize(spark, data_dir, freight_cells))


def normalize_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract car and truck price changes from every report, dated one month before the report."""
    return quarantine_rejects(_read_and_normalize(spark, data_dir, reports.price_cells))


def normalize_rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the rolling sheets of every report, inferring the year of each month column."""
    return quarantine_rejects(
        _read_and_normalize(spark, data_dir, reports.build_effect_layout("rolling"))
    )


def normalize_ytd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report's single-month and year-to-date sheets into monthly observations for its year."""
    return quarantine_rejects(
        _read_and_normalize(
            spark, data_dir, reports.build_effect_layout("month", "ytd")
        )
    )


def normalize_quarterly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract GDP and GDP growth from the quarterly crosstabs, keyed on each quarter's last month."""
    return quarantine_rejects(
        _read_and_normalize(
            spark, data_dir, crosstabs.build_crosstab_layout("gdp", "growth")
        )
    )


def normalize_monthly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unemployment from its crosstab by filtering on two label columns."""
    return quarantine_rejects(
        _read_and_normalize(spark, data_dir, crosstabs.build_crosstab_layout("jobless"))
    )


def normalize_monthly_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract business confidence from sheets that already have one row per month."""
    return quarantine_rejects(
        _read_and_normalize(spark, data_dir, crosstabs.confidence_cells)
    )


def normalize_yearly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract yearly inflation from its crosstab, keyed on 1 January."""
    observations_df = quarantine_rejects(
        _read_and_normalize(spark, data_dir, crosstabs.build_crosstab_layout("prices"))
    )
    return observations_df.selectExpr("*", f"'{FULL_YEAR_LABEL}' AS quarter_label")


def normalize_multi_series_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract energy goods and motor fuel from the energy crosstabs and write one partition per series label.

    Labels are free text, so the corresponding indicator number is used as the partition key.
    """
    feed = _read_and_normalize(
        spark, data_dir, crosstabs.build_crosstab_layout("energy")
    )
    labelled_df = feed.observations.select(
        *OBSERVATION_COLUMNS, "label", "indicator_no"
    )
    store = create_store(spark, "energy")
    store.publish(
        {
            "energy_series": WriteSpec(labelled_df, split_by=["indicator_no"]),
            REJECTED_OBSERVATIONS: feed.rejects,
        }
    )
    return store.read("energy_series").select(*OBSERVATION_COLUMNS)


def reconcile_crosstab_with_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare macro observations from the crosstabs with those from the long-format series."""
    inputs = Inputs(spark, data_dir)
    return crosstabs.compare_with_series(
        inputs["sheet_rows"], inputs["series_observations"], inputs["indicators"]
    )
