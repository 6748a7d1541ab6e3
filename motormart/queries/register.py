"""Queries on the vehicle register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motormart.operators.latest import in_latest_month, is_latest_in_series
from motormart.periods import RunPeriods
from motormart.queries.settings import RUN_PERIODS, create_store
from motormart.register import audits, counts, reports
from motormart.register.counts import BRANCHES, Register
from motormart.schemas import REJECTED_COUNTS, SEGMENT_KEY
from motormart.sources.inputs import Inputs
from motormart.storage.scratch import materialize


def _read_register(spark: SparkSession, data_dir: str, *branches: str) -> Register:
    return Register.read(Inputs(spark, data_dir), branches or BRANCHES)


def registration_counts(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Count new vehicles per branch (heavy or light), day, market and fuel in the closed months."""
    return counts.compute_labelled_counts(_read_register(spark, data_dir), periods)


def encode_registration_counts(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Return load-ready daily counts by warehouse category, quarantining unmapped counts."""
    encoded_df = materialize(
        counts.compute_encoded_counts(_read_register(spark, data_dir), periods)
    )
    create_store(spark, "quarantine").publish(
        {REJECTED_COUNTS: counts.get_rejected_counts(encoded_df)}
    )
    return counts.get_loadable_counts(encoded_df)


def flag_latest_registrations(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Recompute daily counts and flag both the latest month overall and each segment's latest day."""
    counts_df = materialize(
        counts.get_loadable_counts(
            counts.compute_encoded_counts(_read_register(spark, data_dir), periods)
        )
    )
    return counts_df.withColumns(
        {
            "in_latest_month": in_latest_month(counts_df),
            "on_latest_day": is_latest_in_series(SEGMENT_KEY),
        }
    )


def monthly_car_totals(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Count new cars in each month of the year as a control total for a refresh."""
    return reports.compute_car_totals(_read_register(spark, data_dir), periods)


def registration_trends(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Compute monthly, year-to-date and rolling 12-month totals per market, with year-over-year growth."""
    return reports.compute_market_trends(_read_register(spark, data_dir), periods)


def fuel_mix_shares(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Compute each fuel's monthly share and rank within its market, along with its prior-year share."""
    return reports.compute_fuel_mix(_read_register(spark, data_dir), periods)


def registration_rollup(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Roll up registrations by month, quarter and year, with subtotals over markets and fuels."""
    return reports.compute_rollup(_read_register(spark, data_dir), periods)


def top_approvals(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Return the ten best-selling light vehicle types per month and market."""
    return reports.best_sellers(_read_register(spark, data_dir, "light"), periods)


def registration_exclusion_funnel(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Summarize register entries by outcome: counted, restored, or the reason for exclusion."""
    return audits.build_exclusion_funnel(_read_register(spark, data_dir), periods)


def repeated_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates registered as new more than once; these duplicates inflate the published counts."""
    return audits.find_duplicate_plates(_read_register(spark, data_dir).entries)


def registration_count_drift(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Find differences between the registration fact table and recomputed counts, including stale keys."""
    inputs = Inputs(spark, data_dir)
    recomputed_df = counts.get_loadable_counts(
        counts.compute_encoded_counts(Register.read(inputs), periods)
    )
    return audits.find_count_drift(recomputed_df, inputs["stored_counts"], periods)


def registration_vintages(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Track how late-arriving entries increase monthly light vehicle totals, to size the refresh lookback window."""
    return audits.compute_vintages(_read_register(spark, data_dir, "light"), periods)


def fuel_basis_shift(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Measure the break in the light vehicle series between classifying by fuel type and by powertrain."""
    return audits.compute_fuel_basis_shift(
        _read_register(spark, data_dir, "light"), periods
    )


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct plate count among new registrations per month and year."""
    return audits.estimate_distinct_plates(_read_register(spark, data_dir).entries)


def approx_load_delay_quantiles(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Estimate quantiles of the register's load delay in days, to decide when a month can be closed."""
    return audits.compute_load_delays(_read_register(spark, data_dir).entries, periods)
