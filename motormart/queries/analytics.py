"""Queries that analyze the stored indicator fact table and run the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motormart.analytics import (
    clustering,
    dashboard,
    forecasts,
    imputation,
    quality,
    relations,
    seasonal,
    smoothing,
)
from motormart.periods import RunPeriods
from motormart.queries.settings import RUN_PERIODS
from motormart.register.counts import Register
from motormart.register.reports import count_monthly_cars
from motormart.sources.inputs import Inputs


def _read_fact_and_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs["stored_values"], inputs["indicators"]


def latest_indicator_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest, previous and prior-year values for each series."""
    return dashboard.build_kpi_cards(*_read_fact_and_indicators(spark, data_dir))


def monthly_indicator_panel(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Combine each area's macro series of any frequency into one wide monthly table."""
    return dashboard.build_monthly_panel(
        *_read_fact_and_indicators(spark, data_dir), periods
    )


def monthly_average_rate(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Compute day-weighted monthly averages of policy rates."""
    return dashboard.compute_monthly_average_rates(
        *_read_fact_and_indicators(spark, data_dir), periods
    )


def approx_indicator_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's percentile bands across areas for benchmarking."""
    return dashboard.compute_percentile_bands(
        *_read_fact_and_indicators(spark, data_dir)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing months in the monthly series."""
    return quality.find_missing_months(*_read_fact_and_indicators(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are stale or were never loaded, by area."""
    return quality.check_freshness(*_read_fact_and_indicators(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series as candidates for correction."""
    return quality.find_outliers(Inputs(spark, data_dir)["stored_values"])


def reconcile_report_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report months whose volume, mix and price effects do not sum to the revenue change."""
    return quality.find_unreconciled_effects(
        *_read_fact_and_indicators(spark, data_dir)
    )


def cost_price_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate spare-part price changes with each commodity price at lags of up to six months."""
    return relations.compute_lagged_cost_correlation(
        *_read_fact_and_indicators(spark, data_dir)
    )


def car_demand_correlation(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Correlate each series with monthly new car registrations."""
    inputs = Inputs(spark, data_dir)
    return relations.compute_demand_correlation(
        inputs["stored_values"], count_monthly_cars(Register.read(inputs), periods)
    )


def fit_energy_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crude oil pass-through to next month's energy and motor fuel prices for each area."""
    return relations.energy_pass_through(*_read_fact_and_indicators(spark, data_dir))


def smooth_freight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level and one-step-ahead forecast of the weekly freight series."""
    return smoothing.smooth_freight(*_read_fact_and_indicators(spark, data_dir))


def seasonally_adjust_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose unadjusted monthly and quarterly series into trend, seasonal and irregular components."""
    return seasonal.decompose(*_read_fact_and_indicators(spark, data_dir))


def forecast_commodity_prices(
    spark: SparkSession, data_dir: str, last_month: date = date(2025, 5, 1)
) -> DataFrame:
    """Backtest a three-month price forecast for each commodity."""
    return forecasts.backtest_commodities(
        *_read_fact_and_indicators(spark, data_dir), last_month
    )


def forecast_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts of each market's daily light vehicle registrations for Q3 2025."""
    inputs = Inputs(spark, data_dir)
    return forecasts.backtest_registrations(
        inputs["light_registrations"],
        inputs["code_lists"],
        first_day=date(2022, 1, 1),
        cutoff=date(2025, 6, 30),
        last_day=date(2025, 9, 30),
    )


def cluster_commodity_trends(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Group the commodity series of all areas into three clusters by their price trend during ``year``."""
    return clustering.cluster_trends(*_read_fact_and_indicators(spark, data_dir), year)


def impute_unknown_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the drive type of each type approval to impute unknown values and detect miscoded ones."""
    inputs = Inputs(spark, data_dir)
    return imputation.predict_drives(inputs["type_approvals"], inputs["code_lists"])
