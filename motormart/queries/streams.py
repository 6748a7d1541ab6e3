"""Queries that run a stream over all available input files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motormart.periods import RunPeriods
from motormart.queries.settings import RUN_PERIODS, create_store, create_warehouse
from motormart.schemas import FACT_INDICATOR, OBSERVATION_COLUMNS
from motormart.sources.inputs import Inputs
from motormart.streaming import (
    commodities,
    deliveries,
    indicators,
    registrations,
    reports,
)


def stream_indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every series delivery into the indicator fact table and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, FACT_INDICATOR)
    indicators.refresh_indicators(inputs, warehouse).awaitTermination()
    return warehouse.read(FACT_INDICATOR.name).select(*FACT_INDICATOR.columns)


def stream_registration_counts(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Stream register entries and return the daily registration counts."""
    store = create_store(spark, "counts")
    registrations.count_registrations(
        Inputs(spark, data_dir), store, periods
    ).awaitTermination()
    return store.read(registrations.DAILY_COUNTS_TABLE)


def stream_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the monthly report workbooks and return their observations."""
    store = create_store(spark, "reports")
    reports.load_report_workbooks(Inputs(spark, data_dir), store).awaitTermination()
    return store.read(reports.REPORT_OBSERVATIONS_TABLE).select(
        *OBSERVATION_COLUMNS, "file_id"
    )


def stream_latest_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price records and return the latest monthly dollar price for each commodity."""
    store = create_store(spark, "prices")
    commodities.track_latest_prices(Inputs(spark, data_dir), store).awaitTermination()
    return store.read(commodities.PRICE_BOARD)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream series records and return the row count and data quality metrics for each delivery."""
    store = create_store(spark, "monitor")
    deliveries.monitor_deliveries(Inputs(spark, data_dir), store).awaitTermination()
    return store.read(deliveries.MONITOR_TABLE)
