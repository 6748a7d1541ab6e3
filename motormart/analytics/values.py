"""Base queries on the indicator fact table, shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.functions.dates import date_key_to_date, month_index
from motormart.functions.numbers import is_finite
from motormart.operators.frames import with_computed_columns
from motormart.schemas import NO_VEHICLE

# A series has at most one row per calendar day, so window partitions stay bounded as the data grows.
SERIES_WINDOW = "PARTITION BY indicator_id, vehicle_type"
NO_VEHICLE_FILTER = f"vehicle_type = {NO_VEHICLE}"


def get_finite_values(
    fact: DataFrame, indicators: DataFrame, predicate: str = "true"
) -> DataFrame:
    """Return the finite values of indicators matching the SQL ``predicate``, with area and indicator number."""
    indicator_lookup = indicators.where(predicate).select(
        "indicator_id", "area", "indicator_no"
    )
    return fact.where(is_finite("obs_value")).join(indicator_lookup, "indicator_id")


def get_dated_values(
    fact: DataFrame, indicators: DataFrame, predicate: str
) -> DataFrame:
    """Return finite values with a valid date key, adding the date (``day``) and month index (``month``)."""
    dated = with_computed_columns(
        get_finite_values(fact, indicators, predicate), day=date_key_to_date("date_key")
    )
    return dated.where("day IS NOT NULL").withColumn("month", month_index("day"))


def get_month_start_values(
    fact: DataFrame, indicators: DataFrame, predicate: str
) -> DataFrame:
    """Return finite values dated on the first day of a month."""
    return get_dated_values(fact.where("date_key % 100 = 1"), indicators, predicate)
