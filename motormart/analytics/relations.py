"""Correlation and regression between series.

Each side is pre-aggregated to one value per month, so joins match months one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.analytics.values import NO_VEHICLE_FILTER, get_month_start_values
from motormart.functions.dates import month_key
from motormart.functions.numbers import (
    safe_corr,
    is_finite,
    stable_mean,
    has_multiple_values,
)
from motormart.operators.frames import union_by_name, summarize
from motormart.schemas import SERIES_KEY

MIN_MONTHS = 12

# Indicator numbers.
CONSUMER_ENERGY_PRICES = (7, 8)
MONTHLY_PRICE_CHANGE = 9
CRUDE_OIL = 28


def _compute_monthly_means(
    fact: DataFrame, indicators: DataFrame, predicate: str
) -> DataFrame:
    key = ["area", "indicator_no", "vehicle_type", "month"]
    return summarize(
        get_month_start_values(fact, indicators, predicate),
        key,
        stable_mean("obs_value").alias("value"),
    )


def compute_lagged_cost_correlation(
    fact: DataFrame, indicators: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Correlate spare-part price changes with each commodity price lagged by 0 to ``max_lag`` months, per area.

    Months are paired in a window partitioned by area, so correlations are computed without shuffling the pairs.
    Pre-aggregation limits each area to one row per indicator number, vehicle type and month, whatever the input size.
    """
    costs = _compute_monthly_means(
        fact.where(NO_VEHICLE_FILTER), indicators, "feed = 'commodity'"
    ).selectExpr("area", "month", "indicator_no AS commodity_no", "value AS cost")
    prices = _compute_monthly_means(
        fact, indicators, f"indicator_no = {MONTHLY_PRICE_CHANGE}"
    ).selectExpr(
        "area",
        "month",
        "struct(month AS price_month, vehicle_type, value AS price_change) AS price",
    )
    lookahead_window = f"PARTITION BY area ORDER BY month RANGE BETWEEN CURRENT ROW AND {max_lag} FOLLOWING"
    pairs = (
        union_by_name([costs, prices])
        .where("area IS NOT NULL")
        .selectExpr(
            "*", f"collect_list(price) OVER ({lookahead_window}) AS later_prices"
        )
        .where("cost IS NOT NULL")
        .selectExpr("*", "inline(later_prices)")
    )
    return summarize(
        pairs.selectExpr("*", "price_month - month AS lag_months"),
        ["area", "commodity_no", "vehicle_type", "lag_months"],
        "count(*) AS pair_count",
        safe_corr("cost", "price_change").alias("correlation"),
    ).where(f"pair_count >= {MIN_MONTHS}")


def compute_demand_correlation(fact: DataFrame, monthly_cars: DataFrame) -> DataFrame:
    """Correlate each series' monthly mean with new car registrations.

    ``monthly_cars`` is broadcast because it has at most one row per calendar month.
    """
    demand = monthly_cars.select(month_key("month").alias("month_key"), "registrations")
    values = fact.where(is_finite("obs_value")).selectExpr(
        "*", "INT(date_key DIV 100) AS month_key"
    )
    monthly_means = summarize(
        values.join(F.broadcast(demand), "month_key"),
        [*SERIES_KEY, "month_key", "registrations"],
        stable_mean("obs_value").alias("value"),
    )
    correlations = summarize(
        monthly_means,
        SERIES_KEY,
        "count(*) AS month_count",
        safe_corr("registrations", "value").alias("correlation"),
    )
    return correlations.where(f"month_count >= {MIN_MONTHS}")


def energy_pass_through(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Fit an OLS regression of consumer energy and fuel prices on the previous month's crude oil price, per area."""
    fact = fact.where(NO_VEHICLE_FILTER)
    crude = _compute_monthly_means(
        fact, indicators, f"indicator_no = {CRUDE_OIL}"
    ).selectExpr("area", "month + 1 AS month", "value AS crude")
    prices = _compute_monthly_means(
        fact, indicators, f"indicator_no IN {CONSUMER_ENERGY_PRICES}"
    )
    slope = "try_divide(covar_pop(crude, value), var_pop(crude))"
    regressions = summarize(
        prices.join(crude, ["area", "month"]),
        ["area", "indicator_no"],
        "count(*) AS pair_count",
        f"{slope} AS slope",
        f"avg(value) - {slope} * avg(crude) AS intercept",
        F.pow(safe_corr("crude", "value"), 2).alias("r_squared"),
        has_multiple_values("crude").alias("has_fit"),
    )
    return regressions.where(f"has_fit AND pair_count >= {MIN_MONTHS}").drop("has_fit")
