"""Dashboard metrics computed from the indicator fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.analytics.values import (
    NO_VEHICLE_FILTER,
    get_dated_values,
    get_finite_values,
)
from motormart.functions.dates import explode_months, month_key
from motormart.operators.frames import union_by_name, summarize
from motormart.operators.latest import latest_date_key
from motormart.periods import RunPeriods, to_date_key, month_start
from motormart.schemas import SERIES_KEY

# Monthly panel column names, keyed by indicator number.
PANEL_COLUMNS = {
    1: "gdp",
    2: "gdp_growth",
    3: "unemployment",
    4: "inflation",
    5: "confidence",
    6: "policy_rate",
    7: "energy_prices",
    8: "fuel_prices",
}
# The relative rank error of approx_percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_kpi_cards(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each series' latest value (even if null), previous non-null value and year-ago value."""
    previous_filter = "FILTER (WHERE date_key < latest AND obs_value IS NOT NULL)"
    cards = summarize(
        fact.withColumn("latest", latest_date_key(SERIES_KEY)),
        SERIES_KEY,
        "max(date_key) AS date_key",
        "max_by(obs_value, date_key) AS obs_value",
        f"max(date_key) {previous_filter} AS previous_date_key",
        f"max_by(obs_value, date_key) {previous_filter} AS previous_value",
        "max(obs_value) FILTER (WHERE date_key = latest - 10000L) AS year_ago_value",
    )
    metric_columns = [name for name in cards.columns if name not in SERIES_KEY]
    return cards.join(indicators, "indicator_id").selectExpr(
        *SERIES_KEY,
        "area",
        "indicator_name",
        "unit",
        *metric_columns,
        "obs_value - previous_value AS value_change",
    )


def build_monthly_panel(
    fact: DataFrame, indicators: DataFrame, periods: RunPeriods
) -> DataFrame:
    """Return one row per area and closed month, with each macro indicator's latest value as of month end.

    Earlier history is collapsed into the first month, so the forward fill only scans the panel's rows.
    """
    history = fact.where(
        f"{NO_VEHICLE_FILTER} AND date_key <= {to_date_key(periods.last_closed_day)}"
    )
    values = get_dated_values(
        history, indicators, f"indicator_no IN {tuple(PANEL_COLUMNS)}"
    ).selectExpr(
        "area",
        f"greatest(trunc(day, 'month'), DATE '{month_start(periods.start)}') AS month",
        "indicator_no",
        "date_key",
        "obs_value",
    )
    spine = (
        indicators.select("area")
        .distinct()
        .withColumn("month", explode_months(periods.start, periods.last_closed_day))
    )
    latest_exprs = (
        f"max_by(obs_value, IF(indicator_no = {no}, date_key, NULL)) AS {name}"
        for no, name in PANEL_COLUMNS.items()
    )
    window = "OVER (PARTITION BY area ORDER BY month ROWS UNBOUNDED PRECEDING)"
    return (
        summarize(union_by_name([values, spine]), ["area", "month"], *latest_exprs)
        .withColumn("month_key", month_key("month"))
        .selectExpr(
            "area",
            "month_key",
            *(
                f"last({name}, true) {window} AS {name}"
                for name in PANEL_COLUMNS.values()
            ),
        )
    )


def compute_monthly_average_rates(
    fact: DataFrame, indicators: DataFrame, periods: RunPeriods
) -> DataFrame:
    """Compute day-weighted monthly average rates through the last closed month.

    Rates are stored only on days they change. Each validity interval is split at month boundaries rather than
    exploded into days.
    """
    end = periods.last_closed_day
    changes = get_dated_values(
        fact.where(f"{NO_VEHICLE_FILTER} AND date_key <= {to_date_key(end)}"),
        indicators,
        "feed = 'rate'",
    )
    monthly_intervals = (
        changes.selectExpr(
            "*",
            f"lead(day - 1, 1, DATE '{end}') OVER (PARTITION BY indicator_id ORDER BY day, value_id) AS until",
        )
        .selectExpr(
            "* EXCEPT (month)",
            "explode(sequence(trunc(day, 'month'), greatest(day, until), INTERVAL 1 MONTH)) AS month",
        )
        .selectExpr(
            "*",
            "datediff(least(until, last_day(month)), greatest(day, month)) + 1 AS days",
        )
    )
    return summarize(
        monthly_intervals,
        ["indicator_id", month_key("month").alias("month_key")],
        "INT(sum(days)) AS days_covered",
        "sum(obs_value * days) / sum(days) AS average_rate",
        "max_by(obs_value, IF(days > 0, day, NULL)) AS closing_rate",
        "INT(count_if(day >= month)) AS change_count",
    )


def compute_percentile_bands(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Approximate p10, p50 and p90 across areas for each indicator and period, using mergeable sketches."""
    return summarize(
        get_finite_values(fact, indicators),
        ["indicator_no", "vehicle_type", "date_key"],
        "count(*) AS area_count",
        f"approx_percentile(obs_value, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY}) AS bands",
    ).selectExpr(
        "* EXCEPT (bands)", "bands[0] AS p10", "bands[1] AS p50", "bands[2] AS p90"
    )
