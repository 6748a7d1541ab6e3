"""Market reports built from the register. All window functions run over monthly aggregates, never raw entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.dates import explode_months, month_key, quarter_label
from motormart.operators.frames import summarize
from motormart.periods import RunPeriods
from motormart.register.counts import (
    SUM_REGISTRATIONS,
    Register,
    get_counted_entries,
    compute_monthly_counts,
)

CAR_MARKET = 7
ALL_LABEL = "ALL"


def count_monthly_cars(register: Register, periods: RunPeriods) -> DataFrame:
    """Count new passenger cars per ``month``, returning at most one row per calendar month."""
    return (
        compute_monthly_counts(register, periods, ["market_no"])
        .where(f"market_no = {CAR_MARKET}")
        .drop("market_no")
    )


def compute_car_totals(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute the run's control totals: new cars per month of the reporting year."""
    year = periods.report_month.year
    cars_df = count_monthly_cars(
        register.where(
            f"registered_on BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
        ),
        periods,
    )
    return cars_df.selectExpr("left(STRING(month), 7) AS year_month", "registrations")


def compute_market_trends(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute monthly, year-to-date and rolling 12-month totals and year-over-year growth per market and closed month.

    Months without registrations are zero-filled so that row offsets equal month offsets. To fill the gaps,
    each market's totals are collected into a map with at most one entry per closed month.
    """
    monthly_df = compute_monthly_counts(register, periods, ["market_no"]).where(
        periods.closed("last_day(month)")
    )
    filled_df = (
        summarize(
            monthly_df,
            ["market_no"],
            "map_from_entries(collect_list((month, registrations))) AS by_month",
        )
        .withColumn("month", explode_months(periods.start, periods.last_closed_day))
        .withColumns(
            {
                "month_key": month_key("month"),
                "registrations": F.expr("coalesce(by_month[month], 0)"),
            }
        )
    )
    market_window = "PARTITION BY market_no ORDER BY month"
    rolling_window = f"({market_window} ROWS 11 PRECEDING)"
    return filled_df.selectExpr(
        "market_no",
        "month_key",
        "registrations",
        "sum(registrations) OVER (PARTITION BY market_no, year(month) ORDER BY month) AS year_to_date",
        f"IF(count(*) OVER {rolling_window} = 12, sum(registrations) OVER {rolling_window}, NULL) AS rolling_year",
        f"try_divide(registrations, lag(registrations, 12) OVER ({market_window})) - 1 AS growth",
    )


def compute_fuel_mix(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute each fuel's share and rank by month and market, along with its prior-year share."""
    monthly_df = compute_monthly_counts(
        register, periods, ["market_no", "fuel_no"]
    ).withColumn("month_key", month_key("month"))
    market_month_window = "PARTITION BY market_no, month_key"
    return (
        monthly_df.repartition("market_no")
        .selectExpr(
            "month_key",
            "market_no",
            "fuel_no",
            "registrations",
            f"registrations / sum(registrations) OVER ({market_month_window}) AS fuel_share",
            f"rank() OVER ({market_month_window} ORDER BY registrations DESC) AS fuel_rank",
        )
        .selectExpr(
            "*",
            "max(fuel_share) OVER (PARTITION BY market_no, fuel_no ORDER BY month_key "
            "RANGE BETWEEN 100 PRECEDING AND 100 PRECEDING) AS year_ago_share",
        )
    )


def compute_rollup(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute monthly, quarterly, yearly and grand totals, each with market and fuel subtotals."""
    year = F.expr("STRING(year(month))")
    period_labels = F.array(
        F.expr("left(STRING(month), 7)"),
        F.concat_ws("-", year, quarter_label("month")),
        year,
        F.lit(ALL_LABEL),
    )
    return (
        compute_monthly_counts(register, periods, ["market_no", "fuel_no"])
        .withColumn("period_label", F.explode(period_labels))
        .withColumn(
            "market", F.expr(f"explode(array(STRING(market_no), '{ALL_LABEL}'))")
        )
        .withColumn("fuel", F.expr(f"explode(array(STRING(fuel_no), '{ALL_LABEL}'))"))
        .transform(summarize, ["period_label", "market", "fuel"], SUM_REGISTRATIONS)
    )


def best_sellers(register: Register, periods: RunPeriods, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` approvals by registrations per month and market code, with their share of the market total.

    The ranking has its own window, so Spark can keep only each task's top rows before the shuffle.
    Market totals come from a separate aggregation rather than a window over all approvals.
    """
    month_key_expr = "year(registered_on) * 100 + month(registered_on) AS month_key"
    group_keys = ["month_key", "market_code"]
    entries_df = get_counted_entries(
        register, periods, [month_key_expr, "market_code"]
    ).dropna(subset=group_keys)
    counts_df = summarize(entries_df, [*group_keys, "approval_code"], SUM_REGISTRATIONS)
    top_df = counts_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY month_key, market_code ORDER BY registrations DESC, approval_code) AS place",
    ).where(f"place <= {top_n}")
    return top_df.join(
        summarize(counts_df, group_keys, "sum(registrations) AS market_total"),
        group_keys,
    ).selectExpr(
        *group_keys,
        "place",
        "approval_code",
        "registrations",
        "registrations / market_total AS market_share",
    )
