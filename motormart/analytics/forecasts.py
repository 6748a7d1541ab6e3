"""Backtests of short-term forecasts. Models are fitted with aggregations and use no data after their cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.analytics.values import NO_VEHICLE_FILTER, get_month_start_values
from motormart.functions.dates import index_to_month_key
from motormart.operators.frames import summarize
from motormart.register.counts import get_code_lookup

MIN_HISTORY_MONTHS = 24
# Prices that differ from the series median by this factor are treated as data entry errors and excluded from the fit.
_OUTLIER_THRESHOLD = 20

# Dealers' month-end registration surge starts on this day of the month.
MONTH_END_START_DAY = 27
_CALENDAR_EFFECTS = (
    "dayofweek(day)",
    f"dayofmonth(day) >= {MONTH_END_START_DAY}",
    "month(day)",
)
# Pseudocount that shrinks each factor towards 1 (no effect), which stabilizes estimates for small markets.
_PRIOR_REGISTRATIONS = 10


def backtest_commodities(
    fact: DataFrame, indicators: DataFrame, cutoff_month: date, horizon: int = 3
) -> DataFrame:
    """Return forecasts and actuals for each commodity series in the months after ``cutoff_month``.

    The model is an AR(1) with seasonal intercepts, fitted to ``gap``: the deviation of the log price from its
    series mean. The AR coefficient (``share``) and the month-of-year intercepts (``pushes``) are estimated
    per commodity, pooling all areas.
    """
    cutoff = cutoff_month.year * 12 + cutoff_month.month - 1
    positive_values = fact.where(f"{NO_VEHICLE_FILTER} AND obs_value > 0")
    prices = _add_log_deviations(
        get_month_start_values(positive_values, indicators, "feed = 'commodity'"),
        cutoff,
    )
    actuals = ", ".join(
        f"max(obs_value) FILTER (WHERE month = {cutoff + step})"
        for step in range(1, horizon + 1)
    )
    series = summarize(
        prices,
        ["indicator_id", "indicator_no"],
        "count(learnt) AS history_count",
        "max_by(obs_value, month) FILTER (WHERE learnt IS NOT NULL) AS last_known",
        "max(struct(month, level, gap)) FILTER (WHERE gap IS NOT NULL) AS origin",
        f"array({actuals}) AS actuals",
    ).where(f"history_count >= {MIN_HISTORY_MONTHS}")
    return (
        series.join(_fit_commodity_models(prices), "indicator_no", "left")
        .selectExpr("*", "posexplode(actuals) AS (step, actual)")
        .withColumn("date_key", index_to_month_key(f"{cutoff + 1} + step") * 100 + 1)
        .selectExpr(
            *("indicator_id", "date_key", "history_count", "last_known", "actual"),
            f"""coalesce(
                    exp(origin.level + aggregate(
                        sequence(origin.month + 1, {cutoff + 1} + step),
                        origin.gap,
                        (gap, month) -> share * gap + coalesce(pushes[month % 12], 0D))),
                    last_known) AS forecast""",
        )
    )


def _add_log_deviations(prices: DataFrame, cutoff: int) -> DataFrame:
    """Add the series' mean log price (``level``) and the current and previous month's deviation (``gap``) from it.

    Outliers and prices after the cutoff have a null ``gap`` and are excluded from ``level``.
    """
    window = "PARTITION BY indicator_id ORDER BY month, value_id"
    is_inlier = f"abs(learnt - median(learnt) OVER (PARTITION BY indicator_id)) < ln({_OUTLIER_THRESHOLD})"
    return (
        prices.selectExpr("*", f"IF(month <= {cutoff}, ln(obs_value), NULL) AS learnt")
        .selectExpr("*", f"IF({is_inlier}, learnt, NULL) AS trusted")
        .selectExpr(
            "*",
            f"avg(trusted) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS level",
            f"IF(lag(month) OVER ({window}) = month - 1, lag(trusted) OVER ({window}), NULL) AS before",
        )
        .selectExpr("*", "trusted - level AS gap", "before - level AS gap_before")
    )


def _fit_commodity_models(prices: DataFrame) -> DataFrame:
    """Fit each commodity's AR coefficient (``share``) and month-of-year intercept map (``pushes``) by least squares.

    Demeaning a short series biases the coefficient downwards, so Kendall's bias correction of
    (1 + 3 * slope) / length is added.
    """

    def mean_sql(expr: str) -> str:
        # Sum as decimals because sums of doubles depend on task completion order.
        return f"DOUBLE(sum(CAST({expr} AS DECIMAL(28, 12)))) / count(*)"

    lagged_pairs = prices.selectExpr(
        "*", "count(gap) OVER (PARTITION BY indicator_id) AS length"
    ).dropna(subset=["gap", "gap_before"])
    season_stats = summarize(
        lagged_pairs,
        ["indicator_no", F.expr("month % 12 AS season")],
        "count(*) AS n",
        "sum(length) AS lengths",
        f"{mean_sql('gap_before')} AS x",
        f"{mean_sql('gap')} AS y",
        f"{mean_sql('gap_before * gap_before')} AS xx",
        f"{mean_sql('gap_before * gap')} AS xy",
    )
    return summarize(
        season_stats,
        ["indicator_no"],
        f"try_divide({mean_sql('n * (xy - x * y)')}, {mean_sql('n * (xx - x * x)')}) AS slope",
        "sum(lengths) / sum(n) AS length",
        "collect_list(struct(season, x, y)) AS seasons",
    ).selectExpr(
        "indicator_no",
        "greatest(0, least(1, slope + (1 + 3 * slope) / length)) AS share",
        "map_from_entries(transform(seasons, s -> (s.season, s.y - share * s.x))) AS pushes",
    )


def backtest_registrations(
    entries: DataFrame,
    code_lists: DataFrame,
    first_day: date,
    cutoff: date,
    last_day: date,
) -> DataFrame:
    """Return forecast and actual daily registrations after ``cutoff`` for each market in the code list.

    A forecast is the product of weekday, month-end and month factors and the level of the last training
    year. Each factor is the ratio of actual to expected registrations given the preceding factors. The
    register is pre-aggregated to one row per market and day, so window functions only run on that small table.
    """
    valid_entries = entries.where(
        "is_new = 1 AND is_cancelled = 0 AND plate IS NOT NULL"
    ).where(f"registered_on BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    daily_counts = summarize(
        valid_entries.join(
            get_code_lookup(code_lists, "market"), "market_code", "left_semi"
        ),
        ["market_code", "registered_on"],
        "count(*) AS n",
    )
    forecasts = (
        summarize(
            daily_counts,
            ["market_code"],
            "map_from_entries(collect_list((registered_on, n))) AS by_day",
            "min(registered_on) AS since",
        )
        .where(f"since <= DATE '{cutoff}'")
        .selectExpr(
            "*", f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS day"
        )
        .selectExpr(
            "market_code", "day", "coalesce(by_day[day], 0) AS actual", "1D AS forecast"
        )
    )

    train_filter = f"day <= DATE '{cutoff}'"
    forecasts = _rescale_forecasts(forecasts, "market_code", train_filter, prior=0)
    for effect in _CALENDAR_EFFECTS:
        forecasts = _rescale_forecasts(
            forecasts, f"market_code, {effect}", train_filter, _PRIOR_REGISTRATIONS
        )
    forecasts = _rescale_forecasts(
        forecasts,
        "market_code",
        f"{train_filter} AND day > add_months(DATE '{cutoff}', -12)",
        _PRIOR_REGISTRATIONS,
    )
    return forecasts.where(f"NOT {train_filter}").selectExpr(
        "market_code", "day AS forecast_day", "actual", "forecast"
    )


def _rescale_forecasts(
    forecasts: DataFrame, partition_by: str, train_filter: str, prior: int
) -> DataFrame:
    """Scale each group's forecasts so their total approximates the actual total over rows matching ``train_filter``."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    actual_total, forecast_total = (
        f"(sum(IF({train_filter}, {column}, 0)) {window} + {prior})"
        for column in ("actual", "forecast")
    )
    return forecasts.selectExpr(
        "* EXCEPT (forecast)",
        f"forecast * {actual_total} / {forecast_total} AS forecast",
    )
