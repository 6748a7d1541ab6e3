"""Classical additive decomposition of monthly and quarterly series.

Every step uses a window partitioned by series, so the decomposition needs only one shuffle. Window frames are
defined in months rather than rows, so they work for both frequencies and stay aligned when there are gaps.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.analytics.quality import with_robust_score
from motormart.analytics.relations import MONTHLY_PRICE_CHANGE
from motormart.analytics.values import SERIES_WINDOW, get_month_start_values
from motormart.schemas import OBSERVATION_COLUMNS

# GDP growth and confidence are seasonally adjusted at source, which cannot be inferred from a wildcard request.
ADJUSTED_AT_SOURCE = (2, 5)
# The SDMX series key code that requests data already seasonally adjusted by the publisher.
ADJUSTED_CODE = "Y"
# Excludes rolling and year-to-date values, which span seasons, and rates and freight, which are not stored monthly.
UNADJUSTED_FILTER = f"""feed IN ('commodity', 'month') OR indicator_no = {MONTHLY_PRICE_CHANGE}
    OR (feed = 'macro' AND array_contains(split(series_key, '[.]'), '{ADJUSTED_CODE}') IS NOT TRUE)"""

# Values beyond this modified z-score are treated as data entry errors and excluded from the fit.
_OUTLIER_THRESHOLD = 15
# Minimum fraction of a centered one-year window that must have data for its average to be used.
_MIN_COVERAGE = 0.75
_SEASON_WINDOW = f"{SERIES_WINDOW}, month % 12"


def decompose(
    fact: DataFrame,
    indicators: DataFrame,
    exclude: Collection[int] = ADJUSTED_AT_SOURCE,
) -> DataFrame:
    """Decompose each finite value of the unadjusted series into ``trend`` + ``seasonal`` + ``irregular``.

    ``exclude`` lists the indicator numbers to skip. ``adjusted_value`` is the value minus its seasonal component.
    Components are null unless the series' ``status`` is ``decomposed``. The status is ``too_short`` until every month
    or quarter of the year can be compared with a centered one-year moving average, which requires two years of data,
    and ``other_frequency`` if the series is neither monthly nor quarterly.
    """
    unadjusted = indicators.where(~F.col("indicator_no").isin(list(exclude)))
    scored = with_robust_score(
        get_month_start_values(fact, unadjusted, UNADJUSTED_FILTER)
    )
    values = scored.selectExpr(
        *OBSERVATION_COLUMNS,
        "month",
        f"IF(abs(score) > {_OUTLIER_THRESHOLD}, NULL, obs_value) AS trusted",
    )
    window = f"OVER ({_centered_window(6)})"
    return (
        _with_seasonal(_with_frequency(values))
        .selectExpr(
            "*",
            "trusted - seasonal AS level",
            "IF(trusted IS NULL, NULL, month) AS level_month",
        )
        # Use local linear regression because a moving average lags at both ends of a series.
        .selectExpr(
            "*",
            f"""coalesce(
                    avg(level) {window}
                        + coalesce(regr_slope(level, month) {window}, 0) * (month - avg(level_month) {window}),
                    obs_value - seasonal) AS trend""",
        )
        .selectExpr(
            *OBSERVATION_COLUMNS,
            "periods_per_year",
            "trend",
            "seasonal",
            "obs_value - trend - seasonal AS irregular",
            "obs_value - seasonal AS adjusted_value",
            """CASE WHEN seasonal IS NOT NULL THEN 'decomposed'
                    WHEN periods_per_year IS NULL AND least_spacing IS NOT NULL THEN 'other_frequency'
                    ELSE 'too_short' END AS status""",
        )
    )


def _centered_window(months: int) -> str:
    return f"{SERIES_WINDOW} ORDER BY month RANGE BETWEEN {months} PRECEDING AND {months} FOLLOWING"


def _with_frequency(values: DataFrame) -> DataFrame:
    """Infer monthly or quarterly frequency from observation spacing. Other series get a null ``periods_per_year``."""
    return values.selectExpr(
        "*",
        f"nullif(month - lag(month) OVER ({SERIES_WINDOW} ORDER BY month), 0) AS spacing",
    ).selectExpr(
        "*",
        f"""CASE WHEN min(spacing) OVER ({SERIES_WINDOW}) = 1 THEN 12
                     WHEN min(spacing) OVER ({SERIES_WINDOW}) = 3 AND max(spacing % 3) OVER ({SERIES_WINDOW}) = 0 THEN 4
                END AS periods_per_year""",
        f"min(spacing) OVER ({SERIES_WINDOW}) AS least_spacing",
        f"month BETWEEN min(month) OVER ({SERIES_WINDOW}) + 6 AND max(month) OVER ({SERIES_WINDOW}) - 6 AS has_centred_year",
    )


def _with_seasonal(values: DataFrame) -> DataFrame:
    """Add ``seasonal``: each season's mean deviation from the centered moving average, summing to 0 over a year."""
    # Summing the +/-6 and +/-5 month frames gives the two outermost periods half weight.
    weight = f"count(trusted) OVER ({_centered_window(6)}) + count(trusted) OVER ({_centered_window(5)})"
    has_min_coverage = (
        f"has_centred_year AND weight >= {2 * _MIN_COVERAGE} * periods_per_year"
    )
    weighted_sum = f"sum(trusted) OVER ({_centered_window(6)}) + sum(trusted) OVER ({_centered_window(5)})"
    return (
        values.selectExpr("*", f"{weight} AS weight", f"{weighted_sum} AS total")
        .selectExpr(
            "*", f"IF({has_min_coverage}, trusted - total / weight, NULL) AS swing"
        )
        .selectExpr(
            "*",
            f"avg(swing) OVER ({_SEASON_WINDOW}) AS effect",
            f"row_number() OVER ({_SEASON_WINDOW} ORDER BY month) = 1 AS opens_season",
        )
        .selectExpr(
            "*",
            f"effect - avg(IF(opens_season, effect, NULL)) OVER ({SERIES_WINDOW}) AS centred_effect",
            f"count(IF(opens_season, effect, NULL)) OVER ({SERIES_WINDOW}) AS seasons",
        )
        .selectExpr(
            "*", "IF(seasons = periods_per_year, centred_effect, NULL) AS seasonal"
        )
    )
