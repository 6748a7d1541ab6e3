"""DuckDB reference SQL for the analytics queries with deterministic results."""

from __future__ import annotations

from motormart.queries.register_sql import MONTHLY_COUNTS
from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    EVERY_CLOSED_MONTH,
    date_from_key,
    month_key,
)

_DATED_VALUES = f"""(
    SELECT *, {date_from_key("date_key")} AS day FROM stored_values JOIN indicators USING (indicator_id)
    WHERE isfinite(obs_value) AND day {IN_CALENDAR_RANGE})"""
_MONTH_START_VALUES = f"(SELECT * FROM {_DATED_VALUES} WHERE date_key % 100 = 1)"


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


LATEST_CARDS_SQL = """
SELECT v.indicator_id, v.vehicle_type, area, indicator_name, unit, v.date_key, v.obs_value,
       p.date_key AS previous_date_key, p.obs_value AS previous_value, y.obs_value AS year_ago_value,
       v.obs_value - p.obs_value AS value_change
FROM (FROM stored_values QUALIFY date_key = max(date_key) OVER (PARTITION BY indicator_id, vehicle_type)) v
JOIN indicators i ON i.indicator_id = v.indicator_id
ASOF LEFT JOIN (FROM stored_values WHERE obs_value IS NOT NULL) p
    ON p.indicator_id = v.indicator_id AND p.vehicle_type = v.vehicle_type AND v.date_key > p.date_key
LEFT JOIN stored_values y
    ON y.indicator_id = v.indicator_id AND y.vehicle_type = v.vehicle_type AND y.date_key = v.date_key - 10000
"""

_PANEL_COLUMNS = ", ".join(
    f"arg_max(obs_value, date_key) FILTER (indicator_no = {indicator_no}) AS {name}"
    for indicator_no, name in enumerate(
        "gdp gdp_growth unemployment inflation confidence policy_rate energy_prices fuel_prices".split(),
        start=1,
    )
)

MONTHLY_PANEL_SQL = f"""
SELECT g.area, {month_key("g.month")} AS month_key, {_PANEL_COLUMNS}
FROM (SELECT area, {EVERY_CLOSED_MONTH} AS month FROM (SELECT DISTINCT area FROM indicators)) g
LEFT JOIN {_DATED_VALUES} v ON v.area = g.area AND v.vehicle_type = 2 AND v.day <= last_day(g.month)
GROUP BY g.area, g.month
"""

AVERAGE_RATES_SQL = f"""
WITH rates AS (SELECT * FROM {_DATED_VALUES} WHERE feed = 'rate' AND vehicle_type = 2),
days AS (
    SELECT indicator_id, unnest(generate_series(min(day), DATE '2025-09-30', INTERVAL 1 DAY))::DATE AS day
    FROM rates GROUP BY indicator_id)
SELECT d.indicator_id, {month_key("d.day")} AS month_key, count(*)::INT AS days_covered, avg(obs_value) AS average_rate,
       arg_max(obs_value, d.day) AS closing_rate, (count(*) FILTER (r.day = d.day))::INT AS change_count
FROM days d ASOF JOIN rates r ON r.indicator_id = d.indicator_id AND d.day >= r.day
GROUP BY ALL
"""

MISSING_MONTHS_SQL = f"""
SELECT indicator_id, vehicle_type, {month_key("month + INTERVAL 1 MONTH")} AS first_month,
       {month_key("next_month - INTERVAL 1 MONTH")} AS last_month,
       (date_diff('month', month, next_month) - 1)::INT AS months_missing
FROM (SELECT *, lead(month) OVER (PARTITION BY indicator_id, vehicle_type ORDER BY month) AS next_month
      FROM (SELECT DISTINCT indicator_id, vehicle_type, date_trunc('month', day) AS month FROM {_DATED_VALUES}
            WHERE feed IN ('commodity', 'price', 'rolling', 'month', 'ytd')))
WHERE months_missing > 0
"""

FRESHNESS_SQL = """
SELECT area, feed, count(*) AS indicator_count, count(*) - count(newest) AS never_loaded,
       count(*) FILTER (newest < best) AS behind, min(newest) AS oldest_date_key, max(newest) AS newest_date_key
FROM (SELECT *, max(newest) OVER (PARTITION BY indicator_no) AS best
      FROM indicators
      LEFT JOIN (SELECT indicator_id, max(date_key) AS newest
                 FROM stored_values WHERE obs_value IS NOT NULL GROUP BY ALL)
      USING (indicator_id))
GROUP BY ALL
"""

OUTLIERS_SQL = """
WITH used AS (SELECT * FROM stored_values WHERE isfinite(obs_value)),
centred AS (
    SELECT * FROM used
    JOIN (SELECT indicator_id, vehicle_type, median(obs_value) AS series_median
          FROM used GROUP BY ALL HAVING count(*) >= 8)
    USING (indicator_id, vehicle_type))
SELECT value_id, indicator_id, date_key, vehicle_type, obs_value, series_median, deviation,
       0.6745 * (obs_value - series_median) / deviation AS score
FROM centred
JOIN (SELECT indicator_id, vehicle_type, median(abs(obs_value - series_median)) AS deviation FROM centred GROUP BY ALL)
USING (indicator_id, vehicle_type)
WHERE deviation > 0 AND abs(score) > 3.5
"""

UNBALANCED_EFFECTS_SQL = """
SELECT *, revenue_change - (volume_effect + mix_effect + price_effect) AS residual
FROM (SELECT area,
             CASE WHEN indicator_no <= 15 THEN 'rolling' WHEN indicator_no <= 19 THEN 'month' ELSE 'ytd' END AS basis,
             vehicle_type, date_key,
             max(obs_value) FILTER (indicator_no IN (12, 16, 20)) AS revenue_change,
             max(obs_value) FILTER (indicator_no IN (13, 17, 21)) AS volume_effect,
             max(obs_value) FILTER (indicator_no IN (14, 18, 22)) AS mix_effect,
             max(obs_value) FILTER (indicator_no IN (15, 19, 23)) AS price_effect
      FROM stored_values JOIN indicators USING (indicator_id)
      WHERE indicator_no BETWEEN 12 AND 23 AND isfinite(obs_value) GROUP BY ALL)
WHERE abs(residual) > 0.00025
"""

LAGGED_COST_CORRELATION_SQL = f"""
SELECT x.area, x.indicator_no AS commodity_no, y.vehicle_type, date_diff('month', x.day, y.day)::INT AS lag_months,
       count(*) AS pair_count, {_correlation("x.obs_value", "y.obs_value")} AS correlation
FROM {_MONTH_START_VALUES} x JOIN {_MONTH_START_VALUES} y ON x.area = y.area
WHERE x.feed = 'commodity' AND x.vehicle_type = 2 AND y.indicator_no = 9 AND lag_months BETWEEN 0 AND 6
GROUP BY ALL HAVING count(*) >= 12
"""

DEMAND_CORRELATION_SQL = f"""
SELECT indicator_id, vehicle_type, count(*) AS month_count, {_correlation("cars", "mean")} AS correlation
FROM (SELECT month_key, sum(registrations) AS cars FROM {MONTHLY_COUNTS} WHERE market_no = 7 GROUP BY ALL)
JOIN (SELECT indicator_id, vehicle_type, date_key // 100 AS month_key, avg(obs_value) AS mean
      FROM stored_values WHERE isfinite(obs_value) GROUP BY ALL) USING (month_key)
GROUP BY ALL HAVING count(*) >= 12
"""

PASS_THROUGH_SQL = f"""
SELECT y.area, y.indicator_no, count(*) AS pair_count, regr_slope(y.obs_value, x.obs_value) AS slope,
       regr_intercept(y.obs_value, x.obs_value) AS intercept,
       CASE WHEN min(y.obs_value) < max(y.obs_value) THEN regr_r2(y.obs_value, x.obs_value) END AS r_squared
FROM {_MONTH_START_VALUES} x JOIN {_MONTH_START_VALUES} y ON x.area = y.area AND x.day + INTERVAL 1 MONTH = y.day
WHERE x.indicator_no = 28 AND y.indicator_no IN (7, 8) AND x.vehicle_type = 2 AND y.vehicle_type = 2
GROUP BY ALL HAVING count(*) >= 12 AND min(x.obs_value) < max(x.obs_value)
"""

SMOOTHED_FREIGHT_SQL = """
WITH RECURSIVE steps AS (
    SELECT indicator_id, date_key, vehicle_type, obs_value,
           row_number() OVER (PARTITION BY indicator_id, vehicle_type ORDER BY date_key) AS step
    FROM stored_values JOIN indicators USING (indicator_id) WHERE feed = 'freight' AND isfinite(obs_value)),
smoothed AS (
    SELECT *, obs_value AS smooth_level, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, 0.3 * s.obs_value + 0.7 * (p.smooth_level + p.trend) AS new_level,
           0.1 * (new_level - p.smooth_level) + 0.9 * p.trend
    FROM smoothed p JOIN steps s
        ON s.indicator_id = p.indicator_id AND s.vehicle_type = p.vehicle_type AND s.step = p.step + 1)
SELECT indicator_id, date_key, vehicle_type, obs_value, smooth_level, smooth_level + trend AS next_value FROM smoothed
"""
