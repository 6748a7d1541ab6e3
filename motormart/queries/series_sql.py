"""DuckDB reference SQL for the queries on the long-format feeds."""

from __future__ import annotations

from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    ITALIAN_MONTH_NAMES,
    date_key,
    is_loadable,
    number,
    parse_period_start,
    trimmed,
)

DATED_LINES = f"(SELECT DISTINCT *, {parse_period_start('time_period')} AS first_day FROM series_observations)"

_INDICATOR_JOIN_CONDITION = """l.area = i.area AND l.dataflow = i.dataflow
    AND regexp_full_match(l.series_key, array_to_string(
        [if(slot = '', '[^.]*', regexp_escape(slot)) FOR slot IN string_split(i.series_key, '.')], '[.]'))"""

MACRO_LINES = f"""(
    SELECT i.indicator_id, {date_key("first_day")} AS date_key, 2 AS vehicle_type, {number("l.obs_value")} AS obs_value,
           l.line_id, l.fetched_at, l.series_key
    FROM {DATED_LINES} l JOIN indicators i ON i.feed = 'macro' AND {_INDICATOR_JOIN_CONDITION}
    WHERE first_day {IN_CALENDAR_RANGE} AND {is_loadable("l.obs_value")})"""

MONTHLY_DOLLAR_LINES = f"""(
    SELECT *, {date_key("first_day")} AS date_key
    FROM (SELECT *, {parse_period_start("time_period", "month")} AS first_day FROM commodity_prices)
    WHERE freq = 'M' AND unit_measure = 'USD' AND first_day {IN_CALENDAR_RANGE})"""

SERIES_SLICES_SQL = f"""
SELECT i.indicator_id, l.line_id, i.indicator_no, l.series_key, l.title, l.time_period, l.obs_value
FROM {DATED_LINES} l JOIN indicators i ON i.feed IN ('macro', 'rate') AND {_INDICATOR_JOIN_CONDITION}
WHERE first_day >= DATE '2024-01-01'
"""

MACRO_OBSERVATIONS_SQL = f"""
SELECT indicator_id, date_key, vehicle_type, obs_value FROM {MACRO_LINES}
QUALIFY row_number() OVER (PARTITION BY indicator_id, date_key ORDER BY line_id DESC) = 1
"""

RATE_OBSERVATIONS_SQL = f"""
SELECT indicator_id, {date_key("day")} AS date_key, 2 AS vehicle_type, {number("raw")} AS obs_value
FROM (SELECT indicator_id, line_id, {parse_period_start("time_period", "day")} AS day, obs_value AS raw
      FROM series_observations JOIN indicators USING (area, dataflow, series_key) WHERE feed = 'rate'
      QUALIFY first_value({trimmed("title")}) OVER (PARTITION BY indicator_id, fetched_at ORDER BY line_id)
          = source_label)
WHERE day {IN_CALENDAR_RANGE} AND {is_loadable("raw")}
QUALIFY row_number() OVER (PARTITION BY indicator_id, day ORDER BY line_id DESC) = 1
"""

COMMODITY_OBSERVATIONS_SQL = f"""
SELECT indicator_id, date_key, 2 AS vehicle_type,
       CASE WHEN isfinite(l.obs_value * 100) THEN round_even(l.obs_value * 100, 0) / 100 END AS obs_value
FROM {MONTHLY_DOLLAR_LINES} l
JOIN indicators i ON i.feed = 'commodity' AND i.area = l.area AND i.series_key = l.commodity
QUALIFY row_number() OVER (PARTITION BY indicator_id, date_key ORDER BY line_id DESC) = 1
"""

PANEL_SLICE_SQL = f"""
SELECT DISTINCT line_id, fetched_at, area, commodity, time_period, obs_value FROM commodity_prices l
WHERE freq = 'M' AND unit_measure = 'USD' AND year({parse_period_start("time_period")}) BETWEEN 2000 AND 2025
  AND EXISTS (SELECT 1 FROM indicators i WHERE i.feed = 'commodity' AND i.area = l.area AND i.series_key = l.commodity)
"""

COMMODITY_AVAILABILITY_SQL = f"""
SELECT area, commodity, count(DISTINCT first_day) AS periods, {date_key("min(first_day)")} AS first_date_key,
       {date_key("max(first_day)")} AS last_date_key
FROM (SELECT *, {parse_period_start("time_period")} AS first_day FROM commodity_prices) l
WHERE freq = 'M' AND unit_measure = 'USD' AND year(first_day) BETWEEN 2000 AND 2025
  AND EXISTS (SELECT 1 FROM indicators i WHERE i.feed = 'commodity' AND i.area = l.area AND i.series_key = l.commodity)
GROUP BY area, commodity
"""

PERIOD_DESCRIPTIONS_SQL = f"""
SELECT line_id,
       CASE WHEN first_day IS NULL THEN 'invalid'
            WHEN {parse_period_start("time_period", "year")} IS NOT NULL THEN 'year'
            WHEN {parse_period_start("time_period", "quarter")} IS NOT NULL THEN 'quarter'
            WHEN {parse_period_start("time_period", "month")} IS NOT NULL THEN 'month'
            ELSE 'day' END AS grain,
       first_day, {date_key("first_day")} AS date_key, 'Q' || quarter(first_day) AS quarter_label,
       upper(({ITALIAN_MONTH_NAMES})[month(first_day)][1]) || ({ITALIAN_MONTH_NAMES})[month(first_day)][2:] AS month_name,
       CASE WHEN grain = 'quarter' THEN date_key + 200 END AS quarter_end_key
FROM {DATED_LINES}
"""

UNLOADABLE_LINES_SQL = f"""
SELECT * FROM (
    SELECT line_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM indicators i WHERE i.feed IN ('macro', 'rate') AND {_INDICATOR_JOIN_CONDITION})
                    THEN 'unmapped'
                WHEN first_day IS NULL THEN 'bad_period'
                WHEN first_day NOT {IN_CALENDAR_RANGE} THEN 'outside_calendar'
                WHEN {trimmed("obs_value")} = '..' THEN 'not_available'
                WHEN NOT {is_loadable("obs_value")} THEN 'bad_value' END AS reason,
           area, dataflow, series_key, time_period, obs_value
    FROM {DATED_LINES} l)
WHERE reason IS NOT NULL
"""

AMBIGUOUS_PERIODS_SQL = f"""
SELECT indicator_id, fetched_at, date_key, count(DISTINCT line_id) AS line_count,
       count(DISTINCT series_key) AS key_count,
       min(obs_value) AS lowest, max(obs_value) AS highest, list(obs_value ORDER BY line_id)[-1] AS loaded_value
FROM {MACRO_LINES}
GROUP BY indicator_id, fetched_at, date_key
HAVING count(DISTINCT obs_value) + max((obs_value IS NULL)::INT) > 1
"""

REVISION_HISTORY_SQL = f"""
SELECT indicator_id, date_key, (row_number() OVER versions)::INT AS version_no, obs_value, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to
FROM (SELECT * FROM (
          SELECT * FROM {MACRO_LINES}
          QUALIFY row_number() OVER (PARTITION BY indicator_id, date_key, fetched_at ORDER BY line_id DESC) = 1)
      WINDOW deliveries AS (PARTITION BY indicator_id, date_key ORDER BY fetched_at)
      QUALIFY lag(fetched_at) OVER deliveries IS NULL OR obs_value IS DISTINCT FROM lag(obs_value) OVER deliveries)
WINDOW versions AS (PARTITION BY indicator_id, date_key ORDER BY fetched_at)
"""
