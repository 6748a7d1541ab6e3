"""Expected results of the streaming queries once all input is processed, in DuckDB SQL."""

from __future__ import annotations

from motormart.queries.series_sql import DATED_LINES, MONTHLY_DOLLAR_LINES
from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    is_blank,
    date_key,
    is_loadable,
)
from motormart.queries.warehouse_sql import UPSERTED_VALUES_SQL

MERGED_VALUES_SQL = f"SELECT * EXCLUDE (outcome) FROM ({UPSERTED_VALUES_SQL})"

PRICE_BOARD_SQL = f"""
SELECT area, commodity, date_key, line_id, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
FROM {MONTHLY_DOLLAR_LINES} WHERE commodity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area, commodity ORDER BY date_key DESC, line_id DESC) = 1
"""

DELIVERY_MONITOR_SQL = f"""
SELECT area, dataflow, fetched_at, count(*) AS line_count, count(*) FILTER ({is_blank("obs_value")}) AS blank_values,
       count(*) FILTER (NOT {is_loadable("obs_value")}) AS bad_values,
       count(*) FILTER ((first_day {IN_CALENDAR_RANGE}) IS NOT TRUE) AS bad_periods,
       max({date_key("first_day")}) FILTER (first_day {IN_CALENDAR_RANGE}) AS newest_date_key
FROM {DATED_LINES} GROUP BY area, dataflow, fetched_at
"""
