"""DuckDB reference SQL for the vehicle register queries."""

from __future__ import annotations

from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    IN_CLOSED_MONTHS,
    EVERY_CLOSED_MONTH,
    date_key,
    month_key,
    trimmed,
)

_ENTRIES = """(
    SELECT 'light' AS branch, * FROM light_registrations UNION ALL SELECT 'heavy', * FROM heavy_registrations)"""
_IS_ACTIVE = """(e.is_cancelled = 0 OR e.is_cancelled = 1 AND EXISTS (
    SELECT 1 FROM cancel_overrides o WHERE o.branch = e.branch AND o.registration_id = e.registration_id))"""
_IN_WINDOW = f"(CASE e.branch WHEN 'light' THEN e.registered_on ELSE e.document_on END {IN_CLOSED_MONTHS})"
_IN_MARKET = """(e.branch = 'light' OR e.market_code IN (
    SELECT code FROM code_lists WHERE list_name = 'market' AND code IN ('01', '02', '04')))"""
_COUNTED_ENTRIES = f"""(
    SELECT e.*, a.fuel_code, a.power_code FROM {_ENTRIES} e JOIN type_approvals a USING (approval_code)
    WHERE e.is_new = 1 AND e.plate IS NOT NULL AND {_IS_ACTIVE} AND {_IN_WINDOW} AND {_IN_MARKET})"""


def _join_code_lists(light_fuel_col: str) -> str:
    return f"""{_COUNTED_ENTRIES} c
    LEFT JOIN code_lists m ON m.list_name = 'market' AND m.code = c.market_code
    LEFT JOIN code_lists f ON f.list_name = 'fuel' AND f.code = if(c.branch = 'light', c.{light_fuel_col}, c.fuel_code)"""


def build_daily_counts_sql(
    light_fuel_col: str = "power_code", start_date: str = "1990-01-02"
) -> str:
    """Build the query for load-ready counts per day, fuel and market."""
    return f"""
SELECT * FROM (
    SELECT {date_key("registered_on")} AS date_key, if(f.code IS NULL, 99, f.dim_no) AS fuel_no,
           if(m.code IS NULL, 99, m.dim_no) AS market_no, count(*) AS registrations
    FROM {_join_code_lists(light_fuel_col)}
    WHERE registered_on BETWEEN DATE '{start_date}' AND DATE '2039-12-31' GROUP BY ALL)
WHERE fuel_no IS NOT NULL AND market_no IS NOT NULL
"""


DAILY_COUNTS_SQL = build_daily_counts_sql()

MONTHLY_COUNTS = f"""(
    SELECT date_key // 100 AS month_key, market_no, fuel_no, sum(registrations)::BIGINT AS registrations
    FROM ({DAILY_COUNTS_SQL}) GROUP BY ALL)"""

LABELLED_COUNTS_SQL = f"""
SELECT branch, m.code_label AS market, coalesce(f.code_label, 'ND') AS fuel, registered_on,
       {date_key("registered_on")} AS date_key, count(*) AS registrations
FROM {_join_code_lists("power_code")}
GROUP BY branch, m.code_label, f.code_label, registered_on
"""

FLAGGED_COUNTS_SQL = f"""
SELECT *, date_key // 100 = max(date_key // 100) OVER () AS in_latest_month,
       date_key = max(date_key) OVER (PARTITION BY fuel_no, market_no) AS on_latest_day
FROM ({DAILY_COUNTS_SQL})
"""

CAR_TOTALS_SQL = f"""
SELECT printf('%d-%02d', month_key // 100, month_key % 100) AS year_month, sum(registrations)::BIGINT AS registrations
FROM {MONTHLY_COUNTS} WHERE market_no = 7 AND month_key // 100 = 2025 GROUP BY ALL
"""

MARKET_TRENDS_SQL = f"""
WITH kept AS (SELECT * FROM {MONTHLY_COUNTS} WHERE month_key BETWEEN 202301 AND 202509),
grid AS (SELECT market_no, {month_key(EVERY_CLOSED_MONTH)} AS month_key FROM (SELECT DISTINCT market_no FROM kept))
SELECT g.market_no, g.month_key,
       sum(if(k.month_key = g.month_key, k.registrations, 0))::BIGINT AS registrations,
       sum(if(k.month_key BETWEEN g.month_key // 100 * 100 AND g.month_key, k.registrations, 0))::BIGINT
           AS year_to_date,
       if(g.month_key >= 202312,
          sum(if(k.month_key BETWEEN g.month_key - 99 AND g.month_key, k.registrations, 0)),
          NULL)::BIGINT AS rolling_year,
       sum(if(k.month_key = g.month_key, k.registrations, 0))
           / sum(k.registrations) FILTER (k.month_key = g.month_key - 100) - 1 AS growth
FROM grid g JOIN kept k USING (market_no) GROUP BY g.market_no, g.month_key
"""

FUEL_MIX_SQL = f"""
WITH shares AS (
    SELECT *, registrations / sum(registrations) OVER (PARTITION BY month_key, market_no) AS fuel_share,
           (rank() OVER (PARTITION BY month_key, market_no ORDER BY registrations DESC))::INT AS fuel_rank
    FROM {MONTHLY_COUNTS})
SELECT s.*, y.fuel_share AS year_ago_share
FROM shares s LEFT JOIN shares y
    ON y.month_key = s.month_key - 100 AND y.market_no = s.market_no AND y.fuel_no = s.fuel_no
"""

ROLLUP_SQL = f"""
SELECT coalesce(month, quarter, year, 'ALL') AS period_label, coalesce(market_no::VARCHAR, 'ALL') AS market,
       coalesce(fuel_no::VARCHAR, 'ALL') AS fuel, sum(registrations)::BIGINT AS registrations
FROM (SELECT *, (month_key // 100)::VARCHAR AS year, printf('%s-Q%d', year, (month_key % 100 + 2) // 3) AS quarter,
             printf('%s-%02d', year, month_key % 100) AS month
      FROM {MONTHLY_COUNTS})
GROUP BY ROLLUP (year, quarter, month), CUBE (market_no, fuel_no) HAVING count(*) > 0
"""

BEST_SELLERS_SQL = f"""
SELECT month_key, market_code,
       (row_number() OVER (PARTITION BY month_key, market_code ORDER BY registrations DESC, approval_code))::INT
           AS place,
       approval_code, registrations,
       registrations / sum(registrations) OVER (PARTITION BY month_key, market_code) AS market_share
FROM (SELECT {month_key("registered_on")} AS month_key, market_code, approval_code, count(*) AS registrations
      FROM {_COUNTED_ENTRIES} WHERE branch = 'light' AND market_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

EXCLUSION_FUNNEL_SQL = f"""
SELECT branch, load_month, outcome, count(*) AS row_count
FROM (SELECT branch, {month_key("loaded_at")} AS load_month,
             CASE WHEN is_new IS DISTINCT FROM 1 THEN 'not_new'
                  WHEN plate IS NULL THEN 'no_plate'
                  WHEN {_IS_ACTIVE} IS NOT TRUE THEN 'cancelled'
                  WHEN {_IN_WINDOW} IS NOT TRUE THEN 'outside_window'
                  WHEN {_IN_MARKET} IS NOT TRUE THEN 'other_market'
                  WHEN (approval_code IN (SELECT approval_code FROM type_approvals)) IS NOT TRUE THEN 'no_approval'
                  WHEN is_cancelled = 1 THEN 'restored'
                  ELSE 'counted' END AS outcome
      FROM {_ENTRIES} e)
GROUP BY ALL
"""

DUPLICATE_PLATES_SQL = f"""
SELECT clean AS plate, count(*) FILTER (branch = 'light') AS light_rows,
       count(*) FILTER (branch = 'heavy') AS heavy_rows,
       count(DISTINCT approval_code) AS approvals, min(registered_on) AS first_registered_on,
       max(registered_on) AS last_registered_on
FROM (SELECT *, translate({trimmed("plate")}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean
      FROM {_ENTRIES} WHERE is_new = 1 AND is_cancelled = 0)
WHERE clean <> '' GROUP BY clean HAVING count(*) > 1
"""

COUNT_DRIFT_SQL = f"""
SELECT date_key, fuel_no, market_no, f.registrations AS fresh_count, s.registrations AS stored_count,
       coalesce(f.registrations, 0) - coalesce(s.registrations, 0) AS difference
FROM ({DAILY_COUNTS_SQL}) f FULL JOIN stored_counts s USING (date_key, fuel_no, market_no)
WHERE date_key BETWEEN 20230101 AND 20250930 AND f.registrations IS DISTINCT FROM s.registrations
"""

VINTAGES_SQL = f"""
SELECT *, (sum(added) OVER (PARTITION BY month_key ORDER BY months_late))::BIGINT AS known_so_far,
       known_so_far / sum(added) OVER (PARTITION BY month_key) AS share_of_final, months_late > 3 AS beyond_lookback
FROM (SELECT {month_key("registered_on")} AS month_key,
             greatest(0, date_diff('month', registered_on, loaded_at::DATE))::INT AS months_late, count(*) AS added
      FROM {_COUNTED_ENTRIES} WHERE branch = 'light' GROUP BY ALL)
"""

FUEL_BASIS_SHIFT_SQL = f"""
SELECT *, registrations / sum(registrations) OVER (PARTITION BY registration_year, old_fuel) AS share_of_old
FROM (SELECT year(registered_on)::INT AS registration_year, coalesce(o.code_label, 'ND') AS old_fuel,
             coalesce(n.code_label, 'ND') AS new_fuel, count(*) AS registrations
      FROM {_COUNTED_ENTRIES} c
      LEFT JOIN code_lists o ON o.list_name = 'fuel' AND o.code = c.fuel_code
      LEFT JOIN code_lists n ON n.list_name = 'fuel' AND n.code = c.power_code
      WHERE branch = 'light' GROUP BY ALL)
"""

EXACT_DISTINCT_PLATES_SQL = f"""
SELECT period_label, count(*) AS row_count, count(DISTINCT plate) AS distinct_plates
FROM (SELECT plate, unnest([strftime(registered_on, '%Y-%m'), strftime(registered_on, '%Y'), 'ALL']) AS period_label
      FROM {_ENTRIES} WHERE is_new = 1 AND plate IS NOT NULL AND registered_on {IN_CALENDAR_RANGE})
GROUP BY ALL
"""

LOAD_DELAYS_SQL = f"""
SELECT branch, month_key, len(delays) AS row_count, delays[-1] AS max_delay,
       delays[(row_count * 50 + 99) // 100] AS p50,
       delays[(row_count * 90 + 99) // 100] AS p90, delays[(row_count * 99 + 99) // 100] AS p99
FROM (SELECT branch, {month_key("registered_on")} AS month_key,
             list_sort(list((loaded_at::DATE - registered_on)::INT)) AS delays
      FROM {_ENTRIES} WHERE registered_on {IN_CLOSED_MONTHS} GROUP BY ALL)
"""
