"""Expected results of the warehouse jobs, in DuckDB SQL.

Where a job may assign arbitrary IDs to new rows, the query leaves their ``value_id`` null.
"""

from __future__ import annotations

import re

from motormart.queries import series_sql, sheets_sql
from motormart.queries.register_sql import DAILY_COUNTS_SQL, build_daily_counts_sql
from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    EVERY_CALENDAR_DAY,
    date_key,
    date_from_key,
)

_IS_LATEST_IN_SERIES = (
    "date_key = max(date_key) OVER (PARTITION BY indicator_id, vehicle_type)"
)
_IS_LATEST_IN_SEGMENT = (
    "date_key = max(date_key) OVER (PARTITION BY fuel_no, market_no)"
)
_IN_LATEST_MONTH = "date_key // 100 = max(date_key // 100) OVER ()"
_REPORTS = (
    sheets_sql.PRICE_OBSERVATIONS_SQL,
    sheets_sql.ROLLING_OBSERVATIONS_SQL,
    sheets_sql.YEAR_TO_DATE_OBSERVATIONS_SQL,
)

REPORT_OBSERVATIONS_SQL = " UNION ALL ".join(_REPORTS)


def _build_values_upsert_sql(batch_sql: str) -> str:
    return f"""
SELECT s.value_id, indicator_id, date_key, vehicle_type, if(b.delivered, b.obs_value, s.obs_value) AS obs_value,
       {_IS_LATEST_IN_SERIES} AS is_latest,
       CASE WHEN s.value_id IS NULL THEN 'inserted'
            WHEN b.delivered IS NULL THEN 'kept'
            WHEN b.obs_value IS NOT DISTINCT FROM s.obs_value THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stored_values s FULL JOIN (SELECT *, true AS delivered FROM ({batch_sql})) b
    USING (indicator_id, date_key, vehicle_type)
"""


def _build_counts_upsert_sql(
    batch_sql: str, is_latest_expr: str = _IN_LATEST_MONTH
) -> str:
    return f"""
SELECT date_key, fuel_no, market_no, coalesce(f.registrations, s.registrations) AS registrations, {is_latest_expr} AS is_latest
FROM stored_counts s FULL JOIN ({batch_sql}) f USING (date_key, fuel_no, market_no)
"""


def _build_facts_union_sql(values_sql: str, counts_sql: str) -> str:
    return f"""
SELECT fact, value_id, indicator_id, vehicle_type, market_no, fuel_no, date_key, obs_value, registrations, is_latest
FROM (SELECT 'indicator' AS fact, * FROM ({values_sql}) UNION ALL BY NAME SELECT 'registration' AS fact, * FROM ({counts_sql}))
"""


def _build_current_batch_sql(*feed_queries: str) -> str:
    return f"""
WITH current_rows AS (
    SELECT * FROM sheet_rows WHERE feed <> 'report' OR {sheets_sql.REPORT_MONTH} = DATE '2025-09-01'
    QUALIFY rank() OVER (PARTITION BY area, feed ORDER BY modified_at DESC, file_name DESC) = 1)
{" UNION ALL ".join(feed_queries).replace("sheet_rows", "current_rows")}
"""


def _strip_non_latin1(expr: str) -> str:
    return rf"regexp_replace({expr}, '[^\x00-\xFF]', '', 'g')"


def _format_boolean(expr: str) -> str:
    return f"CASE {expr} WHEN true THEN 'True' WHEN false THEN 'False' END"


DIMENSION_MEMBERS_SQL = f"""
SELECT 'date' AS dimension, {date_key("day")}::BIGINT AS member_key, 'Q' || quarter(day) AS member_code,
       day::VARCHAR AS member_name
FROM (SELECT {EVERY_CALENDAR_DAY} AS day)
UNION ALL SELECT 'indicator', indicator_id, area, indicator_name FROM indicators
UNION ALL SELECT list_name, dim_no, code, code_label FROM code_lists
WHERE list_name IN ('market', 'fuel', 'vehicle_type') AND dim_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, dim_no ORDER BY code) = 1
"""

MONTHLY_BATCH_SQL = _build_current_batch_sql(
    series_sql.MACRO_OBSERVATIONS_SQL,
    series_sql.RATE_OBSERVATIONS_SQL,
    series_sql.COMMODITY_OBSERVATIONS_SQL,
    sheets_sql.FREIGHT_OBSERVATIONS_SQL,
    *_REPORTS,
)

PENDING_CHANGES_SQL = f"""
SELECT area, feed, count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'revised') AS revised,
       count(*) FILTER (change = 'erased') AS erased, count(*) FILTER (change = 'unchanged') AS unchanged
FROM (SELECT indicator_id,
             CASE WHEN s.value_id IS NULL THEN 'added'
                  WHEN b.obs_value IS NOT DISTINCT FROM s.obs_value THEN 'unchanged'
                  WHEN b.obs_value IS NULL THEN 'erased'
                  ELSE 'revised' END AS change
      FROM ({MONTHLY_BATCH_SQL}) b LEFT JOIN stored_values s USING (indicator_id, date_key, vehicle_type))
JOIN indicators USING (indicator_id) GROUP BY area, feed
"""

_CROSSTAB_BATCH = _build_current_batch_sql(
    sheets_sql.QUARTERLY_OBSERVATIONS_SQL,
    sheets_sql.MONTHLY_AND_YEARLY_CROSSTABS,
    series_sql.RATE_OBSERVATIONS_SQL,
    f"SELECT * FROM ({series_sql.COMMODITY_OBSERVATIONS_SQL}) WHERE date_key BETWEEN 20000101 AND 20251231",
    *_REPORTS,
)

UPSERTED_VALUES_SQL = _build_values_upsert_sql(series_sql.MACRO_OBSERVATIONS_SQL)

BACKFILLED_VALUES_SQL = f"SELECT * EXCLUDE (outcome) FROM ({_build_values_upsert_sql(REPORT_OBSERVATIONS_SQL)})"

UPSERTED_COUNTS_SQL = _build_counts_upsert_sql(DAILY_COUNTS_SQL)

INCREMENTAL_COUNTS_SQL = _build_counts_upsert_sql(f"""
SELECT * FROM ({DAILY_COUNTS_SQL})
WHERE date_key // 100 = 202509 OR date_key IN (
    SELECT {date_key("registered_on")} FROM (FROM light_registrations UNION ALL FROM heavy_registrations)
    WHERE loaded_at >= TIMESTAMP '2025-09-15')
""")

REFRESHED_FACTS_SQL = _build_facts_union_sql(
    _build_values_upsert_sql(MONTHLY_BATCH_SQL), UPSERTED_COUNTS_SQL
)

CROSSTAB_REFRESHED_FACTS_SQL = _build_facts_union_sql(
    _build_values_upsert_sql(_CROSSTAB_BATCH),
    _build_counts_upsert_sql(
        build_daily_counts_sql("fuel_code", "1990-01-01"), _IS_LATEST_IN_SEGMENT
    ),
)

ROLLED_BACK_FACTS_SQL = _build_facts_union_sql(
    f"SELECT * REPLACE ({_IS_LATEST_IN_SERIES} AS is_latest) FROM stored_values WHERE date_key <= 20250731",
    f"SELECT * REPLACE ({_IN_LATEST_MONTH} AS is_latest) FROM stored_counts WHERE date_key <= 20250731",
)

EXTENDED_VALUES_SQL = f"""
SELECT * EXCLUDE (is_latest), false AS inserted FROM stored_values
UNION ALL
SELECT (SELECT coalesce(max(value_id), 0) FROM stored_values) + row_number() OVER (ORDER BY indicator_id, date_key),
       indicator_id, date_key, vehicle_type, obs_value, true
FROM (SELECT * FROM {series_sql.MACRO_LINES}
      QUALIFY row_number() OVER (PARTITION BY indicator_id, date_key ORDER BY line_id) = 1)
ANTI JOIN stored_values USING (indicator_id, date_key, vehicle_type)
"""

REFLAGGED_VALUES_SQL = """
SELECT value_id, indicator_id, date_key, vehicle_type, obs_value, latest_date_key,
       date_key = latest_date_key AS is_latest,
       s.is_latest <> (date_key = latest_date_key) AS flag_moved
FROM stored_values s
JOIN (SELECT indicator_id, vehicle_type, max(date_key) AS latest_date_key FROM stored_values GROUP BY ALL)
USING (indicator_id, vehicle_type)
"""

KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS problem,
       array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_text, row_count
FROM (SELECT [{", ".join(f"{column}::VARCHAR" for column in key_columns.split())}] AS parts, count(*) AS row_count
      FROM {table} GROUP BY ALL)
WHERE problem = 'null_key' OR row_count > 1
"""
    for table, key_columns in (
        ("type_approvals", "approval_code"),
        ("cancel_overrides", "branch registration_id"),
        ("series_observations", "line_id"),
        ("commodity_prices", "line_id"),
        ("stored_values", "indicator_id date_key vehicle_type"),
        ("stored_counts", "date_key fuel_no market_no"),
    )
)

_CALENDAR_KEYS = f"SELECT {date_key(EVERY_CALENDAR_DAY)}"

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value, count(*) AS row_count
FROM {table} child
WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({parent_keys_sql}) parent(id) WHERE parent.id = child.{column})
GROUP BY {column}
"""
    for table, column, parent_keys_sql in (
        ("stored_values", "indicator_id", "SELECT indicator_id FROM indicators"),
        (
            "stored_values",
            "vehicle_type",
            "SELECT dim_no FROM code_lists WHERE list_name = 'vehicle_type'",
        ),
        ("stored_values", "date_key", _CALENDAR_KEYS),
        (
            "stored_counts",
            "fuel_no",
            "SELECT dim_no FROM code_lists WHERE list_name = 'fuel'",
        ),
        (
            "stored_counts",
            "market_no",
            "SELECT dim_no FROM code_lists WHERE list_name = 'market'",
        ),
        ("stored_counts", "date_key", _CALENDAR_KEYS),
        (
            "light_registrations",
            "approval_code",
            "SELECT approval_code FROM type_approvals",
        ),
        (
            "light_registrations",
            "market_code",
            "SELECT code FROM code_lists WHERE list_name = 'market'",
        ),
        (
            "heavy_registrations",
            "approval_code",
            "SELECT approval_code FROM type_approvals",
        ),
        (
            "heavy_registrations",
            "market_code",
            "SELECT code FROM code_lists WHERE list_name = 'market'",
        ),
        (
            "type_approvals",
            "fuel_code",
            "SELECT code FROM code_lists WHERE list_name = 'fuel'",
        ),
        (
            "type_approvals",
            "power_code",
            "SELECT code FROM code_lists WHERE list_name = 'fuel'",
        ),
        (
            "cancel_overrides",
            "registration_id",
            "SELECT registration_id FROM light_registrations WHERE child.branch = 'light' "
            "UNION ALL SELECT registration_id FROM heavy_registrations WHERE child.branch = 'heavy'",
        ),
    )
)

STAR_VIEW_SQL = f"""
SELECT indicator_id, date_key, vehicle_type, obs_value, year(full_date)::INT AS year, month(full_date)::INT AS month,
       day(full_date)::INT AS day, 'Q' || quarter(full_date) AS quarter, full_date, area, source_name, source_desc,
       indicator_name, unit, is_percent, is_latest
FROM (SELECT *, {date_from_key("date_key")} AS full_date FROM stored_values) JOIN indicators USING (indicator_id)
WHERE full_date {IN_CALENDAR_RANGE}
"""

EXPORTED_VALUES_SQL = f"""
SELECT value_id::VARCHAR AS value_id, v.indicator_id::VARCHAR AS indicator_id, date_key::VARCHAR AS date_key,
       vehicle_type::VARCHAR AS vehicle_type, obs_value::FLOAT AS obs_value, {_format_boolean("is_latest")} AS is_latest,
       {_strip_non_latin1("indicator_name")} AS indicator_name, {_strip_non_latin1("unit")} AS unit
FROM stored_values v LEFT JOIN indicators USING (indicator_id)
"""

EXPORTED_INDICATORS_SQL = f"""
SELECT indicator_id::VARCHAR AS indicator_id, nullif({_strip_non_latin1("area")}, '') AS area,
       indicator_no::VARCHAR AS indicator_no,
       nullif({_strip_non_latin1("indicator_name")}, '') AS indicator_name, nullif({_strip_non_latin1("unit")}, '') AS unit,
       {_format_boolean("is_percent")} AS is_percent, source_no::VARCHAR AS source_no,
       nullif({_strip_non_latin1("source_name")}, '') AS source_name, nullif({_strip_non_latin1("source_desc")}, '') AS source_desc,
       (SELECT count(*) FROM stored_values v WHERE v.indicator_id = i.indicator_id) AS fact_rows
FROM indicators i
"""

_ROLLBACK_TEMPLATE = "FROM (FROM {} WHERE date_key <= 20250731) s"

# Corrections are omitted because their files cannot be read from SQL.
RELOADED_FACTS_SQL = f"""
SELECT *, CASE WHEN NOT (EXISTS (FROM stored_values v WHERE (v.indicator_id, v.vehicle_type, v.date_key)
                                                          = (f.indicator_id, f.vehicle_type, f.date_key))
                      OR EXISTS (FROM stored_counts c WHERE (c.market_no, c.fuel_no, c.date_key)
                                                          = (f.market_no, f.fuel_no, f.date_key))) THEN 'new'
               WHEN date_key <= 20250731 THEN 'survived' ELSE 'reloaded' END AS origin
FROM ({re.sub(r"FROM (stored_\w+) s", lambda match: _ROLLBACK_TEMPLATE.format(match[1]), REFRESHED_FACTS_SQL)}) f
"""

PUBLISHED_SOURCES_SQL = f"""
WITH facts AS (
    SELECT 'before' AS stage, * FROM ({_build_facts_union_sql("FROM stored_values", "FROM stored_counts")})
    UNION ALL SELECT 'after', * FROM ({ROLLED_BACK_FACTS_SQL})
), served AS (
    SELECT stage, 'fact_' || fact AS view_name, date_key, is_latest FROM facts
    UNION ALL SELECT stage, 'star_view', date_key, is_latest FROM facts JOIN indicators USING (indicator_id)
              WHERE date_key IN ({_CALENDAR_KEYS})
    UNION ALL SELECT unnest(['before', 'after']), 'dim_' || dimension, NULL, NULL FROM ({DIMENSION_MEMBERS_SQL})
)
SELECT stage, channel, view_name, count(*) AS row_count, max(date_key) AS newest_date_key,
       sum(is_latest::INT)::BIGINT AS latest_rows
FROM served, (SELECT unnest(['view', 'parquet', 'csv']) AS channel)
WHERE channel = 'view' OR view_name <> 'star_view' GROUP BY ALL
"""

# New dimension members get IDs in (area, indicator_no) order; other orderings would also be valid.
ONBOARDED_VALUES_SQL = f"""
WITH added AS (
    SELECT (SELECT max(indicator_id) FROM (FROM indicators UNION ALL BY NAME FROM stored_values))
           + row_number() OVER (ORDER BY area, indicator_no) AS indicator_id, 'commodity' AS feed, *
    FROM (FROM (SELECT DISTINCT area FROM indicators),
               (VALUES (24, 'CORO', 'Oro'), (40, 'CZINCO', 'QuotaZinco'), (41, 'CGOMMA', 'QuotaGomma'),
                       (42, 'CNICHEL', 'QuotaNichel')) seeds(indicator_no, series_key, indicator_name))
    ANTI JOIN indicators USING (area, indicator_no))
SELECT area, indicator_no, indicator_id, indicator_name, new_member, value_id, date_key, vehicle_type, obs_value,
       is_latest
FROM (SELECT *, false AS new_member FROM indicators UNION ALL BY NAME SELECT *, true AS new_member FROM added)
LEFT JOIN ({_build_values_upsert_sql(series_sql.COMMODITY_OBSERVATIONS_SQL.replace("indicators", "added"))})
    USING (indicator_id)
"""
