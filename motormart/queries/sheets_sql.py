"""Expected results of the spreadsheet queries, in DuckDB SQL."""

from __future__ import annotations

from motormart.queries.series_sql import MACRO_OBSERVATIONS_SQL
from motormart.queries.shared_sql import (
    IN_CALENDAR_RANGE,
    date_key,
    date_from_key,
    is_loadable,
    month_number,
    number,
    parse_period_start,
    trimmed,
)

_FILE_SUFFIX_PATTERN = r"' ([A-Za-z]+) ([0-9]{4})\.xlsx$'"
REPORT_MONTH = f"""make_date(try_cast(regexp_extract(file_name, {_FILE_SUFFIX_PATTERN}, 2) AS INT),
    {month_number(f"regexp_extract(file_name, {_FILE_SUFFIX_PATTERN}, 1)")}, 1)"""
_EFFECT_LABEL = f"if({trimmed('cells[3]')} = '\N{INCREMENT} Fatturato', 'Delta Fatturato', {trimmed('cells[3]')})"


def _build_headers_sql(sheets: str, header_row: int) -> str:
    """Build a subquery for the header cells of the sheets matching ``sheets``; ``pos`` is zero-based."""
    return f"""(
    SELECT feed, area, file_name, modified_at, sheet, len(cells) AS width, unnest(cells) AS heading,
           unnest(range(len(cells))) AS pos
    FROM sheet_rows WHERE {sheets} AND row_idx = {header_row})"""


def _build_cells_sql(headers_sql: str, header_row: int) -> str:
    return f"""(
    SELECT *, cells[pos + 1] AS raw FROM sheet_rows JOIN {headers_sql} USING (feed, area, file_name, modified_at, sheet)
    WHERE row_idx > {header_row})"""


def _build_observations_sql(
    cells_sql: str,
    join_condition: str,
    date_expr: str,
    vehicle_type: str = "2",
    first: str = "",
) -> str:
    """Build a query that deduplicates loadable cells to one per indicator, date and vehicle type.

    ``join_condition`` matches a cell ``c`` to an indicator ``i``.
    """
    return f"""
SELECT indicator_id, {date_key("day")} AS date_key, vehicle_type, {number("raw")} AS obs_value
FROM (SELECT c.*, i.indicator_id, ({date_expr})::DATE AS day, ({vehicle_type})::INT AS vehicle_type
      FROM {cells_sql} c JOIN indicators i ON i.area = c.area WHERE {join_condition})
WHERE day {IN_CALENDAR_RANGE} AND {is_loadable("raw")}
QUALIFY row_number() OVER (PARTITION BY indicator_id, day, vehicle_type
                           ORDER BY {first} modified_at DESC, file_name DESC, row_idx DESC, pos DESC) = 1
"""


def _build_crosstab_sql(
    feeds: str, header_row: int, cell_filter: str, date_expr: str
) -> str:
    return _build_observations_sql(
        _build_cells_sql(
            _build_headers_sql(f"feed IN ({feeds}) AND sheet = 'Dati'", header_row),
            header_row,
        ),
        f"i.crosstab = c.feed AND i.source_label = {trimmed('cells[1]')} AND {cell_filter}",
        date_expr,
    )


def _build_month_columns_sql(sheet: str, header_row: int) -> str:
    sheet_filter = f"feed = 'report' AND sheet IN ('Auto-{sheet}', 'Truck-{sheet}')"
    return f"""(
    SELECT *, {month_number("heading")} AS month, {REPORT_MONTH} AS report_month FROM {_build_headers_sql(sheet_filter, header_row)}
    WHERE pos BETWEEN 3 AND 14 AND month IS NOT NULL)"""


def _build_effects_sql(
    columns_sql: str,
    header_row: int,
    feed: str,
    year_expr: str,
    cell_filter: str = "true",
) -> str:
    return _build_observations_sql(
        _build_cells_sql(columns_sql, header_row),
        f"i.feed = '{feed}' AND i.source_label = {_EFFECT_LABEL} AND {cell_filter}",
        f"make_date({year_expr}, month, 1)",
        vehicle_type="sheet LIKE 'Truck-%'",
        first="report_month DESC,",
    )


LATEST_FILES_SQL = """
SELECT area, feed, sheet, row_idx, file_name, modified_at, cells FROM sheet_rows
QUALIFY rank() OVER (PARTITION BY area, feed ORDER BY modified_at DESC, file_name DESC) = 1
"""

DUE_REPORT_SQL = f"""
SELECT area, sheet, row_idx, file_name, modified_at, cells FROM sheet_rows
WHERE feed = 'report' AND {REPORT_MONTH} = DATE '2025-09-01'
QUALIFY rank() OVER (PARTITION BY area ORDER BY modified_at DESC, file_name DESC) = 1
"""

SELECTED_REPORTS_SQL = f"""
WITH runs AS (
    SELECT *, date_trunc('month', run_date - INTERVAL 1 MONTH)::DATE AS report_month,
           date_trunc('month', run_date - INTERVAL 2 MONTH)::DATE AS price_month,
           date_trunc('month', run_date - INTERVAL 3 MONTH)::DATE AS lookback_start
    FROM (SELECT area, make_date(2025, unnest(range(1, 11)), 15) AS run_date
          FROM (SELECT DISTINCT area FROM indicators))),
files AS (
    SELECT area, {REPORT_MONTH} AS report_month, file_name, modified_at, count(DISTINCT sheet) AS sheet_count
    FROM sheet_rows WHERE feed = 'report' GROUP BY ALL)
SELECT runs.*, file_name, modified_at, coalesce(sheet_count, 0) AS sheet_count
FROM runs LEFT JOIN files USING (area, report_month)
QUALIFY row_number() OVER (PARTITION BY area, run_date ORDER BY modified_at DESC, file_name DESC) = 1
"""

REPORT_LAYOUT_SQL = f"""
WITH expected AS (
    SELECT *, unnest(['Prezzi Medi', 'Auto-Rolling MERCATO', 'Truck-Rolling MERCATO', 'Auto-Puntuale MERCATO',
                      'Truck-Puntuale MERCATO', 'Auto-Progressivo MERCATO', 'Truck-Progressivo MERCATO']) AS sheet,
           unnest([5, 35, 35, 34, 34, 33, 33]) AS header_row
    FROM (SELECT DISTINCT feed, area, file_name, modified_at FROM sheet_rows WHERE feed = 'report')),
found AS (
    SELECT area, file_name, modified_at, sheet, count(row_idx) AS row_count,
           coalesce(sum(CASE WHEN row_idx <> header_row THEN 0
               WHEN sheet = 'Prezzi Medi' THEN len([c FOR c IN cells
                   IF regexp_full_match({trimmed("c")}, 'Delta % Prezzo Medio (Puntuale|YTD|Rolling)')])
               ELSE len([c FOR c IN cells[4:15] IF {month_number("c")} IS NOT NULL]) END), 0)::INT AS columns_found,
           (count(*) FILTER (if(sheet = 'Prezzi Medi', row_idx IN (6, 7), row_idx > header_row AND {_EFFECT_LABEL}
               IN ('Delta Fatturato', 'Effetto Volumi', 'Effetto Mix CP', 'Effetto Prezzi'))))::INT AS rows_found
    FROM expected LEFT JOIN sheet_rows USING (feed, area, file_name, modified_at, sheet)
    GROUP BY area, file_name, modified_at, sheet)
SELECT * EXCLUDE (row_count),
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN if(sheet = 'Prezzi Medi', columns_found <> 3, columns_found < 11) THEN 'bad_header'
            WHEN rows_found <> if(sheet = 'Prezzi Medi', 2, 4) THEN 'bad_rows'
            ELSE 'ok' END AS verdict
FROM found
"""

_FREIGHT_COLUMNS = f"""(
    SELECT *, min(pos) FILTER ({trimmed("heading")} = 'idData')
              OVER (PARTITION BY area, file_name, modified_at) AS date_pos
    FROM {_build_headers_sql("feed = 'freight' AND sheet = 'Dati'", 1)})"""

FREIGHT_OBSERVATIONS_SQL = _build_observations_sql(
    _build_cells_sql(_FREIGHT_COLUMNS, 1),
    f"i.feed = 'freight' AND i.source_label = {trimmed('heading')}",
    date_from_key(trimmed("cells[date_pos + 1]")),
)

PRICE_OBSERVATIONS_SQL = _build_observations_sql(
    _build_cells_sql(
        _build_headers_sql("feed = 'report' AND sheet = 'Prezzi Medi'", 5), 5
    ),
    f"i.feed = 'price' AND i.source_label = {trimmed('heading')} AND row_idx IN (6, 7)",
    f"{REPORT_MONTH} - INTERVAL 1 MONTH",
    vehicle_type="row_idx - 6",
)

_ROLLING_COLUMNS = f"""(
    SELECT *, year(report_month) - (arg_max(month, pos) OVER one_sheet > month(report_month))::INT
              - coalesce(pos < min(pos) FILTER (month = 1) OVER one_sheet, false)::INT AS column_year
    FROM {_build_month_columns_sql("Rolling MERCATO", 35)}
    WINDOW one_sheet AS (PARTITION BY area, file_name, modified_at, sheet))"""

ROLLING_OBSERVATIONS_SQL = _build_effects_sql(
    _ROLLING_COLUMNS, 35, "rolling", "column_year"
)

YEAR_TO_DATE_OBSERVATIONS_SQL = " UNION ALL ".join(
    _build_effects_sql(
        _build_month_columns_sql(sheet, header_row),
        header_row,
        feed,
        "year(report_month)",
        f"{number('raw')} IS NOT NULL",
    )
    for sheet, header_row, feed in (
        ("Puntuale MERCATO", 34, "month"),
        ("Progressivo MERCATO", 33, "ytd"),
    )
)

QUARTERLY_OBSERVATIONS_SQL = _build_crosstab_sql(
    "'gdp', 'growth'",
    7,
    "pos >= 1 AND row_idx NOT IN (8, 9, 13)",
    f"{parse_period_start('heading', 'quarter')} + INTERVAL 2 MONTH",
)

JOBLESS_OBSERVATIONS_SQL = _build_crosstab_sql(
    "'jobless'",
    7,
    f"pos >= 2 AND {trimmed('cells[2]')} = '15-74 anni'",
    parse_period_start("heading", "month"),
)

ENERGY_OBSERVATIONS_SQL = _build_crosstab_sql(
    "'energy'", 6, "pos BETWEEN 1 AND width - 2", parse_period_start("heading", "month")
)

_YEARLY = _build_crosstab_sql(
    "'prices'", 6, "pos >= 1", parse_period_start("heading", "year")
)

YEARLY_OBSERVATIONS_SQL = f"SELECT *, '0' AS quarter_label FROM ({_YEARLY})"

CONFIDENCE_OBSERVATIONS_SQL = _build_observations_sql(
    "(SELECT *, 1 AS pos, cells[2] AS raw FROM sheet_rows "
    "WHERE feed = 'confidence' AND sheet = 'Dati' AND row_idx > 7)",
    "i.crosstab = 'confidence'",
    parse_period_start("cells[1]", "month"),
)

MONTHLY_AND_YEARLY_CROSSTABS = " UNION ALL ".join(
    (
        JOBLESS_OBSERVATIONS_SQL,
        CONFIDENCE_OBSERVATIONS_SQL,
        ENERGY_OBSERVATIONS_SQL,
        _YEARLY,
    )
)

CROSSTAB_COMPARISON_SQL = f"""
SELECT indicator_id, date_key, c.obs_value AS crosstab_value, s.obs_value AS series_value,
       CASE WHEN s.vehicle_type IS NULL THEN 'crosstab_only'
            WHEN c.vehicle_type IS NULL THEN 'series_only'
            WHEN c.obs_value IS NOT DISTINCT FROM s.obs_value THEN 'equal'
            ELSE 'differs' END AS verdict
FROM (SELECT * REPLACE (date_key - 200 AS date_key) FROM ({QUARTERLY_OBSERVATIONS_SQL})
      UNION ALL {MONTHLY_AND_YEARLY_CROSSTABS}) c
FULL JOIN ({MACRO_OBSERVATIONS_SQL}) s USING (indicator_id, date_key)
"""
