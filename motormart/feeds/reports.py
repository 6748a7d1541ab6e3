"""Parse the monthly spare-parts report, a seven-sheet workbook whose file name contains the report month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.feeds.sheets import (
    Layout,
    labelled_columns,
    report_month,
    join_header,
    unpivot,
)
from motormart.functions.dates import month_number, date_literal
from motormart.functions.text import is_blank, trimmed
from motormart.operators.frames import (
    greatest_per_key,
    summarize,
    with_computed_columns,
)
from motormart.periods import LOOKBACK_MONTHS, PRICE_LAG_MONTHS, REPORT_LAG_MONTHS
from motormart.schemas import CAR, TRUCK


@dataclass(frozen=True)
class EffectSheet:
    """Settings for a sheet that breaks revenue change down by effect. ``basis`` is also its indicators' feed name."""

    basis: str
    vehicle_type: int
    header_row: int


# Sheet names, headers and row labels as they appear in the source report. Row and column indexes are 0-based.
PRICE_SHEET = "Prezzi Medi"
PRICE_HEADER_ROW = 5
PRICE_ROW_VEHICLE_TYPES = {6: CAR, 7: TRUCK}
PRICE_HEADINGS = (
    "Delta % Prezzo Medio Puntuale",
    "Delta % Prezzo Medio YTD",
    "Delta % Prezzo Medio Rolling",
)
EFFECT_SHEETS = {
    "Auto-Rolling MERCATO": EffectSheet("rolling", CAR, 35),
    "Truck-Rolling MERCATO": EffectSheet("rolling", TRUCK, 35),
    "Auto-Puntuale MERCATO": EffectSheet("month", CAR, 34),
    "Truck-Puntuale MERCATO": EffectSheet("month", TRUCK, 34),
    "Auto-Progressivo MERCATO": EffectSheet("ytd", CAR, 33),
    "Truck-Progressivo MERCATO": EffectSheet("ytd", TRUCK, 33),
}
EFFECT_LABELS = (
    "Delta Fatturato",
    "Effetto Volumi",
    "Effetto Mix CP",
    "Effetto Prezzi",
)
RAW_REVENUE_LABEL = "\N{INCREMENT} Fatturato"
LABEL_POSITION = 2
FIRST_MONTH_POSITION = 3
NUM_MONTH_COLUMNS = 12


def price_cells(rows: DataFrame) -> DataFrame:
    """Unpivot the average-price sheet, whose values lag the report month by one month."""
    sheet_rows = rows.where(
        f"feed = 'report' AND sheet = '{PRICE_SHEET}' AND row_idx IN {(PRICE_HEADER_ROW, *PRICE_ROW_VEHICLE_TYPES)}"
    )
    data_rows = join_header(
        sheet_rows,
        str(PRICE_HEADER_ROW),
        lambda headers: labelled_columns(_filter_dated_reports(headers)),
    )
    when_clauses = " ".join(
        f"WHEN {row_idx} THEN {vehicle_type}"
        for row_idx, vehicle_type in PRICE_ROW_VEHICLE_TYPES.items()
    )
    return unpivot(data_rows).selectExpr(
        "*",
        "'price' AS route",
        f"CASE row_idx {when_clauses} END AS vehicle_type",
        f"add_months(report_month, {REPORT_LAG_MONTHS - PRICE_LAG_MONTHS}) AS day",
        "file_name AS raw_period",
    )


def build_effect_layout(*bases: str) -> Layout:
    """Build a layout that parses the effect sheets for the given bases (all by default) in a single pass.

    Blank cells in rolling sheets are loaded as null. In other sheets they represent future months and are dropped.
    """
    sheet_names = [
        name for name, spec in EFFECT_SHEETS.items() if spec.basis in bases or not bases
    ]

    def extract_cells(rows: DataFrame) -> DataFrame:
        sheet_rows = rows.where("feed = 'report'").where(
            F.col("sheet").isin(sheet_names)
        )
        data_rows = join_header(
            sheet_rows, _build_sheet_case_expr("header_row"), _infer_column_years
        )
        cells = unpivot(with_computed_columns(data_rows, label=_normalize_row_label()))
        return with_computed_columns(cells, must_map=~is_blank("raw_value")).where(
            "must_map OR route = 'rolling'"
        )

    return extract_cells


REPORT_LAYOUTS = (price_cells, build_effect_layout())


def _filter_dated_reports(rows: DataFrame) -> DataFrame:
    """Add ``report_month`` from the file name and drop drafts, which have no report month."""
    return with_computed_columns(rows, report_month=report_month("file_name")).where(
        "report_month IS NOT NULL"
    )


def _build_sheet_case_expr(field_name: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {getattr(spec, field_name)!r}"
        for name, spec in EFFECT_SHEETS.items()
    )
    return f"CASE sheet {when_clauses} END"


def _normalize_row_label() -> Column:
    """Trim the row label and spell out the revenue row's delta symbol to match the indicator labels."""
    label = trimmed(F.get("cells", LABEL_POSITION))
    return F.regexp_replace(label, rf"\A{RAW_REVENUE_LABEL}\z", EFFECT_LABELS[0])


def _parse_month_headings() -> Column:
    """Return an array with the position, raw header and month number (or null) of each candidate month column."""
    positions = F.expr(
        f"sequence({FIRST_MONTH_POSITION}, {FIRST_MONTH_POSITION + NUM_MONTH_COLUMNS - 1})"
    )

    def build_column_struct(position: Column) -> Column:
        heading = F.get("cells", position)
        return F.struct(
            position.alias("position"),
            heading.alias("raw_period"),
            month_number(heading).alias("month"),
        )

    return F.transform(positions, build_column_struct)


def _infer_column_years(headers: DataFrame) -> DataFrame:
    """Infer the year of each month column, since the headers contain only the month.

    A rolling sheet ends in the latest year that puts its last month on or before the report month, and columns
    before its first January belong to the previous year. All other sheets cover the report year.
    """
    last_month_sql = (
        "try_element_at(filter(headings, h -> h.month IS NOT NULL), -1).month"
    )
    january_position_sql = "get(filter(headings, h -> h.month = 1), 0).position"
    parsed_headers = with_computed_columns(
        _filter_dated_reports(headers),
        route=F.expr(_build_sheet_case_expr("basis")),
        vehicle_type=F.expr(_build_sheet_case_expr("vehicle_type")),
        headings=_parse_month_headings(),
    )
    headers_with_year = with_computed_columns(
        parsed_headers,
        last_year=F.expr(
            f"year(report_month) - IF(route = 'rolling' AND {last_month_sql} > month(report_month), 1, 0)"
        ),
        new_year_at=F.expr(f"IF(route = 'rolling', {january_position_sql}, NULL)"),
    )
    period_date_sql = (
        "make_date(last_year - IF(h.position < new_year_at, 1, 0), h.month, 1)"
    )
    return with_computed_columns(
        headers_with_year,
        columns=F.expr(
            f"transform(headings, h -> struct(h.position, h.raw_period, {period_date_sql} AS day))"
        ),
    )


def is_report_for_month(month: date) -> Column:
    """Return a predicate matching rows of report files named for ``month``, given as its first day."""
    return F.expr("feed = 'report'") & (
        report_month("file_name") == date_literal(month)
    )


def find_undated_reports(rows: DataFrame) -> DataFrame:
    """Return the report files that are never loaded because their name contains no report month."""
    files = rows.where("feed = 'report'").select("area", "file_name", "modified_at")
    return (
        with_computed_columns(files.distinct(), month=report_month("file_name"))
        .where("month IS NULL")
        .drop("month")
    )


def select_reports(
    rows: DataFrame, indicators: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the reporting periods and the report file to load, if any, for each area and run date."""
    files = summarize(
        rows.where("feed = 'report'"),
        ["area", "file_name", "modified_at"],
        "count(DISTINCT sheet) AS sheet_count",
    )
    latest_reports = greatest_per_key(
        with_computed_columns(files, report_month=report_month("file_name")),
        ["area", "report_month"],
        ["modified_at", "file_name"],
    )
    lags = {
        "report_month": REPORT_LAG_MONTHS,
        "price_month": PRICE_LAG_MONTHS,
        "lookback_start": LOOKBACK_MONTHS,
    }
    run_dates_sql = ", ".join(f"DATE '{run_date}'" for run_date in run_dates)
    runs = (
        indicators.select("area")
        .distinct()
        .selectExpr("area", f"explode(array({run_dates_sql})) AS run_date")
        .selectExpr(
            "*",
            *(
                f"add_months(trunc(run_date, 'month'), -{lag}) AS {name}"
                for name, lag in lags.items()
            ),
        )
    )
    return runs.join(latest_reports, ["area", "report_month"], "left").selectExpr(
        *runs.columns,
        "file_name",
        "modified_at",
        "coalesce(sheet_count, 0) AS sheet_count",
    )


def check_layout(rows: DataFrame) -> DataFrame:
    """Validate the header and label positions of every expected sheet in each report file.

    Each sheet row is reduced to two counts before the only shuffle.
    """
    is_price_sheet = F.expr(f"sheet = '{PRICE_SHEET}'")
    header_offset = F.expr(
        f"row_idx - IF(sheet = '{PRICE_SHEET}', {PRICE_HEADER_ROW}, {_build_sheet_case_expr('header_row')})"
    )
    price_heading_count = F.size(
        F.filter("cells", lambda cell: trimmed(cell).isin(*PRICE_HEADINGS))
    )
    month_heading_count = F.size(F.array_compact(_parse_month_headings()["month"]))
    heading_count = F.when(is_price_sheet, price_heading_count).otherwise(
        month_heading_count
    )
    is_data_row = F.when(
        is_price_sheet, F.col("row_idx").isin(*PRICE_ROW_VEHICLE_TYPES)
    ).otherwise((header_offset > 0) & _normalize_row_label().isin(*EFFECT_LABELS))
    rows_with_counts = rows.where("feed = 'report'").withColumns(
        {
            "headings": F.when(header_offset == 0, heading_count).otherwise(0),
            "data_rows": F.when(is_data_row, 1).otherwise(0),
        }
    )

    sheet_names = [PRICE_SHEET, *EFFECT_SHEETS]
    sheet_aggregates_sql = ", ".join(
        f"struct('{name}' AS sheet, INT(sum(headings) FILTER (WHERE sheet = '{name}')) AS headings, "
        f"INT(sum(data_rows) FILTER (WHERE sheet = '{name}')) AS data_rows)"
        for name in sheet_names
    )
    file_keys = ["area", "file_name", "modified_at"]
    # One month column of an effect sheet may be a spacer.
    return (
        summarize(
            rows_with_counts, file_keys, f"array({sheet_aggregates_sql}) AS sheets"
        )
        .selectExpr(*file_keys, "inline(sheets)")
        .selectExpr(
            *file_keys,
            "sheet",
            "coalesce(headings, 0) AS columns_found",
            "coalesce(data_rows, 0) AS rows_found",
            f"""CASE WHEN headings IS NULL THEN 'missing'
                     WHEN IF(sheet = '{PRICE_SHEET}', headings != {len(PRICE_HEADINGS)}, headings < {NUM_MONTH_COLUMNS - 1})
                         THEN 'bad_header'
                     WHEN data_rows != IF(sheet = '{PRICE_SHEET}', {len(PRICE_ROW_VEHICLE_TYPES)}, {len(EFFECT_LABELS)})
                         THEN 'bad_rows'
                     ELSE 'ok' END AS verdict""",
        )
    )
