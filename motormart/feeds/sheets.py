"""Transformations shared by all sheet layouts for converting spreadsheet rows to observations.

A layout is a function from sheet rows to *cells*. A cell has the sheet row's columns plus:

- ``position``, ``raw_value``: its column index and raw text;
- ``route``, ``label``: join keys matched against an indicator's feed or cross-tab, and its source label;
- ``raw_period``, ``day``: its raw period and the parsed date, null if parsing fails;
- optionally ``vehicle_type``, and ``must_map`` if a label without an indicator is an error.

All layouts share one aggregation and one join, regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.feeds.screening import NormalizedFeed, to_rejects, parse_and_validate
from motormart.functions.dates import month_number
from motormart.functions.text import is_blank, trimmed
from motormart.operators.frames import (
    greatest_per_key,
    build_bloom_filter,
    union_by_name,
    summarize,
    with_computed_columns,
)
from motormart.operators.merge import find_new_rows
from motormart.schemas import NO_VEHICLE

Layout = Callable[[DataFrame], DataFrame]

# Name of the data sheet in downloaded and manually maintained workbooks.
DATA_SHEET = "Dati"
CROSSTAB_ROUTE = "crosstab:"
# This cross-tab holds a single series, so it maps to its indicators regardless of their label.
UNLABELLED_CROSSTAB = "confidence"

_SHEET_KEY = ["feed", "area", "file_name", "saved", "sheet"]
_ROUTING_KEY = ["area", "route", "label"]
_OPTIONAL_COLUMNS = {
    "vehicle_type": str(NO_VEHICLE),
    "must_map": "false",
    "report_month": "DATE(NULL)",
}
_REJECT_DETAIL_COLUMNS = (
    "file_name",
    "saved",
    "sheet",
    "row_idx",
    "position",
    "label",
    "raw_period",
    "raw_value",
)


def report_month(file_name: Column | str) -> Column:
    """The first day of the month in a name that ends like ``... Settembre 2025.xlsx``, else null."""
    suffix_pattern = r" ([A-Za-z]++) ([0-9]{4})\.xlsx\z"
    year_start = F.regexp_extract(file_name, suffix_pattern, 2).try_cast("date")
    return F.add_months(
        year_start, month_number(F.regexp_extract(file_name, suffix_pattern, 1)) - 1
    )


def filter_latest_files(sheet_rows: DataFrame) -> DataFrame:
    """Keep the rows of the most recently modified file per area and feed, breaking ties by greatest file name."""
    file_key = ["area", "feed", "modified_at", "file_name"]
    return sheet_rows.join(
        greatest_per_key(
            sheet_rows.select(*file_key).distinct(), file_key[:2], file_key[2:]
        ),
        file_key,
        "left_semi",
    )


def join_header(
    sheet_rows: DataFrame,
    header_row: str,
    parse_header: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join the rows below each sheet's header with the columns that ``parse_header`` adds to the header row.

    ``header_row`` is a SQL expression. Headers are parsed once per sheet and attached with a join, which
    avoids processing a whole sheet in one task.
    """
    headers = parse_header(sheet_rows.where(f"row_idx = {header_row}"))
    added_columns = (name for name in headers.columns if name not in sheet_rows.columns)
    return sheet_rows.where(f"row_idx > {header_row}").join(
        headers.selectExpr(*_SHEET_KEY, *added_columns), _SHEET_KEY
    )


def unpivot(sheet_rows: DataFrame) -> DataFrame:
    """Explode the ``columns`` array of structs, adding the cell at each struct's ``position`` as ``raw_value``."""
    return sheet_rows.selectExpr("* EXCEPT (columns)", "inline(columns)").selectExpr(
        "*", "get(cells, position) AS raw_value"
    )


def labelled_columns(headers: DataFrame) -> DataFrame:
    """Parse headers of measure names into ``columns``, using each trimmed heading as the ``label``."""

    def build_column_struct(heading: Column, position: Column) -> Column:
        return F.struct(position.alias("position"), trimmed(heading).alias("label"))

    return with_computed_columns(
        headers, columns=F.transform("cells", build_column_struct)
    )


def normalize_sheets(
    sheet_rows: DataFrame,
    indicators: DataFrame,
    layouts: Iterable[Layout],
    recency: str = "modified_at",
) -> NormalizedFeed:
    """Normalize every file that the layouts recognise into observations.

    Valid cells are deduplicated per observation, keeping the greatest by report month, ``recency`` column, file
    name, row and position, even if it is blank. The output includes this sort key as the ``precedence`` struct, plus
    ``label`` and ``indicator_no``. Rejects are invalid cells of mapped series and unmapped ``must_map`` cells.
    """
    sheet_rows = sheet_rows.withColumnRenamed(recency, "saved")
    layout_cells = [layout(sheet_rows) for layout in layouts]
    cells = parse_and_validate(
        union_by_name(map(_conform_cell_schema, layout_cells)),
        F.col("day"),
        "raw_value",
    )
    routes = _build_indicator_routes(indicators)

    precedence = (
        "struct(report_month, saved, file_name, row_idx, position) AS precedence"
    )
    deduplicated = summarize(
        cells.where("reason IS NULL"),
        [*_ROUTING_KEY, "date_key", "vehicle_type"],
        f"max(struct({precedence}, number)) AS winner",
    )
    observations = deduplicated.join(routes, _ROUTING_KEY).selectExpr(
        "indicator_id",
        "date_key",
        "vehicle_type",
        "winner.number AS obs_value",
        "winner.precedence",
        "label",
        "indicator_no",
    )

    is_spacer = (
        F.expr("first_day IS NULL") & is_blank("raw_period") & is_blank("raw_value")
    )
    is_reject_candidate = F.expr("reason IS NOT NULL")
    if required_keys := [
        df.where("must_map").select(*_ROUTING_KEY)
        for df in layout_cells
        if "must_map" in df.columns
    ]:
        is_reject_candidate |= F.col("must_map") & build_bloom_filter(
            find_new_rows(union_by_name(required_keys).distinct(), routes, _ROUTING_KEY)
        )
    reject_candidates = cells.where(is_reject_candidate).where(~is_spacer)
    classified = reject_candidates.join(routes, _ROUTING_KEY, "left").withColumn(
        "reason",
        F.expr(
            "CASE WHEN indicator_id IS NOT NULL THEN reason WHEN must_map THEN 'unknown_label' END"
        ),
    )
    return NormalizedFeed(
        observations, to_rejects(classified, "route", _REJECT_DETAIL_COLUMNS)
    )


def _conform_cell_schema(cells: DataFrame) -> DataFrame:
    optional_exprs = (
        name if name in cells.columns else f"{default} AS {name}"
        for name, default in _OPTIONAL_COLUMNS.items()
    )
    return cells.selectExpr(
        "area", "route", "day", *_REJECT_DETAIL_COLUMNS, *optional_exprs
    )


def _build_indicator_routes(indicators: DataFrame) -> DataFrame:
    """Build the route and label lookup, with one row for each indicator's feed and one for its cross-tab."""
    return indicators.selectExpr(
        "indicator_id",
        "indicator_no",
        "area",
        f"stack(2, feed, source_label, '{CROSSTAB_ROUTE}' || crosstab, "
        f"IF(crosstab = '{UNLABELLED_CROSSTAB}', '', source_label)) AS (route, label)",
    )
