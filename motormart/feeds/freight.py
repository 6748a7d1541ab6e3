"""Parse the manually maintained freight workbook, which has one row per week and one column per route."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.feeds.sheets import DATA_SHEET, labelled_columns, join_header, unpivot
from motormart.functions.dates import parse_compact_date
from motormart.operators.frames import with_computed_columns

HEADER_ROW = 1
# Header of the column that holds each week's date as yyyyMMdd.
DATE_HEADING = "idData"


def freight_cells(rows: DataFrame) -> DataFrame:
    """Unpivot the freight sheet. Columns are resolved by header, so their order does not matter."""
    sheet_rows = rows.where(f"feed = 'freight' AND sheet = '{DATA_SHEET}'")
    weekly_rows = join_header(sheet_rows, str(HEADER_ROW), labelled_columns).selectExpr(
        "*",
        "'freight' AS route",
        f"get(cells, INT(array_position(columns.label, '{DATE_HEADING}')) - 1) AS raw_period",
    )
    return unpivot(
        with_computed_columns(weekly_rows, day=parse_compact_date("raw_period"))
    )
