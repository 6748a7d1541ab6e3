"""Parse crosstabs from the statistical office's data browser, with one row per label and one column per period."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.feeds.screening import is_not_available
from motormart.feeds.series import normalize_macro
from motormart.feeds.sheets import (
    CROSSTAB_ROUTE,
    DATA_SHEET,
    UNLABELLED_CROSSTAB,
    Layout,
    normalize_sheets,
    join_header,
    unpivot,
)
from motormart.functions.dates import period_start, quarter_last_month
from motormart.functions.text import trimmed
from motormart.operators.frames import with_computed_columns


@dataclass(frozen=True)
class Crosstab:
    """Layout settings for a crosstab. Cell 0 holds the row label, and ``second_label`` filters rows on cell 1."""

    header_row: int
    grain: str
    filler_rows: tuple[int, ...] = ()
    second_label: str | None = None
    trailing_columns: int = 0

    @property
    def label_columns(self) -> int:
        """The number of label columns before the value columns."""
        return 2 if self.second_label else 1


# Crosstab layout settings by feed. Row indexes are 0-based.
CROSSTABS = {
    "gdp": Crosstab(7, "quarter", filler_rows=(8, 9, 13)),
    "growth": Crosstab(7, "quarter", filler_rows=(8, 9, 13)),
    "jobless": Crosstab(7, "month", second_label="15-74 anni"),
    "energy": Crosstab(6, "month", trailing_columns=1),
    "prices": Crosstab(6, "year"),
}
CONFIDENCE_HEADER_ROW = 7


def build_crosstab_layout(*feeds: str, quarter_anchor: str = "end") -> Layout:
    """Build a layout that parses the given crosstab feeds (all by default) in a single pass.

    Quarters are keyed on their last month. Use ``quarter_anchor="start"`` for the first, as in long-format series.
    """
    specs = {feed: CROSSTABS[feed] for feed in feeds or CROSSTABS}

    def build_feed_case_expr(get_setting: Callable[[Crosstab], object]) -> str:
        when_clauses = " ".join(
            f"WHEN '{feed}' THEN {get_setting(spec)}" for feed, spec in specs.items()
        )
        return f"CASE feed {when_clauses} END"

    def parse_period(heading: Column, grain: str) -> Column:
        start_date = period_start(heading, [grain])
        anchor_date = (
            quarter_last_month(start_date)
            if (grain, quarter_anchor) == ("quarter", "end")
            else start_date
        )
        return F.when(
            F.expr(build_feed_case_expr(lambda spec: spec.grain == grain)), anchor_date
        )

    def build_column_struct(heading: Column, position: Column) -> Column:
        period_date = F.coalesce(
            *(
                parse_period(heading, grain)
                for grain in sorted({spec.grain for spec in specs.values()})
            )
        )
        return F.struct(
            position.alias("position"),
            heading.alias("raw_period"),
            period_date.alias("day"),
        )

    def parse_header(headers: DataFrame) -> DataFrame:
        label_count_sql = build_feed_case_expr(lambda spec: spec.label_columns)
        trailing_count_sql = build_feed_case_expr(lambda spec: spec.trailing_columns)
        value_count = F.expr(
            f"greatest(size(cells) - {label_count_sql} - {trailing_count_sql}, 0)"
        )
        return with_computed_columns(
            headers,
            columns=F.slice(
                F.transform("cells", build_column_struct),
                F.expr(f"{label_count_sql} + 1"),
                value_count,
            ),
        )

    def extract_cells(rows: DataFrame) -> DataFrame:
        sheet_rows = rows.where(F.col("feed").isin(*specs)).where(
            f"sheet = '{DATA_SHEET}'"
        )
        for feed, spec in specs.items():
            if spec.filler_rows:
                sheet_rows = sheet_rows.where(
                    F.expr(f"feed != '{feed}'")
                    | ~F.col("row_idx").isin(*spec.filler_rows)
                )
            if spec.second_label:
                skip_label_filter = F.expr(
                    f"feed != '{feed}' OR row_idx = {spec.header_row}"
                )
                sheet_rows = sheet_rows.where(
                    skip_label_filter
                    | (trimmed(F.get("cells", 1)) == spec.second_label)
                )
        data_rows = join_header(
            sheet_rows, build_feed_case_expr(lambda spec: spec.header_row), parse_header
        )
        return _route_available_cells(
            unpivot(with_computed_columns(data_rows, label=trimmed(F.get("cells", 0))))
        )

    return extract_cells


def confidence_cells(rows: DataFrame) -> DataFrame:
    """Extract cells from the confidence sheet, which is already in long format (month, value), ignoring its header."""
    cells = rows.where(
        f"feed = '{UNLABELLED_CROSSTAB}' AND sheet = '{DATA_SHEET}' AND row_idx > {CONFIDENCE_HEADER_ROW}"
    ).selectExpr(
        "*",
        "'' AS label",
        "1 AS position",
        "get(cells, 0) AS raw_period",
        "get(cells, 1) AS raw_value",
    )
    return _route_available_cells(
        cells.withColumn("day", period_start("raw_period", ["month"]))
    )


def _route_available_cells(cells: DataFrame) -> DataFrame:
    """Add the ``route`` column and drop values marked as not available, which are expected here and not errors."""
    return cells.where(~is_not_available("raw_value")).selectExpr(
        "*", f"'{CROSSTAB_ROUTE}' || feed AS route"
    )


def compare_with_series(
    rows: DataFrame, series_lines: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Reconcile macro observations between crosstabs and long-format series, with a ``verdict`` per key."""
    join_keys = ["indicator_id", "date_key"]
    crosstab_observations = normalize_sheets(
        rows,
        indicators,
        [build_crosstab_layout(quarter_anchor="start"), confidence_cells],
    ).observations
    series_observations = normalize_macro(series_lines, indicators).observations
    return (
        crosstab_observations.selectExpr(
            *join_keys, "obs_value AS crosstab_value", "true AS in_crosstab"
        )
        .join(
            series_observations.selectExpr(
                *join_keys, "obs_value AS series_value", "true AS in_series"
            ),
            join_keys,
            "full",
        )
        .selectExpr(
            *join_keys,
            "crosstab_value",
            "series_value",
            """CASE WHEN in_series IS NULL THEN 'crosstab_only'
                    WHEN in_crosstab IS NULL THEN 'series_only'
                    WHEN crosstab_value <=> series_value THEN 'equal'
                    ELSE 'differs' END AS verdict""",
        )
    )
