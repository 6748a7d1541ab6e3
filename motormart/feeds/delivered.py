"""Normalize the indicator feeds for a monthly run directly from landed xlsx and CSV files."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.feeds.commodities import normalize_price_files
from motormart.feeds.freight import freight_cells
from motormart.feeds.reports import REPORT_LAYOUTS
from motormart.feeds.screening import NormalizedFeed, to_rejects, union_feeds
from motormart.feeds.series import parse_series_files, normalize_macro, normalize_rates
from motormart.feeds.sheets import normalize_sheets, report_month
from motormart.operators.frames import union_by_name, summarize
from motormart.sources.csv_files import TEXT_PROBLEM
from motormart.sources.workbooks import (
    to_sheet_rows,
    parse_workbooks,
    unopened_workbooks,
)
from motormart.storage.parallel import run_in_parallel
from motormart.storage.scratch import materialize

_FILE_COLUMNS = ("file_id", "file_kind", "area", "subject", "file_name")


def normalize_landed_files(
    landed: DataFrame, indicators: DataFrame, month: date
) -> NormalizedFeed:
    """Normalize all series files and each area's latest valid price file, freight workbook and report for ``month``.

    The rejects also include files that are invalid, superseded or not due. Each payload is parsed at most once.
    """
    normalizers = (
        _normalize_series_files,
        _normalize_latest_prices,
        partial(_normalize_workbooks, month=month),
    )
    return union_feeds(
        run_in_parallel(
            landed.sparkSession,
            (partial(normalizer, landed, indicators) for normalizer in normalizers),
        )
    )


def _normalize_series_files(landed: DataFrame, indicators: DataFrame) -> NormalizedFeed:
    lines, parse_rejects = parse_series_files(landed)
    combined_feed = union_feeds(
        [
            normalize_macro(lines, indicators),
            normalize_rates(lines, indicators, check_titles=False),
        ]
    )
    return NormalizedFeed(
        combined_feed.observations,
        union_by_name([combined_feed.rejects, parse_rejects]),
    )


def _normalize_latest_prices(
    landed: DataFrame, indicators: DataFrame
) -> NormalizedFeed:
    files = landed.where("file_kind = 'commodity_csv'")
    flagged_files = _flag_superseded_files(
        files.selectExpr(*_FILE_COLUMNS, f"{TEXT_PROBLEM} AS reason"), ["area"]
    )
    return _add_file_rejects(
        normalize_price_files(
            _filter_to_accepted_files(files, flagged_files), indicators
        ),
        flagged_files,
    )


def _normalize_workbooks(
    landed: DataFrame, indicators: DataFrame, month: date
) -> NormalizedFeed:
    files = landed.where("file_kind = 'workbook'")
    is_target_report = F.expr("subject <=> 'report'") & report_month(
        "file_name"
    ).eqNullSafe(F.expr(f"DATE '{month}'"))
    is_due = F.expr("subject <=> 'freight'") | is_target_report
    workbooks = materialize(parse_workbooks(files.where(is_due)))
    parse_failures = unopened_workbooks(workbooks).select("file_id", "reason")
    due_files = (
        files.where(is_due)
        .select(*_FILE_COLUMNS)
        .join(parse_failures, "file_id", "left")
    )
    flagged_files = _flag_superseded_files(due_files, ["area", "subject"])
    sheet_rows = materialize(
        _filter_to_accepted_files(to_sheet_rows(workbooks), flagged_files)
    )
    feed = normalize_sheets(
        sheet_rows, indicators, (freight_cells, *REPORT_LAYOUTS), recency="file_id"
    )
    return _add_file_rejects(
        feed,
        union_by_name(
            [
                flagged_files,
                files.where(~is_due).selectExpr(*_FILE_COLUMNS, "'not_due' AS reason"),
            ]
        ),
    )


def _flag_superseded_files(files: DataFrame, group_keys: list[str]) -> DataFrame:
    """Set ``reason`` to ``superseded`` for every valid file except the latest in its group."""
    files = materialize(files)
    latest_files = summarize(
        files.where("reason IS NULL"), group_keys, "max(file_id) AS file_id"
    )
    joined = files.join(
        latest_files.selectExpr("file_id", "true AS is_newest"), "file_id", "left"
    )
    return joined.selectExpr(
        *_FILE_COLUMNS, "coalesce(reason, IF(is_newest, NULL, 'superseded')) AS reason"
    )


def _filter_to_accepted_files(df: DataFrame, flagged_files: DataFrame) -> DataFrame:
    return df.join(
        flagged_files.where("reason IS NULL").select("file_id"), "file_id", "left_semi"
    )


def _add_file_rejects(feed: NormalizedFeed, flagged_files: DataFrame) -> NormalizedFeed:
    file_rejects = to_rejects(
        flagged_files.selectExpr("*", "BIGINT(NULL) AS indicator_id"),
        "file_kind",
        _FILE_COLUMNS,
    )
    return NormalizedFeed(
        feed.observations, union_by_name([feed.rejects, file_rejects])
    )
