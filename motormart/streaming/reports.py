"""Stream landed report workbooks into a table of current observations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motormart.feeds.reports import REPORT_LAYOUTS
from motormart.feeds.sheets import normalize_sheets, report_month
from motormart.operators.frames import greatest_per_key, union_by_name
from motormart.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    OBSERVATIONS,
    REJECTED_OBSERVATIONS,
    UNOPENED_WORKBOOKS,
)
from motormart.sources.inputs import Inputs
from motormart.sources.workbooks import (
    to_sheet_rows,
    parse_workbooks,
    unopened_workbooks,
)
from motormart.storage.parallel import run_in_parallel
from motormart.storage.scratch import materialize
from motormart.storage.store import Draft, Store
from motormart.streaming.folding import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    start_foreach_batch_query,
    merge_into,
)
from motormart.streaming.indicators import INDICATOR_CLUSTERING_KEY

REPORT_OBSERVATIONS_TABLE = "report_observations"
_PRECEDENCE = ("report_month", "file_id", "row_idx", "position")
_DDL = (
    f"{OBSERVATIONS.ddl}, report_month date, file_id bigint, row_idx int, position int"
)


def load_report_workbooks(
    inputs: Inputs, store: Store, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> StreamingQuery:
    """Upsert workbook data into ``report_observations``, and quarantine unreadable files and invalid cells.

    Each observation records its source report and cell, so a late-arriving older report
    never overwrites a newer one.
    """
    inputs.require("landed_files", "indicators")
    indicators = inputs["indicators"]

    def process_batch(files: DataFrame, draft: Draft) -> None:
        parsed_workbooks = materialize(parse_workbooks(files))
        feed = normalize_sheets(
            to_sheet_rows(parsed_workbooks),
            indicators,
            REPORT_LAYOUTS,
            recency="file_id",
        )
        latest_observations = feed.observations.selectExpr(
            *OBSERVATION_COLUMNS,
            "precedence.report_month",
            "precedence.saved AS file_id",
            "precedence.row_idx",
            "precedence.position",
        )
        run_in_parallel(
            inputs.spark,
            [
                partial(
                    merge_into,
                    draft,
                    REPORT_OBSERVATIONS_TABLE,
                    latest_observations,
                    _merge_latest_observations,
                    INDICATOR_CLUSTERING_KEY,
                    settings,
                ),
                partial(draft.append, REJECTED_OBSERVATIONS, feed.rejects),
                partial(
                    draft.append,
                    UNOPENED_WORKBOOKS,
                    unopened_workbooks(parsed_workbooks),
                ),
            ],
        )

    landed_files = inputs.stream("landed_files", settings.files_per_batch)
    reports = landed_files.where("file_kind = 'workbook' AND subject = 'report'").where(
        report_month("file_name").isNotNull()
    )
    return start_foreach_batch_query(
        "reports",
        reports,
        store,
        {REPORT_OBSERVATIONS_TABLE: _DDL},
        process_batch,
        settings,
    )


def _merge_latest_observations(stored: DataFrame, winners: DataFrame) -> DataFrame:
    return greatest_per_key(
        union_by_name([stored, winners]), OBSERVATION_KEY, _PRECEDENCE
    )
