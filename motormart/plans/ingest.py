"""Jobs that ingest landed files into tables. Invalid files are skipped and reported in a separate output.

Each payload is parsed once, and all outputs are derived from that result.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from motormart.catalog import harvest
from motormart.functions.numbers import to_number
from motormart.schemas import UNOPENED_WORKBOOKS
from motormart.sources.csv_files import read_csv_files
from motormart.sources.inputs import Inputs
from motormart.sources.workbooks import parse_workbooks, unopened_workbooks
from motormart.storage.parallel import run_in_parallel
from motormart.storage.scratch import materialize
from motormart.storage.store import WriteSpec, Store

# Columns to keep from the statistical CSV downloads.
SERIES_CSV_COLUMNS = (
    "DATAFLOW",
    "FREQ",
    "CLASSE_ETA",
    "EDI",
    "TIME_PERIOD",
    "OBS_VALUE",
)


def convert_series_files(inputs: Inputs, store: Store) -> None:
    """Parse statistical CSVs, publishing valid rows as ``series_records`` and rejects as ``skipped_records``."""
    column_map = {name: name.lower() for name in SERIES_CSV_COLUMNS}
    parsed_df = read_csv_files(inputs["landed_files"], "series_csv", column_map)
    records_df = materialize(
        parsed_df.select(
            "file_id", "file_name", "record_no", "problem", *column_map.values()
        )
    )
    valid_df = records_df.where("problem IS NULL").select(
        "file_id", *column_map.values()
    )
    store.publish(
        {
            "series_records": valid_df.withColumn("obs_value", to_number("obs_value")),
            "skipped_records": records_df.where("problem IS NOT NULL").selectExpr(
                "file_id", "file_name", "record_no", "problem AS reason"
            ),
        }
    )


def unpack_workbooks(
    inputs: Inputs,
    store: Store,
    sheets: Collection[str | int] | None = None,
    skip_rows: int = 0,
) -> None:
    """Publish the rows of all workbooks as ``opened_workbooks``, along with a table of those that failed to parse.

    ``sheets`` selects sheets by name or position. The first ``skip_rows`` rows of each sheet are skipped.
    """
    draft = store.draft()
    draft.write(
        "opened_workbooks", parse_workbooks(inputs["landed_files"], sheets, skip_rows)
    )
    draft.write(UNOPENED_WORKBOOKS, unopened_workbooks(draft.read("opened_workbooks")))
    draft.publish()


def harvest_dataflows(inputs: Inputs, store: Store) -> None:
    """Publish each area's catalog as ``dataflows``."""
    store.publish({"dataflows": harvest.list_dataflows(inputs["landed_files"])})


def harvest_constraints(inputs: Inputs, store: Store) -> None:
    """Publish the allowed codes of each catalog dataflow as ``constraints``, along with the ``retry_list`` CSV."""
    requests_df = materialize(harvest.get_flow_requests(inputs["landed_files"]))
    store.publish(
        {
            "constraints": harvest.get_allowed_codes(requests_df),
            "retry_list": WriteSpec(harvest.find_failed_requests(requests_df), "csv"),
        }
    )


def list_failed_requests(inputs: Inputs, store: Store) -> None:
    """Publish the dataflow requests to retry as the ``failed_requests`` table and the ``retry_list`` CSV."""
    draft = store.draft()
    draft.write(
        "failed_requests",
        harvest.find_failed_requests(harvest.get_flow_requests(inputs["landed_files"])),
    )
    draft.write("retry_list", WriteSpec(draft.read("failed_requests"), "csv"))
    draft.publish()


def build_search_table(inputs: Inputs, store: Store) -> None:
    """Publish ``catalog_codes``, the ``skipped_dimensions`` excluded from it, and the ``flow_list`` CSV."""
    landed_df = inputs["landed_files"]
    parsed_dfs = (
        harvest.get_unique_dataflows(landed_df),
        harvest.get_constraint_responses(landed_df),
        harvest.get_structure_responses(landed_df),
    )
    catalog = harvest.Catalog(
        *run_in_parallel(store.spark, (partial(materialize, df) for df in parsed_dfs))
    )
    links_df = harvest.link_dimensions(catalog)
    store.publish(
        {
            "catalog_codes": harvest.flatten(links_df, catalog.structures),
            "skipped_dimensions": harvest.find_broken_links(links_df),
            "flow_list": WriteSpec(
                catalog.flows.fillna(harvest.MISSING_PLACEHOLDER), "csv"
            ),
        }
    )
