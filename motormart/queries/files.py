"""Queries on landed files: workbooks, CSV downloads and XML metadata."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motormart.catalog import codes, harvest
from motormart.feeds.commodities import read_price_files
from motormart.feeds.series import parse_series_files
from motormart.plans import ingest
from motormart.queries.settings import create_store
from motormart.schemas import REJECTED_OBSERVATIONS
from motormart.sources.inputs import Inputs
from motormart.sources.workbooks import explode_workbook_cells
from motormart.storage.scratch import materialize
from motormart.storage.store import Store


def _ingest_and_read(
    spark: SparkSession, data_dir: str, job: Callable[[Inputs, Store], None], table: str
) -> DataFrame:
    store = create_store(spark, table)
    job(Inputs(spark, data_dir), store)
    return store.read(table)


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    sheets: Collection[str | int] | None = None,
    skip_rows: int = 0,
) -> DataFrame:
    """Read the cells of every workbook, optionally selecting ``sheets`` by name or zero-based index."""
    job = partial(ingest.unpack_workbooks, sheets=sheets, skip_rows=skip_rows)
    return explode_workbook_cells(
        _ingest_and_read(spark, data_dir, job, "opened_workbooks")
    )


def scan_sdmx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse SDMX CSV downloads into series rows with their dimension key, quarantining rejects."""
    series_df, rejected_df = parse_series_files(Inputs(spark, data_dir)["landed_files"])
    create_store(spark, "quarantine").publish({REJECTED_OBSERVATIONS: rejected_df})
    return series_df


def convert_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert SDMX CSV downloads with varying schemas to Parquet, keeping only the required columns."""
    return _ingest_and_read(
        spark, data_dir, ingest.convert_series_files, "series_records"
    )


def read_commodity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually downloaded commodity files into typed rows with their indicator, quarantining rejects."""
    inputs = Inputs(spark, data_dir)
    prices_df, rejected_df = read_price_files(
        inputs["landed_files"], inputs["indicators"]
    )
    create_store(spark, "quarantine").publish({REJECTED_OBSERVATIONS: rejected_df})
    return prices_df.drop("record_no")


def harvest_dataflow_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's dataflows with their structure and their Italian and English names."""
    return _ingest_and_read(spark, data_dir, ingest.harvest_dataflows, "dataflows")


def harvest_dimension_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed codes for each dimension of every catalogued dataflow."""
    return _ingest_and_read(spark, data_dir, ingest.harvest_constraints, "constraints")


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogued dataflows with no valid constraint response, so the requests can be retried."""
    return _ingest_and_read(
        spark, data_dir, ingest.list_failed_requests, "failed_requests"
    )


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog into one searchable table of dataflows, dimensions and available codes."""
    return _ingest_and_read(spark, data_dir, ingest.build_search_table, "catalog_codes")


def code_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each harvested code's root and hierarchy path to distinguish totals from their components."""
    return codes.resolve_code_hierarchy(
        harvest.get_structure_responses(Inputs(spark, data_dir)["landed_files"])
    )


def validate_series_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in downloaded series keys that the harvested metadata does not allow."""
    inputs = Inputs(spark, data_dir)
    return codes.find_invalid_codes(
        inputs["series_observations"],
        materialize(harvest.get_constraint_responses(inputs["landed_files"])),
    )
