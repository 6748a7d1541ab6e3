"""Builders for small test input tables and files. All data built here is synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motormart.periods import RunPeriods
from motormart.schemas import INPUT_TABLES

RUN_PERIODS = RunPeriods(date(2025, 10, 15))
NOON = datetime(2025, 10, 1, 12)
# Lookup rows required for a valid light vehicle registration to be counted.
REGISTER_LOOKUPS = {
    "type_approvals": [("A-1-0", "P", "P")],
    "code_lists": [
        ("market", "07", "Cars", 7),
        ("market", "08", "Others", None),
        ("fuel", "P", "Petrol", 0),
    ],
}

_DEFAULT_REGISTRATION = {
    "plate": "AA000AA",
    "approval_code": "A-1-0",
    "registered_on": date(2025, 3, 3),
    "document_on": date(2025, 3, 5),
    "is_new": 1,
    "is_cancelled": 0,
    "loaded_at": datetime(2025, 3, 6),
}
_DEFAULTS = {
    "light_registrations": {**_DEFAULT_REGISTRATION, "market_code": "07"},
    "heavy_registrations": {**_DEFAULT_REGISTRATION, "market_code": "02"},
    "indicators": {"area": "A", "indicator_no": 1, "feed": "macro"},
    "series_observations": {
        "fetched_at": NOON,
        "area": "A",
        "dataflow": "F",
        "series_key": "M.X",
    },
    "commodity_prices": {
        "fetched_at": NOON,
        "area": "A",
        "freq": "M",
        "unit_measure": "USD",
        "commodity": "GOLD",
    },
    "sheet_rows": {
        "area": "A",
        "file_name": "table.xlsx",
        "modified_at": NOON,
        "sheet": "Dati",
    },
    "landed_files": {"area": "A", "file_name": "file", "modified_at": NOON},
    "stored_values": {"indicator_id": 1, "vehicle_type": 2, "is_latest": False},
    "stored_counts": {"fuel_no": 0, "market_no": 7, "is_latest": False},
}
_ID_COLUMNS = {
    "light_registrations": "registration_id",
    "heavy_registrations": "registration_id",
    "indicators": "indicator_id",
    "series_observations": "line_id",
    "commodity_prices": "line_id",
    "landed_files": "file_id",
    "stored_values": "value_id",
}


def build_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an input table from full tuples or from mappings that override the defaults; generated ids start at 1."""
    table = INPUT_TABLES[table_name]
    records = [
        (
            {
                **_DEFAULTS.get(table_name, {}),
                _ID_COLUMNS.get(table_name): row_id,
                **row,
            }
            if isinstance(row, Mapping)
            else dict(zip(table.columns, row))
        )
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl)))


def frame(spark: SparkSession, table_name: str, *rows: Mapping | tuple) -> DataFrame:
    """Build an input table as a DataFrame; see ``build_arrow_table``."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows),
        StructType.fromDDL(INPUT_TABLES[table_name].ddl),
    )


def write_input_file(
    data_dir: Path, table_name: str, table: pa.Table, file_name: str | None = None
) -> None:
    """Write a Parquet file to an input table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{file_name or uuid4().hex}.parquet")


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> None:
    """Write every input table, using an empty table for any that is not provided."""
    for table_name in INPUT_TABLES:
        write_input_file(
            data_dir,
            table_name,
            build_arrow_table(table_name, tables.get(table_name, ())),
        )


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> None:
    """Copy the named tables from ``source_dir`` to ``target_dir``, writing one file per table."""
    for table_name in table_names:
        write_input_file(
            target_dir, table_name, pq.read_table(f"{source_dir}/{table_name}.parquet")
        )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sheet(rows: Mapping[int, list], **file_metadata: object) -> list[dict]:
    """Build the ``sheet_rows`` records for one sheet from a mapping of row index to cells."""
    return [
        {**file_metadata, "row_idx": row_idx, "cells": cells}
        for row_idx, cells in rows.items()
    ]


def build_monthly_values(
    values: Iterable[float | None],
    first_year: int = 2020,
    step: int = 1,
    **series_columns: object,
) -> list[dict]:
    """Build ``stored_values`` records for a series that starts in January and has a row every ``step`` months."""
    return [
        {
            **series_columns,
            "date_key": (first_year + month // 12) * 10000 + (month % 12 + 1) * 100 + 1,
            "obs_value": value,
        }
        for month, value in zip(range(0, 1200, step), values)
    ]


def build_sheet_xml(rows: Mapping[int, list]) -> str:
    """Build worksheet row XML with inline strings. Supports up to 26 columns."""
    return "".join(
        f'<row r="{row_idx + 1}">'
        + "".join(
            f'<c r="{chr(ord("A") + col_idx)}{row_idx + 1}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_idx, text in enumerate(cells)
            if text
        )
        + "</row>"
        for row_idx, cells in sorted(rows.items())
    )


def build_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{rels_uri}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships {package_xmlns}>{"".join(elements)}</Relationships>'

    parts = {
        f"worksheets/sheet{len(sheets) - i}.xml": rows_xml
        for i, rows_xml in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_relationships_xml(
                [
                    *(("worksheet", part) for part in parts),
                    ("sharedStrings", "/xl/strings.xml"),
                ]
            ),
        )
        archive.writestr("xl/strings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
        for part, rows_xml in parts.items():
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()
