"""Parse xlsx workbooks into rows of text cells. Spark has no xlsx source, so files are unzipped on the executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import partial
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from motormart.sources.landed import select_files_by_kind, parse_files

FIRST_SHEET = 0

_FILE_COLUMNS = ("file_id", "area", "subject", "file_name", "modified_at")
_ROW_DDL = "sheet_no int, sheet string, row_idx int, cells array<string>"
_ZIPPED_BYTES_PER_TASK = 256 << 10
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,6})")
# Exceptions raised when reading truncated, encrypted or corrupt archives and their parts.
_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)


def parse_workbooks(
    landed_df: DataFrame,
    sheets: Collection[str | int] | None = None,
    skip_rows: int = 0,
) -> DataFrame:
    """Parse workbooks into one row per non-empty sheet row, plus one row with a ``problem`` per unreadable file.

    ``sheets`` selects sheets by name or index (all by default), and the first ``skip_rows`` rows of each
    are skipped. Row and cell indices are 0-based and follow the cell addresses. Values are the raw
    strings stored in the file; formulas return their cached values.
    """
    files_df = select_files_by_kind(landed_df, "workbook", _ZIPPED_BYTES_PER_TASK)
    parse = partial(_parse_workbook_rows, sheets=sheets, skip_rows=skip_rows)
    return parse_files(files_df, _FILE_COLUMNS, parse, _ROW_DDL, _PARSE_ERRORS)


def explode_workbook_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed workbooks into one row per non-null cell."""
    return (
        parsed_df.selectExpr(
            "file_id",
            "sheet_no",
            "row_idx",
            "sheet",
            "posexplode(cells) AS (col_idx, cell_text)",
        )
        .where("cell_text IS NOT NULL")
        .select("file_id", "sheet_no", "row_idx", "col_idx", "sheet", "cell_text")
    )


def to_sheet_rows(parsed_df: DataFrame) -> DataFrame:
    """Project successfully parsed rows to the ``sheet_rows`` schema used by the sheet normalisers, plus ``file_id``."""
    return parsed_df.where("problem IS NULL").selectExpr(
        "file_id",
        "file_name",
        "subject AS feed",
        "area",
        "modified_at",
        "sheet",
        "row_idx",
        "cells",
    )


def unopened_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed to download or parse, with the failure reason."""
    return parsed_df.where("problem IS NOT NULL").selectExpr(
        *_FILE_COLUMNS, "problem AS reason"
    )


def _parse_workbook_rows(
    payload: bytes, sheets: Collection[str | int] | None, skip_rows: int
) -> list[dict]:
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, workbook_path)
        shared_strings = (
            [
                _parse_string_item(item)
                for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
            ]
            if "sharedStrings" in part_paths
            else []
        )
        rows = []
        for sheet_no, sheet in enumerate(
            _iter_elements(archive, workbook_path, "sheet")
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            if sheets is None or sheet_no in sheets or attributes["name"] in sheets:
                rows.extend(
                    {
                        "sheet_no": sheet_no,
                        "sheet": attributes["name"],
                        "row_idx": row_idx,
                        "cells": cells,
                    }
                    for row_idx, cells in _iter_sheet_rows(
                        archive, part_paths[attributes["id"]], shared_strings
                    )
                    if row_idx >= skip_rows
                )
        return rows


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML part, clearing each after use to free memory."""
    with archive.open(part_path) as content:
        for _, element in ElementTree.iterparse(content):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            relationship.get("Type", "").rpartition("/")[2]
        ] = target
    return targets


def _parse_string_item(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_idx, cells)`` for each non-empty row. A row or cell with no address follows the previous one."""
    row_idx, cells_by_row = -1, defaultdict(dict)
    for row in _iter_elements(archive, part_path, "row"):
        row_idx = (
            _parse_cell_address(f"A{row.get('r')}")[0] if row.get("r") else row_idx + 1
        )
        col_idx = -1
        for cell in row.iterfind("{*}c"):
            row_idx, col_idx = (
                _parse_cell_address(cell.get("r"))
                if cell.get("r")
                else (row_idx, col_idx + 1)
            )
            if value := _parse_cell_value(cell, shared_strings):
                cells_by_row[row_idx][col_idx] = value
    for row_idx, cells in cells_by_row.items():
        yield row_idx, [cells.get(position) for position in range(max(cells) + 1)]


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Convert an A1-style address such as AB3 to 0-based row and column indices."""
    match = _CELL_ADDRESS.fullmatch(address)
    if not match:
        raise ValueError(f"not a cell address: {address}")
    column = 0
    for letter in match[1]:
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(match[2]) - 1, column - 1


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(_parse_string_item(item) for item in cell.iterfind("{*}is"))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )
