"""Tests for parsing xlsx payloads. All workbooks, including the corrupt ones, are synthetic."""

from __future__ import annotations

import io
import os
import re
import string
import zipfile
from collections import defaultdict
from xml.dom import minidom

from motormart.queries.files import read_workbooks
from motormart.sources.landed import scan_folder
from motormart.sources.workbooks import (
    FIRST_SHEET,
    parse_workbooks,
    unopened_workbooks,
    explode_workbook_cells,
)
from tests.building import (
    build_arrow_table,
    write_input_file,
    frame,
    read_rows,
    build_sheet_xml,
    build_workbook,
)
from tests.comparing import assert_rows


def open_workbook_payloads(spark, *payloads: bytes | None, **options: object):
    files_df = frame(
        spark,
        "landed_files",
        *({"file_kind": "workbook", "payload": payload} for payload in payloads),
    )
    return parse_workbooks(files_df, **options)


def parse_expected_cells(payload: bytes) -> list[tuple]:
    """Return a workbook's non-empty cells using a DOM parser. Assumes standard xlsx part names."""
    archive = zipfile.ZipFile(io.BytesIO(payload))
    columns = [
        first + second
        for first in ["", *string.ascii_uppercase]
        for second in string.ascii_uppercase
    ]

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagNameNS(
            "*", tag
        )

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagNameNS("*", tag)
            for child in element.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute(
            "Target"
        ).removeprefix("/xl/")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = (
        find_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    cells = []
    for sheet_no, sheet in enumerate(find_elements("workbook.xml", "sheet")):
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            col_letters, row_number = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            value = extract_text(cell, "v") or extract_text(cell, "t")
            value = (
                extract_text(shared_strings[int(value)], "t")
                if cell.getAttribute("t") == "s"
                else value
            )
            cells.append(
                (
                    sheet_no,
                    int(row_number) - 1,
                    columns.index(col_letters),
                    sheet.getAttribute("name"),
                    value,
                )
            )
    return [cell for cell in cells if cell[-1]]


def test_read_workbooks_matches_reference_parser(spark, any_tables):
    expected = [
        (file["file_id"], *cell)
        for file in read_rows(any_tables, "landed_files")
        if file["file_kind"] == "workbook"
        and (file["url"] is None or file["http_status"] == 200)
        if zipfile.is_zipfile(io.BytesIO(file["payload"]))
        for cell in parse_expected_cells(file["payload"])
    ]
    assert_rows(read_workbooks(spark, any_tables), expected)


def test_parses_all_cell_types(spark):
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a &amp; b </t></si>'
        "<si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c><c r="D3" s="1"/>'
        '<c r="AB3"><v>0.10</v></c></row>'
        '<row><c><f>1/0</f></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>cached</v></c>'
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>'
    )
    cells_df = explode_workbook_cells(
        open_workbook_payloads(
            spark, build_workbook({"Empty": "", "R&D": rows_xml}, shared_strings_xml)
        )
    )
    expected = {
        (2, 0): " a & b ",
        (2, 1): "bold",
        (2, 27): "0.10",
        (3, 1): "#DIV/0!",
        (3, 2): "cached",
        (3, 3): "inline",
    }
    assert_rows(
        cells_df, [(1, 1, *address, "R&D", text) for address, text in expected.items()]
    )


def test_selects_sheets_and_skips_rows(spark):
    payload = build_workbook(
        {
            name: build_sheet_xml({0: ["title"], 1: [name]})
            for name in ("one", "two", "three")
        }
    )
    cells_df = explode_workbook_cells(
        open_workbook_payloads(
            spark, payload, sheets=[FIRST_SHEET, "three", "absent"], skip_rows=1
        )
    )
    assert_rows(
        cells_df.select("sheet_no", "row_idx", "cell_text"),
        [(0, 1, "one"), (2, 1, "three")],
    )


def test_malformed_workbook_yields_no_cells(spark):
    valid_sheet_xml = build_sheet_xml({0: ["x"]})
    malformed_payloads = [
        None,
        b"locked",
        build_workbook({"one": valid_sheet_xml})[:-30],
        build_workbook({"one": valid_sheet_xml, "two": "<row>"}),
        build_workbook(
            {"one": valid_sheet_xml, "two": '<row><c t="s"><v>7</v></c></row>'}
        ),
        build_workbook({"one": '<row><c r="AAAAAAA1"><v>1</v></c></row>'}),
    ]
    parsed_df = open_workbook_payloads(
        spark, build_workbook({"one": valid_sheet_xml}), *malformed_payloads
    )
    assert_rows(explode_workbook_cells(parsed_df).select("file_id"), [(1,)])
    assert_rows(
        unopened_workbooks(parsed_df).select("file_id", "reason"),
        [(file_id, "malformed") for file_id in range(2, 8)],
    )


def test_sheets_round_trip_through_xlsx(spark, medium_tables, tmp_path):
    files = defaultdict(lambda: defaultdict(dict))
    for row in read_rows(medium_tables, "sheet_rows"):
        files[row["feed"], row["area"], row["file_name"], row["modified_at"]][
            row["sheet"]
        ][row["row_idx"]] = row["cells"]
    payloads = (
        build_workbook({name: build_sheet_xml(rows) for name, rows in sheets.items()})
        for sheets in files.values()
    )
    write_input_file(
        tmp_path,
        "landed_files",
        build_arrow_table(
            "landed_files",
            ({"file_kind": "workbook", "payload": payload} for payload in payloads),
        ),
    )
    expected = [
        (file_id, sheet_no, row_idx, col_idx, name, text)
        for file_id, sheets in enumerate(files.values(), start=1)
        for sheet_no, (name, rows) in enumerate(sheets.items())
        for row_idx, cells in rows.items()
        for col_idx, text in enumerate(cells)
        if text
    ]
    assert_rows(read_workbooks(spark, str(tmp_path)), expected)


def test_reads_all_rows_when_sheet_exceeds_output_batch_size(spark):
    payload = build_workbook(
        {"long": build_sheet_xml({row: [str(row)] for row in range(25_000)})}
    )
    assert (
        explode_workbook_cells(open_workbook_payloads(spark, payload, payload))
        .where("cell_text = STRING(row_idx)")
        .count()
        == 50_000
    )


def test_scan_folder_assigns_file_ids_by_modification_time(spark, tmp_path):
    folder = tmp_path / "North" / "workbook" / "report"
    folder.mkdir(parents=True)
    for mtime, name in enumerate(
        ["Parts Luglio 2025.xlsx", "Parts Agosto 2025.xlsx"], start=1
    ):
        (folder / name).write_bytes(
            build_workbook({"one": build_sheet_xml({0: [name]})})
        )
        os.utime(folder / name, (mtime, mtime))
    files_df = parse_workbooks(scan_folder(spark, str(tmp_path))).select(
        "file_id", "area", "subject", "file_name"
    )
    assert_rows(
        files_df,
        [
            (1, "North", "report", "Parts Luglio 2025.xlsx"),
            (2, "North", "report", "Parts Agosto 2025.xlsx"),
        ],
    )
    assert scan_folder(spark, str(tmp_path), "* Settembre 2025.xlsx").isEmpty()
