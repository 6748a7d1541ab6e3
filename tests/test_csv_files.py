"""Test CSV payload parsing against Python's csv module. The corrupted inputs are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
import re

from motormart.queries.files import (
    convert_series_csv,
    read_commodity_csv,
    scan_sdmx_series,
)
from motormart.queries.warehouse import correct_values
from motormart.sources.csv_files import read_csv_files
from motormart.warehouse.corrections import (
    apply_corrections,
    read_corrections,
    find_skipped_corrections,
)
from tests.building import frame, read_rows
from tests.comparing import assert_rows


def parse_valid_records(files: list[dict], kind: str, tidy: bool = False):
    """Yield (file, record) for each well-formed record in a valid file. Records map column names to values."""
    for file in files:
        if (
            file["file_kind"] == kind
            and (file.get("url") is None or file["http_status"] == 200)
            and file["payload"]
        ):
            rows = [
                row
                for row in csv.reader(
                    io.StringIO(file["payload"].decode("utf-8-sig"), newline="")
                )
                if row
            ]
            for record in rows[1:]:
                header = [name.strip().lower() if tidy else name for name in rows[0]]
                if len(record) == len(header):
                    yield file, {name: record[header.index(name)] for name in header}


def number(text: str | None) -> float | None:
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", (text or "").strip()
    )
    return float(match[0]) if match and math.isfinite(float(match[0])) else None


def is_loadable(text: str) -> bool:
    return text.strip() in ("", "NaN") or number(text) is not None


def build_landed_files_df(spark, *payloads: bytes | None, kind: str = "csv"):
    return frame(
        spark,
        "landed_files",
        *({"file_kind": kind, "payload": payload} for payload in payloads),
    )


def test_fuzzed_input_matches_python_csv_reader(spark):
    rng = random.Random(5)
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "x",
        "é ",
        "\\",
        "\N{LINE SEPARATOR}",
    ]
    texts = [
        "a,b\n" + "".join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(1500)
    ]
    files = [
        {"file_id": file_id, "file_kind": "csv", "payload": text.encode()}
        for file_id, text in enumerate(texts)
    ]
    parsed_df = read_csv_files(
        frame(spark, "landed_files", *files), "csv", {"a": "a", "b": "b"}
    )
    expected = [
        (file["file_id"], record["a"] or None, record["b"] or None)
        for file, record in parse_valid_records(files, "csv")
    ]
    assert len(expected) > 300
    assert_rows(
        parsed_df.where("problem IS NULL").select("file_id", "a", "b"), expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    field = 'said "yes",\n' * 50_000
    payload = f'a\n"{field.replace('"', '""')}"\n'.encode()
    assert (
        read_csv_files(build_landed_files_df(spark, payload), "csv", {"a": "a"})
        .first()
        .a
        == field
    )


def test_reports_invalid_files_and_records(spark):
    files_df = build_landed_files_df(
        spark,
        b"\xef\xbb\xbf\r\n B ,a,A\r\n1,2,3\r\n\r\n4,5\r\n",
        b"a,b\n",
        b"b\n1",
        b"a,b\n\xff,1",
        b"",
        None,
    )
    http_error_df = frame(
        spark,
        "landed_files",
        {
            "file_id": 9,
            "file_kind": "csv",
            "url": "u",
            "http_status": 500,
            "payload": b"a,b\n1,2",
        },
    )
    parsed_df = read_csv_files(
        files_df.union(http_error_df),
        "csv",
        {"a": "a", "b": "b"},
        tidy_header=True,
        required=True,
    )
    assert_rows(
        parsed_df.where("problem IS NULL").select("file_id", "a", "b"), [(1, "2", "1")]
    )
    assert_rows(
        parsed_df.select("file_id", "record_no", "problem").dropna(subset="problem"),
        [
            (1, 2, "broken_record"),
            (3, None, "missing_column"),
            *((file_id, None, "malformed") for file_id in (4, 5, 6)),
            (9, None, "http_error"),
        ],
    )


def test_convert_series_csv_matches_python_reference(spark, any_tables):
    string_columns = ("DATAFLOW", "FREQ", "CLASSE_ETA", "EDI", "TIME_PERIOD")
    expected = [
        (
            file["file_id"],
            *(record.get(name) or None for name in string_columns),
            number(record.get("OBS_VALUE")),
        )
        for file, record in parse_valid_records(
            read_rows(any_tables, "landed_files"), "series_csv"
        )
    ]
    assert_rows(convert_series_csv(spark, any_tables), expected)


def test_scan_sdmx_series_builds_series_keys_from_dimensions(spark, any_tables):
    files = sorted(
        read_rows(any_tables, "landed_files"), key=lambda file: file["file_id"]
    )
    expected = []
    for line_id, (file, record) in enumerate(
        parse_valid_records(files, "series_csv"), start=1
    ):
        series_key = ".".join(list(record.values())[1 : list(record).index("AREA")])
        observation = record["TIME_PERIOD"] or None, record["OBS_VALUE"] or None
        expected.append(
            (
                line_id,
                file["modified_at"],
                file["area"],
                file["subject"],
                series_key,
                None,
                *observation,
                None,
            )
        )
    assert_rows(scan_sdmx_series(spark, any_tables), expected)


def test_read_commodity_csv_matches_python_reference(spark, any_tables):
    commodity_indicators = [
        row for row in read_rows(any_tables, "indicators") if row["feed"] == "commodity"
    ]
    expected = [
        (
            file["file_id"],
            indicator["indicator_id"],
            record["indicator.id"],
            int(f"{period_match[1]}{period_match[2]}01"),
            number(record["obs_value"]),
        )
        for file, record in parse_valid_records(
            read_rows(any_tables, "landed_files"), "commodity_csv", tidy=True
        )
        if record.keys() >= {"indicator.id", "time_period", "obs_value"}
        and is_loadable(record["obs_value"])
        if (
            period_match := re.fullmatch(
                r"(199[0-9]|20[0-3][0-9])-M?(0[1-9]|1[0-2])",
                record["time_period"].strip(),
            )
        )
        for indicator in commodity_indicators
        if (indicator["area"], indicator["series_key"])
        == (file["area"], record["indicator.id"])
    ]
    assert_rows(read_commodity_csv(spark, any_tables), expected)


def test_corrections_match_sequential_updates_in_file_order(spark, any_tables):
    facts_by_id = {
        row["value_id"]: {**row, "corrected": False}
        for row in read_rows(any_tables, "stored_values")
    }
    files = sorted(
        read_rows(any_tables, "landed_files"), key=lambda file: file["file_id"]
    )
    for _, record in parse_valid_records(files, "corrections"):
        if (
            record["value_id"].isdigit()
            and int(record["value_id"]) in facts_by_id
            and is_loadable(record["obs_value"])
        ):
            facts_by_id[int(record["value_id"])].update(
                obs_value=number(record["obs_value"]), corrected=True
            )
    assert_rows(
        correct_values(spark, any_tables),
        [row.values() for row in facts_by_id.values()],
    )


def test_invalid_correction_is_reported_and_does_not_override_earlier_correction(spark):
    fact_df = frame(
        spark,
        "stored_values",
        *({"date_key": 20250101 + day, "obs_value": 1.0} for day in range(3)),
    )
    payload = b"value_id,obs_value\n1,5\n1,oops\n2,\n+3,7\n8,7\n9223372036854775808,7\n"
    corrections_df = read_corrections(
        build_landed_files_df(spark, payload, kind="corrections")
    )
    corrected_df = apply_corrections(fact_df, corrections_df)
    assert_rows(
        corrected_df.select("value_id", "obs_value", "corrected"),
        [(1, 5.0, True), (2, None, True), (3, 1.0, False)],
    )
    assert_rows(
        apply_corrections(corrected_df.drop("corrected"), corrections_df), corrected_df
    )
    assert_rows(
        find_skipped_corrections(fact_df, corrections_df).select("record_no", "reason"),
        [(2, "bad_value"), (4, "bad_id"), (5, "unknown_id"), (6, "bad_id")],
    )
