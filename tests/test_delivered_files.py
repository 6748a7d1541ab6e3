"""Tests for the monthly refresh from raw landed files. All files are synthetic."""

from __future__ import annotations

import json
import os
from uuid import uuid4

from motormart import cli
from motormart.feeds.series import parse_series_files
from motormart.queries import files as file_queries
from motormart.queries import warehouse as queries
from motormart.register.counts import REGISTER_TABLES
from motormart.schemas import REJECTED_OBSERVATIONS
from tests.building import (
    REGISTER_LOOKUPS,
    build_arrow_table,
    write_input_file,
    write_input_tables,
    frame,
    build_sheet_xml,
    build_workbook,
)
from tests.comparing import assert_rows, sort_rows

INDICATORS = [
    {"feed": "freight", "source_label": "North"},
    {"feed": "price", "source_label": "YTD"},
    {"feed": "commodity", "series_key": "GOLD"},
    {"feed": "macro", "dataflow": "F", "series_key": "M."},
    {
        "feed": "rate",
        "dataflow": "R",
        "series_key": "D",
        "source_label": "no file has titles",
    },
]
PRICES_CSV_HEADER = b"indicator.id,time_period,obs_value\n"


def build_freight_workbook(date_key: str) -> bytes:
    return build_workbook(
        {"Dati": build_sheet_xml({1: ["idData", "North"], 2: [date_key, "10"]})}
    )


def build_report_workbook(ytd_change: str) -> bytes:
    return build_workbook(
        {"Prezzi Medi": build_sheet_xml({5: ["YTD"], 6: [ytd_change]})}
    )


# In order of arrival.
FILES = {
    "workbook/freight/old.xlsx": build_freight_workbook("20250102"),
    "workbook/freight/new.xlsx": build_freight_workbook("20250109"),
    "workbook/freight/cut.xlsx": build_freight_workbook("20250116")[:50],
    "workbook/report/R Settembre 2025.xlsx": build_report_workbook("0.1"),
    "workbook/report/R Agosto 2025.xlsx": build_report_workbook("0.2"),
    "commodity_csv/prices/old.csv": PRICES_CSV_HEADER + b"GOLD,2025-01,1",
    "commodity_csv/prices/new.csv": PRICES_CSV_HEADER
    + b"GOLD,2025-02,2.675\nTIN,2025-02,1",
    "commodity_csv/prices/garbled.csv": b"\xff\xfe",
    "series_csv/F/a.csv": b"DATAFLOW,FREQ,REF_AREA,UNIT,TIME_PERIOD,OBS_VALUE\nx,M,IT,A,2025-01,1\nx,M,IT,A,2025-02,2",
    "series_csv/F/b.csv": b"DATAFLOW,FREQ,U,TIME_PERIOD,OBS_VALUE\n,M,A,2025-02,3\n,M,B,2025-02,\n,M,B,2025-01,x\n,M",
    "series_csv/F/c.csv": b"FREQ,UNIT,TIME_PERIOD,OBS_VALUE\nM,A,2025-01,4",
    "series_csv/R/a.csv": b"DATAFLOW,ITTER107,FREQ,TIME_PERIOD,OBS_VALUE\nR,IT,D,2025-03-12,2.5",
}
EXPECTED_OBSERVATIONS = [
    (1, 20250109, 10.0),
    (2, 20250801, 0.1),
    (3, 20250201, 2.68),
    (4, 20250101, 1.0),
    (4, 20250201, None),
]
EXPECTED_OBSERVATIONS += [(5, 20250312, 2.5)]


def build_landed_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        dict(
            zip(("file_kind", "subject", "file_name"), path.split("/")), payload=payload
        )
        for path, payload in files.items()
    ]


def test_series_keys_include_all_dimensions_except_area(spark, tmp_path):
    write_input_tables(tmp_path, landed_files=build_landed_file_rows(FILES))
    observations_df = file_queries.scan_sdmx_series(spark, str(tmp_path)).select(
        "line_id", "dataflow", "series_key"
    )
    expected_keys = [("F", "M.A")] * 3 + [("F", "M.B")] * 2 + [("R", "D")]
    assert_rows(
        observations_df,
        [(line_id, *key) for line_id, key in enumerate(expected_keys, start=1)],
    )

    observations_df, skipped_df = parse_series_files(
        frame(spark, "landed_files", *build_landed_file_rows(FILES)), area_columns=()
    )
    assert_rows(
        observations_df.select("series_key").distinct(),
        [("M.IT.A",), ("M.A",), ("M.B",), ("IT.D",)],
    )
    assert_rows(skipped_df.select("reason"), [("broken_record",), ("missing_column",)])


def test_readable_file_without_observations_supersedes_older_files(spark, tmp_path):
    latest_files = {
        "workbook/freight/blank.xlsx": build_workbook({"Dati": ""}),
        "commodity_csv/prices/other.csv": b"a,b\n1,2",
    }
    write_input_tables(
        tmp_path,
        indicators=INDICATORS,
        landed_files=build_landed_file_rows(FILES | latest_files),
    )
    fact_df = queries.refresh_from_landed_files(spark, str(tmp_path))
    assert_rows(
        fact_df.select("indicator_id", "date_key", "obs_value"),
        [row for row in EXPECTED_OBSERVATIONS if row[0] not in (1, 3)],
    )


def test_refresh_command_loads_inbox_and_database_idempotently(
    spark, tmp_path, store, exports
):
    for mtime, (name, payload) in enumerate(FILES.items(), start=1_700_000_000):
        path = tmp_path / "inbox" / "A" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(payload)
        os.utime(path, (mtime, mtime))
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    registrations = [
        {},
        {"plate": ""},
        {"approval_code": "A-1-0 "},
        {"approval_code": "a-1-0"},
        {"is_cancelled": 1},
    ]
    rows_by_table = {
        "light_registrations": registrations,
        "cancel_overrides": [(5, "light"), (None, "light")],
        **REGISTER_LOOKUPS,
    }
    for name in REGISTER_TABLES:
        frame(spark, name, *rows_by_table.get(name, ())).write.jdbc(jdbc_url, name)
    (tmp_path / "register.json").write_text(json.dumps({"url": jdbc_url}))
    write_input_file(
        tmp_path / "in", "indicators", build_arrow_table("indicators", INDICATORS)
    )

    source_args = [
        f"--inputs={tmp_path}/in",
        f"--inbox={tmp_path}/inbox",
        f"--register-database={tmp_path}/register.json",
    ]
    target_args = [f"--warehouse={store.root}", f"--exports={exports.root}"]
    run_outputs = []
    for _ in range(2):
        assert (
            cli.main(["refresh", *source_args, *target_args, "--run-date=2025-10-15"])
            == 0
        )
        run_outputs.append(sort_rows(exports.read("fact_indicator")))
    assert run_outputs[0] == run_outputs[1]
    assert_rows(
        store.read("fact_indicator").select("indicator_id", "date_key", "obs_value"),
        EXPECTED_OBSERVATIONS,
    )
    assert_rows(store.read("fact_registration"), [(20250303, 0, 7, 3, True)])
    assert_rows(
        store.read(REJECTED_OBSERVATIONS).select("feed", "reason"),
        [
            *(
                ("workbook", reason)
                for reason in ("superseded", "malformed", "not_due")
            ),
            *(
                ("commodity_csv", reason)
                for reason in ("superseded", "malformed", "unmapped")
            ),
            *(
                ("series_csv", "broken_record"),
                ("series_csv", "missing_column"),
                ("macro", "bad_value"),
            ),
        ],
    )
