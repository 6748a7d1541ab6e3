from __future__ import annotations

import pytest

from motormart import cli


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"motormart {command}" in capsys.readouterr().out


def test_warehouse_lifecycle_end_to_end(spark, small_tables, tmp_path):
    inputs = f"--inputs={small_tables}"
    warehouse = f"--warehouse={tmp_path}/mart"
    exports = f"--exports={tmp_path}/out"
    for command in (
        ["bootstrap", inputs, warehouse],
        ["adopt", inputs, warehouse],
        [
            "load-registrations",
            inputs,
            warehouse,
            "--run-date=2025-10-15",
            "--last-run=2025-09-15",
        ],
        ["stream-indicators", inputs, warehouse, "--rows-per-part=500"],
        ["rollback", warehouse, exports, "--cutoff=2025-06-30"],
        ["export", warehouse, exports, "--typed"],
    ):
        assert cli.main(command) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/fact_registration")
        .selectExpr("max(date_key)")
        .first()[0]
        == 20250630
    )


def test_query_command_writes_output_table(spark, small_tables, store):
    assert (
        cli.main(
            [
                "query",
                "monthly_car_totals",
                "--inputs",
                small_tables,
                "--output",
                store.root,
            ]
        )
        == 0
    )
    assert store.read("monthly_car_totals").count() == 9


def test_missing_input_logs_error_and_returns_nonzero(spark, tmp_path, caplog):
    assert (
        cli.main(["bootstrap", f"--inputs={tmp_path}", f"--warehouse={tmp_path}/mart"])
        == 1
    )
    assert "lacks indicators, code_lists" in caplog.text


def test_maintenance_on_missing_warehouse_fails_without_creating_files(
    spark, tmp_path, caplog
):
    assert cli.main(["repair-flags", f"--warehouse={tmp_path}/mart"]) == 1
    assert "has no table fact_indicator" in caplog.text
    assert list(tmp_path.iterdir()) == []
