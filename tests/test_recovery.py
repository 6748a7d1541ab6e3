"""Test that ids, source rows, views, exports and onboarded indicators stay consistent across job runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import functions as F

from motormart.periods import RunPeriods
from motormart.plans import maintenance
from motormart.plans.bootstrap import adopt_facts, bootstrap
from motormart.queries import warehouse as queries
from motormart.queries import warehouse_sql
from motormart.sources.inputs import Inputs
from motormart.storage.filesystem import FileSystem
from motormart.storage.store import Store
from motormart.streaming import indicators, registrations
from motormart.warehouse.exports import ExportError, export_views
from tests.building import (
    REGISTER_LOOKUPS,
    build_arrow_table,
    write_input_file,
    write_input_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

REQUEST = {"dataflow": "F", "series_key": "M.X"}
STORED_VALUES = [
    {"date_key": 20250701, "obs_value": 7.0},
    {"value_id": 9_000_000, "date_key": 20250901, "obs_value": 9.0},
]


def build_observation_row(line_id: int, period: str, value: str) -> dict:
    return {"line_id": line_id, "time_period": period, "obs_value": value}


@pytest.fixture
def inputs(spark, tmp_path, store) -> Inputs:
    """Set up a warehouse with one series, a delivery for its missing month, and a stale corrections file."""
    corrections_csv = b"value_id,obs_value\n1,70\n9000000,90\n2,20\n9000001,10"
    write_input_tables(
        tmp_path / "in",
        indicators=[REQUEST],
        stored_values=STORED_VALUES,
        series_observations=[build_observation_row(100, "2025-08", "8")],
        landed_files=[{"file_kind": "corrections", "payload": corrections_csv}],
        **REGISTER_LOOKUPS,
    )
    for job in (adopt_facts, bootstrap):
        job(Inputs(spark, tmp_path / "in"), store)
    return Inputs(spark, tmp_path / "in")


def stream(inputs: Inputs, store: Store) -> None:
    indicators.refresh_indicators(inputs, store).awaitTermination()


@pytest.mark.parametrize("reload", [stream])
def test_stale_corrections_do_not_apply_to_rows_loaded_after_rollback(
    spark, inputs, store, exports, reload
):
    maintenance.roll_back(store, exports, 20250731)
    reload(inputs, Store(spark, store.root))
    maintenance.correct(inputs, store, before_rollback=True)
    fact_df = store.read("fact_indicator").selectExpr(
        "date_key", "obs_value", "value_id > 9000000"
    )
    assert_rows(fact_df, [(20250701, 70.0, False), (20250801, 8.0, True)])
    assert_rows(
        store.read(maintenance.SKIPPED_CORRECTIONS).select("raw_id", "reason"),
        [("2", "unknown_id"), ("9000000", "deleted_id"), ("9000001", "unknown_id")],
    )


@pytest.mark.parametrize("file_name", ["0", "z"], ids=["first_file", "later_file"])
@pytest.mark.parametrize("load", [stream])
def test_missing_value_column_fails_load_without_data_loss(
    inputs, store, load, file_name
):
    malformed_table = build_arrow_table(
        "series_observations", [build_observation_row(200, "2025-07", "1")]
    ).drop_columns("obs_value")
    write_input_file(
        Path(inputs.folder), "series_observations", malformed_table, file_name
    )
    with pytest.raises(Exception, match="lacks the column obs_value"):
        load(inputs, store)
    assert_rows(store.read("fact_indicator").select("obs_value"), [(7.0,), (9.0,)])


def test_registration_stream_includes_month_closed_between_runs(spark, tmp_path, store):
    entries = [{"registered_on": date(2025, month, 3)} for month in (8, 9, 9, 10)]
    write_input_tables(tmp_path / "in", light_registrations=entries, **REGISTER_LOOKUPS)
    for month, expected_counts in (
        (9, [(20250803, 1)]),
        (10, [(20250803, 1), (20250903, 2)]),
    ):
        periods = RunPeriods(date(2025, month, 15))
        registrations.count_registrations(
            Inputs(spark, tmp_path / "in"), store, periods
        ).awaitTermination()
        assert_rows(
            store.read(registrations.DAILY_COUNTS_TABLE).select(
                "date_key", "registrations"
            ),
            expected_counts,
        )


def test_external_readers_see_current_rows_after_each_change(
    spark, inputs, store, exports
):
    schema = f"mart_{uuid4().hex}"

    def read_view_date_keys() -> list[list[int]]:
        tables = (
            spark.newSession().table(f"{schema}.{view}")
            for view in ("fact_indicator", "star_view")
        )
        return [sorted(row.date_key for row in table.collect()) for table in tables]

    def read_export_date_keys() -> list[list[int]]:
        paths = (
            f"{exports.root}/{file_format}/fact_indicator/**/*.{file_format}"
            for file_format in maintenance.EXPORT_CHANNELS
        )
        return [
            sorted(
                key
                for (key,) in duckdb.sql(
                    f"SELECT date_key::INT FROM '{path}'"
                ).fetchall()
            )
            for path in paths
        ]

    maintenance.publish_sources(store, exports, schema)
    assert (
        read_view_date_keys() == read_export_date_keys() == [[20250701, 20250901]] * 2
    )
    maintenance.roll_back(store, exports, 20250731)
    assert read_view_date_keys() == read_export_date_keys() == [[20250701]] * 2
    stream(inputs, store)
    assert read_view_date_keys() == [[20250701, 20250801]] * 2


def test_export_does_not_overwrite_unmanaged_directory(spark, exports):
    unmanaged_file = Path(exports.path("view"), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(ExportError, match="view"):
        export_views({"view": spark.range(1)}, exports)
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_failed_move_from_staging_restores_previous_export(spark, exports, monkeypatch):
    export_views({"view": spark.range(1)}, exports)
    original_move = FileSystem.move

    def fail_staged_move(fs: FileSystem, source: str, target: str) -> None:
        if "_staged" in source:
            raise OSError("made-up failure")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_staged_move)
    with pytest.raises(ExportError):
        export_views({"view": spark.range(5)}, exports)
    assert spark.read.parquet(exports.path("view")).count() == 1


def mask_new_ids(spark, tables, df):
    (max_stored_id,) = (
        Inputs(spark, tables)["stored_values"].selectExpr("max(value_id)").first()
    )
    assert df.selectExpr("count(value_id) = count(DISTINCT value_id)").first()[0]
    return df.withColumn(
        "value_id", F.expr(f"IF(value_id <= {max_stored_id}, value_id, NULL)")
    )


def test_onboarding_backfills_full_indicator_history(spark, damaged_tables):
    onboarded_df = mask_new_ids(
        spark, damaged_tables, queries.onboard_indicators(spark, damaged_tables)
    )
    assert_matches_sql(onboarded_df, damaged_tables, warehouse_sql.ONBOARDED_VALUES_SQL)


def test_reload_after_rollback_preserves_retained_ids_and_corrects_only_those(
    spark, medium_tables
):
    fact_df = mask_new_ids(
        spark, medium_tables, queries.reload_after_rollback(spark, medium_tables)
    )
    corrected_before_cutoff_df = queries.correct_values(spark, medium_tables).where(
        "corrected AND date_key <= 20250731"
    )
    corrections = corrected_before_cutoff_df.select("value_id", "obs_value").collect()
    assert_rows(fact_df.where("corrected").select("value_id", "obs_value"), corrections)
    uncorrected_filter = (
        f"coalesce(value_id, -1) NOT IN {[row.value_id for row in corrections]}"
    )
    expected_sql = (
        f"FROM ({warehouse_sql.RELOADED_FACTS_SQL}) WHERE {uncorrected_filter}"
    )
    assert_matches_sql(
        fact_df.where("NOT corrected").drop("corrected"), medium_tables, expected_sql
    )
