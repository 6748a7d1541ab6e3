"""Test that streaming results match batch results regardless of micro-batch size, arrival order or failure point."""

from __future__ import annotations

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from motormart.plans.bootstrap import adopt_facts
from motormart.queries import register_sql, streams_sql, warehouse_sql
from motormart.queries.streams import stream_report_workbooks
from motormart.schemas import (
    FACT_INDICATOR,
    INPUT_TABLES,
    OBSERVATION_COLUMNS,
    REJECTED_OBSERVATIONS,
)
from motormart.sources.inputs import Inputs
from motormart.sources.workbooks import to_sheet_rows, parse_workbooks
from motormart.storage.store import Draft
from motormart.streaming import (
    commodities,
    deliveries,
    indicators,
    registrations,
    reports,
)
from motormart.streaming.folding import StreamSettings
from tests.building import (
    RUN_PERIODS,
    build_arrow_table,
    copy_tables,
    write_input_file,
    build_sheet_xml,
    build_workbook,
)
from tests.comparing import assert_matches_sql, assert_rows

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1, rows_per_part=100)


@pytest.fixture
def run_with_stops(spark, damaged_tables, tmp_path, store, monkeypatch):
    """Stream tables in three shuffled chunks, injecting one failure before a publish and one just after."""

    def run(
        start_stream,
        *streamed_tables: str,
        settings: StreamSettings = ONE_FILE_PER_BATCH,
    ) -> None:
        input_dir = tmp_path / "in"
        copy_tables(
            damaged_tables, input_dir, *(INPUT_TABLES.keys() - set(streamed_tables))
        )
        original_publish = Draft.publish

        def fail_before_publish(*_: object, **__: object) -> None:
            raise InterruptedError("made-up stop")

        def fail_after_publish(draft: Draft, **notes: object) -> None:
            original_publish(draft, **notes)
            fail_before_publish()

        for chunk_index, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            for name in streamed_tables:
                table = pq.read_table(f"{damaged_tables}/{name}.parquet")
                write_input_file(
                    input_dir,
                    name,
                    table.take(
                        random.Random(2).sample(range(len(table)), len(table))[
                            chunk_index::3
                        ]
                    ),
                )
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up stop"
                ):
                    patch.setattr(Draft, "publish", failing_publish)
                    start_stream(
                        Inputs(spark, input_dir), store, settings=settings
                    ).awaitTermination()
            start_stream(
                Inputs(spark, input_dir), store, settings=settings
            ).awaitTermination()

    return run


def test_indicator_fact_matches_batch(spark, run_with_stops, store, damaged_tables):
    inputs = Inputs(spark, damaged_tables)
    adopt_facts(inputs, store)
    run_with_stops(
        indicators.refresh_indicators,
        "series_observations",
        settings=StreamSettings(1, None, 3000),
    )

    fact_df = store.read(FACT_INDICATOR.name).select(*FACT_INDICATOR.columns)
    (max_stored_id,) = inputs["stored_values"].selectExpr("max(value_id)").first()
    masked_df = fact_df.withColumn(
        "value_id", F.expr(f"IF(value_id <= {max_stored_id}, value_id, NULL)")
    )
    assert_matches_sql(masked_df, damaged_tables, streams_sql.MERGED_VALUES_SQL)
    assert fact_df.selectExpr("count(*) = count(DISTINCT value_id)").first()[0]


def test_registration_counts_match_batch(run_with_stops, store, damaged_tables):
    run_with_stops(
        partial(registrations.count_registrations, periods=RUN_PERIODS),
        "light_registrations",
        "heavy_registrations",
    )
    assert_matches_sql(
        store.read(registrations.DAILY_COUNTS_TABLE),
        damaged_tables,
        register_sql.DAILY_COUNTS_SQL,
    )


def test_latest_prices_match_batch(run_with_stops, store, damaged_tables):
    run_with_stops(
        commodities.track_latest_prices,
        "commodity_prices",
        settings=StreamSettings(1, None, 30),
    )
    assert_matches_sql(
        store.read(commodities.PRICE_BOARD), damaged_tables, streams_sql.PRICE_BOARD_SQL
    )


def test_delivery_monitor_matches_batch(run_with_stops, store, damaged_tables):
    run_with_stops(deliveries.monitor_deliveries, "series_observations")
    assert_matches_sql(
        store.read(deliveries.MONITOR_TABLE),
        damaged_tables,
        streams_sql.DELIVERY_MONITOR_SQL,
    )


def test_report_observations_match_batch(
    spark, run_with_stops, store, damaged_tables, tmp_path
):
    run_with_stops(reports.load_report_workbooks, "landed_files")
    streamed_df = store.read(reports.REPORT_OBSERVATIONS_TABLE)
    assert_rows(
        streamed_df.select(*OBSERVATION_COLUMNS, "file_id"),
        stream_report_workbooks(spark, damaged_tables),
    )

    parsed_dir = tmp_path / "opened"
    sheet_rows_df = to_sheet_rows(
        parse_workbooks(Inputs(spark, damaged_tables)["landed_files"])
    )
    copy_tables(damaged_tables, parsed_dir, *(INPUT_TABLES.keys() - {"sheet_rows"}))
    write_input_file(
        parsed_dir,
        "sheet_rows",
        sheet_rows_df.withColumn("modified_at", F.col("file_id")).toArrow(),
    )
    assert_matches_sql(
        streamed_df.select(*OBSERVATION_COLUMNS),
        str(parsed_dir),
        warehouse_sql.REPORT_OBSERVATIONS_SQL,
    )


def test_small_delivery_rewrites_one_partition_and_ignores_stale_update(
    spark, tmp_path, store
):
    requests = [
        {"indicator_id": 1000 * i, "area": str(i), "dataflow": "F", "series_key": "M.X"}
        for i in range(20)
    ]
    write_input_file(tmp_path, "indicators", build_arrow_table("indicators", requests))

    def ingest_rows(*rows: tuple) -> dict:
        columns = ("line_id", "area", "time_period", "obs_value")
        write_input_file(
            tmp_path,
            "series_observations",
            build_arrow_table(
                "series_observations", (dict(zip(columns, row)) for row in rows)
            ),
        )
        indicators.refresh_indicators(
            Inputs(spark, tmp_path), store, StreamSettings(1, None, 5)
        ).awaitTermination()
        return store.current().tables[FACT_INDICATOR.name].folders

    initial_folders = ingest_rows(
        *((100 + i, str(i), "2025-01", "1") for i in range(20))
    )
    initial_ids_df = store.read(FACT_INDICATOR.name).select(
        "value_id", "indicator_id", "date_key"
    )
    updated_folders = ingest_rows(
        (1, "0", "2025-01", "2"), (2, "0", "2025-02", "3"), (3, "0", "2025-03", "oops")
    )
    assert ingest_rows((4, "nobody", "2025-01", "4")) == updated_folders

    fact_df = store.read(FACT_INDICATOR.name)
    assert (
        len(initial_folders),
        len(initial_folders.items() - updated_folders.items()),
    ) == (4, 1)
    assert_rows(
        fact_df.where("indicator_id = 0").select("date_key", "obs_value", "is_latest"),
        [(20250101, 1.0, False), (20250201, 3.0, True)],
    )
    assert_rows(
        fact_df.orderBy("value_id").limit(20).select(*initial_ids_df.columns),
        initial_ids_df,
    )
    assert_rows(store.read(REJECTED_OBSERVATIONS).select("reason"), [("bad_value",)])


@pytest.mark.parametrize("areas", [100, 1000])
def test_write_amplification_does_not_grow_with_table_size(
    spark, tmp_path, store, areas
):
    columns = (
        "id AS value_id",
        "id DIV 25 AS indicator_id",
        "INT(20250101 + id % 25) AS date_key",
    )
    fact_df = spark.range(1000 * areas).selectExpr(
        *columns, "2 AS vehicle_type", "1D AS obs_value", "false AS is_latest"
    )
    store.publish({FACT_INDICATOR.name: fact_df})
    write_input_file(
        tmp_path,
        "indicators",
        build_arrow_table("indicators", [{"dataflow": "F", "series_key": "M.X"}]),
    )
    for line_id in (1, 2):
        files_before = set(store.read(FACT_INDICATOR.name).inputFiles())
        row = {"line_id": line_id, "time_period": "2025-02", "obs_value": "2"}
        write_input_file(
            tmp_path,
            "series_observations",
            build_arrow_table("series_observations", [row]),
        )
        indicators.refresh_indicators(Inputs(spark, tmp_path), store).awaitTermination()
    updated_df = store.read(FACT_INDICATOR.name)
    assert updated_df.count() == 1000 * areas + 1
    assert (
        spark.read.parquet(*set(updated_df.inputFiles()) - files_before).count()
        < 2 * StreamSettings.rows_per_part
    )


def test_stale_and_corrupt_reports_leave_observations_unchanged(spark, tmp_path, store):
    write_input_file(
        tmp_path,
        "indicators",
        build_arrow_table(
            "indicators", [{"feed": "rolling", "source_label": "Effetto Volumi"}]
        ),
    )
    for file_id, (month, value) in enumerate(
        [("Agosto", "1"), ("Luglio", "2"), ("Settembre", None)], start=1
    ):
        sheet_xml = build_sheet_xml(
            {
                35: [None, None, None, "Luglio"],
                36: [None, None, "Effetto Volumi", value],
            }
        )
        payload = (
            build_workbook({"Auto-Rolling MERCATO": sheet_xml})
            if value
            else b"made-up damage"
        )
        landed_file = {
            "file_id": file_id,
            "file_kind": "workbook",
            "subject": "report",
            "file_name": f"R {month} 2025.xlsx",
            "payload": payload,
        }
        write_input_file(
            tmp_path, "landed_files", build_arrow_table("landed_files", [landed_file])
        )
        reports.load_report_workbooks(Inputs(spark, tmp_path), store).awaitTermination()
    assert_rows(
        store.read(reports.REPORT_OBSERVATIONS_TABLE).select("obs_value", "file_id"),
        [(1.0, 1)],
    )
    assert_rows(store.read("unopened_workbooks").select("file_id"), [(3,)])
