"""Tests for warehouse job idempotency, interrupted runs and invalid input handling."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from motormart.plans import maintenance, refresh
from motormart.plans.bootstrap import adopt_facts, bootstrap
from motormart.queries import warehouse as queries
from motormart.schemas import (
    FACTS,
    INPUT_TABLES,
    OBSERVATIONS,
    REJECTED_COUNTS,
    REJECTED_OBSERVATIONS,
)
from motormart.sources.inputs import Inputs, MissingInputError
from motormart.storage.store import Draft, Store
from motormart.warehouse.exports import (
    LATIN1_CSV,
    ExportError,
    ExportStyle,
    export_views,
)
from motormart.warehouse.facts import insert_absent_values, upsert_values
from motormart.warehouse.integrity import IntegrityError
from tests.building import (
    REGISTER_LOOKUPS,
    RUN_PERIODS,
    build_arrow_table,
    copy_tables,
    write_input_file,
    write_input_tables,
    frame,
    read_rows,
    sheet,
    build_sheet_xml,
    build_workbook,
)
from tests.comparing import assert_rows, configured, sort_rows


def read_sorted_facts(warehouse: Store) -> list:
    return [
        sort_rows(warehouse.read(fact.name).select(*fact.columns)) for fact in FACTS
    ]


def stop(*_: object, **__: object) -> None:
    raise InterruptedError("made-up stop")


@pytest.fixture
def inputs(spark, small_tables) -> Inputs:
    return Inputs(spark, small_tables)


@pytest.fixture
def warehouse(inputs, store) -> Store:
    adopt_facts(inputs, store)
    return store


def test_upsert_overwrites_with_null_preserves_ids_and_updates_is_latest(spark):
    existing_df = frame(
        spark,
        "stored_values",
        *({"date_key": key, "obs_value": 1.0, "is_latest": True} for key in (1, 2, 3)),
    )
    batch_df = spark.createDataFrame(
        [(1, 1, None), (1, 2, 1.0), (1, 4, None)],
        "indicator_id int, date_key int, obs_value double",
    )
    assert_rows(
        upsert_values(existing_df, batch_df).selectExpr(
            "least(value_id, 4)",
            "date_key",
            "vehicle_type",
            "obs_value",
            "is_latest",
            "outcome",
        ),
        [
            (1, 1, 2, None, False, "updated"),
            (2, 2, 2, 1.0, False, "unchanged"),
            (3, 3, 2, 1.0, False, "kept"),
            (4, 4, 2, None, True, "inserted"),
        ],
    )


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    batch_df = spark.range(30_000).selectExpr(
        "id DIV 6 AS indicator_id",
        "id % 3 AS date_key",
        "id % 2 AS vehicle_type",
        "1 AS obs_value",
    )
    results = []
    for partitions in (1, 13):
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": str(partitions),
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            results.append(
                sort_rows(
                    upsert_values(
                        frame(spark, "stored_values"), batch_df.repartition(partitions)
                    )
                )
            )
    assert results[0] == results[1]
    assert len({row[0] for row in results[0] if row[0] > 0}) == 30_000


def test_insert_into_empty_fact_table_starts_ids_at_one(spark):
    batch_df = spark.createDataFrame(
        [(2, 20240101, 2, 1.0), (1, 20240201, 2, None)], OBSERVATIONS.ddl
    )
    assert_rows(
        insert_absent_values(frame(spark, "stored_values"), batch_df).select(
            "value_id", "indicator_id"
        ),
        [(1, 1), (2, 2)],
    )


def test_bootstrap_rerun_only_inserts_new_dimension_rows(spark, store):
    def run_bootstrap(indicator_name: str, *fuel_rows: tuple) -> None:
        tables = {
            "indicators": frame(
                spark, "indicators", {"indicator_name": indicator_name}
            ),
            "code_lists": frame(spark, "code_lists", *fuel_rows),
        }
        bootstrap(Inputs(spark, "", **tables), store)

    run_bootstrap("first", ("fuel", "P1", "later code", 0), ("fuel", "P", None, 0))
    run_bootstrap(
        "renamed",
        ("fuel", "A", "renamed", 0),
        ("fuel", "D", "Diesel", 7),
        ("fuel", "S", "Solar", None),
    )
    assert_rows(spark.table("dim_fuel"), [(0, "P", None), (7, "D", "Diesel")])
    assert_rows(spark.table("dim_indicator").select("indicator_name"), [("first",)])
    assert [
        spark.table(view).count()
        for view in ("dim_date", "fact_indicator", "fact_registration", "star_view")
    ] == [18_262, 0, 0, 0]


@pytest.mark.parametrize(
    "variant",
    [refresh.SERIES_VARIANT, refresh.CROSSTAB_VARIANT],
    ids=["series", "crosstabs"],
)
def test_refresh_is_atomic_and_idempotent(
    inputs, warehouse, exports, monkeypatch, variant
):
    initial_facts = read_sorted_facts(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", stop)
        with pytest.raises(InterruptedError):
            refresh.refresh(inputs, warehouse, exports, RUN_PERIODS, variant)
    assert read_sorted_facts(warehouse) == initial_facts

    refresh.refresh(inputs, warehouse, exports, RUN_PERIODS, variant)
    first_run_facts = read_sorted_facts(warehouse)
    assert first_run_facts != initial_facts
    assert len(list(Path(exports.root).glob("[!_]*"))) == 7
    assert exports.read("fact_indicator").count() == len(first_run_facts[0])
    assert not warehouse.read(REJECTED_OBSERVATIONS).isEmpty()
    assert not warehouse.read(REJECTED_COUNTS).isEmpty()

    refresh.refresh(inputs, warehouse, exports, RUN_PERIODS, variant)
    assert read_sorted_facts(warehouse) == first_run_facts


def test_missing_required_input_fails_before_any_write(
    spark, small_tables, tmp_path, store, exports
):
    copy_tables(
        small_tables, tmp_path / "in", *(INPUT_TABLES.keys() - {"commodity_prices"})
    )
    with pytest.raises(MissingInputError, match="commodity_prices"):
        refresh.refresh(Inputs(spark, tmp_path / "in"), store, exports, RUN_PERIODS)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_input_with_missing_column_is_rejected(
    spark, small_tables, tmp_path, store, exports
):
    copy_tables(
        small_tables, tmp_path / "in", *(INPUT_TABLES.keys() - {"commodity_prices"})
    )
    write_input_file(
        tmp_path / "in",
        "commodity_prices",
        build_arrow_table("commodity_prices", [{}]).drop_columns("obs_value"),
    )
    with pytest.raises(MissingInputError, match="lacks the column obs_value"):
        refresh.refresh(Inputs(spark, tmp_path / "in"), store, exports, RUN_PERIODS)


def test_quarantine_summary_matches_refresh_rejections(
    spark, small_tables, inputs, warehouse, exports
):
    refresh.refresh(inputs, warehouse, exports, RUN_PERIODS)
    observation_rejects_df = (
        warehouse.read(REJECTED_OBSERVATIONS).groupBy("area", "feed", "reason").count()
    )
    register_rejects_df = (
        warehouse.read(REJECTED_COUNTS)
        .groupBy("reason")
        .count()
        .selectExpr("NULL", "'register'", "*")
    )
    assert_rows(
        queries.quarantine_summary(spark, small_tables).drop("vehicles", "example"),
        observation_rejects_df.union(register_rejects_df),
    )


def test_quarantine_summary_counts_known_invalid_rows(spark, tmp_path):
    write_input_tables(
        tmp_path,
        indicators=[{"dataflow": "F", "series_key": "M.X"}],
        series_observations=[
            {"time_period": "2025-01", "obs_value": value}
            for value in ("1", "x", "1,5")
        ],
        commodity_prices=[
            {"time_period": "2025-01", "commodity": code} for code in ("TIN", None)
        ],
        light_registrations=[{}, *[{"market_code": "08"}] * 3],
        **REGISTER_LOOKUPS,
    )
    assert_rows(
        queries.quarantine_summary(spark, str(tmp_path)).drop("example"),
        [
            ("A", "macro", "bad_value", 2, None),
            ("A", "commodity", "unmapped", 2, None),
            (None, "register", "unmapped_market", 1, 3),
        ],
    )


def test_delivered_files_are_parsed_and_upserted_into_fact_table(spark, tmp_path):
    freight_payload = build_workbook(
        {"Dati": build_sheet_xml({1: ["idData", "North"], 2: ["20250102", "10"]})}
    )
    report_payload = build_workbook(
        {"Prezzi Medi": build_sheet_xml({5: ["YTD"], 6: ["0.1"]})}
    )
    files = [
        {"file_kind": "workbook", "subject": "freight", "payload": freight_payload},
        {
            "file_kind": "workbook",
            "subject": "freight",
            "payload": freight_payload[:50],
        },
        {
            "file_kind": "workbook",
            "subject": "report",
            "file_name": "R Marzo 2025.xlsx",
            "payload": report_payload,
        },
        {
            "file_kind": "commodity_csv",
            "payload": b"indicator.id,time_period,obs_value\nGOLD,2025-M01,1\nGOLD,2025-01,2.675",
        },
    ]
    indicators = [
        {"feed": "freight", "source_label": "North"},
        {"feed": "price", "source_label": "YTD"},
        {"feed": "commodity", "series_key": "GOLD"},
    ]
    tables = {
        "landed_files": files,
        "indicators": indicators,
        "stored_values": [{"date_key": 20250102, "obs_value": 9.0}],
    }
    for name, rows in tables.items():
        write_input_file(tmp_path, name, build_arrow_table(name, rows))
    assert_rows(
        queries.load_delivered_files(spark, str(tmp_path)).select(
            "indicator_id", "date_key", "obs_value", "outcome"
        ),
        [
            (1, 20250102, 10.0, "updated"),
            (2, 20250201, 0.1, "inserted"),
            (3, 20250101, 2.68, "inserted"),
        ],
    )


def test_refresh_without_sheet_rows_reports_and_retains_existing_key_violations(
    spark, small_tables, tmp_path, store, exports
):
    copy_tables(small_tables, tmp_path / "in", *(INPUT_TABLES.keys() - {"sheet_rows"}))
    duplicate_row = {**read_rows(small_tables, "stored_values")[0], "value_id": -1}
    write_input_file(
        tmp_path / "in",
        "stored_values",
        build_arrow_table(
            "stored_values",
            [
                duplicate_row,
                {"value_id": -2, "indicator_id": 777, "date_key": 20250231},
            ],
        ),
    )
    inputs = Inputs(spark, tmp_path / "in")
    adopt_facts(inputs, store)
    refresh.refresh(inputs, store, exports, RUN_PERIODS)

    assert store.read("fact_indicator").where("value_id < 0").count() == 2
    assert_rows(
        store.read(refresh.KEY_VIOLATIONS)
        .where("table_name = 'fact_indicator'")
        .select("problem", "column_name", "row_count"),
        [
            ("duplicate", None, 2),
            ("missing_parent", "indicator_id", 1),
            ("missing_parent", "date_key", 1),
        ],
    )


def test_refresh_publishes_nothing_when_batch_violates_foreign_key(
    spark, inputs, warehouse, exports, monkeypatch
):
    original_monthly_batch = refresh.monthly_batch

    def build_batch_with_orphan_row(*args):
        batch = original_monthly_batch(*args)
        return batch._replace(
            observations=batch.observations.union(
                spark.sql("SELECT 777, 20250101, 2, 1.0D, 0")
            )
        )

    monkeypatch.setattr(refresh, "monthly_batch", build_batch_with_orphan_row)
    with pytest.raises(IntegrityError):
        refresh.refresh(inputs, warehouse, exports, RUN_PERIODS)
    assert warehouse.current().number == 1 and not Path(exports.root).exists()


@pytest.mark.parametrize(
    "job",
    [
        maintenance.correct,
    ],
)
def test_load_is_idempotent(inputs, warehouse, job):
    initial_facts = read_sorted_facts(warehouse)
    job(inputs, warehouse)
    first_run_facts = read_sorted_facts(warehouse)
    adopt_facts(inputs, warehouse)
    job(inputs, warehouse)
    assert read_sorted_facts(warehouse) == first_run_facts != initial_facts


def test_adopt_facts_accepts_dataframe_input(spark, small_tables, store):
    counts_df = frame(
        spark, "stored_counts", {"date_key": 20250101, "registrations": 3}
    )
    adopt_facts(Inputs(spark, small_tables, stored_counts=counts_df), store)
    assert_rows(store.read("fact_registration"), counts_df)


def test_rollback_is_atomic_across_fact_tables(inputs, warehouse, exports, monkeypatch):
    bootstrap(inputs, warehouse)
    initial_facts = read_sorted_facts(warehouse)
    original_write = Draft.write
    with monkeypatch.context() as patch:
        patch.setattr(
            Draft,
            "write",
            lambda draft, name, df: (
                stop()
                if name == "fact_registration"
                else original_write(draft, name, df)
            ),
        )
        with pytest.raises(InterruptedError):
            maintenance.roll_back(warehouse, exports, 20250731)
    assert read_sorted_facts(warehouse) == initial_facts

    maintenance.roll_back(warehouse, exports, 20250731)
    first_run_facts = read_sorted_facts(warehouse)
    maintenance.roll_back(warehouse, exports, 20250731)
    assert read_sorted_facts(warehouse) == first_run_facts
    assert exports.read("fact_registration").where("is_latest = 'True'").selectExpr(
        "collect_set(left(date_key, 6))"
    ).first()[0] == ["202507"]


def test_csv_export_with_special_characters_is_readable_by_spark_and_python(
    spark, exports
):
    texts = [
        " padded\t",
        'say "hi", twice',
        "a\r\nb\nc\r",
        "back\\",
        '\\"',
        "#note",
        "∆città€5",
        "€",
        None,
    ]
    view_df = spark.createDataFrame(
        [(text, idx, idx > 0) for idx, text in enumerate(texts)],
        "text string, no int, flag boolean",
    )
    export_views({"view": view_df}, exports, LATIN1_CSV)

    expected_texts = [*texts[:6], "città5", None, None]
    assert_rows(
        exports.read("view"),
        [(text, str(idx), str(idx > 0)) for idx, text in enumerate(expected_texts)],
    )
    parsed_texts = {}
    for path in Path(exports.root).rglob("*.csv"):
        with path.open(encoding="latin-1", newline="") as csv_file:
            parsed_texts.update(
                (int(row["no"]), row["text"] or None)
                for row in csv.DictReader(csv_file)
            )
    assert parsed_texts == dict(enumerate(expected_texts))


def test_csv_export_round_trips_random_special_characters(spark, exports):
    rng = random.Random(6)
    rows = [
        [
            "".join(rng.choices('"",\\\r\n \t#\'aÿ\x00\x85', k=rng.randint(1, 7)))
            for _ in range(3)
        ]
        for _ in range(5000)
    ]
    export_views(
        {"view": spark.createDataFrame(rows, "a string, b string, c string")},
        exports,
        LATIN1_CSV,
    )
    assert_rows(exports.read("view"), rows)


def test_export_supports_custom_null_text(spark, exports):
    export_views(
        {"view": spark.sql("SELECT DOUBLE(NULL) AS value, false AS flag")},
        exports,
        ExportStyle(null_text="nan"),
    )
    assert_rows(exports.read("view"), [("nan", "False")])


def test_failed_export_is_reported_without_blocking_other_exports(spark, exports):
    export_views({"good": spark.range(1), "bad": spark.range(1)}, exports)
    failing_df = spark.range(3).selectExpr("INT(raise_error('made-up failure')) AS id")
    with pytest.raises(ExportError) as exc_info:
        export_views({"good": spark.range(3), "bad": failing_df}, exports)
    assert list(exc_info.value.failures) == ["bad"]
    assert (exports.read("good").count(), exports.read("bad").count()) == (3, 1)
