from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from motormart.operators.constraints import (
    find_key_violations,
    find_foreign_key_violations,
)
from motormart.operators.frames import (
    conform_to_schema,
    greatest_per_key,
    is_skewed_key,
    prefilter_for_join,
)
from motormart.operators.hierarchy import resolve_paths
from motormart.operators.latest import in_latest_month, is_latest_in_series
from motormart.operators.merge import align_series, upsert_rows
from motormart.operators.numbering import number_rows
from motormart.schemas import OBSERVATIONS
from tests.comparing import assert_rows, configured


def test_conform_to_schema_casts_columns_and_applies_defaults(spark):
    raw_df = spark.createDataFrame(
        [("9", "20240101", "1.5")],
        "indicator_id string, date_key string, obs_value string",
    )
    assert_rows(conform_to_schema(raw_df, OBSERVATIONS), [(9, 20240101, 2, 1.5)])
    assert_rows(
        conform_to_schema(raw_df.selectExpr("*", "NULL AS vehicle_type"), OBSERVATIONS),
        [(9, 20240101, 2, 1.5)],
    )
    with pytest.raises(AnalysisException):
        conform_to_schema(raw_df.drop("date_key"), OBSERVATIONS)


def test_greatest_per_key_keeps_top_row_even_with_null_value(spark):
    df = spark.createDataFrame(
        [("a", 5.0, 1), ("a", None, 2), ("b", 7.0, 1), ("b", 7.0, 1)],
        "key string, value double, line int",
    )
    assert_rows(
        greatest_per_key(df, ["key"], ["line"]), [("a", None, 2), ("b", 7.0, 1)]
    )


def test_prefilter_keeps_all_rows_when_lookup_has_too_many_values(spark):
    df, lookup_df = spark.range(10), spark.range(3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(prefilter_for_join(df, lookup_df, "id", most_values=3), lookup_df)
        assert_rows(prefilter_for_join(df, lookup_df, "id", most_values=2), df)


def test_is_skewed_key_flags_high_frequency_keys(spark):
    df = spark.range(100_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    flagged_df = df.where(is_skewed_key(df, "key"))
    true_positives, false_positives = flagged_df.selectExpr(
        "count_if(key IS NULL OR key = 0)", "count_if(key > 0)"
    ).first()
    assert true_positives == 40_000 and false_positives < 50
    assert df.where(is_skewed_key(df.where("key > 0"), "key")).isEmpty()


def test_upsert_preserves_keys_missing_from_batch(spark):
    stored_df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    batch_df = spark.createDataFrame([(2, None), (3, "c")], stored_df.schema)
    assert_rows(
        upsert_rows(stored_df, batch_df, ["key"]), [(1, "a"), (2, None), (3, "c")]
    )


def test_align_series_keeps_stored_duplicates_and_deduplicates_batch(spark):
    ddl = "series int, step int, value int"
    stored_df = spark.createDataFrame([(1, 1, 10), (1, 1, 11), (1, 2, None)], ddl)
    batch_df = spark.createDataFrame(
        [(1, 1, 5), (1, 3, 6), (1, 3, 7), (2, 2, None)], ddl
    )
    aligned_df = align_series(stored_df, batch_df, ["series"], "step").selectExpr(
        "series", "step", "to_json(stored)", "to_json(incoming)"
    )
    assert_rows(
        aligned_df,
        [
            (1, 1, '{"value":10}', '{"value":5}'),
            (1, 1, '{"value":11}', '{"value":5}'),
            (1, 2, "{}", None),
            (1, 3, None, '{"value":7}'),
            (2, 2, None, "{}"),
        ],
    )


def test_rows_are_numbered_consecutively_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id * 37 % 5000 AS key")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, ["key"], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(key, key + 1) for key in range(5000)])


def test_latest_month_differs_from_latest_in_series(spark):
    fact_df = spark.createDataFrame(
        [("a", 20241231), ("a", 20250105), ("a", 20250120), ("b", 20241130)],
        "fuel string, date_key int",
    )
    assert_rows(
        fact_df.select(
            "date_key", in_latest_month(fact_df), is_latest_in_series(["fuel"])
        ),
        [
            (20241231, False, False),
            (20250105, True, False),
            (20250120, True, True),
            (20241130, False, True),
        ],
    )


def test_finds_primary_and_foreign_key_violations(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), (None, 2), ("b", None)], "code string, no int"
    )
    assert_rows(
        find_key_violations(df, ["code", "no"]),
        [("duplicate", "a|1", 2), ("null_key", "|2", 1), ("null_key", "b|", 1)],
    )

    parents = {
        "code": spark.sql("VALUES ('b'), ('b'), (NULL), ('2')"),
        "no": spark.sql("VALUES (1)"),
    }
    assert_rows(
        find_foreign_key_violations(df, parents), [("code", "a", 3), ("no", "2", 2)]
    )


def _find_path_to_root(parents: dict, node: str) -> list | None:
    path = [node]
    while parents[path[0]] in parents:
        if len(path) > len(parents):
            return None
        path.insert(0, parents[path[0]])
    return path


def test_resolve_paths_matches_reference_for_deep_chains_cycles_and_missing_parents(
    spark,
):
    rng = random.Random(3)
    forests = {
        "chain": {str(node): str(node - 1) for node in range(150)},
        "loops": {
            "self": "self",
            "a": "b",
            "b": "c",
            "c": "a",
            "tail": "a",
            "root": None,
        },
        "random": {
            str(node): rng.choice([None, "gone", *map(str, range(60))])
            for node in range(60)
        },
    }
    rows = [
        (name, node, parent)
        for name, parents in forests.items()
        for node, parent in parents.items()
    ]
    nodes_df = spark.createDataFrame(rows, "forest string, node string, parent string")
    assert_rows(
        resolve_paths(nodes_df, ["forest"]),
        [
            (name, node, _find_path_to_root(forests[name], node))
            for name, node, _ in rows
        ],
    )
    assert resolve_paths(nodes_df.limit(0), ["forest"]).isEmpty()
