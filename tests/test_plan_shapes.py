"""Properties of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from motormart.feeds.commodities import normalize_prices
from motormart.feeds.reports import REPORT_LAYOUTS
from motormart.feeds.series import find_ambiguous_periods, find_rejected_lines
from motormart.feeds.sheets import normalize_sheets
from motormart.operators.frames import build_bloom_filter
from motormart.queries import analytics, files, register, series, sheets, warehouse
from motormart.register.audits import find_duplicate_plates
from motormart.register.counts import (
    Register,
    compute_encoded_counts,
    tag_branch,
    filter_changed_days,
)
from motormart.sources.inputs import Inputs
from motormart.storage.scratch import materialize
from motormart.warehouse.facts import upsert_values
from tests.building import RUN_PERIODS, frame
from tests.comparing import assert_rows, configured


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that queries are planned as if every table were large."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_subtrees(plan: str, node_prefix: str) -> list[str]:
    """Return every plan subtree whose root operator starts with the given prefix."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    subtrees = []
    for start, line in enumerate(lines):
        if line[depths[start] :].startswith(node_prefix):
            end = next(
                (
                    end
                    for end in range(start + 1, len(lines))
                    if depths[end] <= depths[start]
                ),
                len(lines),
            )
            subtrees.append("\n".join(lines[start:end]))
    return subtrees


def get_shuffle_key(shuffle: str) -> list[str]:
    """Return the partitioning columns of an exchange."""
    return re.findall(r"(\w+)#\d+", shuffle.splitlines()[0])


@pytest.mark.parametrize(
    "query",
    [
        register.registration_counts,
        register.registration_trends,
        register.registration_rollup,
        register.registration_exclusion_funnel,
        register.top_approvals,
        register.repeated_plates,
        series.normalize_macro_series,
        series.normalize_rate_series,
        series.ambiguous_series_periods,
        sheets.select_monthly_reports,
        sheets.normalize_rolling_report,
        sheets.reconcile_crosstab_with_series,
        warehouse.star_view,
        analytics.monthly_indicator_panel,
        analytics.feed_freshness,
        analytics.cost_price_lag_correlation,
        analytics.forecast_commodity_prices,
    ],
)
def test_plan_has_no_cross_join_single_partition_python_udf_or_unbounded_broadcast(
    spark, small_tables, query
):
    plan = get_query_plan(query(spark, small_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|MapInArrow", plan
    )
    for broadcast in find_subtrees(plan, "BroadcastExchange"):
        assert set(re.findall(r"(\w+)\.parquet", broadcast)) <= {"code_lists"}


def test_registration_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_tables
):
    scans = [
        scan
        for scan in find_subtrees(
            get_query_plan(register.registration_counts(spark, small_tables)),
            "FileScan",
        )
        if "_registrations" in scan
    ]
    assert len(scans) == 4
    for scan in scans:
        date_col = "document_on" if "heavy_" in scan else "registered_on"
        assert f"GreaterThanOrEqual({date_col},2023-01-01)" in scan
        assert "EqualTo(is_new,1)" in scan
        assert "loaded_at" not in scan


def test_registrations_are_aggregated_before_shuffle_by_approval(spark, small_tables):
    shuffles = find_subtrees(
        get_query_plan(register.registration_counts(spark, small_tables)),
        "Exchange hashpartitioning(approval_code",
    )
    assert shuffles
    assert all("HashAggregate" in shuffle.splitlines()[1] for shuffle in shuffles)


def test_duplicate_plate_detection_shuffles_once(spark, medium_tables):
    (shuffle,) = find_subtrees(
        get_query_plan(register.repeated_plates(spark, medium_tables)), "Exchange"
    )
    assert get_shuffle_key(shuffle) == ["plate"]


def test_skewed_plate_is_salted_then_aggregated_before_each_later_shuffle(spark):
    registrations_df = tag_branch(
        frame(spark, "light_registrations", *[{}] * 10), "light"
    )
    *later, first = find_subtrees(
        get_query_plan(find_duplicate_plates(registrations_df)), "Exchange"
    )
    assert get_shuffle_key(first) == ["plate", "salt"]
    assert later and all(
        "HashAggregate" in shuffle.splitlines()[1] for shuffle in later
    )


def test_top_approvals_applies_window_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(register.top_approvals(spark, small_tables)),
    )


def test_skewed_area_triggers_aqe_skew_join(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    observations_df = inputs["series_observations"]
    skewed_flow_df = observations_df.join(
        observations_df.limit(1), ["area", "dataflow"], "left_semi"
    )
    replicated_df = (
        skewed_flow_df.selectExpr("*", "explode(sequence(1, 100)) AS copy")
        .repartition(8, "copy")
        .drop("copy")
    )
    rejects_df = find_rejected_lines(
        materialize(observations_df.unionByName(replicated_df)), inputs["indicators"]
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_join_conf):
        assert_rows(
            rejects_df, find_rejected_lines(observations_df, inputs["indicators"])
        )
    assert "skew=true" in get_query_plan(rejects_df)


def test_observations_are_shuffled_only_for_indicator_join_and_period_comparison(
    spark, medium_tables
):
    plan = get_query_plan(series.ambiguous_series_periods(spark, medium_tables))
    shuffles = [
        shuffle
        for shuffle in find_subtrees(plan, "Exchange")
        if "series_observations" in shuffle
    ]
    assert [get_shuffle_key(shuffle) for shuffle in shuffles] == [
        ["indicator_id", "fetched_at", "date_key"],
        ["area", "dataflow"],
    ]


def test_skewed_period_is_split_across_window_partitions(spark):
    observations_df = frame(
        spark, "series_observations", *[{"time_period": "2024", "obs_value": "1"}] * 10
    )
    indicators_df = frame(spark, "indicators", {"dataflow": "F", "series_key": "M."})
    (window,) = find_subtrees(
        get_query_plan(find_ambiguous_periods(observations_df, indicators_df)), "Window"
    )
    assert len(get_shuffle_key(find_subtrees(window, "Exchange")[0])) > len(
        ["indicator_id", "fetched_at", "date_key"]
    )


def test_lagged_months_are_paired_after_the_last_shuffle(spark, small_tables):
    plan = get_query_plan(analytics.cost_price_lag_correlation(spark, small_tables))
    last, *earlier = find_subtrees(plan, "Exchange")
    assert get_shuffle_key(last) == ["area"] and "lag_months" not in last
    area_shuffles = [
        shuffle for shuffle in earlier if "area" in get_shuffle_key(shuffle)
    ]
    assert len(area_shuffles) == 2 and all(
        "HashAggregate" in shuffle.splitlines()[1] for shuffle in area_shuffles
    )


def test_upsert_shuffles_and_sorts_fact_table_once(spark, small_tables):
    stored_df = Inputs(spark, small_tables)["stored_values"]
    plan = get_query_plan(upsert_values(stored_df, stored_df))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, from any thread."""
    plans = []

    def capture_plan(write_method):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )
    return plans


def test_refresh_shuffles_full_fact_table_only_for_upsert(
    spark, small_tables, written_plans
):
    warehouse.monthly_refresh(spark, small_tables)
    assert (
        sum(plan.count("Exchange hashpartitioning(lane") for plan in written_plans) == 1
    )
    (key_check_plan,) = (plan for plan in written_plans if "null_key" in plan)
    key_shuffles = [
        shuffle
        for shuffle in find_subtrees(
            key_check_plan, "Exchange hashpartitioning(indicator_id"
        )
        if "Expand" not in shuffle
    ]
    assert key_shuffles and all(
        "EqualTo(shares_key,true)" in shuffle for shuffle in key_shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        files.convert_series_csv,
        files.read_commodity_csv,
        files.scan_sdmx_series,
        warehouse.correct_values,
    ],
)
def test_csv_payloads_are_parsed_once(spark, small_tables, written_plans, query):
    result_plan = get_query_plan(query(spark, small_tables))
    assert (
        sum(
            plan.count("landed_files.parquet") for plan in (*written_plans, result_plan)
        )
        == 1
    )


def test_valid_rows_are_not_shuffled_to_find_rejects(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    price_feed = normalize_prices(inputs["commodity_prices"], inputs["indicators"])
    for feed in (
        price_feed,
        normalize_sheets(inputs["sheet_rows"], inputs["indicators"], REPORT_LAYOUTS),
    ):
        join_shuffle = find_subtrees(
            get_query_plan(feed.rejects), "Exchange hashpartitioning(area"
        )[0]
        assert re.search("Filter .*Subquery", join_shuffle)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    filtered_df = df.where(build_bloom_filter(df.where("id IS NULL OR id % 200 = 0")))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id IS NULL OR id % 200 = 0)", "count_if(id % 200 > 0)"
    ).first()
    assert true_positives == 1000 and false_positives < 400


def test_year_and_changed_day_filters_are_pushed_down_to_registration_scans(
    spark, small_tables
):
    changed_register = filter_changed_days(
        Register.read(Inputs(spark, small_tables)),
        date(2025, 10, 14),
        RUN_PERIODS.run_date,
    )
    for df, pushed_filter in (
        (
            register.monthly_car_totals(spark, small_tables),
            "GreaterThanOrEqual(registered_on,2025-01-01)",
        ),
        (compute_encoded_counts(changed_register, RUN_PERIODS), "In(registered_on"),
    ):
        scans = [
            scan
            for scan in find_subtrees(get_query_plan(df), "FileScan")
            if "_registrations" in scan
        ]
        assert len(scans) == 4 and all(pushed_filter in scan for scan in scans)
