"""Tests for models and approximate analytics: holdout accuracy, recovery of synthetic patterns, and data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from motormart.analytics import clustering, forecasts, imputation, seasonal, smoothing
from motormart.queries import analytics as queries
from motormart.sources.inputs import Inputs
from tests.building import write_input_tables, frame, build_monthly_values, read_rows
from tests.comparing import assert_rows, configured, sort_rows

COMMODITY_INDICATOR = {"feed": "commodity", "indicator_no": 24}
FUELS = [
    ("fuel", "P", None, 0),
    ("fuel", "H", None, 1),
    ("fuel", "D", None, 7),
    ("fuel", "ND", None, 99),
    ("fuel", "S", None, None),
]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def commodity_prices(tables_dir: str) -> dict[int, dict[int, float]]:
    commodity_ids = {
        row["indicator_id"]
        for row in read_rows(tables_dir, "indicators")
        if row["feed"] == "commodity"
    }
    prices = defaultdict(dict)
    for row in read_rows(tables_dir, "stored_values"):
        if (
            row["indicator_id"] in commodity_ids
            and is_finite(row["obs_value"])
            and row["obs_value"] > 0
        ):
            prices[row["indicator_id"]][row["date_key"]] = row["obs_value"]
    return prices


def test_benchmark_percentiles_are_observed_values_within_rank_tolerance(
    spark, any_tables
):
    indicator_nos = {
        row["indicator_id"]: row["indicator_no"]
        for row in read_rows(any_tables, "indicators")
    }
    groups = defaultdict(list)
    for row in read_rows(any_tables, "stored_values"):
        if row["indicator_id"] in indicator_nos and is_finite(row["obs_value"]):
            groups[
                indicator_nos[row["indicator_id"]], row["vehicle_type"], row["date_key"]
            ].append(row["obs_value"])
    benchmarks = queries.approx_indicator_benchmarks(spark, any_tables).collect()
    assert {row[:3]: row.area_count for row in benchmarks} == {
        key: len(values) for key, values in groups.items()
    }
    for row in benchmarks:
        values = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01


def test_commodity_forecasts_beat_last_known_price_baseline(spark, any_tables):
    backtest_df = queries.forecast_commodity_prices(spark, any_tables)
    expected = [
        (indicator, key, len(history), prices[max(history)], prices.get(key))
        for indicator, prices in commodity_prices(any_tables).items()
        if len(history := [key for key in prices if key <= 20250501]) >= 24
        for key in (20250601, 20250701, 20250801)
    ]
    assert_rows(backtest_df.drop("forecast"), expected)
    mape_exprs = (
        f"avg(abs({prediction_col} - actual) / actual)"
        for prediction_col in ("forecast", "last_known")
    )
    model_mape, baseline_mape, all_positive = backtest_df.selectExpr(
        *mape_exprs, "count_if(forecast > 0) = count(*)"
    ).first()
    assert all_positive and model_mape < 0.6 * baseline_mape


def test_commodity_forecasts_ignore_data_after_cutoff(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    fact_df = inputs["stored_values"]
    perturbed_df = fact_df.withColumn(
        "obs_value", F.expr("IF(date_key > 20250501, obs_value * 1.7, obs_value)")
    ).repartition(5)
    first, second = (
        sort_rows(
            forecasts.backtest_commodities(
                df, inputs["indicators"], date(2025, 5, 1)
            ).drop("actual")
        )
        for df in (fact_df, perturbed_df)
    )
    assert first == second


def test_forecast_is_flat_when_prices_have_no_pattern(spark):
    fact_df = frame(
        spark,
        "stored_values",
        *build_monthly_values([5.0] * 26 + [None, math.nan, -1.0, 500.0, 5.0]),
    )
    backtest_df = forecasts.backtest_commodities(
        fact_df,
        frame(spark, "indicators", COMMODITY_INDICATOR),
        date(2025, 5, 1),
        horizon=1,
    )
    assert_rows(backtest_df, [(1, 20250601, 28, 5.0, None, 5.0)])


def test_registration_forecasts_beat_daily_mean_baseline(spark, any_tables):
    markets = {
        row["code"]
        for row in read_rows(any_tables, "code_lists")
        if row["list_name"] == "market"
    }
    daily_counts = Counter(
        (row["market_code"], row["registered_on"])
        for row in read_rows(any_tables, "light_registrations")
        if (row["is_new"], row["is_cancelled"]) == (1, 0)
        and row["plate"] is not None
        and row["market_code"] in markets
    )
    training_counts = Counter(
        market
        for market, day in daily_counts.elements()
        if day and date(2022, 1, 1) <= day <= date(2025, 6, 30)
    )
    training_days = (date(2025, 7, 1) - date(2022, 1, 1)).days

    rows = queries.forecast_registrations(spark, any_tables).collect()
    assert Counter(row.market_code for row in rows) == dict.fromkeys(
        training_counts, 92
    )
    assert all(
        row.actual == daily_counts[row[:2]] and 0 <= row.forecast < math.inf
        for row in rows
    )
    baseline_error = sum(
        abs(training_counts[row.market_code] / training_days - row.actual)
        for row in rows
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < 0.6 * baseline_error


def test_registration_forecasts_ignore_data_after_cutoff(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    registrations_df = inputs["light_registrations"]
    backtest_dates = (date(2022, 1, 1), date(2025, 6, 30), date(2025, 9, 30))
    first, second = (
        sort_rows(
            forecasts.backtest_registrations(
                df, inputs["code_lists"], *backtest_dates
            ).drop("actual")
        )
        for df in (
            registrations_df,
            registrations_df.where("registered_on <= DATE '2025-06-30'").repartition(5),
        )
    )
    assert first == second


def test_profiles_are_assigned_to_nearest_centroid(spark, any_tables):
    keys = range(20240101, 20241300, 100)
    profiles = {
        indicator: np.log([prices[key] / prices[20231201] for key in keys])
        for indicator, prices in commodity_prices(any_tables).items()
        if prices.keys() >= {20231201, *keys}
    }
    rows = queries.cluster_commodity_trends(spark, any_tables).collect()
    assert {row.indicator_id: row.year_ratio for row in rows} == pytest.approx(
        {key: math.exp(log_ratios[-1]) for key, log_ratios in profiles.items()}
    )

    points = np.array([profiles[row.indicator_id] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == {0, 1, 2}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_clustering_recovers_synthetic_groups(spark):
    indicators_df = spark.range(2000).selectExpr(
        "id AS indicator_id",
        "'A' AS area",
        "INT(id % 3) AS indicator_no",
        "'commodity' AS feed",
    )
    fact_df = indicators_df.selectExpr(
        "*", "explode(sequence(0, 12)) AS month"
    ).selectExpr(
        "indicator_id",
        "IF(month = 0, 20231201, 20240001 + 100 * month) AS date_key",
        "2 AS vehicle_type",
        "exp(0.05 * month * indicator_no + hash(indicator_id, month) / 1e11) AS obs_value",
    )
    first_df, second_df = (
        clustering.cluster_trends(fact_df.repartition(partitions), indicators_df, 2024)
        for partitions in (1, 7)
    )
    assert (
        first_df.select("indicator_no", "cluster_no").distinct().count()
        == first_df.select("cluster_no").distinct().count()
        == 3
    )
    assert_rows(first_df, second_df)


def test_outlier_profiles_form_separate_cluster_regardless_of_partitioning(spark):
    indicators_df = spark.range(20_000).selectExpr(
        "id AS indicator_id",
        "'A' AS area",
        "INT(IF(id < 12, 2, id % 2)) AS indicator_no",
        "'commodity' AS feed",
    )
    fact_df = indicators_df.selectExpr(
        "*", "explode(sequence(0, 12)) AS month"
    ).selectExpr(
        "indicator_id",
        "IF(month = 0, 20231201, 20240001 + 100 * month) AS date_key",
        "2 AS vehicle_type",
        """exp(0.02 * month * (indicator_no % 2) + hash(indicator_id, month) / 1e11)
            * IF(indicator_no = 2 AND month = 6, 100, 1) AS obs_value""",
    )
    results = []
    for partitions in (1, 7):
        with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            clustered_df = clustering.cluster_trends(
                fact_df.repartition(partitions), indicators_df, 2024
            )
            results.append(
                sort_rows(clustered_df.groupBy("indicator_no", "cluster_no").count())
            )
    assert results[0] == results[1] and [size for *_, size in results[0]] == [
        9994,
        9994,
        12,
    ]
    assert {cluster for _, cluster, _ in results[0]} == {0, 1, 2}


@pytest.mark.parametrize(
    ("growth", "clusters"),
    [([], 0), ([1, 1], 1), ([1, 2, 2, 1], 2), ([1, 2, 3, 4, 4], 3)],
)
def test_cluster_count_is_capped_by_distinct_profile_count(spark, growth, clusters):
    series = (
        build_monthly_values(
            [1.0] * 12 + [float(factor)] * 12, 2023, indicator_id=indicator_id
        )
        for indicator_id, factor in enumerate(growth, start=1)
    )
    fact_df = frame(spark, "stored_values", *(row for rows in series for row in rows))
    result_df = clustering.cluster_trends(
        fact_df, frame(spark, "indicators", *[COMMODITY_INDICATOR] * 5), 2024
    )
    assert {row.cluster_no for row in result_df.collect()} == set(range(clusters))


def test_fuel_imputation_beats_family_mode_baseline(spark, any_tables):
    valid_codes = {
        row["code"]
        for row in read_rows(any_tables, "code_lists")
        if row["list_name"] == "fuel" and row["dim_no"] not in (None, 99)
    }
    power_codes = defaultdict(set)
    for row in read_rows(any_tables, "type_approvals"):
        power_codes[row["approval_code"]].update({row["power_code"]} & valid_codes)
    labels = {
        code: min(candidates, default=None)
        for code, candidates in power_codes.items()
        if code is not None
    }
    family_counts = defaultdict(Counter)
    for code, label in labels.items():
        family_counts[code.rpartition("-")[0]].update([label] if label else [])

    def predict_family_mode(code: str) -> str | None:
        sibling_counts = family_counts[code.rpartition("-")[0]] - Counter(
            [labels[code]]
        )
        return min(
            sibling_counts,
            key=lambda label: (-sibling_counts[label], label),
            default=None,
        )

    rows = queries.impute_unknown_fuel(spark, any_tables).collect()
    assert_rows([row[:2] for row in rows], labels.items())
    assert {row.predicted_power_code for row in rows} <= valid_codes
    correct_count = sum(
        row.predicted_power_code == row.known_power_code for row in rows
    )
    assert correct_count > sum(
        predict_family_mode(code) == label for code, label in labels.items() if label
    )


@pytest.mark.parametrize("own_drive", ["P", "H", "D", "ND", "S", None])
def test_prediction_does_not_leak_target_label(spark, own_drive):
    related_approvals = [
        ("M-1-1", "P", "H"),
        ("M-1-1", "P", "H"),
        ("M-1-2", "D", "D"),
        ("M-1-3", "D", "D"),
        ("M-2-1", "P", "P"),
        ("M-2-2", "P", "P"),
    ]
    approvals_df = frame(
        spark, "type_approvals", ("M-1-0", "P", own_drive), *related_approvals
    )
    predictions_df = imputation.predict_drives(
        approvals_df, frame(spark, "code_lists", *FUELS)
    )
    assert (
        predictions_df.where("approval_code = 'M-1-0'").first().predicted_power_code
        == "H"
    )


def test_prediction_is_null_when_no_other_approval_is_labelled(spark):
    approvals_df = frame(
        spark, "type_approvals", ("alone", "P", "H"), ("", None, None), (None, "P", "P")
    )
    assert_rows(
        imputation.predict_drives(approvals_df, frame(spark, "code_lists", *FUELS)),
        [("alone", "H", None), ("", None, "H")],
    )


@pytest.mark.parametrize("step", [1, 3], ids=["monthly", "quarterly"])
def test_decomposition_recovers_seasonality_despite_missing_value_and_outlier(
    spark, step
):
    rng = random.Random(4)
    months = range(0, 96, step)
    seasonality = [4 * math.sin(month * math.pi / 6 + 1) for month in range(12)]
    values = [
        100 + 0.25 * month + seasonality[month % 12] + rng.gauss(0, 0.1)
        for month in months
    ]
    values[9], values[20] = None, values[20] * 100
    fact_df = frame(spark, "stored_values", *build_monthly_values(values, 2015, step))
    rows = seasonal.decompose(
        fact_df, frame(spark, "indicators", {"series_key": "M.N"})
    ).collect()

    assert len(rows) == len(values) - 1
    for row in rows:
        month = (row.date_key // 10000 - 2015) * 12 + row.date_key // 100 % 100 - 1
        assert row.periods_per_year == 12 // step
        assert row.seasonal == pytest.approx(seasonality[month % 12], abs=0.4)
        assert row.trend == pytest.approx(100 + 0.25 * month, abs=0.4)
        assert row.trend + row.seasonal + row.irregular == pytest.approx(row.obs_value)
        assert row.adjusted_value + row.seasonal == pytest.approx(row.obs_value)


def test_decomposition_excludes_adjusted_and_rolling_series_and_reports_status_for_others(
    spark, tmp_path
):
    energy = {"indicator_no": 7}
    confidence = {"indicator_no": 5, "series_key": ".."}
    indicators = [
        {**energy, "series_key": "M.Y"},
        {**energy, "feed": "rolling"},
        confidence,
    ]
    indicators += [
        {"indicator_no": 16, "feed": "month"},
        energy,
        energy,
        COMMODITY_INDICATOR,
    ]
    series_specs = [(48, 1), (48, 1), (48, 1), (20, 1), (1, 1), (15, 12), (48, 1)]
    rows = (
        row
        for indicator_id, (length, step) in enumerate(series_specs, start=1)
        for row in build_monthly_values(
            [1.0] * length, step=step, indicator_id=indicator_id
        )
    )
    write_input_tables(tmp_path, indicators=indicators, stored_values=rows)
    result_df = queries.seasonally_adjust_indicators(spark, str(tmp_path))
    assert_rows(
        result_df.groupBy("indicator_id", "status").agg(
            F.count("*"), F.count("trend"), F.count("adjusted_value")
        ),
        [
            (4, "too_short", 20, 0, 0),
            (5, "too_short", 1, 0, 0),
            (6, "other_frequency", 15, 0, 0),
        ]
        + [(7, "decomposed", 48, 48, 48)],
    )


def test_smoothing_preserves_state_across_arrow_batches(spark):
    values = [10.0, None, 20.0, math.nan, 20.0]
    fact_df = frame(
        spark,
        "stored_values",
        *build_monthly_values(values, vehicle_type=0),
        *build_monthly_values([7.0], vehicle_type=1),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        smoothed_df = smoothing.smooth_freight(
            fact_df, frame(spark, "indicators", {"feed": "freight"})
        )
        assert_rows(
            smoothed_df.select("smooth_level", "next_value"),
            [(10.0, 10.0), (13.0, 13.3), (15.31, 15.811), (7.0, 7.0)],
        )
