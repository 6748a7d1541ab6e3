"""Check month alignment in lagged correlations against a pure Python reference. All series are synthetic."""

from __future__ import annotations

import random
import statistics

import pytest

from motormart.analytics.relations import MIN_MONTHS, compute_lagged_cost_correlation
from tests.building import frame, build_monthly_values
from tests.comparing import assert_rows

COMMODITY_INDICATOR = {"feed": "commodity", "indicator_no": 24}
PRICE_CHANGE_INDICATOR = {"feed": "price", "indicator_no": 9}


def generate_random_series(seed: int, months: int = 18) -> list[float]:
    rng = random.Random(seed)
    return [rng.random() for _ in range(months)]


def compute_expected_lag_rows(
    key: tuple, costs: list, prices: list, max_lag: int = 6
) -> list[tuple]:
    """Return the expected correlation rows by lag for two series that start in the same month."""
    rows = []
    for lag in range(max_lag + 1):
        pairs = [pair for pair in zip(costs, prices[lag:]) if None not in pair]
        if len(pairs) >= MIN_MONTHS:
            x, y = zip(*pairs)
            rows.append(
                (
                    *key,
                    lag,
                    len(pairs),
                    statistics.correlation(x, y) if len(set(y)) > 1 else None,
                )
            )
    return rows


@pytest.mark.parametrize("max_lag", [0, 6])
def test_missing_months_are_skipped_without_shifting_lags(spark, max_lag):
    costs = generate_random_series(1)
    car_prices = generate_random_series(2, months=30)
    truck_prices = [0.1] * 15
    costs[3] = car_prices[5] = car_prices[6] = None
    fact_df = frame(
        spark,
        "stored_values",
        *build_monthly_values(costs),
        *build_monthly_values(generate_random_series(3), vehicle_type=0),
        *build_monthly_values(car_prices, indicator_id=2, vehicle_type=0),
        *build_monthly_values(truck_prices, indicator_id=2, vehicle_type=1),
        {"date_key": 20200401, "obs_value": float("nan")},
        {"date_key": 20200415, "obs_value": 1.0},
    )
    assert_rows(
        compute_lagged_cost_correlation(
            fact_df,
            frame(spark, "indicators", COMMODITY_INDICATOR, PRICE_CHANGE_INDICATOR),
            max_lag,
        ),
        compute_expected_lag_rows(("A", 24, 0), costs, car_prices, max_lag)
        + compute_expected_lag_rows(("A", 24, 1), costs, truck_prices, max_lag),
    )


def test_duplicate_months_are_averaged_and_series_are_joined_on_area(spark):
    indicators_df = frame(
        spark,
        "indicators",
        COMMODITY_INDICATOR,
        COMMODITY_INDICATOR,
        PRICE_CHANGE_INDICATOR,
        {**COMMODITY_INDICATOR, "area": "B"},
        {**PRICE_CHANGE_INDICATOR, "area": "C"},
        {**COMMODITY_INDICATOR, "area": None},
        {**PRICE_CHANGE_INDICATOR, "area": None},
    )
    stored_rows = [
        row
        for indicator_id in range(1, 8)
        for row in build_monthly_values(
            generate_random_series(indicator_id), indicator_id=indicator_id
        )
    ]
    costs = [
        statistics.mean(month_values)
        for month_values in zip(generate_random_series(1), generate_random_series(2))
    ]
    assert_rows(
        compute_lagged_cost_correlation(
            frame(spark, "stored_values", *stored_rows, *stored_rows), indicators_df
        ),
        compute_expected_lag_rows(("A", 24, 2), costs, generate_random_series(3)),
    )
    assert compute_lagged_cost_correlation(
        frame(spark, "stored_values"), indicators_df
    ).isEmpty()


def test_series_can_be_both_cost_and_price_or_have_null_vehicle_type(spark):
    shared_series = generate_random_series(1)
    null_type_series = generate_random_series(2)
    fact_df = frame(
        spark,
        "stored_values",
        *build_monthly_values(shared_series),
        *build_monthly_values(null_type_series, vehicle_type=None),
    )
    assert_rows(
        compute_lagged_cost_correlation(
            fact_df,
            frame(spark, "indicators", {**COMMODITY_INDICATOR, "indicator_no": 9}),
        ),
        compute_expected_lag_rows(("A", 9, 2), shared_series, shared_series)
        + compute_expected_lag_rows(("A", 9, None), shared_series, null_type_series),
    )
