"""Edge cases of the normalisers, with expected values worked out by hand. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from motormart.feeds import commodities, crosstabs, reports, series
from motormart.feeds.freight import freight_cells
from motormart.feeds.screening import NormalizedFeed
from motormart.feeds.sheets import normalize_sheets
from motormart.functions.dates import MONTH_NAMES
from tests.building import NOON, frame, sheet
from tests.comparing import assert_rows


def assert_feed(
    feed: NormalizedFeed, expected_values: dict, reject_reasons: list
) -> None:
    assert_rows(
        feed.observations.select("date_key", "obs_value"), expected_values.items()
    )
    assert sorted(row.reason for row in feed.rejects.collect()) == sorted(
        reject_reasons
    )


def build_series_observations(spark, *records: tuple, **defaults: object):
    rows = (
        {**defaults, "time_period": period, "obs_value": value, **dict(*extra)}
        for period, value, *extra in records
    )
    return frame(spark, "series_observations", *rows)


@pytest.fixture
def macro(spark):
    return frame(spark, "indicators", {"dataflow": "F", "series_key": "M."})


@pytest.fixture
def normalize(spark):
    def run(layout, indicator: dict, *sheets: list) -> NormalizedFeed:
        sheets_df = frame(
            spark, "sheet_rows", *(row for rows in sheets for row in rows)
        )
        return normalize_sheets(
            sheets_df, frame(spark, "indicators", indicator), [layout]
        )

    return run


def test_blank_value_overwrites_earlier_value_but_invalid_value_does_not(spark, macro):
    observations_df = build_series_observations(
        spark,
        ("2024-01", "1"),
        ("2024-M01", " ", {"series_key": "M.Y"}),
        ("2024-02", "2"),
        ("2024-02", "2,5"),
        ("2024-03", ".."),
        ("1989-12", "4"),
        ("soon", "5"),
        ("soon", "6", {"series_key": "Q.X"}),
    )
    reasons = ["bad_value", "not_available", "outside_calendar", "bad_period"]
    assert_feed(
        series.normalize_macro(observations_df, macro),
        {20240101: None, 20240201: 2.0},
        reasons,
    )
    assert_feed(
        series.normalize_macro(observations_df, macro, first_wins=True),
        {20240101: 1.0, 20240201: 2.0},
        reasons,
    )


def test_rate_delivery_is_validated_by_first_row_title(spark):
    indicators_df = frame(
        spark,
        "indicators",
        {
            "feed": "rate",
            "dataflow": "F",
            "series_key": "M.X",
            "source_label": "Main rate",
        },
    )
    later_fetch = {"fetched_at": datetime(2025, 10, 2)}
    observations_df = build_series_observations(
        spark,
        ("2024-06", "9", {"title": " Main rate "}),
        ("2024-06-12", "4.25", {"title": "Other"}),
        ("2024-06-12", "1", later_fetch),
        ("2024-09-18", "2", {**later_fetch, "title": "Main rate"}),
    )
    assert_feed(
        series.normalize_rates(observations_df, indicators_df),
        {20240612: 4.25},
        ["bad_period", *["mislabelled_delivery"] * 2],
    )


@pytest.mark.parametrize("minutes_apart", [1, 25, 1440])
def test_reverting_to_earlier_value_creates_new_version(spark, macro, minutes_apart):
    times = [
        datetime(2025, 9, 1) + timedelta(minutes=minutes_apart * step)
        for step in range(6)
    ]
    observations_df = build_series_observations(
        spark,
        *(
            ("2024", value, {"fetched_at": time})
            for value, time in zip(["", None, "1", "1.0", "2", "1"], times)
        ),
    )
    assert_rows(
        series.build_revision_history(observations_df, macro).drop(
            "indicator_id", "date_key"
        ),
        [
            (1, None, times[0], times[2]),
            (2, 1.0, times[2], times[4]),
            (3, 2.0, times[4], times[5]),
            (4, 1.0, times[5], None),
        ],
    )


@pytest.mark.parametrize(
    "other_deliveries", [pytest.param(0, id="hot"), pytest.param(2000, id="ordinary")]
)
def test_period_is_ambiguous_when_one_delivery_has_conflicting_values(
    spark, macro, other_deliveries
):
    other_series = {"series_key": "M.Y"}
    observations_df = build_series_observations(
        spark,
        # Duplicate rows are counted once.
        ("2024-01", "1", {**other_series, "line_id": 101}),
        ("2024-01", "1", {**other_series, "line_id": 101}),
        ("2024-M01", "3", {"line_id": 102}),
        ("2024-01", "2", {"line_id": 103}),
        # A blank counts as a distinct value.
        ("2024-02", "5"),
        ("2024-02", " "),
        # A shared line_id is counted once per series; a null line_id is not counted.
        ("2024-03", "1", {"line_id": 104}),
        ("2024-03", "1", {**other_series, "line_id": 104}),
        ("2024-03", "2", {**other_series, "line_id": None}),
        # None of these conflict.
        ("2024-04", "1"),
        ("2024-04", "1.0", other_series),
        ("2024-04", "2", {"fetched_at": datetime(2025, 10, 2)}),
        ("2024-04", "3", {"series_key": None}),
        ("2024-04", "4", {"area": None}),
        ("2024-04", "5,5"),
        ("2024-05", None),
        ("2024-05", "", other_series),
        (None, "1"),
        (None, "2"),
        *(
            ("2024-01", "9", {"fetched_at": NOON - timedelta(hours=1 + hours)})
            for hours in range(other_deliveries)
        ),
    )
    assert_rows(
        series.find_ambiguous_periods(observations_df, macro),
        [
            (1, NOON, 20240101, 3, 2, 1.0, 3.0, 2.0),
            (1, NOON, 20240201, 2, 1, 5.0, 5.0, None),
            (1, NOON, 20240301, 2, 2, 1.0, 2.0, 1.0),
        ],
    )
    assert series.find_ambiguous_periods(
        build_series_observations(spark), macro
    ).isEmpty()


def test_commodity_rows_require_mapped_code_and_monthly_period(spark):
    gold_df = frame(spark, "indicators", {"feed": "commodity", "series_key": "GOLD"})
    prices_df = frame(
        spark,
        "commodity_prices",
        {"time_period": "2024-M01", "obs_value": 1.015},
        {"time_period": "2024-01", "obs_value": 9.0, "unit_measure": "IX"},
        {"time_period": "2024-01", "obs_value": 9.0, "commodity": "gold"},
        {"time_period": "2024-Q1", "obs_value": 9.0},
        {"time_period": "1999-12", "obs_value": 3.0},
    )
    assert_feed(
        commodities.normalize_prices(prices_df, gold_df),
        {20240101: 1.01, 19991201: 3.0},
        ["unmapped", "bad_period"],
    )
    assert_feed(
        commodities.normalize_prices(prices_df, gold_df, (2000, 2025)),
        {20240101: 1.01},
        ["unmapped", "bad_period"],
    )


def build_effects_sheet(
    sheet_name: str, month: str, headings: list, *rows: list, **file_metadata: object
) -> list[dict]:
    header_row = reports.EFFECT_SHEETS[sheet_name].header_row
    table = {
        header_row + offset: [None, None, *cells]
        for offset, cells in enumerate([[None, *headings], *rows])
    }
    return sheet(
        table,
        feed="report",
        sheet=sheet_name,
        file_name=f"Report - {month}.xlsx",
        **file_metadata,
    )


REVENUE_INDICATOR = {"feed": "rolling", "source_label": "Delta Fatturato"}


@pytest.mark.parametrize(
    ("month", "headings", "keys"),
    [
        (
            "Febbraio 2025",
            ["Dicembre", "GENNAIO ", "febbraio"],
            [20241201, 20250101, 20250201],
        ),
        ("Febbraio 2025", [None, "Gennaio", "Febbraio"], [None, 20250101, 20250201]),
        ("dicembre 2024", MONTH_NAMES, range(20240101, 20241300, 100)),
        ("Gennaio 2025", ["Novembre", "Dicembre"], [20241101, 20241201]),
    ],
)
def test_rolling_column_year_is_inferred_from_january_and_report_month(
    normalize, month, headings, keys
):
    values = [key and str(key) for key in keys]
    feed = normalize(
        reports.build_effect_layout(),
        REVENUE_INDICATOR,
        build_effects_sheet(
            "Auto-Rolling MERCATO", month, headings, ["∆ Fatturato", *values]
        ),
    )
    assert_feed(feed, {key: float(key) for key in keys if key}, [])


def test_report_month_takes_precedence_over_modification_time(normalize):
    def build_report(month: str, value: str | None, day: int) -> list[dict]:
        return build_effects_sheet(
            "Truck-Rolling MERCATO",
            month,
            ["Luglio"],
            ["Delta Fatturato", value],
            modified_at=datetime(2025, 10, day),
        )

    files = (
        build_report("Agosto 2025", None, 1),
        build_report("Luglio 2025", "1", 2),
        build_report("Settembre 2025 (bozza)", "2", 3),
    )
    assert_feed(
        normalize(reports.build_effect_layout(), REVENUE_INDICATOR, *files),
        {20250701: None},
        [],
    )


def test_year_to_date_sheets_skip_blanks_and_reject_invalid_cells_and_unknown_labels(
    normalize,
):
    rows = ["Effetto Prezzi", "0.1", None, "x", "0.4"], [
        "\N{GREEK CAPITAL LETTER DELTA} Fatturato",
        "0.5",
    ]
    table = build_effects_sheet(
        "Auto-Progressivo MERCATO",
        "Gennaio 2025",
        ["Dicembre", "Gennaio", "Febbraio", "Marzzo"],
        *rows,
    )
    feed = normalize(
        reports.build_effect_layout(),
        {"feed": "ytd", "source_label": "Effetto Prezzi"},
        table,
    )
    assert_feed(feed, {20251201: 0.1}, ["bad_value", "bad_period", "unknown_label"])


def test_january_report_yields_december_prices_for_cars_and_trucks(normalize):
    table = {5: [None, "YTD "], 6: ["Trucks", "0.1"], 7: ["Cars"], 8: ["All", "0.3"]}
    report = sheet(
        table, feed="report", sheet="Prezzi Medi", file_name="Report Gennaio 2025.xlsx"
    )
    feed = normalize(
        reports.price_cells, {"feed": "price", "source_label": "YTD"}, report
    )
    assert_rows(
        feed.observations.select("date_key", "vehicle_type", "obs_value"),
        [(20241201, 0, 0.1), (20241201, 1, None)],
    )


def test_freight_dates_come_from_the_leftmost_date_column(normalize):
    table = {
        1: ["North", " idData", "idData"],
        2: ["10", "20250102 ", "20250109"],
        3: ["11", "20250230"],
        4: ["n/a", "20250116"],
        5: [None, "20250123"],
    }
    undated_sheet = sheet(
        {1: ["North"], 2: ["20250130"]}, feed="freight", file_name="other.xlsx"
    )
    feed = normalize(
        freight_cells,
        {"feed": "freight", "source_label": "North"},
        sheet(table, feed="freight"),
        undated_sheet,
    )
    assert_feed(
        feed,
        {20250102: 10.0, 20250123: None},
        ["bad_period", "bad_value", "bad_period"],
    )


@pytest.mark.parametrize(
    ("feed", "table", "figures", "reasons"),
    [
        (
            "gdp",
            {
                7: ["Time", "2024-Q2", "2024-Q3", "2024-09"],
                8: ["All", "9"],
                10: [" All", "1", "..", "3"],
                13: ["All", "9"],
            },
            {20240601: 1.0},
            ["bad_period"],
        ),
        (
            "jobless",
            {
                7: ["Time", "2024-01", "2024-02"],
                8: ["All", "15-74 anni ", "1"],
                9: ["All", "15-24 anni", "2"],
            },
            {20240201: 1.0},
            [],
        ),
        (
            "energy",
            {6: ["Time", "2024-01", "2024-02", "2024-03"], 7: ["All", "1", "", "3"]},
            {20240101: 1.0, 20240201: None},
            [],
        ),
        (
            "prices",
            {6: ["2020", "2023", "2024"], 7: ["All", "1", "1,5"], 8: ["all", "2", "2"]},
            {20230101: 1.0},
            ["bad_value"],
        ),
    ],
)
def test_normalizes_each_crosstab_layout(normalize, feed, table, figures, reasons):
    normalized = normalize(
        crosstabs.build_crosstab_layout(),
        {"crosstab": feed, "source_label": "All"},
        sheet(table, feed=feed),
    )
    assert_feed(normalized, figures, reasons)


def test_confidence_sheet_requires_no_header_or_label(normalize):
    table = sheet(
        {
            8: ["2024-01", "1", "x"],
            9: ["2024-01", "2"],
            10: ["2024-02"],
            11: ["Source", "?"],
        },
        feed="confidence",
    )
    assert_feed(
        normalize(crosstabs.confidence_cells, {"crosstab": "confidence"}, table),
        {20240101: 2.0, 20240201: None},
        ["bad_period"],
    )
