from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from motormart.functions import dates, numbers, text
from motormart.periods import RunPeriods, to_date_key, month_start
from tests.comparing import configured


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Check a column function against a mapping from input to expected output, with ANSI mode on and off."""

    def check_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        ).coalesce(1)
        assert [row[0] for row in df.select(column_fn("value")).collect()] == list(
            cases.values()
        )

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_trimmed_strips_only_surrounding_unicode_whitespace(check):
    check(
        text.trimmed,
        {
            "\t\N{NO-BREAK SPACE} a b\n\N{IDEOGRAPHIC SPACE}": "a b",
            " ": "",
            "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
            None: None,
        },
    )


def test_is_blank(check):
    check(
        text.is_blank,
        {None: True, "": True, " NaN\t": True, "nan": False, "..": False, "0": False},
    )


def test_to_number_parses_only_plain_finite_numbers(check):
    valid_cases = {
        "1": 1.0,
        " -1.5\N{NO-BREAK SPACE}": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        "..",
        ".",
        "1,5",
        "2.0d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1 2",
        "1e",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
        None,
    ]
    check(numbers.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_cents_uses_binary_floating_point_rounding(check):
    check(
        numbers.to_cents,
        {
            0.125: 0.12,
            1.015: 1.01,
            2.675: 2.68,
            math.nan: None,
            -math.inf: None,
            None: None,
        },
        "double",
    )


def test_periods_are_keyed_on_their_first_day(check):
    valid_cases = {
        "2024": 20240101,
        "2024-Q2": 20240401,
        " 2024q4\n": 20241001,
        "2024-03": 20240301,
        "2015-M01": 20150101,
        "2024-02-29": 20240229,
        "0001": 10101,
        "1582-10-10": 15821010,
    }
    invalid_inputs = [
        "2024-Q5",
        "2024-13",
        "2024-3",
        "2025-02-30",
        "2024M03",
        "2024-m03",
        "2024-M03-01",
        "0000",
        "0000-Q1",
        "24",
        "",
        None,
    ]
    check(
        lambda label: dates.date_key(dates.period_start(label)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_period_start_parses_only_valid_token_combinations(check):
    valid_periods = {}
    for day in (date(2023, 1, 1) + timedelta(offset) for offset in range(731)):
        quarter = (day.month + 2) // 3
        quarter_labels = (
            f"{day.year}{hyphen}{letter}{quarter}"
            for hyphen in ("", "-")
            for letter in "Qq"
        )
        for label in (
            f"{day}",
            f"{day:%Y}",
            f"{day:%Y-%m}",
            f"{day:%Y-M%m}",
            *quarter_labels,
        ):
            valid_periods.setdefault(label, day)
    tokens = [
        "",
        "-",
        "M",
        "Q",
        "q",
        "0",
        "1",
        "4",
        "02",
        "-02",
        "-13",
        "-29",
        " ",
        "T",
    ]
    labels = {
        "".join(parts)
        for parts in product(["2023", "2024", "+2024"], tokens, tokens, tokens)
    }
    check(
        dates.period_start,
        {
            label: valid_periods.get(label.strip())
            for label in labels | valid_periods.keys()
        },
    )


def test_period_start_returns_null_for_disallowed_grain(check):
    check(
        lambda label: dates.period_start(label, ["month"]),
        {"2024-03": date(2024, 3, 1), "2024": None, "2024-03-01": None},
    )


def test_quarter_can_be_keyed_on_its_last_month(check):
    check(
        lambda label: dates.date_key(
            dates.quarter_last_month(dates.period_start(label))
        ),
        {"2024-Q2": 20240601, "2024-Q4": 20241201},
    )


def test_date_key_to_date_parses_only_valid_calendar_keys(spark):
    keys_df = (
        spark.range(19_890_000, 20_410_000)
        .selectExpr("INT(id) AS key")
        .union(spark.sql("VALUES (-1), (0), (2147483647)"))
    )
    parsed_df = keys_df.select(
        "key", dates.date_key_to_date("key").alias("day")
    ).dropna()
    days = (dates.CALENDAR_START + timedelta(offset) for offset in range(18_262))
    assert dict(parsed_df.collect()) == {to_date_key(day): day for day in days}


def test_parses_and_formats_month_names(check):
    check(
        dates.month_number,
        {"gennaio": 1, " DICEMBRE\t": 12, "Settembre": 9, "Sett": None, None: None},
    )
    check(dates.month_name, {date(2024, 8, 5): "Agosto", None: None}, "date")


def test_removes_non_latin1_characters(check):
    check(text.latin1_only, {"∆città€5": "città5", "\N{AUTOMOBILE}": "", None: None})


def test_uppercases_only_ascii_letters(check):
    check(text.ascii_upper, {"ab1àß": "AB1àß"})


def test_empty_pattern_segments_are_wildcards(check):
    cases = {
        "M.4.X": True,
        ".4.": True,
        "M.04.X": False,
        "M.4": False,
        "M.4.X.": False,
        "M.4.X.Y": False,
        None: False,
    }
    check(lambda key: text.matches_key_pattern(key, F.lit(".4.")), cases)
    check(
        lambda pattern: text.matches_key_pattern(F.lit("M.a"), pattern),
        {"M.a": True, ".": True, "M.A": False, "": False, None: False},
    )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(5).selectExpr("id AS x", "-2.0D * id AS falling", "0.1D AS flat")
    assert tuple(
        df.agg(
            numbers.safe_corr("x", "falling"), numbers.safe_corr("x", "flat")
        ).first()
    ) == (pytest.approx(-1), None)


def test_run_periods_cross_year_boundary():
    periods = RunPeriods(date(2025, 1, 10))
    assert (periods.report_month, periods.last_closed_day) == (
        date(2024, 12, 1),
        date(2024, 12, 31),
    )
    assert month_start(date(2025, 2, 28), 3) == date(2024, 11, 1)
