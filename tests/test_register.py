from __future__ import annotations

from datetime import date, datetime

import pytest

from motormart.queries import register_sql
from motormart.queries import register as queries
from motormart.register import audits, counts, reports
from motormart.register.counts import Register
from motormart.sources.inputs import Inputs
from tests.building import RUN_PERIODS, frame
from tests.comparing import assert_matches_sql, assert_rows, configured

CODE_LISTS = [
    ("market", "02", "LORRIES", 2),
    ("market", "07", "CARS", 7),
    ("market", "08", "MICROCARS", None),
    ("fuel", "P", "PETROL", 0),
    ("fuel", "H", "HYBRID", 1),
    ("fuel", "S", "SOLAR", None),
    ("fuel", "ND", "ND", 99),
]
APPROVALS = [
    ("A-1-0", "P", "H"),
    ("solar", "S", "S"),
    ("listed", "ND", "ND"),
    ("unlisted", "?", None),
    (None, "P", "P"),
]


@pytest.fixture
def register(spark):
    def build_register(
        light=(), heavy=(), approvals=APPROVALS, overrides=()
    ) -> Register:
        tables = {
            "light_registrations": light,
            "heavy_registrations": heavy,
            "type_approvals": approvals,
            "cancel_overrides": overrides,
            "code_lists": CODE_LISTS,
        }
        return Register.read(
            Inputs(
                spark,
                "",
                **{name: frame(spark, name, *rows) for name, rows in tables.items()},
            )
        )

    return build_register


def test_override_restores_only_cancelled_entries_in_same_branch(register):
    cancel_flags = [0, 0, 1, 1, 1, None, 2]
    overrides = [
        (2, "light"),
        (3, "light"),
        (3, "light"),
        (4, "heavy"),
        (6, "light"),
        (7, "light"),
        (None, "light"),
    ]
    vehicle_register = register(
        [{"is_cancelled": flag} for flag in cancel_flags], overrides=overrides
    )
    counted_df = counts.get_counted_entries(
        vehicle_register, RUN_PERIODS, ["registration_id"]
    )
    assert_rows(
        counted_df.select("registration_id", "registrations"), [(1, 1), (2, 1), (3, 1)]
    )


def test_heavy_entries_are_filtered_by_document_date_and_grouped_by_registration_date(
    register,
):
    heavy_rows = [
        {"registered_on": date(2022, 12, 30), "document_on": date(2023, 1, 1)},
        {"registered_on": None, "document_on": date(2025, 9, 30)},
        {"document_on": date(2025, 10, 1)},
        {"market_code": "07"},
        {"market_code": "01"},
    ]
    assert_rows(
        counts.compute_labelled_counts(register(heavy=heavy_rows), RUN_PERIODS),
        [
            ("heavy", "LORRIES", "PETROL", date(2022, 12, 30), 20221230, 1),
            ("heavy", "LORRIES", "PETROL", None, None, 1),
        ],
    )


def test_unknown_fuel_is_grouped_separately_from_nd_code_until_encoded(register):
    vehicle_register = register(
        [
            {"approval_code": code}
            for code in ("listed", "unlisted", "unlisted", "absent", None)
        ]
    )
    assert_rows(
        counts.compute_labelled_counts(vehicle_register, RUN_PERIODS).select(
            "fuel", "registrations"
        ),
        [("ND", 1), ("ND", 2)],
    )
    assert_rows(
        counts.get_loadable_counts(
            counts.compute_encoded_counts(vehicle_register, RUN_PERIODS)
        ),
        [(20250303, 99, 7, 3)],
    )


def test_encoded_counts_split_into_loadable_and_rejected(register):
    vehicle_register = register(
        [{}, {"market_code": None}, {"market_code": "08"}, {"approval_code": "solar"}],
        [
            {"registered_on": date(1990, 1, 1)},
            {"registered_on": date(1990, 1, 2)},
            {"registered_on": date(2052, 1, 1)},
        ],
    )
    encoded_df = counts.compute_encoded_counts(vehicle_register, RUN_PERIODS)
    assert_rows(
        counts.get_loadable_counts(encoded_df),
        [(20250303, 1, 7, 1), (20250303, 1, 99, 1), (19900102, 0, 2, 1)],
    )
    assert_rows(
        counts.get_rejected_counts(encoded_df).select("reason"),
        [("unmapped_market",), ("unmapped_fuel",), ("bad_date",), ("bad_date",)],
    )


def test_duplicate_approvals_fan_out_counts_but_not_funnel(register):
    vehicle_register = register(
        [{}, {}],
        approvals=[("A-1-0", "P", "H"), ("A-1-0", "P", "H"), ("A-1-0", "P", "P")],
    )
    assert_rows(
        counts.compute_labelled_counts(vehicle_register, RUN_PERIODS).select(
            "fuel", "registrations"
        ),
        [("HYBRID", 4), ("PETROL", 2)],
    )
    assert_rows(
        audits.build_exclusion_funnel(vehicle_register, RUN_PERIODS),
        [("light", 202503, "counted", 2)],
    )


@pytest.mark.parametrize(
    ("lone_plates", "placeholders"),
    [
        pytest.param(0, 0, id="all_hot"),
        pytest.param(1000, 0, id="none_hot"),
        pytest.param(1000, 300, id="one_hot"),
    ],
)
def test_finds_duplicate_plates_regardless_of_branch_padding_or_case(
    register, lone_plates, placeholders
):
    # All plates are synthetic.
    default_date = date(2025, 3, 3)
    later_date = date(2025, 4, 1)
    light_rows = [
        {"plate": "AB123CD"},
        {
            "plate": "\tab123cd\xa0",
            "approval_code": "a-1-0",
            "registered_on": later_date,
        },
        *[
            {
                "plate": "COPIED",
                "registration_id": 1,
                "approval_code": None,
                "registered_on": None,
            }
        ]
        * 2,
        {"plate": "NOID", "registration_id": None},
        {"plate": "NOID"},
        *({"plate": plate} for plate in (None, None, "", " ", "É1", "é1", "ONCE")),
        {"plate": "ONCE", "is_new": None},
        {"plate": "ONCE", "is_cancelled": 1},
        *({"plate": f"L{i}"} for i in range(lone_plates)),
        *(
            {"plate": "XXX", "approval_code": ("A", "B", None)[i % 3]}
            for i in range(placeholders)
        ),
    ]
    heavy_rows = [{"plate": "AB123CD", "approval_code": None, "registered_on": None}]
    assert_rows(
        audits.find_duplicate_plates(register(light_rows, heavy_rows).entries),
        [
            ("AB123CD", 2, 1, 2, default_date, later_date),
            ("COPIED", 2, 0, 0, None, None),
            ("NOID", 2, 0, 1, default_date, default_date),
            *(
                [("XXX", placeholders, 0, 2, default_date, default_date)]
                if placeholders
                else []
            ),
        ],
    )


def test_empty_register_has_no_duplicate_plates(register):
    assert audits.find_duplicate_plates(register().entries).isEmpty()


def test_late_arriving_entry_reprocesses_whole_day_even_if_excluded_from_counts(
    register,
):
    light_rows = [
        {},
        {"is_new": 0, "loaded_at": datetime(2025, 9, 15)},
        {"registered_on": date(2025, 3, 4)},
        {"registered_on": date(2025, 9, 1)},
    ]
    filtered_register = counts.filter_changed_days(
        register(light_rows), date(2025, 9, 15), RUN_PERIODS.run_date
    )
    assert_rows(filtered_register.entries.select("registration_id"), [(1,), (2,), (4,)])


def test_trends_fill_empty_months(register):
    light_rows = [
        {"registered_on": day}
        for day in (
            date(2023, 3, 1),
            date(2023, 3, 2),
            date(2024, 3, 9),
            date(2024, 4, 9),
        )
    ]
    trends_df = reports.compute_market_trends(register(light_rows), RUN_PERIODS)
    assert trends_df.count() == 33
    assert_rows(
        trends_df.where("month_key IN (202311, 202402, 202403, 202404)").drop(
            "market_no"
        ),
        [
            (202311, 0, 2, None, None),
            (202402, 0, 0, 2, None),
            (202403, 1, 1, 1, -0.5),
            (202404, 1, 2, 2, None),
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.registration_counts, register_sql.LABELLED_COUNTS_SQL, id="counts"
        ),
        pytest.param(
            queries.top_approvals, register_sql.BEST_SELLERS_SQL, id="best_sellers"
        ),
        pytest.param(
            queries.registration_exclusion_funnel,
            register_sql.EXCLUSION_FUNNEL_SQL,
            id="funnel",
        ),
    ],
)
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, damaged_tables, query, sql
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, damaged_tables), damaged_tables, sql)
