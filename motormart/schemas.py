"""Explicit schemas for the input tables and the star schema. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Dimension keys assigned directly by the loaders.
CAR, TRUCK, NO_VEHICLE = 0, 1, 2
UNKNOWN_CATEGORY = 99

SERIES_KEY = ("indicator_id", "vehicle_type")
OBSERVATION_KEY = ("indicator_id", "date_key", "vehicle_type")
OBSERVATION_COLUMNS = (*OBSERVATION_KEY, "obs_value")
SEGMENT_KEY = ("fuel_no", "market_no")
COUNT_KEY = ("date_key", *SEGMENT_KEY)


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, logical key and column defaults."""

    name: str
    ddl: str
    key: tuple[str, ...]
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))


_REGISTER_DDL = (
    "registration_id bigint, plate string, approval_code string, market_code string, registered_on date, "
    "document_on date, is_new int, is_cancelled int, loaded_at timestamp_ntz"
)

FACT_INDICATOR = Table(
    "fact_indicator",
    "value_id bigint, indicator_id bigint, date_key int, vehicle_type int, obs_value double, is_latest boolean",
    OBSERVATION_KEY,
    defaults={"vehicle_type": NO_VEHICLE},
)
FACT_REGISTRATION = Table(
    "fact_registration",
    "date_key int, fuel_no int, market_no int, registrations bigint, is_latest boolean",
    COUNT_KEY,
)
DIM_DATE = Table(
    "dim_date",
    "date_key int, year int, month int, day int, quarter string, full_date date",
    ("date_key",),
)
DIM_INDICATOR = Table(
    "dim_indicator",
    "indicator_id bigint, area string, indicator_no int, indicator_name string, unit string, "
    "is_percent boolean, source_no int, source_name string, source_desc string",
    ("indicator_id",),
)
DIM_MARKET = Table(
    "dim_market",
    "market_no int, market_code string, market_name string",
    ("market_no",),
)
DIM_FUEL = Table(
    "dim_fuel", "fuel_no int, fuel_code string, fuel_name string", ("fuel_no",)
)
DIM_VEHICLE_TYPE = Table(
    "dim_vehicle_type",
    "vehicle_type int, vehicle_type_code string, vehicle_type_name string",
    ("vehicle_type",),
)

FACTS = (FACT_INDICATOR, FACT_REGISTRATION)
DIMENSIONS = (DIM_DATE, DIM_INDICATOR, DIM_MARKET, DIM_FUEL, DIM_VEHICLE_TYPE)

# Quarantine tables. Batch loads overwrite them with their rejected rows; streaming loads append to them.
REJECTED_OBSERVATIONS = "rejected_observations"
REJECTED_COUNTS = "rejected_counts"
UNOPENED_WORKBOOKS = "unopened_workbooks"

OBSERVATIONS = Table(
    "observations",
    "indicator_id bigint, date_key int, vehicle_type int, obs_value double",
    OBSERVATION_KEY,
    defaults=FACT_INDICATOR.defaults,
)

INPUT_TABLES = {
    table.name: table
    for table in (
        Table("light_registrations", _REGISTER_DDL, ("registration_id",)),
        Table("heavy_registrations", _REGISTER_DDL, ("registration_id",)),
        Table(
            "type_approvals",
            "approval_code string, fuel_code string, power_code string",
            ("approval_code",),
        ),
        Table(
            "cancel_overrides",
            "registration_id bigint, branch string",
            ("branch", "registration_id"),
        ),
        Table(
            "code_lists",
            "list_name string, code string, code_label string, dim_no int",
            ("list_name", "code"),
        ),
        Table(
            "indicators",
            f"{DIM_INDICATOR.ddl}, feed string, dataflow string, series_key string, crosstab string, "
            "source_label string",
            ("indicator_id",),
        ),
        Table(
            "series_observations",
            "line_id bigint, fetched_at timestamp_ntz, area string, dataflow string, series_key string, "
            "title string, time_period string, obs_value string, obs_status string",
            ("line_id",),
        ),
        Table(
            "commodity_prices",
            "line_id bigint, fetched_at timestamp_ntz, area string, freq string, unit_measure string, "
            "commodity string, time_period string, obs_value double",
            ("line_id",),
        ),
        Table(
            "sheet_rows",
            "file_name string, feed string, area string, modified_at timestamp_ntz, sheet string, row_idx int, "
            "cells array<string>",
            ("feed", "area", "file_name", "modified_at", "sheet", "row_idx"),
        ),
        Table(
            "landed_files",
            "file_id bigint, file_kind string, area string, subject string, file_name string, url string, "
            "http_status int, modified_at timestamp_ntz, payload binary",
            ("file_id",),
        ),
        Table("stored_values", FACT_INDICATOR.ddl, FACT_INDICATOR.key),
        Table("stored_counts", FACT_REGISTRATION.ddl, FACT_REGISTRATION.key),
    )
}
