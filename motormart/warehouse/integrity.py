"""Unique key and foreign key checks for the input tables and the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from motormart.operators.constraints import (
    ROW_COUNT,
    find_key_violations,
    find_foreign_key_violations,
)
from motormart.operators.frames import union_by_name, summarize
from motormart.register.counts import Register
from motormart.schemas import (
    CAR,
    DIM_DATE,
    DIM_FUEL,
    DIM_INDICATOR,
    DIM_MARKET,
    DIM_VEHICLE_TYPE,
    FACT_INDICATOR,
    FACT_REGISTRATION,
    FACTS,
    INPUT_TABLES,
    NO_VEHICLE,
    TRUCK,
    UNKNOWN_CATEGORY,
)
from motormart.sources.inputs import Inputs
from motormart.warehouse.dimensions import build_date_dimension

# Input tables whose unique key is not enforced upstream.
UNCONSTRAINED_INPUTS = (
    "type_approvals",
    "cancel_overrides",
    "series_observations",
    "commodity_prices",
    "stored_values",
    "stored_counts",
)

_PARENT_DIMENSIONS = {
    FACT_INDICATOR.name: (DIM_INDICATOR, DIM_DATE, DIM_VEHICLE_TYPE),
    FACT_REGISTRATION.name: (DIM_DATE, DIM_FUEL, DIM_MARKET),
}
# If one of the loaders' built-in categories is missing, the dimension is incomplete but the fact rows are valid.
_IS_BUILT_IN = (
    f"IF(column_name = 'vehicle_type', key_text IN ('{CAR}', '{TRUCK}', '{NO_VEHICLE}'), "
    f"column_name IN ('fuel_no', 'market_no') AND key_text = '{UNKNOWN_CATEGORY}')"
)


class IntegrityError(RuntimeError):
    """Raised when a load would add rows that violate a key constraint of the star schema."""


def find_input_key_violations(inputs: Inputs) -> DataFrame:
    """Return the duplicate and null keys in the source tables and stored facts."""
    return _union_with_table_name(
        {
            name: find_key_violations(inputs[name], INPUT_TABLES[name].key)
            for name in UNCONSTRAINED_INPUTS
        }
    )


def find_input_orphans(inputs: Inputs) -> DataFrame:
    """Return the foreign key values in the stored facts and the register that have no parent row."""

    def select_code_list(list_name: str, column: str) -> DataFrame:
        return inputs["code_lists"].where(f"list_name = '{list_name}'").select(column)

    register = Register.read(inputs)
    date_keys_df = build_date_dimension(inputs.spark).select("date_key")
    registration_parents = {
        "approval_code": register.approvals.select("approval_code"),
        "market_code": select_code_list("market", "code"),
    }
    parents_by_table = {
        "stored_values": {
            "indicator_id": inputs["indicators"].select("indicator_id"),
            "vehicle_type": select_code_list("vehicle_type", "dim_no"),
            "date_key": date_keys_df,
        },
        "stored_counts": {
            "fuel_no": select_code_list("fuel", "dim_no"),
            "market_no": select_code_list("market", "dim_no"),
            "date_key": date_keys_df,
        },
        "light_registrations": registration_parents,
        "heavy_registrations": registration_parents,
        "type_approvals": dict.fromkeys(
            ("fuel_code", "power_code"), select_code_list("fuel", "code")
        ),
    }
    orphans_by_table = {
        name: find_foreign_key_violations(inputs[name], parents)
        for name, parents in parents_by_table.items()
    }
    return _union_with_table_name(
        {**orphans_by_table, "cancel_overrides": _find_orphaned_overrides(register)}
    )


def _find_orphaned_overrides(register: Register) -> DataFrame:
    join_keys = ["branch", "registration_id"]
    orphans_df = summarize(
        register.overrides.where("registration_id IS NOT NULL"),
        join_keys,
        "count(*) AS copies",
    ).join(register.entries, join_keys, "left_anti")
    return summarize(
        orphans_df, ["registration_id"], "sum(copies) AS row_count"
    ).selectExpr(
        "'registration_id' AS column_name",
        "STRING(registration_id) AS missing_value",
        "row_count",
    )


def find_star_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all unique and foreign key violations in the two fact tables, which flag new rows with ``is_new``.

    A violation is ``blocking`` if it involves a new row, unless it is a missing built-in category; all others are
    only reported. If a fact table flags duplicate keys with ``shares_key``, the uniqueness check shuffles only
    the flagged rows and those with a null key.
    """
    aggregations = {**ROW_COUNT, "new_rows": "count_if(is_new)"}
    violations_by_table = {}
    for fact in FACTS:
        fact_df = tables[fact.name]
        parents = {
            parent.key[0]: tables[parent.name].select(*parent.key)
            for parent in _PARENT_DIMENSIONS[fact.name]
        }
        orphans_df = find_foreign_key_violations(
            fact_df, parents, aggregations
        ).selectExpr(
            "'missing_parent' AS problem",
            "column_name",
            "missing_value AS key_text",
            *aggregations,
        )
        if "shares_key" in fact_df.columns:
            fact_df = fact_df.where(
                " OR ".join(
                    ["shares_key", *(f"{column} IS NULL" for column in fact.key)]
                )
            )
        violations_by_table[fact.name] = union_by_name(
            [orphans_df, find_key_violations(fact_df, fact.key, aggregations)]
        )
    return _union_with_table_name(violations_by_table).selectExpr(
        "*", f"new_rows > 0 AND ({_IS_BUILT_IN}) IS NOT TRUE AS blocking"
    )


def _union_with_table_name(violations_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in violations_by_table.items()
    )
