"""Resolve hierarchies in harvested code lists and validate series keys against them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.catalog.harvest import (
    MISSING_PLACEHOLDER,
    parse_constraint_slots,
    extract_structure_codes,
)
from motormart.operators.frames import summarize
from motormart.operators.hierarchy import resolve_paths


def resolve_code_hierarchy(structures: DataFrame) -> DataFrame:
    """Return each code's root, depth and path from the root. All three are null if its ancestors contain a cycle."""
    codelist_key = ["area", "structure_id", "codelist_id"]
    nodes = extract_structure_codes(structures).selectExpr(
        *codelist_key, "code AS node", "parent"
    )
    return resolve_paths(nodes, codelist_key).selectExpr(
        *codelist_key,
        "node AS code",
        "path[0] AS root_code",
        "array_size(path) - 1 AS depth",
        "array_join(path, ' > ') AS code_path",
    )


def find_invalid_codes(lines: DataFrame, constraints: DataFrame) -> DataFrame:
    """Find codes in series keys that violate their dataflow's constraint, with the number of affected lines.

    A key with the wrong number of slots is reported in full as slot 0. Lines are pre-aggregated by key,
    so only distinct keys are parsed. ``constraints`` is read twice.
    """
    dataflow_key = ["area", "dataflow"]
    non_null_constraints = constraints.where("content IS NOT NULL")
    allowed_codes = parse_constraint_slots(non_null_constraints).selectExpr(
        *dataflow_key, "slot_no", "explode(codes) AS code"
    )
    used_codes = (
        summarize(
            lines,
            [*dataflow_key, "series_key"],
            "count(DISTINCT line_id) AS line_count",
        )
        .join(
            non_null_constraints.selectExpr(
                *dataflow_key, "content.dimension AS dimensions"
            ),
            dataflow_key,
        )
        .selectExpr("*", "split(series_key, '[.]') AS slots")
        .selectExpr(
            *dataflow_key,
            "line_count",
            f"""inline(IF(
                    size(slots) = size(dimensions),
                    transform(slots, (code, n) -> struct(
                        n + 1 AS slot_no, code, coalesce(dimensions[n], '{MISSING_PLACEHOLDER}') AS dimension)),
                    array(struct(0 AS slot_no, coalesce(series_key, '') AS code, 'KEY' AS dimension))))""",
        )
    )
    join_key = [*dataflow_key, "slot_no", "code"]
    return summarize(
        used_codes, [*join_key, "dimension"], "sum(line_count) AS line_count"
    ).join(allowed_codes, join_key, "left_anti")
