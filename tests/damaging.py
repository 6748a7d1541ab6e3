"""Generate a dirty copy of the input tables with synthetic data quality issues."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from motormart.schemas import INPUT_TABLES

_REGISTER_COLUMNS = (
    "plate approval_code market_code registered_on document_on is_new is_cancelled"
)
_NULLABLE_COLUMNS = {
    "light_registrations": _REGISTER_COLUMNS,
    "heavy_registrations": _REGISTER_COLUMNS,
    "type_approvals": "approval_code fuel_code power_code",
    "cancel_overrides": "registration_id",
    "code_lists": "code_label dim_no",
    "indicators": "indicator_name unit is_percent source_no dataflow series_key crosstab source_label",
    "series_observations": "series_key title time_period obs_value",
    "commodity_prices": "freq unit_measure commodity time_period obs_value",
    "landed_files": "subject url http_status payload",
    "stored_values": "obs_value",
}
_TABLES_ALLOWING_DUPLICATES = (
    "type_approvals",
    "cancel_overrides",
    "series_observations",
    "commodity_prices",
)
_EDGE_CASE_STRINGS = (
    None,
    None,
    "",
    " ",
    "NaN",
    "..",
    "1e999",
    "-0",
    "0",
    ".",
    "0000",
    "2024-02-30",
    "2024q1\n",
    "GENNAIO ",
    "a'\"\\,\r\n",
)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.5)


def write_dirty_copy(
    source_dir: str, target_dir: Path, seed: int = 1, corruption_rate: float = 0.03
) -> str:
    """Copy the tables with rows shuffled, injecting nulls, edge-case values and duplicates where jobs must handle them."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, replacements: tuple) -> object:
        return rng.choice(replacements) if rng.random() < corruption_rate else value

    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            if "line_id" in row:
                # Rows with the same line_id are exact duplicates; reseed so they stay identical.
                rng.seed(f"{seed} {row['line_id']}")
            for column in _NULLABLE_COLUMNS.get(name, "").split():
                row[column] = maybe_corrupt(
                    row[column],
                    {str: _EDGE_CASE_STRINGS, float: _EDGE_CASE_NUMBERS}.get(
                        type(row[column]), (None,)
                    ),
                )
            if "cells" in row:
                row["cells"] = [
                    maybe_corrupt(cell, _EDGE_CASE_STRINGS) for cell in row["cells"]
                ][: maybe_corrupt(None, (0, 1, 3, 6))]
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
