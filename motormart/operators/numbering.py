"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.operators.frames import summarize
from motormart.storage.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ascending by ``order_by``, which must be a unique key.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions. The
    partitions are materialized first because their sampled boundaries can differ between evaluations.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            f"monotonically_increasing_id() % {1 << _POSITION_BITS} AS position_in_range",
        )
    )
    # One row per shuffle partition, so both the global window and the broadcast are bounded.
    offsets_df = summarize(partitioned_df, ["range_no"], "count(*) AS size").selectExpr(
        "range_no", "sum(size) OVER (ORDER BY range_no) - size AS rows_before"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "range_no").selectExpr(
        *df.columns, f"rows_before + position_in_range + 1 AS {output_col}"
    )
