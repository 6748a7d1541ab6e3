"""Set-based insert and upsert for immutable tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.operators.frames import union_by_name

# Number of hash buckets for series. Far exceeds any cluster's task count, so buckets distribute evenly.
NUM_ID_BUCKETS = 1 << 20


def find_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``stored_df``."""
    return batch_df.join(stored_df.select(*key), list(key), "left_anti").select(
        *batch_df.columns
    )


def upsert_rows(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows of ``batch_df`` plus the stored rows whose key is not in the batch."""
    return union_by_name([find_new_rows(stored_df, batch_df, key), batch_df])


def align_series(
    stored_df: DataFrame, batch_df: DataFrame, series_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Align a time-series table with a batch on ``series_cols`` and ``time_col``, like a full outer join.

    Each output row has the key, a hash bucket (``lane``), and each side's non-key columns in the structs ``stored``
    and ``incoming``, which are null if that side has no match. Stored duplicates are kept and counted in
    ``stored_rows``. The batch is deduplicated to the greatest row per key, comparing non-key columns in order.

    Unlike a join, the output is partitioned by bucket and sorted by bucket and key. Windows over ``lane``
    and ``series_cols``, as well as ``generate_surrogate_id``, need no further shuffle or sort, so a full
    upsert shuffles the stored table only once.
    """
    key = [*series_cols, time_col]

    def pack_payload(df: DataFrame, side: str) -> DataFrame:
        payload = ", ".join(name for name in df.columns if name not in key)
        bucket_expr = (
            f"pmod(xxhash64({', '.join(series_cols)}), {NUM_ID_BUCKETS}) AS lane"
        )
        return df.selectExpr(bucket_expr, *key, f"struct({payload}) AS {side}")

    key_window = f"PARTITION BY lane, {', '.join(key)} ORDER BY stored DESC NULLS LAST"
    unbounded_window = (
        f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        union_by_name(
            [pack_payload(stored_df, "stored"), pack_payload(batch_df, "incoming")]
        )
        .repartition("lane")
        .selectExpr(
            "* EXCEPT (incoming)",
            f"max(incoming) OVER ({unbounded_window}) AS incoming",
            f"count(stored) OVER ({unbounded_window}) AS stored_rows",
            f"row_number() OVER ({key_window}) AS place",
        )
        .where("stored IS NOT NULL OR place = 1")
        .drop("place")
    )


def generate_surrogate_id(
    series_cols: Sequence[str], time_col: str, high_watermark: Column
) -> Column:
    """Generate a unique id above ``high_watermark`` for each ``align_series`` row with no stored match.

    Each bucket numbers its own new rows with a stride of ``NUM_ID_BUCKETS``. Ids therefore have gaps, but
    need no second pass and are deterministic across task retries and job restarts.
    """
    new_row_index = (
        f"count_if(stored IS NULL) OVER (PARTITION BY lane ORDER BY {', '.join(series_cols)}, {time_col} "
        "ROWS UNBOUNDED PRECEDING) - 1"
    )
    return high_watermark + F.expr(f"1 + lane + {NUM_ID_BUCKETS} * ({new_row_index})")
