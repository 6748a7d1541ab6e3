"""Upserts, inserts and flag updates for the two fact tables. Each returns the full updated table without writing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.operators.frames import conform_to_schema, union_by_name, summarize
from motormart.operators.latest import (
    in_latest_month,
    latest_date_key,
    is_latest_in_series,
)
from motormart.operators.merge import (
    find_new_rows,
    generate_surrogate_id,
    align_series,
    upsert_rows,
)
from motormart.operators.numbering import number_rows
from motormart.schemas import (
    COUNT_KEY,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    OBSERVATIONS,
    SEGMENT_KEY,
    SERIES_KEY,
)

# Identifies each value's source series line. The fact table retains this column once a stream has written it.
SOURCE_LINE_COLUMN = "line_id"


def get_max_value_id(fact: DataFrame) -> Column:
    """Return a scalar subquery for the maximum ``value_id`` in the indicator fact table, or 0 if it is empty."""
    return fact.selectExpr("coalesce(max(value_id), 0)").scalar()


def upsert_values(
    existing: DataFrame,
    batch: DataFrame,
    sequence_col: str | None = None,
    last_id: Column | None = None,
) -> DataFrame:
    """Upsert the batch's observations, including null values, and recompute ``is_latest`` for each series.

    Existing rows keep their ``value_id``. New rows get ids above ``last_id``, which defaults to the maximum
    existing id. ``outcome`` records whether a row was inserted, updated, unchanged or kept, and ``shares_key``
    flags existing rows with duplicate keys.

    ``sequence_col`` names a batch column that orders rows with the same key and is included in the result. If
    the fact table also has this column, a batch row never overwrites a row with a higher sequence value.
    """
    extra_cols = [sequence_col] if sequence_col else []
    incoming = conform_to_schema(batch, OBSERVATIONS, keep=extra_cols).select(
        *OBSERVATION_KEY, *extra_cols, "obs_value"
    )
    existing_sequence = (
        f"stored.{sequence_col}" if sequence_col in existing.columns else "NULL"
    )
    upsert_condition = "incoming IS NOT NULL" + (
        f" AND (incoming.{sequence_col} < {existing_sequence}) IS NOT TRUE"
        if sequence_col
        else ""
    )
    new_id = generate_surrogate_id(
        SERIES_KEY,
        "date_key",
        get_max_value_id(existing) if last_id is None else last_id,
    )
    return (
        align_series(existing, incoming, SERIES_KEY, "date_key")
        .withColumns(
            {
                "applies": F.expr(upsert_condition),
                "new_id": new_id,
                "is_latest": is_latest_in_series(["lane", *SERIES_KEY]),
            }
        )
        .selectExpr(
            "coalesce(stored.value_id, new_id) AS value_id",
            *OBSERVATION_KEY,
            "IF(applies, incoming.obs_value, stored.obs_value) AS obs_value",
            "is_latest",
            """CASE WHEN stored IS NULL THEN 'inserted'
                    WHEN NOT applies THEN 'kept'
                    WHEN incoming.obs_value <=> stored.obs_value THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
            "stored_rows > 1 AS shares_key",
            *(
                f"IF(applies, incoming.{name}, {existing_sequence}) AS {name}"
                for name in extra_cols
            ),
            *(
                f"stored.{name}"
                for name in existing.columns
                if name == SOURCE_LINE_COLUMN != sequence_col
            ),
        )
    )


def preview_upsert(
    existing: DataFrame, batch: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Count the values an upsert would insert, update, set to null or leave unchanged, per area and feed."""
    joined = batch.join(
        existing.selectExpr(*OBSERVATION_KEY, "value_id", "obs_value AS stored_value"),
        list(OBSERVATION_KEY),
        "left",
    )
    return summarize(
        joined.join(indicators, "indicator_id"),
        ["area", "feed"],
        "count_if(value_id IS NULL) AS added",
        "count_if(value_id IS NOT NULL AND obs_value IS NOT NULL AND NOT obs_value <=> stored_value) AS revised",
        "count_if(stored_value IS NOT NULL AND obs_value IS NULL) AS erased",
        "count_if(value_id IS NOT NULL AND obs_value <=> stored_value) AS unchanged",
    )


def insert_absent_values(
    existing: DataFrame, batch: DataFrame, last_id: Column | None = None
) -> DataFrame:
    """Insert observations with new keys and recompute ``is_latest``, leaving existing values unchanged.

    New rows are flagged as ``inserted`` and get sequential ids after ``last_id``, which defaults to the maximum
    existing id. Keys must be unique within the batch.
    """
    new_rows = find_new_rows(
        conform_to_schema(batch, OBSERVATIONS), existing, OBSERVATION_KEY
    )
    last_id = get_max_value_id(existing) if last_id is None else last_id
    inserts = number_rows(new_rows, OBSERVATION_KEY, "row_no").select(
        (last_id + F.col("row_no")).alias("value_id"),
        *OBSERVATION_COLUMNS,
        F.expr("true AS inserted"),
    )
    return flag_latest_values(
        union_by_name([existing.withColumn("inserted", F.lit(False)), inserts])
    )


def flag_latest_values(fact: DataFrame) -> DataFrame:
    """Set ``is_latest`` to true only for the latest row of each series."""
    return fact.withColumn("is_latest", is_latest_in_series(SERIES_KEY))


def repair_value_flags(fact: DataFrame) -> DataFrame:
    """Like ``flag_latest_values``, but also add each series' ``latest_date_key`` and mark changes in ``flag_moved``."""
    return fact.withColumn("latest_date_key", latest_date_key(SERIES_KEY)).selectExpr(
        "* EXCEPT (is_latest)",
        "date_key = latest_date_key AS is_latest",
        "is_latest != (date_key = latest_date_key) AS flag_moved",
    )


def flag_latest_counts(counts: DataFrame, per_segment: bool = False) -> DataFrame:
    """Set ``is_latest`` for the table's latest month, or for the latest day per fuel and market if ``per_segment``."""
    return counts.withColumn(
        "is_latest",
        is_latest_in_series(SEGMENT_KEY) if per_segment else in_latest_month(counts),
    )


def upsert_counts(
    existing: DataFrame, batch: DataFrame, per_segment: bool = False
) -> DataFrame:
    """Upsert daily counts and recompute ``is_latest``. Existing counts are overwritten, never incremented."""
    return flag_latest_counts(
        upsert_rows(existing.select(*COUNT_KEY, "registrations"), batch, COUNT_KEY),
        per_segment,
    )
