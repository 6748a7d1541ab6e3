"""Manual corrections to individual values, identified by surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.numbers import to_number
from motormart.functions.text import is_blank, is_full_match
from motormart.operators.frames import union_by_name, summarize, with_computed_columns
from motormart.sources.csv_files import read_csv_files

_RECORD_COLUMNS = ("file_id", "file_name", "record_no", "raw_id", "raw_value")


def read_corrections(landed_files: DataFrame) -> DataFrame:
    """Parse all correction files into records with ``value_id``, ``number``, and a rejection ``reason`` if invalid."""
    records = read_csv_files(
        landed_files,
        "corrections",
        {"value_id": "raw_id", "obs_value": "raw_value"},
        required=True,
    )
    value_id = F.when(
        is_full_match("raw_id", "[0-9]+"), F.expr("try_cast(raw_id AS bigint)")
    )
    parsed = with_computed_columns(
        records, value_id=value_id, number=to_number("raw_value")
    )
    bad_value_reason = F.when(
        F.expr("number IS NULL") & ~is_blank("raw_value"), "bad_value"
    )
    reason = F.coalesce(
        "problem", F.expr("IF(value_id IS NULL, 'bad_id', NULL)"), bad_value_reason
    )
    return parsed.select(*_RECORD_COLUMNS, "value_id", "number", reason.alias("reason"))


def apply_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply valid corrections to the fact table and flag the affected rows as ``corrected``.

    For each id, the last record in the latest file takes precedence. A blank correction sets the value to null.
    """
    latest_corrections = summarize(
        corrections.where("reason IS NULL"),
        ["value_id"],
        "max(struct(file_id, record_no, number)) AS correction",
    )
    return (
        fact.join(latest_corrections, "value_id", "left")
        .withColumn(
            "obs_value", F.expr("IF(correction IS NULL, obs_value, correction.number)")
        )
        .selectExpr(*fact.columns, "correction IS NOT NULL AS corrected")
    )


def find_skipped_corrections(
    fact: DataFrame, corrections: DataFrame, deleted_rows: DataFrame | None = None
) -> DataFrame:
    """Return the files and records skipped because they are invalid or reference a deleted or unknown id."""
    unmatched = corrections.where("reason IS NULL").join(
        fact.select("value_id"), "value_id", "left_anti"
    )
    if deleted_rows is not None:
        deleted_ids = deleted_rows.selectExpr("value_id", "'deleted_id' AS reason")
        unmatched = unmatched.drop("reason").join(deleted_ids, "value_id", "left")
    skipped = union_by_name(
        [
            corrections.where("reason IS NOT NULL"),
            unmatched.fillna({"reason": "unknown_id"}),
        ]
    )
    return skipped.select(*_RECORD_COLUMNS, "reason")
