"""Key constraint checks that report violations as rows instead of enforcing constraints on each insert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.operators.frames import union_by_name, summarize

ROW_COUNT = {"row_count": "count(*)"}


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], aggregates: Mapping[str, str] = ROW_COUNT
) -> DataFrame:
    """Return one row per key that is duplicated or contains a null, with ``problem``, ``key_text`` and the aggregates.

    ``aggregates`` maps output column names to SQL aggregate expressions and must include ``row_count``.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    key_parts_sql = ", ".join(
        f"coalesce(STRING({column}), '')" for column in key_columns
    )
    return (
        summarize(
            df, key_columns, *(f"{expr} AS {name}" for name, expr in aggregates.items())
        )
        .where(f"{has_null} OR row_count > 1")
        .selectExpr(
            f"IF({has_null}, 'null_key', 'duplicate') AS problem",
            f"concat_ws('|', {key_parts_sql}) AS key_text",
            *aggregates,
        )
    )


def find_foreign_key_violations(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    aggregates: Mapping[str, str] = ROW_COUNT,
) -> DataFrame:
    """Return one row per orphaned foreign key value, with ``column_name``, ``missing_value`` and the aggregates.

    ``parents`` maps each foreign key column of ``df`` to a single-column DataFrame of valid values. Nulls are
    never violations. All columns are aggregated in one scan and only distinct values are joined to the parents,
    so a hot key contributes just one row to the join.
    """
    map_entries_sql = ", ".join(f"'{column}', STRING({column})" for column in parents)
    foreign_keys_df = (
        df.groupingSets([[column] for column in parents], *parents)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
        .selectExpr(
            f"explode(map({map_entries_sql})) AS (column_name, missing_value)",
            *aggregates,
        )
        .where("missing_value IS NOT NULL")
    )
    parent_keys_df = union_by_name(
        parent.selectExpr(
            f"'{column}' AS column_name",
            f"STRING({parent.columns[0]}) AS missing_value",
        )
        for column, parent in parents.items()
    )
    return foreign_keys_df.join(
        parent_keys_df, ["column_name", "missing_value"], "left_anti"
    )
