"""Salted joins between rows and their group aggregates, for skewed keys.

Each row is hashed to a salt, and the aggregation records each group's salts in a bitmask. The group's result is
replicated only to those salts, so a hot key is spread over many tasks while small groups add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm.expressions import bit_mask

NUM_SALTS = 64


def assign_salt(salt_by: str, n_salts: Column | int) -> Column:
    """Hash the ``salt_by`` column to a salt in ``[0, n_salts)``."""
    return F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Replicate the row once for each salt in ``[0, n_salts)``."""
    return F.explode(F.sequence(F.lit(0), (n_salts - 1).cast("int")))


def collect_salts(salt_by: str) -> Column:
    """Aggregate a group's salts into the ``salts`` bitmask required by ``salted_join``."""
    return F.bit_or(bit_mask(assign_salt(salt_by, NUM_SALTS))).alias("salts")


def salted_join(
    df: DataFrame, aggregated_df: DataFrame, key_columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join ``df`` to ``aggregated_df``, which must be aggregated from it with ``collect_salts(salt_by)``."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated_df = aggregated_df.withColumn("salt", F.explode(used_salts)).drop(
        "salts"
    )
    return (
        df.withColumn("salt", assign_salt(salt_by, NUM_SALTS))
        .join(replicated_df, [*key_columns, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, key_columns: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return salted_join(
        df,
        df.groupBy(*key_columns).agg(collect_salts(salt_by), *agg_exprs),
        key_columns,
        salt_by,
    )
