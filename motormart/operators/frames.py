"""Reusable DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.schemas import Table

_BITMAP_WORDS = 1 << 14
_KEY_BUCKETS = 1 << 14


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize(
    rows: DataFrame, key: Sequence[str | Column], *measures: str | Column
) -> DataFrame:
    """Group by ``key`` and aggregate. Each measure is a Column or a SQL expression such as ``sum(n) AS total``."""
    return rows.groupBy(*key).agg(
        *(
            F.expr(measure) if isinstance(measure, str) else measure
            for measure in measures
        )
    )


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular projection into every filter that references it, so a period would be
    re-parsed for each comparison. Filters on a generator's output are not pushed below the generator,
    while filters on the other columns are still pushed down to the scan.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def conform_to_schema(
    rows: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by the columns in ``keep``.

    Missing columns and null values use the column's default, if any. A missing column without one is an error.
    """

    def source_expr(name: str) -> str:
        if name not in table.defaults:
            return name
        return f"coalesce({name if name in rows.columns else 'NULL'}, {table.defaults[name]})"

    return rows.selectExpr(
        *(
            f"CAST({source_expr(name)} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ),
        *keep,
    )


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the greatest row by ``order_by``. The remaining columns break ties.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*key, *order_by)),
    ]
    max_df = summarize(rows, key, f"max(struct({', '.join(sort_cols)})) AS winner")
    return max_df.selectExpr(
        *(name if name in key else f"winner.{name}" for name in rows.columns)
    )


def is_skewed_key(rows: DataFrame, *key: str) -> Column:
    """Return a predicate matching skewed keys and any other keys in the same hash buckets.

    Eagerly scans the key columns and collects row counts for a fixed number of buckets. A bucket is skewed if its
    count exceeds the mean by more than a quarter of the average rows per shuffle partition.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_KEY_BUCKETS))
    counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(counts.values())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = total_rows / _KEY_BUCKETS + total_rows / num_partitions / 4
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > skew_threshold]
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes yield a very large value."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def prefilter_for_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, most_values: int = 1000
) -> DataFrame:
    """Push down an IN filter on ``join_key`` to avoid shuffling unmatched rows in an inner join with ``lookup_df``.

    Useful when the lookup is large but its join key has low cardinality. Returns ``rows`` unchanged if the
    lookup has more than ``most_values`` distinct keys or is small enough to broadcast.
    """
    if can_broadcast(lookup_df):
        return rows
    values = [
        value
        for (value,) in lookup_df.select(join_key).distinct().take(most_values + 1)
    ]
    return (
        rows if len(values) > most_values else rows.where(F.col(join_key).isin(values))
    )


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a null-safe Bloom filter predicate for the keys in ``keys_df``, matching columns by name.

    Keys are hashed into a bitmap of about a million bits, so rows are filtered before any shuffle regardless of
    the number of keys. False positives are possible, so an exact join must follow.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys_df.columns)}), {64 * _BITMAP_WORDS})"
    word_index = f"INT({bit_index} DIV 64)"
    mask = f"shiftleft(1L, INT({bit_index} % 64))"
    zeros_df = keys_df.sparkSession.range(0, _BITMAP_WORDS, 1, 1).selectExpr(
        "INT(id) AS word", "0L AS bits"
    )
    words_df = summarize(
        zeros_df.union(keys_df.selectExpr(word_index, mask)),
        ["word"],
        "bit_or(bits) AS bits",
    )
    bitmap = words_df.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return F.get(bitmap, F.expr(word_index)).bitwiseAND(F.expr(mask)) != 0
