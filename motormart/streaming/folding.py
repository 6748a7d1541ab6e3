"""Merge micro-batches into published tables with exactly-once semantics.

These streams have no watermark, because revisions and registrations must be applied however late they arrive.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motormart.operators.frames import union_by_name
from motormart.operators.ranges import find_range_start
from motormart.storage.scratch import materialize
from motormart.storage.store import Draft, Store
from motormart.warehouse.views import update_permanent_views

_SAMPLES_PER_PART = 32


@dataclass(frozen=True)
class StreamSettings:
    """Batch size, trigger and partitioning settings for a streaming query.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query stops after processing all available data.
    Partitions hold about ``rows_per_part`` rows and are split once they reach twice that size.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    rows_per_part: int = 25_000


DEFAULT_STREAM_SETTINGS = StreamSettings()


def start_foreach_batch_query(
    name: str,
    stream: DataFrame,
    store: Store,
    table_schemas: Mapping[str, str],
    process_batch: Callable[[DataFrame, Draft], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft with ``process_batch`` and publishes it.

    Missing tables in ``table_schemas`` are created empty. Each release records its batch id, so a batch replayed
    after a restart is skipped. The checkpoint is kept under the store root because the two must stay in sync.
    """
    if missing_tables := table_schemas.keys() - store.current().tables.keys():
        initial_draft = store.draft()
        for table in missing_tables:
            initial_draft.link(table, table_schemas[table])
        initial_draft.publish()
    last_batch_key = f"{name}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id > draft.base.notes.get(last_batch_key, -1):
            process_batch(batch, draft)
            draft.publish(**{last_batch_key: batch_id})
        update_permanent_views(store)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{store.root}/_checkpoints/{name}")
    )


class RewriteResult(NamedTuple):
    """The rewritten ``rows``, their partition expression ``part``, and the ``replaced`` partitions (None for all)."""

    rows: DataFrame
    part: Column
    replaced: set[int] | None


def merge_into(
    draft: Draft,
    name: str,
    changes: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    locality: str,
    settings: StreamSettings,
) -> RewriteResult:
    """Rewrite only the partitions affected by ``changes``, using ``merge(existing, changes)``.

    The table is range-partitioned on ``locality``, an integer SQL expression that should cluster rows that arrive
    together. Partitions are bounded in size and grow in number, so a batch's cost depends only on the partitions it
    affects. An unpartitioned table is rewritten in full once.
    """
    clustering_key = F.expr(locality)
    lower_bounds = draft.parts(name)
    changes = materialize(changes)
    affected_partitions = (
        set(
            changes.select(
                F.collect_set(find_range_start(clustering_key, lower_bounds))
            ).first()[0]
        )
        if lower_bounds
        else None
    )
    existing = draft.read(name, affected_partitions)
    partition_col = find_range_start(
        clustering_key,
        [
            *lower_bounds,
            *_estimate_split_points(
                [existing, changes],
                clustering_key,
                lower_bounds,
                settings.rows_per_part,
            ),
        ],
    )
    draft.write_parts(
        name, merge(existing, changes), partition_col, affected_partitions
    )
    unaffected_partitions = set(lower_bounds).difference(affected_partitions or ())
    return RewriteResult(
        draft.read(name, set(draft.parts(name)) - unaffected_partitions),
        partition_col,
        affected_partitions,
    )


def _estimate_split_points(
    dfs: list[DataFrame],
    clustering_key: Column,
    lower_bounds: list[int],
    rows_per_part: int,
) -> list[int]:
    """Estimate split points for oversized partitions from a sample of their keys."""
    sample_modulus = max(rows_per_part // _SAMPLES_PER_PART, 1)
    sample = union_by_name(
        df.where(f"xxhash64(*) % {sample_modulus} = 0").select(
            clustering_key.alias("key")
        )
        for df in dfs
    )
    sampled_keys = sorted(row.key for row in sample.dropna().collect())
    step = rows_per_part // sample_modulus
    keys_by_partition = (
        list(keys)
        for _, keys in groupby(
            sampled_keys, lambda key: bisect_right(lower_bounds, key)
        )
    )
    return [
        split_point
        for keys in keys_by_partition
        for split_point in keys[step : len(keys) - step + 1 : step]
    ]
