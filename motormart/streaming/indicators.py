"""Incrementally update the indicator fact table as macro series are delivered."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motormart.feeds.series import normalize_macro
from motormart.plans.bootstrap import ID_AFTER_BATCH, get_id_high_watermark
from motormart.schemas import FACT_INDICATOR, REJECTED_OBSERVATIONS
from motormart.sources.inputs import Inputs
from motormart.storage.parallel import run_in_parallel
from motormart.storage.store import Draft, Store
from motormart.streaming.folding import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    start_foreach_batch_query,
    merge_into,
)
from motormart.warehouse.facts import SOURCE_LINE_COLUMN, upsert_values

# An area's indicators have adjacent ids, so a delivery affects few partitions. A series never spans partitions.
INDICATOR_CLUSTERING_KEY = "indicator_id"


def refresh_indicators(
    inputs: Inputs, warehouse: Store, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> StreamingQuery:
    """Upsert each batch of series lines, recompute ``is_latest``, and quarantine invalid lines.

    The fact table stores each value's source ``line_id``, so a late-arriving older line never overwrites a newer one.
    """
    inputs.require("series_observations", "indicators")
    indicators = inputs["indicators"]

    def process_batch(lines: DataFrame, draft: Draft) -> None:
        feed = normalize_macro(lines, indicators)
        quarantine_rejects = partial(draft.append, REJECTED_OBSERVATIONS, feed.rejects)
        run_in_parallel(
            inputs.spark,
            [partial(_upsert, draft, feed.observations, settings), quarantine_rejects],
        )

    stream = inputs.stream("series_observations", settings.files_per_batch).drop(
        "fetched_at", "obs_status"
    )
    return start_foreach_batch_query(
        "indicators",
        stream,
        warehouse,
        {FACT_INDICATOR.name: FACT_INDICATOR.ddl},
        process_batch,
        settings,
    )


def _upsert(draft: Draft, observations: DataFrame, settings: StreamSettings) -> None:
    """Upsert observations, tracking the maximum id in table metadata because only affected partitions are read."""
    recorded_max_id = draft.note(FACT_INDICATOR.name, ID_AFTER_BATCH)
    high_watermark = get_id_high_watermark(draft)

    def merge(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return upsert_values(
            existing, batch, SOURCE_LINE_COLUMN, high_watermark
        ).select(*FACT_INDICATOR.columns, SOURCE_LINE_COLUMN)

    result = merge_into(
        draft,
        FACT_INDICATOR.name,
        observations,
        merge,
        INDICATOR_CLUSTERING_KEY,
        settings,
    )
    (max_id,) = result.rows.selectExpr(
        f"greatest(max(value_id), {recorded_max_id or 0})"
    ).first()
    draft.annotate(FACT_INDICATOR.name, **{ID_AFTER_BATCH: max_id})
