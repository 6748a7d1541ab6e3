"""Holt's linear smoothing of the weekly freight series."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from motormart.analytics.values import get_finite_values
from motormart.schemas import OBSERVATION_COLUMNS, OBSERVATIONS, SERIES_KEY


def smooth_freight(
    fact: DataFrame,
    indicators: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Return each finite freight value with its ``smooth_level`` and one-step-ahead forecast (``next_value``).

    The recurrence depends on its own output, so it cannot be expressed as a window function. Rows are repartitioned
    by series and sorted, then each task streams through them, keeping only the current level and trend as state.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, level, trend = None, 0.0, 0.0
        for batch in batches:
            levels, forecasts = [], []
            keys = zip(*(batch[name].to_numpy().tolist() for name in SERIES_KEY))
            for series_key, value in zip(keys, batch["obs_value"].to_numpy().tolist()):
                if series_key == current_key:
                    prev_level = level
                    level = level_weight * value + (1 - level_weight) * (level + trend)
                    trend = (
                        trend_weight * (level - prev_level) + (1 - trend_weight) * trend
                    )
                else:
                    current_key, level, trend = series_key, value, 0.0
                levels.append(level)
                forecasts.append(level + trend)
            batch = batch.append_column("smooth_level", pa.array(levels, pa.float64()))
            yield batch.append_column("next_value", pa.array(forecasts, pa.float64()))

    return (
        get_finite_values(fact, indicators, "feed = 'freight'")
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY, "date_key", "value_id")
        .select(*OBSERVATION_COLUMNS)
        .mapInArrow(
            smooth_partition,
            f"{OBSERVATIONS.ddl}, smooth_level double, next_value double",
        )
    )
