"""Track the latest monthly USD price of each commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motormart.feeds.commodities import get_monthly_usd_lines
from motormart.functions.numbers import finite_or_null
from motormart.operators.frames import greatest_per_key, union_by_name
from motormart.sources.inputs import Inputs
from motormart.storage.store import Draft, Store
from motormart.streaming.folding import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    start_foreach_batch_query,
    merge_into,
)

PRICE_BOARD = "price_board"
_DDL = "area string, commodity string, date_key int, line_id bigint, obs_value double"
_COMMODITY_KEY = ("area", "commodity")


def track_latest_prices(
    inputs: Inputs, store: Store, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> StreamingQuery:
    """Upsert the last line of each commodity's latest month into ``price_board``, even if its price is null.

    The table stores the month and line id of each price, so the stream needs no additional state.
    """
    inputs.require("commodity_prices")
    lines = get_monthly_usd_lines(
        inputs.stream("commodity_prices", settings.files_per_batch)
    )
    valid_lines = lines.where("reason IS NULL AND commodity IS NOT NULL")
    prices = valid_lines.select(
        *_COMMODITY_KEY,
        "date_key",
        "line_id",
        finite_or_null("obs_value").alias("obs_value"),
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        merge_into(
            draft,
            PRICE_BOARD,
            _get_latest_prices(batch),
            _get_latest_prices,
            "xxhash64(area)",
            settings,
        )

    return start_foreach_batch_query(
        "prices", prices, store, {PRICE_BOARD: _DDL}, process_batch, settings
    )


def _get_latest_prices(*lines: DataFrame) -> DataFrame:
    return greatest_per_key(
        union_by_name(lines), _COMMODITY_KEY, ["date_key", "line_id"]
    )
