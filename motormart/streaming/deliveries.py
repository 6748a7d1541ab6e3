"""Monitor series deliveries to detect empty or malformed downloads before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motormart.feeds.series import validate_lines
from motormart.operators.frames import union_by_name, summarize
from motormart.sources.inputs import Inputs
from motormart.storage.store import Draft, Store
from motormart.streaming.folding import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    start_foreach_batch_query,
    merge_into,
)

MONITOR_TABLE = "delivery_monitor"
SEEN_LINES_TABLE = "delivery_lines"

_DELIVERY_KEY = ("area", "dataflow", "fetched_at")
_COUNT_CONDITIONS = {
    "line_count": "true",
    "blank_values": "number IS NULL AND value_problem IS NULL",
    "bad_values": "value_problem IS NOT NULL",
    "bad_periods": "period_problem IS NOT NULL",
}
_MONITOR_DDL = (
    "area string, dataflow string, fetched_at timestamp_ntz, "
    f"{', '.join(f'{metric} bigint' for metric in _COUNT_CONDITIONS)}, newest_date_key int"
)
_MAX_DATE_KEY_EXPR = "max(newest_date_key) AS newest_date_key"
# Cluster by day, area and delivery so that even a single area's data for one day can be split across partitions.
_CLUSTERING_KEY_EXPR = """shiftleft(BIGINT(unix_date(DATE(fetched_at))), 40)
    + shiftleft(xxhash64(area) & 1048575, 20) + (xxhash64(dataflow, fetched_at) & 1048575)"""


def monitor_deliveries(
    inputs: Inputs, store: Store, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> StreamingQuery:
    """Maintain total, blank and invalid line counts per delivery in ``delivery_monitor``.

    Duplicates can arrive arbitrarily late, and each line must be counted once. To deduplicate without unbounded
    streaming state, ``delivery_lines`` stores a bitmap per metric, with each word covering 64 consecutive
    line ids. Setting a bit is idempotent, and partial aggregation merges duplicates before the shuffle.
    """
    inputs.require("series_observations")
    line_bitmasks = validate_lines(
        inputs.stream("series_observations", settings.files_per_batch)
    ).selectExpr(
        *_DELIVERY_KEY,
        "shiftright(line_id, 6) AS word_no",
        *(
            f"IF({condition}, shiftleft(1L, INT(line_id & 63)), 0L) AS {metric}"
            for metric, condition in _COUNT_CONDITIONS.items()
        ),
        "IF(period_problem IS NULL, date_key, NULL) AS newest_date_key",
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        result = merge_into(
            draft,
            SEEN_LINES_TABLE,
            _merge_bitmaps(batch),
            _merge_bitmaps,
            _CLUSTERING_KEY_EXPR,
            settings,
        )
        count_exprs = (
            f"sum(bit_count({metric})) AS {metric}" for metric in _COUNT_CONDITIONS
        )
        draft.write_parts(
            MONITOR_TABLE,
            summarize(result.rows, _DELIVERY_KEY, *count_exprs, _MAX_DATE_KEY_EXPR),
            result.part,
            result.replaced,
        )

    table_schemas = {
        MONITOR_TABLE: _MONITOR_DDL,
        SEEN_LINES_TABLE: f"{_MONITOR_DDL}, word_no bigint",
    }
    return start_foreach_batch_query(
        "deliveries", line_bitmasks, store, table_schemas, process_batch, settings
    )


def _merge_bitmaps(*words: DataFrame) -> DataFrame:
    return summarize(
        union_by_name(words),
        [*_DELIVERY_KEY, "word_no"],
        *(f"bit_or({metric}) AS {metric}" for metric in _COUNT_CONDITIONS),
        _MAX_DATE_KEY_EXPR,
    )
