"""Incrementally update daily registration counts as register entries arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motormart.operators.frames import union_by_name, summarize
from motormart.periods import RunPeriods, to_date_key
from motormart.register.counts import (
    BRANCHES,
    ENCODED_KEY,
    REGISTER_TABLES,
    REPORTING_DAY,
    SUM_REGISTRATIONS,
    Register,
    get_rejected_counts,
    compute_encoded_counts,
    get_loadable_counts,
    tag_branch,
)
from motormart.schemas import REJECTED_COUNTS
from motormart.sources.inputs import Inputs
from motormart.storage.store import Draft, Store
from motormart.streaming.folding import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    start_foreach_batch_query,
)

DAILY_COUNTS_TABLE = "daily_counts"
REPORTING_MONTH_COUNTS_TABLE = "counts_by_reporting_month"
_DDL = "date_key int, fuel_no int, market_no int, registrations bigint"


def count_registrations(
    inputs: Inputs,
    store: Store,
    periods: RunPeriods,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Maintain registration counts for closed months in ``daily_counts``, including late-arriving entries.

    Entries for all months are aggregated on arrival and filtered to closed months only when publishing. Restarting
    with a later run date therefore publishes any month that has since closed. Table size is bounded by the number of
    days, fuels and markets, so the tables are rewritten in full.
    """
    inputs.require(*REGISTER_TABLES)
    cutoff_date_key = to_date_key(periods.last_closed_day)

    def write_closed_month_counts(draft: Draft) -> None:
        closed_month_counts = draft.read(REPORTING_MONTH_COUNTS_TABLE).where(
            f"reporting_month <= DATE '{periods.last_closed_day}'"
        )
        totals = summarize(closed_month_counts, ENCODED_KEY, SUM_REGISTRATIONS)
        draft.write_all(
            {
                DAILY_COUNTS_TABLE: get_loadable_counts(totals),
                REJECTED_COUNTS: get_rejected_counts(totals),
            }
        )
        draft.annotate(DAILY_COUNTS_TABLE, closed_until=cutoff_date_key)

    def process_batch(entries: DataFrame, draft: Draft) -> None:
        register = Register.around(
            entries.withColumn("reporting_month", F.trunc(F.expr(REPORTING_DAY), "mm")),
            inputs,
        )
        counts = [
            compute_encoded_counts(
                register, replace(periods, run_date=date.max), by=["reporting_month"]
            )
        ]
        if REPORTING_MONTH_COUNTS_TABLE in draft.tables:
            counts.append(draft.read(REPORTING_MONTH_COUNTS_TABLE))
        draft.write(
            REPORTING_MONTH_COUNTS_TABLE,
            summarize(
                union_by_name(counts),
                ["reporting_month", *ENCODED_KEY],
                SUM_REGISTRATIONS,
            ),
        )
        write_closed_month_counts(draft)

    initial_draft = store.draft()
    if (
        REPORTING_MONTH_COUNTS_TABLE in initial_draft.tables
        and initial_draft.note(DAILY_COUNTS_TABLE, "closed_until") != cutoff_date_key
    ):
        write_closed_month_counts(initial_draft)
        initial_draft.publish()
    stream = union_by_name(
        tag_branch(
            inputs.stream(f"{branch}_registrations", settings.files_per_batch), branch
        )
        for branch in BRANCHES
    )
    return start_foreach_batch_query(
        "registrations",
        stream.drop("loaded_at"),
        store,
        {DAILY_COUNTS_TABLE: _DDL},
        process_batch,
        settings,
    )
