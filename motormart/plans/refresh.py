"""Monthly refresh: normalize all feeds, recompute registration counts, validate, publish and export."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.feeds.commodities import FIRST_PANEL_YEAR, normalize_prices
from motormart.feeds.crosstabs import CROSSTABS, confidence_cells, build_crosstab_layout
from motormart.feeds.delivered import normalize_landed_files
from motormart.feeds.freight import freight_cells
from motormart.feeds.reports import REPORT_LAYOUTS, is_report_for_month
from motormart.feeds.screening import NormalizedFeed, union_feeds
from motormart.feeds.series import normalize_macro, normalize_rates
from motormart.feeds.sheets import (
    UNLABELLED_CROSSTAB,
    Layout,
    filter_latest_files,
    normalize_sheets,
)
from motormart.functions.dates import CALENDAR_START
from motormart.periods import RunPeriods
from motormart.plans.bootstrap import read_fact, seed_dimensions, create_warehouse_draft
from motormart.plans.loads import stage_counts, stage_values
from motormart.plans.maintenance import export_warehouse
from motormart.plans.onboarding import with_onboarded_indicators
from motormart.register.counts import (
    FIRST_VALID_DAY,
    REGISTER_TABLES,
    Register,
    compute_encoded_counts,
)
from motormart.register.extract import with_register_from
from motormart.schemas import COUNT_KEY, DIMENSIONS, FACT_INDICATOR, FACT_REGISTRATION
from motormart.sources.database import Database
from motormart.sources.inputs import Inputs, MissingInputError
from motormart.sources.landed import scan_folder
from motormart.storage.filesystem import FileSystem
from motormart.storage.parallel import run_in_parallel
from motormart.storage.scratch import materialize
from motormart.storage.store import Draft, Store
from motormart.warehouse.exports import LATIN1_CSV, TEXT_PARQUET, Exports, ExportStyle
from motormart.warehouse.integrity import IntegrityError, find_star_violations
from motormart.warehouse.views import publish_star

KEY_VIOLATIONS = "key_violations"


@dataclass(frozen=True)
class RefreshVariant:
    """Configuration for a monthly refresh. All variants load rates, commodities and the monthly report."""

    macro_series: bool
    sheet_feeds: tuple[str, ...]
    sheet_layouts: tuple[Layout, ...]
    first_commodity_year: int | None
    light_by_drive: bool
    first_registration_day: date
    flag_per_segment: bool
    export_style: ExportStyle
    from_files: bool = False


SERIES_VARIANT = RefreshVariant(
    macro_series=True,
    sheet_feeds=("freight",),
    sheet_layouts=(freight_cells,),
    first_commodity_year=None,
    light_by_drive=True,
    first_registration_day=FIRST_VALID_DAY,
    flag_per_segment=False,
    export_style=TEXT_PARQUET,
)
CROSSTAB_VARIANT = RefreshVariant(
    macro_series=False,
    sheet_feeds=(*CROSSTABS, UNLABELLED_CROSSTAB),
    sheet_layouts=(build_crosstab_layout(), confidence_cells),
    first_commodity_year=FIRST_PANEL_YEAR,
    light_by_drive=False,
    first_registration_day=CALENDAR_START,
    flag_per_segment=True,
    export_style=LATIN1_CSV,
)
FILE_VARIANT = replace(SERIES_VARIANT, from_files=True)


def refresh(
    inputs: Inputs,
    warehouse: Store,
    exports: Exports,
    periods: RunPeriods,
    variant: RefreshVariant = SERIES_VARIANT,
    inbox: str | None = None,
    register_database: Database | None = None,
) -> None:
    """Load all feeds and the vehicle register into the two fact tables, and export the dashboard views.

    If ``inbox`` is set, feeds are read from the xlsx and CSV files in that directory. If ``register_database`` is
    set, the register is read from it. Facts, dimensions, rejects and violations are published atomically after key
    validation, so a failed or interrupted load leaves the previous release in place. The job is idempotent:
    a rerun completes any unfinished work and otherwise changes nothing.
    """
    variant = replace(variant, from_files=True) if inbox else variant
    draft = create_warehouse_draft(warehouse)
    inputs = with_onboarded_indicators(
        _load_inputs(inputs, variant, inbox, register_database), draft
    )
    existing_counts_df = read_fact(draft, FACT_REGISTRATION)

    def load_values() -> None:
        stage_values(draft, monthly_batch(inputs, periods, variant))

    def load_counts() -> None:
        encoded_counts = compute_encoded_counts(
            Register.read(inputs),
            periods,
            light_by_drive=variant.light_by_drive,
            first_day=variant.first_registration_day,
        )
        stage_counts(draft, encoded_counts, variant.flag_per_segment)

    run_in_parallel(
        inputs.spark,
        [load_values, load_counts, partial(seed_dimensions, inputs, draft)],
    )
    _check_keys(draft, existing_counts_df)
    publish_star(draft, run_date=str(periods.run_date))
    export_warehouse(warehouse, exports, variant.export_style)


def _load_inputs(
    inputs: Inputs,
    variant: RefreshVariant,
    inbox: str | None,
    register_database: Database | None,
) -> Inputs:
    """Load the run's inputs from their sources, failing before any write if a required input is missing."""
    required = ["indicators", *(() if register_database else REGISTER_TABLES)]
    if not variant.from_files:
        required += [
            "series_observations",
            "commodity_prices",
            *{"sheet_rows"} - set(inputs.missing("sheet_rows")),
        ]
    elif not inbox:
        required += ["landed_files"]
    elif not FileSystem(inputs.spark).exists(inbox):
        raise MissingInputError(f"there is no folder {inbox}")
    inputs.require(*required)
    if register_database:
        inputs = with_register_from(register_database, inputs)
    return (
        inputs.replacing(landed_files=scan_folder(inputs.spark, inbox))
        if inbox
        else inputs
    )


def monthly_batch(
    inputs: Inputs, periods: RunPeriods, variant: RefreshVariant = SERIES_VARIANT
) -> NormalizedFeed:
    """Normalize and union all indicator feeds for a run."""
    if variant.from_files:
        return normalize_landed_files(
            inputs["landed_files"], inputs["indicators"], periods.report_month
        )
    indicators_df = inputs["indicators"]
    observations_df = inputs["series_observations"]
    year_range = variant.first_commodity_year and (
        variant.first_commodity_year,
        periods.report_month.year,
    )
    tasks = (
        [partial(normalize_macro, observations_df, indicators_df)]
        if variant.macro_series
        else []
    )
    tasks += [
        partial(normalize_rates, observations_df, indicators_df),
        partial(
            normalize_prices, inputs["commodity_prices"], indicators_df, year_range
        ),
        partial(_normalize_current_sheets, inputs, periods, variant),
    ]
    return union_feeds(run_in_parallel(inputs.spark, tasks))


def _normalize_current_sheets(
    inputs: Inputs, periods: RunPeriods, variant: RefreshVariant
) -> NormalizedFeed:
    """Normalize each area's latest file per feed and latest report for the month. Feeds without files yield no rows.

    The selected files are materialized because each layout scans them twice and the full archive is much larger.
    """
    feed_filter = F.col("feed").isin(*variant.sheet_feeds) | is_report_for_month(
        periods.report_month
    )
    latest_df = materialize(
        filter_latest_files(inputs.optional("sheet_rows").where(feed_filter))
    )
    return normalize_sheets(
        latest_df, inputs["indicators"], (*variant.sheet_layouts, *REPORT_LAYOUTS)
    )


def _check_keys(draft: Draft, existing_counts_df: DataFrame) -> None:
    """Write key violations to the draft, and raise ``IntegrityError`` if this run's new rows cause any."""
    existing_keys_df = existing_counts_df.selectExpr(*COUNT_KEY, "true AS is_old")
    counts_df = draft.read(FACT_REGISTRATION.name).join(
        existing_keys_df, list(COUNT_KEY), "left"
    )
    tables = {
        FACT_INDICATOR.name: draft.read(FACT_INDICATOR.name).selectExpr(
            "*", "outcome = 'inserted' AS is_new"
        ),
        FACT_REGISTRATION.name: counts_df.selectExpr("*", "is_old IS NULL AS is_new"),
        **{dimension.name: draft.read(dimension.name) for dimension in DIMENSIONS},
    }
    draft.write(KEY_VIOLATIONS, find_star_violations(tables))
    if not draft.read(KEY_VIOLATIONS).where("blocking").isEmpty():
        (violations_path,) = draft.store.locations(draft.tables[KEY_VIOLATIONS])
        raise IntegrityError(
            f"nothing was published, because new rows break the keys listed in {violations_path}"
        )
