"""Queries that run a warehouse job and return its published output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from motormart.operators.frames import union_by_name, summarize
from motormart.periods import RunPeriods
from motormart.plans import loads, maintenance, onboarding
from motormart.plans.bootstrap import bootstrap
from motormart.plans.refresh import (
    CROSSTAB_VARIANT,
    FILE_VARIANT,
    SERIES_VARIANT,
    RefreshVariant,
    monthly_batch,
    refresh,
)
from motormart.queries.settings import (
    ADDITIONAL_COMMODITIES,
    LAST_RUN_DATE,
    ROLLBACK_CUTOFF,
    RUN_PERIODS,
    create_exports,
    create_store,
    create_warehouse,
)
from motormart.register.counts import (
    Register,
    get_rejected_counts,
    compute_encoded_counts,
)
from motormart.schemas import (
    DIM_DATE,
    DIM_INDICATOR,
    FACT_INDICATOR,
    FACT_REGISTRATION,
    Table,
)
from motormart.sources.inputs import Inputs
from motormart.storage.parallel import run_in_parallel
from motormart.storage.store import FORMATS, Store
from motormart.warehouse import integrity, views
from motormart.warehouse.dimensions import (
    CATEGORY_DIMENSIONS,
    build_date_dimension,
    build_dimensions,
)
from motormart.warehouse.exports import (
    LATIN1_CSV,
    TEXT_PARQUET,
    Exports,
    ExportStyle,
    export_views,
)
from motormart.warehouse.facts import preview_upsert


def _run_and_read_fact(
    job: Callable[..., None], fact_table: Table, inputs: Inputs, *job_args: object
) -> DataFrame:
    warehouse = create_warehouse(inputs, fact_table)
    job(inputs, warehouse, *job_args)
    return warehouse.read(fact_table.name).drop("shares_key")


def _union_facts(values: DataFrame, counts: DataFrame) -> DataFrame:
    return union_by_name(
        [
            values.selectExpr("'indicator' AS fact", "*"),
            counts.selectExpr("'registration' AS fact", "*"),
        ]
    )


def _read_facts(warehouse: Store, *extra_columns: str) -> DataFrame:
    facts_df = _union_facts(
        warehouse.read(FACT_INDICATOR.name), warehouse.read(FACT_REGISTRATION.name)
    )
    return facts_df.select(
        *("fact", "value_id", "indicator_id", "vehicle_type", "market_no", "fuel_no"),
        *("date_key", "obs_value", "registrations", "is_latest", *extra_columns),
    )


def _read_from_new_session(
    spark: SparkSession, schema: str, root: str, stage: str
) -> DataFrame:
    """Summarize the views in each channel from a new session, using only the schema name and export location."""
    session = spark.newSession()

    def summarize_view(channel: str, view_name: str) -> DataFrame:
        if channel in maintenance.EXPORT_CHANNELS:
            source_format, options = FORMATS[
                maintenance.EXPORT_CHANNELS[channel].file_format
            ]
            df = session.read.load(
                f"{root}/{channel}/{view_name}", source_format, **options
            )
        else:
            df = session.table(f"{schema}.{view_name}")
        is_fact = "is_latest" in df.columns
        return df.selectExpr(
            *(
                f"'{stage}' AS stage",
                f"'{channel}' AS channel",
                f"'{view_name}' AS view_name",
                "count(*) AS row_count",
            ),
            f"INT({'max(INT(date_key))' if is_fact else 'NULL'}) AS newest_date_key",
            f"BIGINT({'count_if(BOOLEAN(is_latest))' if is_fact else 'NULL'}) AS latest_rows",
        )

    sources = [
        (channel, table.name)
        for channel in ("view", *maintenance.EXPORT_CHANNELS)
        for table in views.SERVED_TABLES
    ]
    summary_df = union_by_name(
        run_in_parallel(
            session,
            (
                partial(summarize_view, *source)
                for source in [*sources, ("view", views.STAR_VIEW)]
            ),
        )
    )
    return create_store(spark, "audit").publish_table(stage, summary_df)


def _run_refresh(
    spark: SparkSession, data_dir: str, periods: RunPeriods, variant: RefreshVariant
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    refresh(inputs, warehouse, create_exports(spark), periods, variant)
    return _read_facts(warehouse)


def _run_export(spark: SparkSession, data_dir: str, style: ExportStyle) -> Exports:
    inputs = Inputs(spark, data_dir)
    tables = {
        FACT_INDICATOR.name: inputs["stored_values"],
        FACT_REGISTRATION.name: inputs["stored_counts"],
        **build_dimensions(inputs["indicators"], inputs["code_lists"]),
    }
    exports = create_exports(spark)
    export_views(views.register_temp_views(tables), exports, style)
    return exports


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed an empty warehouse, then return the members of its five dimensions."""
    warehouse = create_store(spark, "warehouse")
    bootstrap(Inputs(spark, data_dir), warehouse)
    dimension_specs = {
        "date": (DIM_DATE, "date_key", "quarter", "full_date"),
        "indicator": (DIM_INDICATOR, "indicator_id", "area", "indicator_name"),
        **{
            name: (table, *table.columns) for name, table in CATEGORY_DIMENSIONS.items()
        },
    }
    return union_by_name(
        warehouse.read(table.name).selectExpr(
            f"'{dimension}' AS dimension",
            f"BIGINT({key_column}) AS member_key",
            f"{code_column} AS member_code",
            f"STRING({name_column}) AS member_name",
        )
        for dimension, (
            table,
            key_column,
            code_column,
            name_column,
        ) in dimension_specs.items()
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Run the monthly refresh from feeds to exports and return both fact tables."""
    return _run_refresh(spark, data_dir, periods, SERIES_VARIANT)


def crosstab_refresh(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Run the monthly refresh with crosstab inputs and Latin-1 CSV exports, and return both fact tables."""
    return _run_refresh(spark, data_dir, periods, CROSSTAB_VARIANT)


def refresh_from_landed_files(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Run the monthly refresh directly from the delivered workbooks and CSV downloads, and return both fact tables."""
    return _run_refresh(spark, data_dir, periods, FILE_VARIANT)


def union_feeds(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Return the observations that the monthly refresh would load from all its feeds."""
    return monthly_batch(Inputs(spark, data_dir), periods).observations.drop(
        "feed_rank"
    )


def preview_refresh(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Dry-run the monthly refresh, counting the values it would insert, update or set to null per area and feed."""
    inputs = Inputs(spark, data_dir)
    return preview_upsert(
        inputs["stored_values"],
        monthly_batch(inputs, periods).observations,
        inputs["indicators"],
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Summarize the rows that the monthly refresh would reject, by area, feed and reason.

    Each group includes an example and the number of vehicles affected.
    """
    inputs = Inputs(spark, data_dir)
    rejected_counts_df = get_rejected_counts(
        compute_encoded_counts(Register.read(inputs), periods)
    ).selectExpr(
        "'register' AS feed",
        "reason",
        "registrations",
        "to_json(struct(* EXCEPT (reason))) AS evidence",
    )
    return summarize(
        union_by_name([monthly_batch(inputs, periods).rejects, rejected_counts_df]),
        ["area", "feed", "reason"],
        "count(*) AS row_count",
        "sum(registrations) AS vehicles",
        "min(evidence) AS example",
    )


def rollback_to_cutoff(
    spark: SparkSession, data_dir: str, cutoff: int = ROLLBACK_CUTOFF
) -> DataFrame:
    """Delete fact rows after the cutoff date key, recompute ``is_latest``, re-export and return both fact tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    bootstrap(inputs, warehouse)
    maintenance.roll_back(warehouse, create_exports(spark), cutoff)
    return _read_facts(warehouse)


def reload_after_rollback(
    spark: SparkSession,
    data_dir: str,
    periods: RunPeriods = RUN_PERIODS,
    cutoff: int = ROLLBACK_CUTOFF,
) -> DataFrame:
    """Roll back, refresh and reapply earlier corrections, then return both fact tables with each row's origin."""
    inputs = Inputs(spark, data_dir)
    exports = create_exports(spark)
    warehouse = create_warehouse(inputs)
    bootstrap(inputs, warehouse)
    maintenance.roll_back(Store(spark, warehouse.root), exports, cutoff)
    refresh(inputs, Store(spark, warehouse.root), exports, periods)
    maintenance.correct(inputs, Store(spark, warehouse.root), before_rollback=True)
    maintenance.export_warehouse(warehouse, exports)

    join_key_expr = (
        "struct(fact, indicator_id, vehicle_type, market_no, fuel_no, date_key) AS key"
    )
    stored_df = _union_facts(inputs["stored_values"], inputs["stored_counts"])
    origins_df = stored_df.selectExpr(
        join_key_expr, f"IF(date_key <= {cutoff:d}, 'survived', 'reloaded') AS origin"
    ).distinct()
    facts_df = (
        _read_facts(warehouse, "corrected")
        .selectExpr("*", join_key_expr)
        .join(origins_df, "key", "left")
    )
    return facts_df.selectExpr(
        "* EXCEPT (key, corrected, origin)",
        "coalesce(origin, 'new') AS origin",
        "corrected IS TRUE AS corrected",
    )


def publish_dashboard_sources(
    spark: SparkSession, data_dir: str, cutoff: int = ROLLBACK_CUTOFF
) -> DataFrame:
    """Publish persistent views and exports, and summarize them from a new session before and after a rollback."""
    inputs = Inputs(spark, data_dir)
    exports = create_exports(spark)
    schema = f"motormart_{uuid4().hex}"
    warehouse = create_warehouse(inputs)
    bootstrap(inputs, warehouse)
    maintenance.publish_sources(warehouse, exports, schema)
    before_df = _read_from_new_session(spark, schema, exports.root, "before")
    maintenance.roll_back(warehouse, exports, cutoff)
    return before_df.union(_read_from_new_session(spark, schema, exports.root, "after"))


def onboard_indicators(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[onboarding.Seed] = ADDITIONAL_COMMODITIES,
) -> DataFrame:
    """Onboard additional commodities and return all existing and new indicators with their values."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, FACT_INDICATOR)
    onboarding.onboard(inputs, warehouse, seeds)
    return (
        warehouse.read(DIM_INDICATOR.name)
        .join(
            warehouse.read(onboarding.ONBOARDED).selectExpr(
                "indicator_id", "true AS added"
            ),
            "indicator_id",
            "left",
        )
        .join(warehouse.read(FACT_INDICATOR.name), "indicator_id", "left")
        .selectExpr(
            *(
                "area",
                "indicator_no",
                "indicator_id",
                "indicator_name",
                "added IS TRUE AS new_member",
            ),
            *("value_id", "date_key", "vehicle_type", "obs_value", "is_latest"),
        )
    )


def upsert_indicator_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised macro series and return the indicator fact table with each row's outcome."""
    return _run_and_read_fact(
        loads.load_macro_series, FACT_INDICATOR, Inputs(spark, data_dir)
    )


def insert_absent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new macro observations, with consecutive IDs, and return the indicator fact table."""
    return _run_and_read_fact(
        loads.add_unseen_macro_figures, FACT_INDICATOR, Inputs(spark, data_dir)
    ).drop("is_latest")


def backfill_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monthly reports and return the indicator fact table. Later reports override earlier ones."""
    return _run_and_read_fact(
        loads.backfill_reports, FACT_INDICATOR, Inputs(spark, data_dir)
    ).drop("outcome")


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually delivered workbooks and commodity files, and return the indicator fact table."""
    return _run_and_read_fact(
        loads.load_delivered_files, FACT_INDICATOR, Inputs(spark, data_dir)
    )


def correct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual correction files and return the indicator fact table."""
    return _run_and_read_fact(
        maintenance.correct, FACT_INDICATOR, Inputs(spark, data_dir)
    )


def flag_latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ``is_latest`` flags and return the indicator fact table."""
    warehouse = create_warehouse(Inputs(spark, data_dir), FACT_INDICATOR)
    maintenance.repair_flags(warehouse)
    return warehouse.read(FACT_INDICATOR.name)


def upsert_registration_fact(
    spark: SparkSession, data_dir: str, periods: RunPeriods = RUN_PERIODS
) -> DataFrame:
    """Recompute counts for all closed months and return the registration fact table."""
    return _run_and_read_fact(
        loads.load_registrations, FACT_REGISTRATION, Inputs(spark, data_dir), periods
    )


def incremental_registration_refresh(
    spark: SparkSession,
    data_dir: str,
    periods: RunPeriods = RUN_PERIODS,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Recompute counts only for days affected since the last run and return the registration fact table."""
    return _run_and_read_fact(
        loads.load_registrations,
        FACT_REGISTRATION,
        Inputs(spark, data_dir),
        periods,
        last_run,
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of duplicate and null keys in the sources and stored fact tables."""
    violations_df = integrity.find_input_key_violations(Inputs(spark, data_dir))
    return create_store(spark, "checks").publish_table(
        "unique_key_violations", violations_df
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of orphaned foreign keys in the stored fact tables and the register."""
    violations_df = integrity.find_input_orphans(Inputs(spark, data_dir))
    return create_store(spark, "checks").publish_table(
        "foreign_key_violations", violations_df
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join indicator values to the date and indicator dimensions, also registering the temp view ``star_view``."""
    inputs = Inputs(spark, data_dir)
    denormalized_df = views.star_view(
        inputs["stored_values"], build_date_dimension(spark), inputs["indicators"]
    )
    denormalized_df.createOrReplaceTempView(views.STAR_VIEW)
    return denormalized_df


def export_text_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven views as Parquet with text columns; return the exported indicator facts with names and units."""
    exports = _run_export(spark, data_dir, TEXT_PARQUET)
    fact_df = exports.read(FACT_INDICATOR.name)
    return fact_df.join(
        exports.read(DIM_INDICATOR.name), "indicator_id", "left"
    ).select(*fact_df.columns, "indicator_name", "unit")


def export_csv_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven views as Latin-1 CSV and return the exported indicators with their fact row counts."""
    exports = _run_export(spark, data_dir, LATIN1_CSV)
    row_counts_df = summarize(
        exports.read(FACT_INDICATOR.name), ["indicator_id"], "count(*) AS fact_rows"
    )
    return (
        exports.read(DIM_INDICATOR.name)
        .join(row_counts_df, "indicator_id", "left")
        .fillna({"fact_rows": 0})
    )
