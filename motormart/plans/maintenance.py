"""Jobs that repair or export an existing warehouse without loading a feed."""

from __future__ import annotations

import posixpath

from pyspark.sql import functions as F

from motormart.plans.bootstrap import ID_AT_ROLLBACK, get_id_high_watermark, read_fact
from motormart.schemas import FACT_INDICATOR, FACT_REGISTRATION, OBSERVATION_COLUMNS
from motormart.sources.inputs import Inputs
from motormart.storage.scratch import materialize
from motormart.storage.store import Store
from motormart.warehouse.corrections import (
    apply_corrections,
    read_corrections,
    find_skipped_corrections,
)
from motormart.warehouse.exports import (
    LATIN1_CSV,
    TEXT_PARQUET,
    ExportError,
    Exports,
    ExportStyle,
    export_views,
)
from motormart.warehouse.facts import (
    flag_latest_counts,
    flag_latest_values,
    repair_value_flags,
)
from motormart.warehouse.views import (
    SERVED_TABLES,
    VIEW_SCHEMA,
    register_temp_views,
    publish_star,
    read_star_tables,
)

DELETED_VALUES = "deleted_values"
SKIPPED_CORRECTIONS = "skipped_corrections"
# Export options for a published warehouse, keyed by output subdirectory.
EXPORT_CHANNELS = {"parquet": TEXT_PARQUET, "csv": LATIN1_CSV}
_PUBLISHED_TO = "published_to"


def export_warehouse(
    warehouse: Store, exports: Exports, style: ExportStyle = TEXT_PARQUET
) -> None:
    """Register temp views for the current release and export the seven serving views.

    If the target is the warehouse's published location, every format is re-exported so that none goes stale.
    """
    views = register_temp_views(read_star_tables(warehouse))
    failures = {}
    is_published = warehouse.files.absolute(
        exports.root
    ) == warehouse.current().notes.get(_PUBLISHED_TO)
    for channel, options in (EXPORT_CHANNELS if is_published else {"": style}).items():
        try:
            export_views(
                views, Exports(exports.spark, f"{exports.root}/{channel}"), options
            )
        except ExportError as error:
            failures |= {
                posixpath.join(channel, name): reason
                for name, reason in error.failures.items()
            }
    if failures:
        raise ExportError(failures)


def publish_sources(
    warehouse: Store, exports: Exports, schema: str = "motormart"
) -> None:
    """Publish the warehouse as permanent views in a catalog schema, and as Parquet and CSV at fixed paths.

    Subsequent jobs that modify the warehouse also update the views. Files are written to ``parquet/<view>`` and
    ``csv/<view>`` under the export location.
    """
    warehouse.require([table.name for table in SERVED_TABLES])
    publish_star(
        warehouse.draft(),
        **{VIEW_SCHEMA: schema, _PUBLISHED_TO: warehouse.files.absolute(exports.root)},
    )
    export_warehouse(warehouse, exports)


def roll_back(warehouse: Store, exports: Exports, cutoff: int) -> None:
    """Delete fact rows after the date key ``cutoff``, recompute the latest flags, and re-export.

    Both fact tables are published atomically, so an interruption never leaves only one rolled back. Deleted
    indicator values are recorded in ``deleted_values``, and their ids are never reused.
    """
    draft = warehouse.draft()
    values_df = read_fact(draft, FACT_INDICATOR)
    within_cutoff = f"date_key <= {cutoff:d}"
    (last_id,) = (
        warehouse.spark.range(0, 1, 1, 1).select(get_id_high_watermark(draft)).first()
    )
    draft.write_all(
        {
            FACT_INDICATOR.name: flag_latest_values(values_df.where(within_cutoff)),
            FACT_REGISTRATION.name: flag_latest_counts(
                read_fact(draft, FACT_REGISTRATION).where(within_cutoff)
            ),
        }
    )
    draft.append(
        DELETED_VALUES,
        values_df.where(f"NOT {within_cutoff}").select(
            "value_id", *OBSERVATION_COLUMNS
        ),
    )
    publish_star(draft, **{ID_AT_ROLLBACK: last_id})
    export_warehouse(warehouse, exports)


def repair_flags(warehouse: Store) -> None:
    """Repair the latest flags in the indicator fact table."""
    draft = warehouse.draft()
    draft.write(
        FACT_INDICATOR.name, repair_value_flags(read_fact(draft, FACT_INDICATOR))
    )
    publish_star(draft)


def correct(inputs: Inputs, warehouse: Store, before_rollback: bool = False) -> None:
    """Apply all landed correction files and record the skipped corrections.

    Set ``before_rollback`` if the files predate the last rollback. Any id assigned since then must be a typo
    and is rejected as unknown.
    """
    inputs.require("landed_files")
    draft = warehouse.draft()
    fact_df = read_fact(draft, FACT_INDICATOR)
    corrections_df = materialize(read_corrections(inputs["landed_files"]))
    if before_rollback and ID_AT_ROLLBACK in draft.base.notes:
        unknown_id_reason = F.when(
            F.col("value_id") > draft.base.notes[ID_AT_ROLLBACK], "unknown_id"
        )
        corrections_df = corrections_df.withColumn(
            "reason", F.coalesce("reason", unknown_id_reason)
        )
    deleted_df = draft.read(DELETED_VALUES) if DELETED_VALUES in draft.tables else None
    draft.write_all(
        {
            FACT_INDICATOR.name: apply_corrections(fact_df, corrections_df),
            SKIPPED_CORRECTIONS: find_skipped_corrections(
                fact_df, corrections_df, deleted_df
            ),
        }
    )
    publish_star(draft)
