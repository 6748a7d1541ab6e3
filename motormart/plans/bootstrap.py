"""Initialize the star schema. Each step adds what is missing and leaves existing data unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.operators.merge import find_new_rows
from motormart.schemas import (
    DIMENSIONS,
    FACT_INDICATOR,
    FACT_REGISTRATION,
    FACTS,
    Table,
)
from motormart.sources.inputs import Inputs
from motormart.storage.parallel import run_in_parallel
from motormart.storage.store import Draft, Store
from motormart.warehouse.dimensions import build_dimensions
from motormart.warehouse.facts import SOURCE_LINE_COLUMN, get_max_value_id
from motormart.warehouse.views import (
    register_temp_views,
    publish_star,
    read_star_tables,
)

# Metadata keys for the value id high watermark, as of the last rollback and the last streaming batch.
ID_AT_ROLLBACK = "last_value_id_at_rollback"
ID_AFTER_BATCH = "last_value_id"
_FACT_INPUTS = {
    FACT_INDICATOR.name: "stored_values",
    FACT_REGISTRATION.name: "stored_counts",
}


def bootstrap(inputs: Inputs, warehouse: Store) -> None:
    """Create the two fact tables and five dimensions if absent, add missing members, and register the views."""
    inputs.require("indicators", "code_lists")
    draft = create_warehouse_draft(warehouse)
    seed_dimensions(inputs, draft)
    publish_star(draft)
    register_temp_views(read_star_tables(warehouse))


def adopt_facts(
    inputs: Inputs, warehouse: Store, facts: tuple[Table, ...] = FACTS
) -> None:
    """Initialize the warehouse from legacy fact tables in the inputs, linking their files without copying.

    Fact tables that are already linked or loaded are skipped.
    """
    inputs.require(*(_FACT_INPUTS[fact.name] for fact in facts))
    draft = create_warehouse_draft(warehouse)
    for fact in facts:
        input_name = _FACT_INPUTS[fact.name]
        if draft.tables[fact.name].folders:
            continue
        if input_name in inputs.given:
            draft.write(fact.name, inputs[input_name])
        else:
            draft.link(fact.name, fact.ddl, inputs.location(input_name))
    publish_star(draft)


def create_warehouse_draft(warehouse: Store) -> Draft:
    """Create a warehouse draft, initializing any missing fact table as empty."""
    draft = warehouse.draft()
    for fact in FACTS:
        if fact.name not in draft.tables:
            draft.link(fact.name, fact.ddl)
    return draft


def read_fact(draft: Draft, fact: Table) -> DataFrame:
    """Read a fact table's declared columns and source line, if present, dropping the last load's audit columns."""
    df = draft.read(fact.name)
    return df.selectExpr(*fact.columns, *{SOURCE_LINE_COLUMN}.intersection(df.columns))


def get_id_high_watermark(draft: Draft) -> Column:
    """Return the highest value id ever assigned in the warehouse, including ids of deleted rows."""
    recorded_id = draft.note(FACT_INDICATOR.name, ID_AFTER_BATCH)
    max_id = (
        get_max_value_id(draft.read(FACT_INDICATOR.name))
        if recorded_id is None
        else F.lit(recorded_id)
    )
    return F.greatest(
        max_id, F.lit(draft.base.notes.get(ID_AT_ROLLBACK)).cast("bigint")
    )


def add_members(draft: Draft, dimension: Table, members: DataFrame) -> None:
    """Append the members whose key is not already in the dimension."""
    if dimension.name in draft.tables:
        members = find_new_rows(members, draft.read(dimension.name), dimension.key)
    draft.append(dimension.name, members)


def seed_dimensions(inputs: Inputs, draft: Draft) -> None:
    """Insert missing members into each dimension."""
    members = build_dimensions(inputs["indicators"], inputs["code_lists"])
    run_in_parallel(
        inputs.spark,
        (
            partial(add_members, draft, table, members[table.name])
            for table in DIMENSIONS
        ),
    )
