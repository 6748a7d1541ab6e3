"""Onboard new commodities into an existing warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.feeds.commodities import normalize_prices
from motormart.operators.frames import conform_to_schema, union_by_name
from motormart.operators.merge import find_new_rows
from motormart.operators.numbering import number_rows
from motormart.plans.bootstrap import (
    add_members,
    get_id_high_watermark,
    read_fact,
    create_warehouse_draft,
)
from motormart.schemas import DIM_INDICATOR, FACT_INDICATOR, INPUT_TABLES
from motormart.sources.inputs import Inputs
from motormart.storage.scratch import materialize
from motormart.storage.store import Draft, Store
from motormart.warehouse.facts import upsert_values
from motormart.warehouse.views import publish_star

# Feed configuration for indicators added by onboarding rather than through the ``indicators`` input.
ONBOARDED = "onboarded_indicators"
REJECTED_HISTORY = "rejected_history"
_MEMBER_KEY = ("area", "indicator_no")


class Seed(NamedTuple):
    """A commodity to track in every area, defined by its indicator number, price panel code and name."""

    indicator_no: int
    series_key: str
    indicator_name: str


def onboard(inputs: Inputs, warehouse: Store, seeds: Sequence[Seed]) -> None:
    """Add commodities to each area missing their indicator number, assign new ids and backfill their price history.

    Dimension members and values are published atomically, and later refreshes keep them current. Idempotent.
    """
    if not seeds or len({seed.indicator_no for seed in seeds}) < len(seeds):
        raise ValueError("expected some seeds, each with its own indicator_no")
    inputs.require("indicators", "commodity_prices")
    draft = create_warehouse_draft(warehouse)
    add_members(
        draft, DIM_INDICATOR, conform_to_schema(inputs["indicators"], DIM_INDICATOR)
    )
    fact_df = read_fact(draft, FACT_INDICATOR)
    last_id = get_id_high_watermark(draft)
    new_members_df = materialize(
        _build_new_members(draft.read(DIM_INDICATOR.name), fact_df, seeds)
    )

    prices_df = inputs["commodity_prices"].where(
        F.col("commodity").isin([seed.series_key for seed in seeds])
    )
    history = normalize_prices(prices_df, new_members_df)
    draft.write(
        FACT_INDICATOR.name,
        upsert_values(fact_df, history.observations, last_id=last_id),
    )
    draft.append(DIM_INDICATOR.name, conform_to_schema(new_members_df, DIM_INDICATOR))
    draft.append(ONBOARDED, new_members_df)
    draft.append(REJECTED_HISTORY, history.rejects.where("indicator_id IS NOT NULL"))
    publish_star(draft)


def with_onboarded_indicators(inputs: Inputs, draft: Draft) -> Inputs:
    """Return the inputs with onboarded indicators added to ``indicators``, skipping ids already present."""
    if ONBOARDED not in draft.tables:
        return inputs
    missing_df = find_new_rows(
        draft.read(ONBOARDED), inputs["indicators"], DIM_INDICATOR.key
    )
    return inputs.replacing(
        indicators=union_by_name([inputs["indicators"], missing_df])
    )


def _build_new_members(
    members_df: DataFrame, fact_df: DataFrame, seeds: Sequence[Seed]
) -> DataFrame:
    seed_structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in seed._asdict().items()))
        for seed in seeds
    )
    candidates_df = (
        members_df.select("area")
        .distinct()
        .select("area", F.inline(F.array(*seed_structs)))
    )
    used_ids_df = union_by_name(
        df.select("indicator_id") for df in (members_df, fact_df)
    )
    last_id = used_ids_df.selectExpr("coalesce(max(indicator_id), 0)").scalar()
    numbered_df = number_rows(
        find_new_rows(candidates_df, members_df, _MEMBER_KEY), _MEMBER_KEY, "row_no"
    )
    new_members_df = numbered_df.withColumns(
        {"indicator_id": last_id + F.col("row_no"), "feed": F.lit("commodity")}
    )
    null_cols = {
        name: F.lit(None)
        for name in INPUT_TABLES["indicators"].columns
        if name not in new_members_df.columns
    }
    return conform_to_schema(
        new_members_df.withColumns(null_cols), INPUT_TABLES["indicators"]
    )
