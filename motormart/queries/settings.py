"""Default run settings and output store helpers for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motormart.feeds.screening import NormalizedFeed
from motormart.periods import RunPeriods
from motormart.plans.bootstrap import adopt_facts
from motormart.plans.onboarding import Seed
from motormart.schemas import FACTS, OBSERVATION_COLUMNS, REJECTED_OBSERVATIONS, Table
from motormart.sources.inputs import Inputs
from motormart.storage.scratch import new_scratch_folder
from motormart.storage.store import Store
from motormart.warehouse.exports import Exports

RUN_DAY = 15
RUN_PERIODS = RunPeriods(run_date=date(2025, 10, RUN_DAY))
LAST_RUN_DATE = date(2025, 9, RUN_DAY)
ROLLBACK_CUTOFF = 20250731
# Gold, zinc, rubber and nickel.
ADDITIONAL_COMMODITIES = (
    Seed(24, "CORO", "Oro"),
    Seed(40, "CZINCO", "QuotaZinco"),
    Seed(41, "CGOMMA", "QuotaGomma"),
    Seed(42, "CNICHEL", "QuotaNichel"),
)


def create_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store on the session's shared storage."""
    return Store(spark, new_scratch_folder(spark, purpose))


def create_exports(spark: SparkSession) -> Exports:
    """Create an empty export location on the session's shared storage."""
    return Exports(spark, new_scratch_folder(spark, "exports"))


def create_warehouse(inputs: Inputs, *fact_tables: Table) -> Store:
    """Create a warehouse seeded from the inputs with the given fact tables (all by default)."""
    warehouse = create_store(inputs.spark, "warehouse")
    adopt_facts(inputs, warehouse, fact_tables or FACTS)
    return warehouse


def quarantine_rejects(feed: NormalizedFeed) -> DataFrame:
    """Publish a feed's rejects to a quarantine store and return its observations."""
    create_store(feed.rejects.sparkSession, "quarantine").publish(
        {REJECTED_OBSERVATIONS: feed.rejects}
    )
    return feed.observations.select(*OBSERVATION_COLUMNS)
