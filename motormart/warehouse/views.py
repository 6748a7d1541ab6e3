"""Dashboard views: seven serving views and the denormalized star view."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.schemas import (
    DIM_DATE,
    DIM_INDICATOR,
    DIMENSIONS,
    FACT_INDICATOR,
    FACTS,
    OBSERVATION_COLUMNS,
    Table,
)
from motormart.storage.parallel import run_in_parallel
from motormart.storage.store import Draft, Store

STAR_VIEW = "star_view"
SERVED_TABLES = (*FACTS, *DIMENSIONS)
# Key in a release's ``notes`` metadata that names the catalog schema for the permanent views.
VIEW_SCHEMA = "view_schema"

_STAR_COLUMNS = (
    *OBSERVATION_COLUMNS,
    *("year", "month", "day", "quarter", "full_date"),
    *("area", "source_name", "source_desc", "indicator_name", "unit", "is_percent"),
    "is_latest",
)


def read_star_tables(warehouse: Store) -> dict[str, DataFrame]:
    """Read the two fact tables and five dimensions from the same release."""
    return warehouse.read_all([table.name for table in SERVED_TABLES])


def build_serving_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select each table's declared columns, dropping internal load columns, and cast ``obs_value`` to 32-bit float."""
    views = {
        table.name: tables[table.name].selectExpr(*table.columns)
        for table in SERVED_TABLES
    }
    views[FACT_INDICATOR.name] = views[FACT_INDICATOR.name].withColumn(
        "obs_value", F.expr("FLOAT(obs_value)")
    )
    return views


def star_view(
    fact_df: DataFrame, dates_df: DataFrame, indicators_df: DataFrame
) -> DataFrame:
    """Join the indicator fact table to the date and indicator dimensions.

    The date dimension has a fixed size and is broadcast. The indicator dimension grows, so Spark chooses its
    join strategy.
    """
    return (
        fact_df.join(F.broadcast(dates_df), "date_key")
        .join(indicators_df, "indicator_id")
        .selectExpr(*_STAR_COLUMNS)
    )


def register_temp_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the serving views (under their table names) and ``star_view`` as temp views; return the serving views."""
    views = build_serving_views(tables)
    star_df = star_view(
        tables[FACT_INDICATOR.name], tables[DIM_DATE.name], tables[DIM_INDICATOR.name]
    )
    for name, view in {**views, STAR_VIEW: star_df}.items():
        view.createOrReplaceTempView(name)
    return views


def publish_star(draft: Draft, **notes: object) -> None:
    """Publish a warehouse draft and update the permanent views."""
    draft.publish(**notes)
    update_permanent_views(draft.store)


def update_permanent_views(warehouse: Store) -> None:
    """Point the catalog's permanent views at the current release, if a view schema is configured."""
    schema = warehouse.current().notes.get(VIEW_SCHEMA)
    if not schema:
        return
    fact_sql, dates_sql, indicators_sql = (
        _build_table_query(warehouse, table)
        for table in (FACT_INDICATOR, DIM_DATE, DIM_INDICATOR)
    )
    queries = {
        table.name: _build_table_query(warehouse, table, obs_value="float")
        for table in SERVED_TABLES
    }
    queries[STAR_VIEW] = (
        f"SELECT /*+ BROADCAST(days) */ {', '.join(_STAR_COLUMNS)} FROM ({fact_sql}) "
        f"JOIN ({dates_sql}) days USING (date_key) JOIN ({indicators_sql}) USING (indicator_id)"
    )
    quoted_schema = ".".join(map(_quote_identifier, schema.split(".")))
    location = warehouse.files.absolute(f"{warehouse.root}/_catalog")
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} LOCATION {location!r}"
    )
    statements = (
        f"CREATE OR REPLACE VIEW {quoted_schema}.{view} AS {query}"
        for view, query in queries.items()
    )
    run_in_parallel(
        warehouse.spark,
        (partial(warehouse.spark.sql, statement) for statement in statements),
    )


def _build_table_query(warehouse: Store, table: Table, **type_overrides: str) -> str:
    """Build a standalone Spark SQL query over a table's current Parquet files."""
    folders = list(warehouse.current().tables[table.name].folders.values())
    select_list = ", ".join(
        f"CAST({name if folders else 'NULL'} AS {type_overrides.get(name, data_type)}) AS {name}"
        for name, data_type in table.columns.items()
    )
    paths = [folder for folder in folders if ":/" in folder]
    if relative_paths := [folder for folder in folders if ":/" not in folder]:
        paths.append(
            f"{warehouse.files.absolute(warehouse.root)}/{{{','.join(relative_paths)}}}"
        )
    scans = (
        f"SELECT {select_list} FROM parquet.{_quote_identifier(path)}" for path in paths
    )
    return " UNION ALL ".join(scans) or f"SELECT {select_list} WHERE false"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
