"""Build the five dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    quarter_label,
)
from motormart.operators.frames import conform_to_schema, summarize
from motormart.schemas import (
    DIM_DATE,
    DIM_FUEL,
    DIM_INDICATOR,
    DIM_MARKET,
    DIM_VEHICLE_TYPE,
)

CATEGORY_DIMENSIONS = {
    "market": DIM_MARKET,
    "fuel": DIM_FUEL,
    "vehicle_type": DIM_VEHICLE_TYPE,
}


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension, which covers a fixed 18,262 days regardless of data volume."""
    days = spark.range(0, (CALENDAR_END - CALENDAR_START).days + 1, 1, 1)
    return days.selectExpr(
        f"date_add(DATE '{CALENDAR_START}', INT(id)) AS full_date"
    ).select(
        date_key("full_date").alias("date_key"),
        *(
            F.expr(f"{date_part}(full_date) AS {date_part}")
            for date_part in ("year", "month", "day")
        ),
        quarter_label("full_date").alias("quarter"),
        "full_date",
    )


def build_category_dimension(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Build a dimension from a code list: one row per category number, with its minimum code and that code's label."""
    numbered_codes = code_lists.where(
        f"list_name = '{list_name}' AND dim_no IS NOT NULL"
    )
    members = summarize(
        numbered_codes, ["dim_no"], "min(code)", "min_by(code_label, code)"
    )
    return members.toDF(*CATEGORY_DIMENSIONS[list_name].columns)


def build_dimensions(
    indicators: DataFrame, code_lists: DataFrame
) -> dict[str, DataFrame]:
    """Build all dimensions from the indicator settings and code lists, keyed by table name."""
    return {
        DIM_DATE.name: build_date_dimension(indicators.sparkSession),
        DIM_INDICATOR.name: conform_to_schema(indicators, DIM_INDICATOR),
        **{
            table.name: build_category_dimension(code_lists, list_name)
            for list_name, table in CATEGORY_DIMENSIONS.items()
        },
    }
