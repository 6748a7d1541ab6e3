"""Vehicle register audits covering exclusions, duplicates and late-arriving entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.dates import in_calendar, month_key
from motormart.functions.text import ascii_upper, is_full_match, trimmed
from motormart.operators.frames import is_skewed_key, summarize, with_computed_columns
from motormart.periods import LOOKBACK_MONTHS, RunPeriods, to_date_key
from motormart.register.counts import (
    IN_REPORTED_MARKET,
    REPORTING_DAY,
    IS_ACTIVE,
    SUM_REGISTRATIONS,
    UNKNOWN_FUEL_LABEL,
    Register,
    get_code_lookup,
    get_counted_entries,
)
from motormart.register.reports import ALL_LABEL
from motormart.schemas import COUNT_KEY

# 2^14 HyperLogLog registers give the distinct count a standard error of about 0.8%.
_SKETCH_BITS = 14
_DELAY_PERCENTILES = (50, 90, 99)


def build_exclusion_funnel(register: Register, periods: RunPeriods) -> DataFrame:
    """Count entries by branch, load month and outcome, assigning each entry to the first matching rule.

    Entries are pre-aggregated by approval code before the join, so a skewed code contributes only a few rows.
    """
    entries_df = register.with_overrides().join(
        get_code_lookup(register.code_lists, "market"), "market_code", "left"
    )
    classified_df = entries_df.selectExpr(
        "branch",
        "year(loaded_at) * 100 + month(loaded_at) AS load_month",
        f"""CASE WHEN is_new IS DISTINCT FROM 1 THEN 'not_new'
                 WHEN plate IS NULL THEN 'no_plate'
                 WHEN {IS_ACTIVE} IS NOT TRUE THEN 'cancelled'
                 WHEN ({periods.closed(REPORTING_DAY)}) IS NOT TRUE THEN 'outside_window'
                 WHEN branch = 'heavy' AND ({IN_REPORTED_MARKET} AND market_listed) IS NOT TRUE THEN 'other_market'
                 WHEN restored THEN 'restored'
                 ELSE 'counted' END AS outcome""",
        "outcome IN ('restored', 'counted') AS needs_approval",
        "IF(needs_approval, approval_code, NULL) AS approval_code",
    )
    approvals_df = register.approvals.selectExpr(
        "approval_code", "true AS approved"
    ).distinct()
    return summarize(
        summarize(classified_df, classified_df.columns, "count(*) AS row_count").join(
            approvals_df, "approval_code", "left"
        ),
        [
            "branch",
            "load_month",
            F.expr(
                "IF(needs_approval AND approved IS NULL, 'no_approval', outcome) AS outcome"
            ),
        ],
        "sum(row_count) AS row_count",
    )


def find_duplicate_plates(entries_df: DataFrame) -> DataFrame:
    """Find plates shared by multiple non-cancelled new-vehicle entries, ignoring padding and ASCII case.

    Entries are shuffled once and sorted so that identical approval codes for a plate are adjacent. A placeholder plate
    may cover a large share of the register; such skewed keys are salted by registration ID and need a distinct count.
    """
    is_normalized = is_full_match("plate", "[0-9A-Z]*+")
    normalized_plate = F.when(is_normalized, F.col("plate")).otherwise(
        ascii_upper(trimmed("plate"))
    )
    plates_df = (
        with_computed_columns(
            entries_df.where("is_new = 1 AND is_cancelled = 0"), clean=normalized_plate
        )
        .where("clean != ''")
        .selectExpr(
            "registration_id",
            "branch = 'light' AS light",
            "registered_on",
            "clean AS plate",
            "approval_code",
        )
    )
    is_skewed = is_skewed_key(plates_df, "plate")
    window_spec = "PARTITION BY plate, salt ORDER BY approval_code NULLS FIRST"
    windowed_df = plates_df.withColumn(
        "salt", F.when(is_skewed, F.col("registration_id")).otherwise(0)
    ).selectExpr(
        "*",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS holders",
        f"approval_code IS DISTINCT FROM lag(approval_code) OVER ({window_spec}) AS other_approval",
    )
    return summarize(
        windowed_df.withColumn("spread", is_skewed).where("spread OR holders > 1"),
        ["plate"],
        "count_if(light) AS light_rows",
        "count_if(NOT light) AS heavy_rows",
        "count_if(other_approval AND NOT spread) + count(DISTINCT approval_code) FILTER (WHERE spread) AS approvals",
        "min(registered_on) AS first_registered_on",
        "max(registered_on) AS last_registered_on",
    ).where("light_rows + heavy_rows > 1")


def find_count_drift(
    recomputed_df: DataFrame, stored_df: DataFrame, periods: RunPeriods
) -> DataFrame:
    """Find keys in closed months where the recomputed and stored counts differ, or either is missing."""
    in_closed_months = f"date_key BETWEEN {to_date_key(periods.start)} AND {to_date_key(periods.last_closed_day)}"
    return (
        recomputed_df.where(in_closed_months)
        .selectExpr(*COUNT_KEY, "registrations AS fresh_count")
        .join(
            stored_df.where(in_closed_months).selectExpr(
                *COUNT_KEY, "registrations AS stored_count"
            ),
            list(COUNT_KEY),
            "full",
        )
        .where("fresh_count IS DISTINCT FROM stored_count")
        .selectExpr(
            "*", "coalesce(fresh_count, 0) - coalesce(stored_count, 0) AS difference"
        )
    )


def compute_vintages(
    register: Register, periods: RunPeriods, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute cumulative registrations for each registration month, by load delay in months."""
    delay_months_expr = "(year(loaded_at) - year(registered_on)) * 12 + month(loaded_at) - month(registered_on)"
    group_exprs = [
        "year(registered_on) * 100 + month(registered_on) AS month_key",
        f"greatest(0, {delay_months_expr}) AS months_late",
    ]
    increments_df = summarize(
        get_counted_entries(register, periods, group_exprs),
        ["month_key", "months_late"],
        "sum(registrations) AS added",
    )
    running_total_expr = "sum(added) OVER (PARTITION BY month_key ORDER BY months_late)"
    return increments_df.selectExpr(
        "*",
        f"{running_total_expr} AS known_so_far",
        f"{running_total_expr} / sum(added) OVER (PARTITION BY month_key) AS share_of_final",
        f"months_late > {lookback_months} AS beyond_lookback",
    )


def compute_fuel_basis_shift(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute how each year's registrations shift between fuel categories when classified by powertrain, not fuel."""
    labelled_df = (
        get_counted_entries(
            register, periods, ["year(registered_on) AS registration_year"]
        )
        .join(
            get_code_lookup(register.code_lists, "fuel", "burnt"), "burnt_code", "left"
        )
        .join(
            get_code_lookup(register.code_lists, "fuel", "drive"), "drive_code", "left"
        )
        .selectExpr(
            "registration_year",
            f"coalesce(burnt_label, '{UNKNOWN_FUEL_LABEL}') AS old_fuel",
            f"coalesce(drive_label, '{UNKNOWN_FUEL_LABEL}') AS new_fuel",
            "registrations",
        )
    )
    return summarize(
        labelled_df, ["registration_year", "old_fuel", "new_fuel"], SUM_REGISTRATIONS
    ).selectExpr(
        "*",
        "registrations / sum(registrations) OVER (PARTITION BY registration_year, old_fuel) AS share_of_old",
    )


def estimate_distinct_plates(entries_df: DataFrame) -> DataFrame:
    """Count new-vehicle entries and estimate their distinct plates per month, per year and overall.

    Monthly HyperLogLog sketches are built in one pass and merged for the longer periods. Plates are hashed
    first because the sketch would ignore an empty string.
    """
    plates_df = entries_df.where("is_new = 1 AND plate IS NOT NULL").where(
        in_calendar("registered_on")
    )
    monthly_df = summarize(
        plates_df,
        [F.expr("trunc(registered_on, 'month') AS month")],
        "count(*) AS row_count",
        f"hll_sketch_agg(xxhash64(plate), {_SKETCH_BITS}) AS plates",
    )
    return summarize(
        monthly_df.selectExpr(
            "*",
            f"explode(array(left(STRING(month), 7), STRING(year(month)), '{ALL_LABEL}')) AS period_label",
        ),
        ["period_label"],
        "sum(row_count) AS row_count",
        "least(hll_sketch_estimate(hll_union_agg(plates)), sum(row_count)) AS distinct_plates",
    )


def compute_load_delays(entries_df: DataFrame, periods: RunPeriods) -> DataFrame:
    """Compute percentiles of the registration-to-load delay in days, per branch and closed month.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    histogram_df = summarize(
        entries_df.where(periods.closed("registered_on")),
        [
            "branch",
            month_key("registered_on").alias("month_key"),
            F.expr("datediff(loaded_at, registered_on) AS delay"),
        ],
        "count(*) AS entries",
    )
    partition_clause = "PARTITION BY branch, month_key"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(entries) OVER ({partition_clause} ORDER BY delay) AS so_far",
        f"sum(entries) OVER ({partition_clause}) AS total",
    )
    return summarize(
        cumulative_df,
        ["branch", "month_key"],
        "sum(entries) AS row_count",
        "max(delay) AS max_delay",
        *(
            f"min(delay) FILTER (WHERE so_far * 100 >= total * {percentile}) AS p{percentile}"
            for percentile in _DELAY_PERCENTILES
        ),
    )
