"""Check each query against its reference SQL, where one exists, on both clean and dirty input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motormart.queries import (
    analytics,
    analytics_sql,
    register,
    register_sql,
    series,
    series_sql,
    sheets,
    sheets_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparing import assert_matches_sql, sort_rows, run_sql, to_tuples

EXACT_MATCH_SQL = {
    register.registration_counts: register_sql.LABELLED_COUNTS_SQL,
    register.encode_registration_counts: register_sql.DAILY_COUNTS_SQL,
    register.flag_latest_registrations: register_sql.FLAGGED_COUNTS_SQL,
    register.monthly_car_totals: register_sql.CAR_TOTALS_SQL,
    register.registration_trends: register_sql.MARKET_TRENDS_SQL,
    register.fuel_mix_shares: register_sql.FUEL_MIX_SQL,
    register.registration_rollup: register_sql.ROLLUP_SQL,
    register.top_approvals: register_sql.BEST_SELLERS_SQL,
    register.registration_exclusion_funnel: register_sql.EXCLUSION_FUNNEL_SQL,
    register.repeated_plates: register_sql.DUPLICATE_PLATES_SQL,
    register.registration_count_drift: register_sql.COUNT_DRIFT_SQL,
    register.registration_vintages: register_sql.VINTAGES_SQL,
    register.fuel_basis_shift: register_sql.FUEL_BASIS_SHIFT_SQL,
    register.approx_load_delay_quantiles: register_sql.LOAD_DELAYS_SQL,
    streams.stream_registration_counts: register_sql.DAILY_COUNTS_SQL,
    series.slice_series_by_key: series_sql.SERIES_SLICES_SQL,
    series.normalize_macro_series: series_sql.MACRO_OBSERVATIONS_SQL,
    series.normalize_rate_series: series_sql.RATE_OBSERVATIONS_SQL,
    series.normalize_commodity_prices: series_sql.COMMODITY_OBSERVATIONS_SQL,
    series.scan_commodity_panel: series_sql.PANEL_SLICE_SQL,
    series.commodity_availability: series_sql.COMMODITY_AVAILABILITY_SQL,
    series.period_date_keys: series_sql.PERIOD_DESCRIPTIONS_SQL,
    series.series_rejects: series_sql.UNLOADABLE_LINES_SQL,
    series.ambiguous_series_periods: series_sql.AMBIGUOUS_PERIODS_SQL,
    series.series_revision_history: series_sql.REVISION_HISTORY_SQL,
    sheets.newest_file_per_feed: sheets_sql.LATEST_FILES_SQL,
    sheets.scan_report_for_period: sheets_sql.DUE_REPORT_SQL,
    sheets.select_monthly_reports: sheets_sql.SELECTED_REPORTS_SQL,
    sheets.check_report_layout: sheets_sql.REPORT_LAYOUT_SQL,
    sheets.normalize_freight_index: sheets_sql.FREIGHT_OBSERVATIONS_SQL,
    sheets.normalize_price_deltas: sheets_sql.PRICE_OBSERVATIONS_SQL,
    sheets.normalize_rolling_report: sheets_sql.ROLLING_OBSERVATIONS_SQL,
    sheets.normalize_ytd_report: sheets_sql.YEAR_TO_DATE_OBSERVATIONS_SQL,
    sheets.normalize_quarterly_crosstab: sheets_sql.QUARTERLY_OBSERVATIONS_SQL,
    sheets.normalize_monthly_crosstab: sheets_sql.JOBLESS_OBSERVATIONS_SQL,
    sheets.normalize_monthly_column: sheets_sql.CONFIDENCE_OBSERVATIONS_SQL,
    sheets.normalize_yearly_crosstab: sheets_sql.YEARLY_OBSERVATIONS_SQL,
    sheets.normalize_multi_series_crosstab: sheets_sql.ENERGY_OBSERVATIONS_SQL,
    sheets.reconcile_crosstab_with_series: sheets_sql.CROSSTAB_COMPARISON_SQL,
    warehouse.bootstrap_warehouse: warehouse_sql.DIMENSION_MEMBERS_SQL,
    warehouse.union_feeds: warehouse_sql.MONTHLY_BATCH_SQL,
    warehouse.preview_refresh: warehouse_sql.PENDING_CHANGES_SQL,
    warehouse.rollback_to_cutoff: warehouse_sql.ROLLED_BACK_FACTS_SQL,
    warehouse.insert_absent_observations: warehouse_sql.EXTENDED_VALUES_SQL,
    warehouse.flag_latest_per_series: warehouse_sql.REFLAGGED_VALUES_SQL,
    warehouse.upsert_registration_fact: warehouse_sql.UPSERTED_COUNTS_SQL,
    warehouse.incremental_registration_refresh: warehouse_sql.INCREMENTAL_COUNTS_SQL,
    warehouse.check_unique_keys: warehouse_sql.KEY_VIOLATIONS_SQL,
    warehouse.check_foreign_keys: warehouse_sql.FOREIGN_KEY_VIOLATIONS_SQL,
    warehouse.star_view: warehouse_sql.STAR_VIEW_SQL,
    warehouse.export_csv_latin1: warehouse_sql.EXPORTED_INDICATORS_SQL,
    analytics.latest_indicator_cards: analytics_sql.LATEST_CARDS_SQL,
    analytics.monthly_indicator_panel: analytics_sql.MONTHLY_PANEL_SQL,
    analytics.monthly_average_rate: analytics_sql.AVERAGE_RATES_SQL,
    analytics.series_gaps: analytics_sql.MISSING_MONTHS_SQL,
    analytics.feed_freshness: analytics_sql.FRESHNESS_SQL,
    analytics.indicator_outliers: analytics_sql.OUTLIERS_SQL,
    analytics.reconcile_report_effects: analytics_sql.UNBALANCED_EFFECTS_SQL,
    analytics.cost_price_lag_correlation: analytics_sql.LAGGED_COST_CORRELATION_SQL,
    analytics.car_demand_correlation: analytics_sql.DEMAND_CORRELATION_SQL,
    analytics.fit_energy_pass_through: analytics_sql.PASS_THROUGH_SQL,
    analytics.smooth_freight_index: analytics_sql.SMOOTHED_FREIGHT_SQL,
    warehouse.publish_dashboard_sources: warehouse_sql.PUBLISHED_SOURCES_SQL,
    streams.stream_latest_commodity_prices: streams_sql.PRICE_BOARD_SQL,
    streams.stream_delivery_monitor: streams_sql.DELIVERY_MONITOR_SQL,
}
MATCH_IGNORING_NEW_IDS_SQL = {
    warehouse.monthly_refresh: warehouse_sql.REFRESHED_FACTS_SQL,
    warehouse.crosstab_refresh: warehouse_sql.CROSSTAB_REFRESHED_FACTS_SQL,
    warehouse.upsert_indicator_fact: warehouse_sql.UPSERTED_VALUES_SQL,
    warehouse.backfill_report_history: warehouse_sql.BACKFILLED_VALUES_SQL,
    streams.stream_indicator_refresh: streams_sql.MERGED_VALUES_SQL,
}

# Running a query on both datasets back to back lets Spark reuse its generated code.
parametrize_clean_and_dirty_tables = pytest.mark.parametrize(
    "any_tables", ["medium_tables", "damaged_tables"], indirect=True
)


@parametrize_clean_and_dirty_tables
@pytest.mark.parametrize("query", EXACT_MATCH_SQL)
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), any_tables, EXACT_MATCH_SQL[query])


@parametrize_clean_and_dirty_tables
@pytest.mark.parametrize("query", MATCH_IGNORING_NEW_IDS_SQL)
def test_load_matches_reference_sql_and_assigns_unique_new_ids(
    spark, any_tables, query
):
    fact_df = query(spark, any_tables).drop("report_month_key")
    ((max_stored_id,),) = to_tuples(
        run_sql(any_tables, "SELECT max(value_id) FROM stored_values")
    )

    masked_df = fact_df.withColumn(
        "value_id", F.expr(f"IF(value_id <= {max_stored_id}, value_id, NULL)")
    )
    assert_matches_sql(masked_df, any_tables, MATCH_IGNORING_NEW_IDS_SQL[query])
    row_count, distinct_id_count, max_id = fact_df.selectExpr(
        "count(indicator_id)", "count(DISTINCT value_id)", "max(value_id)"
    ).first()
    assert row_count == distinct_id_count
    assert max_id > max_stored_id


def test_text_export_round_trips_to_float_values(spark, any_tables):
    exported_df = warehouse.export_text_parquet(spark, any_tables)
    assert {dtype for _, dtype in exported_df.dtypes} == {"string"}
    parsed_df = exported_df.withColumn("obs_value", F.expr("FLOAT(obs_value)"))
    assert_matches_sql(parsed_df, any_tables, warehouse_sql.EXPORTED_VALUES_SQL)


def test_distinct_plates_are_estimated_within_five_percent(spark, any_tables):
    estimated = sort_rows(register.approx_distinct_plates(spark, any_tables))
    exact = sort_rows(
        to_tuples(run_sql(any_tables, register_sql.EXACT_DISTINCT_PLATES_SQL))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )
