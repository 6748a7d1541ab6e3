"""Long-format statistical series: macro indicators selected by key pattern, and central-bank rates.

The indicator table grows with the number of areas, so no join here forces a broadcast. Spark broadcasts it while
it is small, and otherwise splits the skewed partitions of an area that is fetched far more often than the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.feeds.screening import NormalizedFeed, to_rejects, parse_and_validate
from motormart.functions.dates import (
    date_key,
    month_name,
    period_grain,
    period_start,
    quarter_label,
    quarter_last_month,
)
from motormart.functions.text import matches_key_pattern, trimmed
from motormart.operators.frames import (
    conform_to_schema,
    is_skewed_key,
    prefilter_for_join,
    summarize,
    with_computed_columns,
)
from motormart.operators.numbering import number_rows
from motormart.schemas import INPUT_TABLES, NO_VEHICLE
from motormart.sources.csv_files import read_csv_files
from motormart.storage.scratch import materialize

SERIES_FEEDS = ("macro", "rate")
# Column names that publishers use for the area dimension.
AREA_COLUMNS = ("AREA", "REF_AREA", "ITTER107")

_RAW_COLUMNS = ("series_key", "title", "time_period", "obs_value")
_REJECT_DETAIL_COLUMNS = ("line_id", "dataflow", *_RAW_COLUMNS)


def parse_series_files(
    landed_files: DataFrame, area_columns: Sequence[str] = AREA_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Parse landed SDMX-CSV files and return the series lines and the rejected files and records.

    Lines are numbered by file and record, and take their area and dataflow from the file's area and subject. The
    series key is the dot-joined fields between DATAFLOW and TIME_PERIOD, excluding ``area_columns`` in any position.
    """
    columns = {
        "DATAFLOW": "stated_flow",
        "TIME_PERIOD": "time_period",
        "OBS_VALUE": "obs_value",
    }
    dimensions = f"""filter(sequence(1, size(header)), place -> (place - places[0]) * (place - places[1]) < 0
        AND NOT array_contains(CAST(array({", ".join(map(repr, area_columns))}) AS array<string>),
                               get(header, place - 1))) AS dimensions"""
    records = materialize(
        read_csv_files(
            landed_files, "series_csv", columns, required=True, per_file=[dimensions]
        ).selectExpr(
            *("file_id", "file_name", "record_no", "area", "time_period", "obs_value"),
            "subject AS dataflow",
            "modified_at AS fetched_at",
            "array_join(transform(dimensions, place -> get(fields, place - 1)), '.') AS series_key",
            "problem AS reason",
        )
    )
    numbered = number_rows(
        records.where("reason IS NULL").drop("file_name"),
        ["file_id", "record_no"],
        "line_id",
    )
    lines = numbered.selectExpr("*", "NULL AS title", "NULL AS obs_status")
    unmapped_records = records.selectExpr("*", "BIGINT(NULL) AS indicator_id")
    rejects = to_rejects(
        unmapped_records, "'series_csv'", ["file_id", "file_name", "record_no"]
    )
    return conform_to_schema(lines, INPUT_TABLES["series_observations"]), rejects


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the period and value of each series line; see ``parse_and_validate``."""
    return parse_and_validate(lines, period_start("time_period"), "obs_value")


def match_requests(
    lines: DataFrame, indicators: DataFrame, feeds: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join lines to every matching request in ``feeds``, adding ``indicator_id`` and ``indicator_no``.

    A request specifies an area, a dataflow and a series key pattern whose empty segments are wildcards.
    """
    requests = indicators.where(F.col("feed").isin(*feeds)).selectExpr(
        "indicator_id",
        "indicator_no",
        "area AS wanted_area",
        "dataflow AS wanted_flow",
        "series_key AS pattern",
    )
    join_condition = F.expr(
        "area = wanted_area AND dataflow = wanted_flow"
    ) & matches_key_pattern("series_key", "pattern")
    return lines.join(requests, join_condition, how).drop(
        "wanted_area", "wanted_flow", "pattern"
    )


def slice_series(lines: DataFrame, indicators: DataFrame, start: date) -> DataFrame:
    """Return the distinct raw lines matching each macro or rate request, for periods from ``start`` onward."""
    recent = with_computed_columns(lines, first_day=period_start("time_period")).where(
        f"first_day >= DATE '{start}'"
    )
    matched = match_requests(recent, indicators, SERIES_FEEDS)
    return matched.select(
        "indicator_id", "line_id", "indicator_no", *_RAW_COLUMNS
    ).distinct()


def deduplicate_lines(
    lines: DataFrame, key_columns: Sequence[str], first_wins: bool = False
) -> DataFrame:
    """Keep the ``line_id`` and ``number`` (even if null) of the last line per key, or the first if ``first_wins``."""
    agg_name = "min" if first_wins else "max"
    return summarize(
        lines,
        key_columns,
        f"{agg_name}(line_id) AS line_id",
        f"{agg_name}_by(number, line_id) AS number",
    )


def to_observations(deduplicated: DataFrame) -> DataFrame:
    """Convert deduplicated lines to observations, keeping ``line_id``."""
    return deduplicated.selectExpr(
        "indicator_id",
        "date_key",
        f"{NO_VEHICLE} AS vehicle_type",
        "number AS obs_value",
        "line_id",
    )


def normalize_macro(
    lines: DataFrame, indicators: DataFrame, first_wins: bool = False
) -> NormalizedFeed:
    """Normalize yearly, quarterly and monthly series into observations keyed by period start date.

    Keeps the last valid line per indicator and period, or the first if ``first_wins``. Deliveries repeat their
    history, so lines are deduplicated by series and period before the join with the requests.
    """
    validated = validate_lines(lines)
    per_series = deduplicate_lines(
        validated.where("reason IS NULL"),
        ["area", "dataflow", "series_key", "date_key"],
        first_wins,
    )
    deduplicated = deduplicate_lines(
        match_requests(per_series, indicators, ["macro"]),
        ["indicator_id", "date_key"],
        first_wins,
    )
    return NormalizedFeed(
        to_observations(deduplicated),
        to_rejects(
            match_requests(validated, indicators, ["macro"]),
            "'macro'",
            _REJECT_DETAIL_COLUMNS,
        ),
    )


def normalize_rates(
    lines: DataFrame, indicators: DataFrame, check_titles: bool = True
) -> NormalizedFeed:
    """Normalize rate changes into observations keyed by change date, without forward-filling the days between.

    A series key may be reused for another rate, so a delivery is loaded only if the title on its first line
    matches the indicator's. Disable ``check_titles`` for sources without titles. Rate lines are a small fraction
    of the table and are read several times, so they are materialized.
    """
    requests = indicators.where("feed = 'rate'").select(
        "indicator_id", "area", "dataflow", "series_key", "source_label"
    )
    rate_lines = prefilter_for_join(lines, requests, "dataflow")
    matched = materialize(rate_lines.join(requests, ["area", "dataflow", "series_key"]))
    validated = parse_and_validate(
        matched, period_start("time_period", ["day"]), "obs_value"
    )
    if check_titles:
        delivery_key = ["indicator_id", "fetched_at"]
        first_title = trimmed(F.min_by("title", "line_id"))
        titles = summarize(
            matched, [*delivery_key, "source_label"], first_title.alias("first_title")
        )
        mislabelled = titles.where(
            "(first_title = source_label) IS NOT TRUE"
        ).selectExpr(*delivery_key, "true AS mislabelled")
        reason = F.expr("IF(mislabelled, 'mislabelled_delivery', reason)")
        validated = validated.join(mislabelled, delivery_key, "left").withColumn(
            "reason", reason
        )
    deduplicated = deduplicate_lines(
        validated.where("reason IS NULL"), ["indicator_id", "date_key"]
    )
    return NormalizedFeed(
        to_observations(deduplicated),
        to_rejects(validated, "'rate'", _REJECT_DETAIL_COLUMNS),
    )


def find_rejected_lines(lines: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per line that is unmapped or has an invalid period or value, with its first reject reason.

    Deduplicates on ``line_id`` only. A distinct over all columns would reuse the join's partitioning by
    area, and Spark would then process a skewed area in a single task.
    """
    return (
        match_requests(validate_lines(lines), indicators, SERIES_FEEDS, "left")
        .withColumn("reason", F.expr("IF(indicator_id IS NULL, 'unmapped', reason)"))
        .where("reason IS NOT NULL")
        .select(
            "line_id",
            "reason",
            "area",
            "dataflow",
            "series_key",
            "time_period",
            "obs_value",
        )
        .dropDuplicates(["line_id"])
    )


def find_ambiguous_periods(lines: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find periods where one delivery has conflicting values for a macro request, resolved only by line order.

    A period has about one line per series, so partial aggregation would save nothing. Matched lines are shuffled
    once and sorted, which makes duplicates adjacent, and single-valued periods are filtered out in that stage.
    Skewed deliveries are salted by ``line_id`` instead, and checked for conflicts after aggregation.
    """
    period_key = ["indicator_id", "fetched_at", "date_key"]
    has_conflict = "lowest < highest OR (has_null AND lowest IS NOT NULL)"
    ordered_window = f"PARTITION BY {', '.join(period_key)}, IF(spread, line_id, 0) ORDER BY series_key, line_id"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    matched = match_requests(
        validate_lines(lines).where("reason IS NULL"), indicators, ["macro"]
    )
    windowed = matched.withColumn(
        "spread", is_skewed_key(lines, "area", "dataflow", "fetched_at")
    ).selectExpr(
        "*",
        f"min(number) OVER ({unbounded_window}) AS lowest",
        f"max(number) OVER ({unbounded_window}) AS highest",
        f"bool_or(number IS NULL) OVER ({unbounded_window}) AS has_null",
        f"series_key IS DISTINCT FROM lag(series_key) OVER ({ordered_window}) AS other_key",
        f"line_id IS DISTINCT FROM lag(line_id) OVER ({ordered_window}) AS other_id",
    )
    periods = summarize(
        windowed.where(f"spread OR {has_conflict}"),
        period_key,
        "count(line_id) FILTER (WHERE other_key OR other_id) AS line_count",
        "count_if(other_key AND NOT spread) + count(DISTINCT series_key) FILTER (WHERE spread) AS key_count",
        "min(number) AS lowest",
        "max(number) AS highest",
        "max_by(number, line_id) AS loaded_value",
        "bool_or(number IS NULL) AS has_null",
    )
    return periods.where(has_conflict).drop("has_null")


def build_revision_history(lines: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each macro observation, with validity intervals based on fetch time.

    An area may be fetched so often that one observation has too many deliveries for a single task. Consecutive
    duplicates are therefore dropped within each hour first, and then across the full history.
    """
    observation_key = "indicator_id, date_key"

    def drop_unchanged(df: DataFrame, partition_by: str) -> DataFrame:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY fetched_at)"
        is_repeat = f"row_number() {window} > 1 AND number <=> lag(number) {window} AS is_repeat"
        return df.selectExpr("*", is_repeat).where("NOT is_repeat").drop("is_repeat")

    matched = match_requests(
        validate_lines(lines).where("reason IS NULL"), indicators, ["macro"]
    )
    per_delivery = deduplicate_lines(
        matched, ["indicator_id", "date_key", "fetched_at"]
    )
    versions = drop_unchanged(
        drop_unchanged(
            per_delivery, f"{observation_key}, DATE(fetched_at), hour(fetched_at)"
        ),
        observation_key,
    )
    history_window = f"OVER (PARTITION BY {observation_key} ORDER BY fetched_at)"
    return versions.selectExpr(
        "indicator_id",
        "date_key",
        f"row_number() {history_window} AS version_no",
        "number AS obs_value",
        "fetched_at AS valid_from",
        f"lead(fetched_at) {history_window} AS valid_to",
    )


def describe_periods(lines: DataFrame) -> DataFrame:
    """Derive each line's period grain and calendar attributes; the attributes are null for an invalid period."""
    parsed = with_computed_columns(
        lines.select("line_id", "time_period").distinct(),
        first_day=period_start("time_period"),
    )
    grain = F.when(F.expr("first_day IS NULL"), "invalid").otherwise(
        period_grain("time_period")
    )
    return parsed.withColumn("grain", grain).select(
        "line_id",
        "grain",
        "first_day",
        date_key("first_day").alias("date_key"),
        quarter_label("first_day").alias("quarter_label"),
        month_name("first_day").alias("month_name"),
        F.when(
            F.expr("grain = 'quarter'"), date_key(quarter_last_month("first_day"))
        ).alias("quarter_end_key"),
    )
