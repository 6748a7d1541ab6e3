"""Select new vehicle registrations from the register and aggregate them by day, market and fuel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    in_calendar,
)
from motormart.operators.frames import (
    estimate_size_bytes,
    can_broadcast,
    union_by_name,
    summarize,
)
from motormart.periods import RunPeriods, month_start
from motormart.schemas import COUNT_KEY, UNKNOWN_CATEGORY
from motormart.sources.inputs import Inputs

BRANCHES = ("light", "heavy")
REGISTER_TABLES = (
    "light_registrations",
    "heavy_registrations",
    "type_approvals",
    "cancel_overrides",
    "code_lists",
)
# The market codes under which heavy vehicles are reported: buses, lorries and heavy trailers.
HEAVY_MARKETS = ("01", "02", "04")
UNKNOWN_FUEL_LABEL = "ND"
# The register uses the calendar's first day as a sentinel for unknown dates.
FIRST_VALID_DAY = CALENDAR_START + timedelta(days=1)

# Heavy vehicles are assigned to a run by document date, but aggregated by registration date.
REPORTING_DAY = "IF(branch = 'heavy', document_on, registered_on)"
IN_REPORTED_MARKET = f"(branch = 'light' OR market_code IN {HEAVY_MARKETS})"
IS_ACTIVE = "(is_cancelled = 0 OR restored)"
SUM_REGISTRATIONS = "sum(registrations) AS registrations"
ENCODED_KEY = ("registered_on", "fuel_no", "market_no", "reason")

_MAX_CODE_LIST_BYTES = 1 << 20


@dataclass(frozen=True)
class Register:
    """Vehicle register entries, tagged with their ``branch``, and the related reference tables."""

    entries: DataFrame
    approvals: DataFrame
    overrides: DataFrame
    code_lists: DataFrame

    @classmethod
    def read(cls, inputs: Inputs, branches: Sequence[str] = BRANCHES) -> Register:
        """Read the register for the given branches (both by default)."""
        return cls.around(
            union_by_name(
                tag_branch(inputs[f"{branch}_registrations"], branch)
                for branch in branches
            ),
            inputs,
        )

    @classmethod
    def around(cls, entries_df: DataFrame, inputs: Inputs) -> Register:
        """Build a register from the given entries, such as a streaming micro-batch."""
        return cls(
            entries_df,
            inputs["type_approvals"],
            inputs["cancel_overrides"],
            inputs["code_lists"],
        )

    def where(self, condition: str) -> Register:
        """Return a copy of the register with its entries filtered by a SQL condition."""
        return replace(self, entries=self.entries.where(condition))

    def with_overrides(self) -> DataFrame:
        """Return the entries with a ``restored`` flag, which is true for cancelled entries that have an override.

        If the overrides are too large to broadcast, only the few cancelled entries are shuffled for the join.
        """
        join_keys = ["branch", "registration_id", "is_cancelled"]
        overrides_df = self.overrides.distinct().selectExpr(
            "*", "1 AS is_cancelled", "true AS restored"
        )
        if can_broadcast(self.overrides):
            return self.entries.join(F.broadcast(overrides_df), join_keys, "left")
        cancelled_df = self.entries.where("is_cancelled = 1").join(
            overrides_df, join_keys, "left"
        )
        return union_by_name(
            [self.entries.where("is_cancelled IS DISTINCT FROM 1"), cancelled_df]
        )


def tag_branch(entries_df: DataFrame, branch: str) -> DataFrame:
    """Tag entries as 'light' or 'heavy', since registration IDs overlap between the two branches."""
    return entries_df.withColumn("branch", F.lit(branch))


def get_code_lookup(
    code_lists_df: DataFrame, list_name: str, prefix: str | None = None
) -> DataFrame:
    """Return a code list as a lookup of ``<prefix>_code``, ``<prefix>_label``, ``<prefix>_no`` and ``<prefix>_listed``.

    Code lists hold a few dozen fixed warehouse categories and do not grow with the data. They are
    broadcast regardless of the session's threshold, unless they exceed ``_MAX_CODE_LIST_BYTES``.
    """
    prefix = prefix or list_name
    lookup_df = code_lists_df.where(f"list_name = '{list_name}'").selectExpr(
        f"code AS {prefix}_code",
        f"code_label AS {prefix}_label",
        f"dim_no AS {prefix}_no",
        f"true AS {prefix}_listed",
    )
    return (
        F.broadcast(lookup_df)
        if estimate_size_bytes(code_lists_df) <= _MAX_CODE_LIST_BYTES
        else lookup_df
    )


def get_counted_entries(
    register: Register, periods: RunPeriods, select_exprs: Sequence[str]
) -> DataFrame:
    """Return the eligible entries in the closed months. Callers must still sum ``registrations``.

    An entry is eligible if it is new, has a plate and is active (not cancelled, or restored by an
    override). It counts once per matching approval row. ``select_exprs`` selects the entry columns to
    keep; ``approval_code``, ``burnt_code`` (the approval's fuel code) and ``drive_code`` are always included.

    The register can be heavily skewed on ``approval_code``. If the approvals are too large to broadcast,
    entries are pre-aggregated before the join, reducing a hot key to one row per group of selected columns.
    """
    eligible_df = (
        register.with_overrides()
        .where(f"is_new = 1 AND plate IS NOT NULL AND {IS_ACTIVE}")
        .where(f"{periods.closed(REPORTING_DAY)} AND {IN_REPORTED_MARKET}")
        .selectExpr("approval_code", *select_exprs)
    )
    approvals_df = summarize(
        register.approvals.selectExpr(
            "approval_code", "fuel_code AS burnt_code", "power_code AS drive_code"
        ),
        ["approval_code", "burnt_code", "drive_code"],
        "count(*) AS approval_rows",
    )
    if can_broadcast(register.approvals):
        eligible_df = eligible_df.selectExpr("*", "1 AS entries")
        approvals_df = F.broadcast(approvals_df)
    else:
        eligible_df = summarize(eligible_df, eligible_df.columns, "count(*) AS entries")
    return eligible_df.join(approvals_df, "approval_code").selectExpr(
        "* EXCEPT (entries, approval_rows)", "entries * approval_rows AS registrations"
    )


def _classify_entries(
    register: Register,
    periods: RunPeriods,
    light_by_drive: bool,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join eligible entries to the market and fuel lookups. Heavy vehicles always use fuel type, not powertrain."""
    fuel_code_expr = (
        "IF(branch = 'light', drive_code, burnt_code)"
        if light_by_drive
        else "burnt_code"
    )
    return (
        get_counted_entries(
            register, periods, sorted({"branch", "market_code", "registered_on", *by})
        )
        .selectExpr("*", f"{fuel_code_expr} AS fuel_code")
        .join(get_code_lookup(register.code_lists, "market"), "market_code", "left")
        .join(get_code_lookup(register.code_lists, "fuel"), "fuel_code", "left")
        .where("branch = 'light' OR market_listed")
    )


def compute_labelled_counts(register: Register, periods: RunPeriods) -> DataFrame:
    """Count new vehicles by branch, market label, fuel label and day.

    Null fuel labels are filled after grouping, so they are not merged with a listed fuel that has the default label.
    """
    classified_df = _classify_entries(register, periods, light_by_drive=True)
    counts_df = summarize(
        classified_df,
        ["branch", "market_label", "fuel_label", "registered_on"],
        SUM_REGISTRATIONS,
    )
    return counts_df.select(
        "branch",
        F.expr("market_label AS market"),
        F.expr(f"coalesce(fuel_label, '{UNKNOWN_FUEL_LABEL}') AS fuel"),
        "registered_on",
        date_key("registered_on").alias("date_key"),
        "registrations",
    )


def _encode_entries(
    register: Register,
    periods: RunPeriods,
    light_by_drive: bool,
    first_day: date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Map eligible entries to dimension keys and set a rejection ``reason`` on rows that cannot be loaded.

    Null and unlisted codes map to the unknown category. A listed code with no dimension key is rejected as unmapped.
    """
    encoded_df = _classify_entries(register, periods, light_by_drive, by).selectExpr(
        *by,
        "registered_on",
        f"IF(fuel_listed, fuel_no, {UNKNOWN_CATEGORY}) AS fuel_no",
        f"IF(market_listed, market_no, {UNKNOWN_CATEGORY}) AS market_no",
        "registrations",
    )
    return encoded_df.selectExpr(
        "*",
        f"""CASE WHEN market_no IS NULL THEN 'unmapped_market'
                 WHEN fuel_no IS NULL THEN 'unmapped_fuel'
                 WHEN registered_on BETWEEN DATE '{first_day}' AND DATE '{CALENDAR_END}' THEN NULL
                 ELSE 'bad_date' END AS reason""",
    )


def compute_encoded_counts(
    register: Register,
    periods: RunPeriods,
    *,
    light_by_drive: bool = True,
    first_day: date = FIRST_VALID_DAY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate registrations by day and dimension keys, with a rejection ``reason`` on rows that cannot be loaded.

    ``light_by_drive`` classifies light vehicles by powertrain, which distinguishes hybrids. ``by`` lists
    additional entry columns to group by.
    """
    return summarize(
        _encode_entries(register, periods, light_by_drive, first_day, by),
        [*by, *ENCODED_KEY],
        SUM_REGISTRATIONS,
    )


def compute_branch_counts(register: Register, periods: RunPeriods) -> DataFrame:
    """Compute the encoded counts with per-branch subtotals in ``light_count`` and ``heavy_count``."""
    branch_aggs = (
        f"sum(IF(branch = '{branch}', registrations, 0)) AS {branch}_count"
        for branch in BRANCHES
    )
    return summarize(
        compute_encoded_counts(register, periods, by=["branch"]),
        ENCODED_KEY,
        SUM_REGISTRATIONS,
        *branch_aggs,
    )


def get_loadable_counts(encoded_df: DataFrame) -> DataFrame:
    """Return the encoded counts that can be loaded into the registration fact table, one row per key."""
    return (
        encoded_df.where("reason IS NULL")
        .withColumn("date_key", date_key("registered_on"))
        .select(
            *COUNT_KEY,
            *(name for name in encoded_df.columns if name not in ENCODED_KEY),
        )
    )


def get_rejected_counts(encoded_df: DataFrame) -> DataFrame:
    """Return the encoded counts that cannot be loaded. Rejected and loadable counts add up to the input total."""
    return encoded_df.where("reason IS NOT NULL")


def compute_monthly_counts(
    register: Register, periods: RunPeriods, by: Sequence[str]
) -> DataFrame:
    """Aggregate loadable counts by ``month`` (the first day of the month) and the columns in ``by``."""
    loadable_df = _encode_entries(
        register, periods, light_by_drive=True, first_day=FIRST_VALID_DAY
    ).where("reason IS NULL")
    return summarize(
        loadable_df,
        [F.expr("trunc(registered_on, 'month') AS month"), *by],
        SUM_REGISTRATIONS,
    )


def filter_changed_days(register: Register, last_run: date, run_date: date) -> Register:
    """Filter the register to the days whose counts may have changed since the last run.

    These are all days in the months closed since then, plus the registration date of every entry loaded since,
    however old. All entries for those days are kept, because daily counts are overwritten rather than incremented.
    """
    start_date = month_start(last_run)
    changed_days = {
        str(start_date + timedelta(days=offset))
        for offset in range((month_start(run_date) - start_date).days)
    }
    new_entries_df = register.entries.where(
        f"loaded_at >= TIMESTAMP_NTZ '{last_run}'"
    ).where(in_calendar("registered_on"))
    # The calendar range bounds the number of dates collected; inlining them as literals enables predicate pushdown.
    changed_days.update(
        new_entries_df.selectExpr(
            "CAST(collect_set(registered_on) AS array<string>)"
        ).first()[0]
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(changed_days)) or "NULL"
    return register.where(f"registered_on IN ({date_literals})")
