"""Predict a type approval's drive type from related approvals and its fuel type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motormart.operators.frames import summarize
from motormart.register.counts import get_code_lookup
from motormart.schemas import UNKNOWN_CATEGORY
from motormart.storage.scratch import materialize

# Additive smoothing, so that unseen fuel and drive combinations get a small nonzero probability.
_PSEUDOCOUNT = 0.01


def predict_drives(approvals: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return each approval code's known drive type, if valid, and the one predicted from the other approvals.

    The model is naive Bayes. The prior is the drive type's frequency in the family, smoothed towards the maker's
    and then the global distribution, and the likelihood is P(fuel | drive). All counts are leave-one-out, so a
    prediction that differs from the approval's own label suggests it is miscoded.

    Approvals with the same features and label share a ``profile`` that is scored once, so even a very large
    family reduces to a few rows.
    """
    enriched = approvals.join(
        get_code_lookup(code_lists, "fuel", "power"), "power_code", "left"
    ).where("approval_code IS NOT NULL")
    features = summarize(
        enriched,
        ["approval_code"],
        "coalesce(min(fuel_code), '') AS fuel",
        f"min(power_code) FILTER (WHERE power_no != {UNKNOWN_CATEGORY}) AS label",
    ).selectExpr(
        "approval_code",
        """struct(substring_index(approval_code, '-', 1) AS maker,
                  regexp_replace(approval_code, '-[^-]*+$', '') AS family, fuel, label) AS profile""",
    )
    profiles = materialize(
        summarize(features, ["profile"], "count(*) AS approvals").selectExpr(
            "*", "profile.*"
        )
    )
    return features.join(_predict_naive_bayes(profiles), "profile", "left").selectExpr(
        "approval_code", "profile.label AS known_power_code", "predicted_power_code"
    )


def _count_labels(profiles: DataFrame, alias: str, *group_by: str) -> DataFrame:
    """Count labelled approvals per group, as a struct named ``alias`` with a ``total`` and a ``by_label`` map.

    The map size is bounded by the fuel code list.
    """
    counts = summarize(
        profiles.where("label IS NOT NULL"),
        [*group_by, "label"],
        "sum(approvals) AS approvals",
    )
    by_label = "map_from_entries(collect_list((label, approvals)))"
    return summarize(
        counts,
        group_by,
        f"struct(sum(approvals) AS total, {by_label} AS by_label) AS {alias}",
    )


def _predict_naive_bayes(profiles: DataFrame) -> DataFrame:
    with_counts = profiles.withColumn(
        "in_all", _count_labels(profiles, "in_all").scalar()
    )
    for feature in ("fuel", "maker", "family"):
        with_counts = with_counts.join(
            _count_labels(profiles, f"in_{feature}", feature), feature, "left"
        )

    def leave_one_out_count(counts_column: str) -> str:
        return f"(coalesce({counts_column}.by_label[drive], 0) - is_own)"

    def leave_one_out_total(counts_column: str) -> str:
        return f"(coalesce({counts_column}.total, 0) - INT(label IS NOT NULL))"

    candidates = (
        with_counts.selectExpr("*", "explode(in_all.by_label) AS (drive, everywhere)")
        .selectExpr("*", "INT(label <=> drive) AS is_own")
        .where("everywhere > is_own")
    )
    global_prior = f"(everywhere - is_own) / {leave_one_out_total('in_all')}"
    maker_prior = f"({leave_one_out_count('in_maker')} + {global_prior}) / ({leave_one_out_total('in_maker')} + 1)"
    fuel_likelihood = f"IF(fuel = '', 1D, ({leave_one_out_count('in_fuel')} + {_PSEUDOCOUNT}D) / (everywhere - is_own + 1))"
    loss = f"-({leave_one_out_count('in_family')} + {maker_prior}) * {fuel_likelihood}"
    # Group by the individual fields so the join on the profile struct gets its own shuffle, which Spark can split.
    profile_fields = profiles.schema["profile"].dataType.names
    best = summarize(
        candidates, profile_fields, f"min(struct({loss} AS loss, drive)) AS best"
    )
    return best.selectExpr(
        f"struct({', '.join(profile_fields)}) AS profile",
        "best.drive AS predicted_power_code",
    )
