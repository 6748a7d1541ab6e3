"""Build catalog tables from metadata responses. A failed or malformed response never replaces an older valid one."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.functions.text import trimmed
from motormart.operators.frames import summarize
from motormart.sources.xml_files import parse_xml_files

# Fill value for a missing XML element or attribute.
MISSING_PLACEHOLDER = "N/A"

_FLOW_KEY = ["area", "dataflow"]


class Catalog(NamedTuple):
    """The parsed metadata: catalogued ``flows``, and the ``constraints`` and ``structures`` responses."""

    flows: DataFrame
    constraints: DataFrame
    structures: DataFrame


def _get_latest_responses(
    landed: DataFrame, file_kind: str, subject_alias: str | None
) -> DataFrame:
    """Return the latest valid ``content`` (or null), ``attempts`` and ``last_attempt`` per area and subject."""
    return summarize(
        parse_xml_files(landed, file_kind),
        ["area", F.col("subject").alias(subject_alias)] if subject_alias else ["area"],
        "max_by(content, IF(problem IS NULL, file_id, NULL)) AS content",
        "count(*) AS attempts",
        "max_by(struct(problem, url, http_status), file_id) AS last_attempt",
    )


def get_constraint_responses(landed: DataFrame) -> DataFrame:
    """Return the latest constraint response (allowed codes) per area and ``dataflow``."""
    return _get_latest_responses(
        landed.where("subject IS NOT NULL"), "constraint", "dataflow"
    )


def get_structure_responses(landed: DataFrame) -> DataFrame:
    """Return the latest structure response (dimensions and code lists) per area and ``structure_id``."""
    return _get_latest_responses(
        landed.where("subject IS NOT NULL"), "structure", "structure_id"
    )


def _parse_dataflow_elements(landed: DataFrame) -> DataFrame:
    elements = _get_latest_responses(landed, "dataflows", None).selectExpr(
        "area", "inline(content)"
    )
    return elements.withColumns(
        {name: trimmed(name) for name in ("name_it", "name_en")}
    )


def list_dataflows(landed: DataFrame) -> DataFrame:
    """List the Dataflow elements in each area's latest valid catalog, including duplicates and those without an id."""
    return (
        _parse_dataflow_elements(landed)
        .select(*_FLOW_KEY, "structure_id", "name_it", "name_en")
        .fillna(MISSING_PLACEHOLDER)
    )


def get_unique_dataflows(landed: DataFrame) -> DataFrame:
    """Deduplicate dataflows by area and id, keeping the first element with each id."""
    return _parse_dataflow_elements(landed).where("defines_id").drop("defines_id")


def get_flow_requests(landed: DataFrame) -> DataFrame:
    """Join each catalogued dataflow to the outcome of its constraint requests."""
    return get_unique_dataflows(landed).join(
        get_constraint_responses(landed), _FLOW_KEY, "left"
    )


def parse_constraint_slots(responses: DataFrame) -> DataFrame:
    """Explode to one row per series key slot, with its 1-based ``slot_no``, ``dimension`` and allowed ``codes``."""
    return responses.selectExpr(
        "* EXCEPT (content)", "posexplode(content) AS (position, slot)"
    ).selectExpr("* EXCEPT (position, slot)", "position + 1 AS slot_no", "slot.*")


def get_allowed_codes(flow_requests: DataFrame) -> DataFrame:
    """Return the allowed codes per dataflow and dimension, comma-separated in document order.

    Expects the output of ``get_flow_requests``.
    """
    return (
        parse_constraint_slots(flow_requests)
        .selectExpr(
            *_FLOW_KEY,
            "slot_no",
            "dimension",
            "array_join(codes, ', ') AS allowed_codes",
            "structure_id",
            "name_it",
            "name_en",
        )
        .fillna(MISSING_PLACEHOLDER)
    )


def find_failed_requests(flow_requests: DataFrame) -> DataFrame:
    """Return the dataflows from ``get_flow_requests`` with no valid response, and details of their last attempt."""
    return flow_requests.where("content IS NULL").selectExpr(
        *_FLOW_KEY,
        "coalesce(last_attempt.problem, 'not_requested') AS reason",
        "coalesce(attempts, 0) AS attempts",
        "last_attempt.url AS failed_url",
        "last_attempt.http_status",
    )


def extract_structure_codes(structures: DataFrame) -> DataFrame:
    """Explode structures to one row per area, structure, code list and code."""
    return structures.selectExpr(
        "area", "structure_id", "inline(content.codelists)"
    ).selectExpr("* EXCEPT (codes)", "inline(codes)")


def link_dimensions(catalog: Catalog) -> DataFrame:
    """Join each dataflow to its dimensions and their available ``codes``, setting ``reason`` if a link is missing.

    A dataflow without a structure produces a single row with a null dimension.
    """
    dimensions = catalog.structures.selectExpr(
        "area",
        "structure_id",
        "content.codelists.codelist_id AS known_lists",
        "inline(content.dimensions)",
    ).selectExpr(
        "* EXCEPT (known_lists)",
        "array_contains(known_lists, codelist_id) AS has_codelist",
    )
    available_codes = summarize(
        parse_constraint_slots(catalog.constraints),
        [*_FLOW_KEY, "dimension"],
        "min_by(codes, slot_no) AS codes",
    )
    return (
        catalog.flows.join(dimensions, ["area", "structure_id"], "left")
        .join(available_codes, [*_FLOW_KEY, "dimension"], "left")
        .selectExpr(
            "*",
            """CASE WHEN dimension IS NULL THEN 'no_structure'
                    WHEN has_codelist IS NOT TRUE THEN 'no_codelist'
                    WHEN codes IS NULL THEN 'unavailable' END AS reason""",
        )
    )


def flatten(links: DataFrame, structures: DataFrame) -> DataFrame:
    """Return one row per dataflow, dimension and available code that is also in the dimension's code list.

    Available codes are joined to their names to avoid exploding a long code list for every dataflow that uses it.
    """
    available_codes = links.where("reason IS NULL").selectExpr(
        "* EXCEPT (codes)", "explode(array_distinct(codes)) AS code"
    )
    return (
        available_codes.join(
            extract_structure_codes(structures),
            ["area", "structure_id", "codelist_id", "code"],
        )
        .select(
            *_FLOW_KEY,
            "dimension",
            "code",
            "flow_version",
            F.expr("name_en AS flow_name"),
            "structure_id",
            "codelist_id",
            trimmed("codelist_name").alias("codelist_name"),
            trimmed("code_name").alias("code_name"),
        )
        .fillna(MISSING_PLACEHOLDER)
    )


def find_broken_links(links: DataFrame) -> DataFrame:
    """Return the dataflows and dimensions that ``flatten`` excludes, with the reason."""
    return links.where("reason IS NOT NULL").select(
        *_FLOW_KEY, "structure_id", "dimension", "reason"
    )
