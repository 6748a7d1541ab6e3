"""Parse SDMX dataflow, constraint and structure responses into one nested column per file.

Spark's XML source cannot detect truncated documents or read elements at arbitrary depth from a payload
column, so the required fields are extracted in Python on the executors. Namespaces are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from motormart.sources.landed import select_files_by_kind, parse_files

_FILE_COLUMNS = ("file_id", "area", "subject", "url", "http_status")
_XML_LANG_ATTRIBUTE = "{http://www.w3.org/XML/1998/namespace}lang"
# Covers malformed XML as well as unknown or unsupported declared encodings.
_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def parse_xml_files(landed_df: DataFrame, kind: str) -> DataFrame:
    """Parse each file of the given kind into one row with ``content``, or a ``problem`` and null content on failure."""
    content_type, extract = _EXTRACTORS_BY_KIND[kind]
    parse = partial(_parse_document, extract=extract)
    return parse_files(
        select_files_by_kind(landed_df, kind),
        _FILE_COLUMNS,
        parse,
        f"content {content_type}",
        _PARSE_ERRORS,
    )


def _parse_document(payload: bytes, extract: Callable[[Element], object]) -> list[dict]:
    root = ElementTree.fromstring(payload)
    return [{"content": extract(root)}]


def _iter_elements(root: Element, tag: str) -> Iterator[Element]:
    return (element for element in root.iter() if element.tag.rpartition("}")[2] == tag)


def _deduplicate_by_id(elements: Iterable[Element]) -> Iterable[Element]:
    first_by_id = {}
    for element in elements:
        if "id" in element.attrib:
            first_by_id.setdefault(element.get("id"), element)
    return first_by_id.values()


def _get_localized_name(element: Element, language: str) -> str | None:
    names = (
        name
        for name in element.iterfind("{*}Name")
        if name.get(_XML_LANG_ATTRIBUTE) == language
    )
    return next(("".join(name.itertext()) for name in names), None)


def _get_ref_id(element: Element, child_tag: str) -> str | None:
    """Return the ID of the first Ref under the element's first ``child_tag`` child."""
    refs = (
        ref
        for child in element.findall(f"{{*}}{child_tag}")[:1]
        for ref in child.iterfind("{*}Ref")
    )
    return next((ref.get("id") for ref in refs), None)


def _extract_dataflows(root: Element) -> list[dict]:
    flows = list(_iter_elements(root, "Dataflow"))
    unique_flows = set(_deduplicate_by_id(flows))
    return [
        {
            "dataflow": flow.get("id"),
            "flow_version": flow.get("version"),
            "structure_id": _get_ref_id(flow, "Structure"),
            "name_it": _get_localized_name(flow, "it"),
            "name_en": _get_localized_name(flow, "en"),
            "defines_id": flow in unique_flows,
        }
        for flow in flows
    ]


def _extract_constraint(root: Element) -> list[dict]:
    return [
        {
            "dimension": key_value.get("id"),
            "codes": [
                "".join(value.itertext()) for value in key_value.iterfind("{*}Value")
            ],
        }
        for region in _iter_elements(root, "CubeRegion")
        for key_value in region.iterfind("{*}KeyValue")
    ]


def _extract_structure(root: Element) -> dict:
    def extract_codes(codelist: Element) -> list[dict]:
        return [
            {
                "code": code.get("id"),
                "code_name": _get_localized_name(code, "en"),
                "parent": _get_ref_id(code, "Parent"),
            }
            for code in _deduplicate_by_id(codelist.iterfind("{*}Code"))
        ]

    return {
        "dimensions": [
            {
                "dimension": dimension.get("id"),
                "codelist_id": _get_ref_id(dimension, "Enumeration"),
            }
            for dimension in _deduplicate_by_id(_iter_elements(root, "Dimension"))
        ],
        "codelists": [
            {
                "codelist_id": codelist.get("id"),
                "codelist_name": _get_localized_name(codelist, "en"),
                "codes": extract_codes(codelist),
            }
            for codelist in _deduplicate_by_id(_iter_elements(root, "Codelist"))
        ],
    }


_EXTRACTORS_BY_KIND = {
    "dataflows": (
        "array<struct<dataflow string, flow_version string, structure_id string, name_it string, name_en string, "
        "defines_id boolean>>",
        _extract_dataflows,
    ),
    "constraint": (
        "array<struct<dimension string, codes array<string>>>",
        _extract_constraint,
    ),
    "structure": (
        "struct<dimensions array<struct<dimension string, codelist_id string>>, "
        "codelists array<struct<codelist_id string, codelist_name string, "
        "codes array<struct<code string, code_name string, parent string>>>>>",
        _extract_structure,
    ),
}
