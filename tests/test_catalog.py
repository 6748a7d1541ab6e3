"""Test the metadata jobs against a minidom reference implementation. The hand-written responses are synthetic."""

from __future__ import annotations

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from motormart.queries import files as queries
from tests.building import build_arrow_table, write_input_file, read_rows
from tests.comparing import assert_rows

DATAFLOWS_XML = """<m:Root xmlns:m="urn:m"><m:Deep>
    <m:Dataflow id="F" version="1"><Name xml:lang="it"/><Name xml:lang="en"> a &amp; b </Name>
        <Name xml:lang="en">x</Name>
        <Structure><Ref id="S"/><Ref id="T"/></Structure></m:Dataflow></m:Deep>
    <Dataflow id="F"/><Dataflow/><Dataflow id="G"><Structure/><Structure><Ref id="S"/></Structure></Dataflow>
    <Dataflow id="H"/><Dataflow id="I"/><Dataflow id=""/></m:Root>"""
CONSTRAINT_XML = """<CubeRegion><KeyValue id="D"><Value>b</Value><Value> a</Value><Value>b</Value><Value/></KeyValue>
    <KeyValue/><KeyValue id="D"><Value>a</Value></KeyValue></CubeRegion>"""
STRUCTURE_XML = """<Root><Dimension id="D"><Enumeration><Ref id="L"/></Enumeration></Dimension><Dimension id="E"/>
    <Codelist id="L"><Code id="a"/><Code id="b"><Parent><Ref id="a"/></Parent></Code><Code id="b"/><Code/>
        <Code id="c"><Parent><Ref id="c"/></Parent></Code></Codelist>
    <Codelist id="L"><Code id="z"/></Codelist></Root>"""


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    responses = [
        ("dataflows", None, 200, DATAFLOWS_XML),
        ("dataflows", None, 200, DATAFLOWS_XML[:-3]),
        ("constraint", "F", 200, "<CubeRegion/>"),
        ("constraint", "F", 200, CONSTRAINT_XML),
        ("constraint", "F", 503, "<CubeRegion/>"),
        ("constraint", "G", 500, "<html/>"),
        ("constraint", "G", None, ""),
        ("constraint", "H", 200, '<?xml version="1.0" encoding="no-such"?><a/>'),
        ("constraint", "I", 200, "<Nothing/>"),
        ("structure", "S", 200, STRUCTURE_XML),
        ("structure", None, 200, STRUCTURE_XML),
    ]
    files = (
        {
            "file_kind": kind,
            "subject": subject,
            "url": f"urn:{subject}",
            "http_status": status,
            "payload": body.encode(),
        }
        for kind, subject, status, body in responses
    )
    series_keys = [
        ("F", "b.x.a"),
        ("F", "a..a"),
        ("F", "b.x"),
        ("F", None),
        ("F", ""),
        ("G", "b"),
        ("I", "b"),
    ]
    input_dir = tmp_path_factory.mktemp("awkward")
    write_input_file(
        input_dir, "landed_files", build_arrow_table("landed_files", files)
    )
    write_input_file(
        input_dir,
        "series_observations",
        build_arrow_table(
            "series_observations",
            (
                {"dataflow": dataflow, "series_key": key}
                for dataflow, key in series_keys
            ),
        ),
    )
    return str(input_dir)


@pytest.fixture(params=["medium_tables", "damaged_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_latest_documents(input_dir: str, kind: str) -> dict:
    """Return the latest valid XML document of the given kind for each (area, subject)."""
    latest = {}
    for file in sorted(
        read_rows(input_dir, "landed_files"), key=lambda file: file["file_id"]
    ):
        if file["file_kind"] == kind and (
            file["url"] is None or file["http_status"] == 200
        ):
            try:
                latest[file["area"], "" if kind == "dataflows" else file["subject"]] = (
                    minidom.parseString(file["payload"] or b"")
                )
            except (ExpatError, LookupError):
                continue
    return {key: document for key, document in latest.items() if key[1] is not None}


def find_descendants(node, tag: str) -> list:
    return list(node.getElementsByTagNameNS("*", tag))


def find_children(node, tag: str) -> list:
    return [child for child in node.childNodes if child.localName == tag]


def get_attribute(node, name: str = "id", absent: str | None = "N/A"):
    return node.getAttribute(name) if node.hasAttribute(name) else absent


def index_by_id(nodes: list) -> dict:
    return {
        get_attribute(node): node for node in reversed(nodes) if node.hasAttribute("id")
    }


def text(node) -> str:
    return "".join(child.data for child in node.childNodes)


def name(node, language: str) -> str:
    return [
        *(
            text(child).strip()
            for child in find_children(node, "Name")
            if child.getAttribute("xml:lang") == language
        ),
        "N/A",
    ][0]


def link(node, tag: str, absent: str | None = None):
    return [
        *(
            get_attribute(ref, absent=absent)
            for child in find_children(node, tag)[:1]
            for ref in find_children(child, "Ref")
        ),
        absent,
    ][0]


def describe_dataflow(dataflow) -> tuple:
    return (
        link(dataflow, "Structure", "N/A"),
        name(dataflow, "it"),
        name(dataflow, "en"),
    )


def flows(input_dir: str) -> dict:
    return {
        (area, dataflow_id): dataflow
        for (area, _), catalog in get_latest_documents(input_dir, "dataflows").items()
        for dataflow_id, dataflow in index_by_id(
            find_descendants(catalog, "Dataflow")
        ).items()
    }


def get_constraint_key_values(input_dir: str) -> dict:
    return {
        key: [
            key_value
            for region in find_descendants(document, "CubeRegion")
            for key_value in find_children(region, "KeyValue")
        ]
        for key, document in get_latest_documents(input_dir, "constraint").items()
    }


def values(key_value) -> list[str]:
    return [text(value) for value in find_children(key_value, "Value")]


def test_dataflow_catalog(spark, tables):
    expected = [
        (area, get_attribute(dataflow), *describe_dataflow(dataflow))
        for (area, _), catalog in get_latest_documents(tables, "dataflows").items()
        for dataflow in find_descendants(catalog, "Dataflow")
    ]
    assert_rows(queries.harvest_dataflow_catalog(spark, tables), expected)


def test_dimension_constraints(spark, tables):
    constraints = get_constraint_key_values(tables)
    expected = [
        (
            *key,
            position,
            get_attribute(key_value),
            ", ".join(values(key_value)),
            *describe_dataflow(dataflow),
        )
        for key, dataflow in flows(tables).items()
        for position, key_value in enumerate(constraints.get(key, []), start=1)
    ]
    assert_rows(queries.harvest_dimension_constraints(spark, tables), expected)


def test_failed_requests(spark, tables):
    requests = sorted(
        read_rows(tables, "landed_files"), key=lambda file: file["file_id"]
    )
    expected = []
    for key in flows(tables).keys() - get_constraint_key_values(tables).keys():
        attempts = [
            file
            for file in requests
            if (file["file_kind"], file["area"], file["subject"])
            == ("constraint", *key)
        ]
        url, status = (
            (attempts[-1]["url"], attempts[-1]["http_status"])
            if attempts
            else (None, None)
        )
        reason = (
            "malformed"
            if url is None
            else {None: "no_answer", 200: "malformed"}.get(status, "http_error")
        )
        expected.append(
            (*key, reason if attempts else "not_requested", len(attempts), url, status)
        )
    assert_rows(queries.failed_requests(spark, tables), expected)


def test_flattened_catalog(spark, tables):
    structures = get_latest_documents(tables, "structure")
    constraints = get_constraint_key_values(tables)
    expected = []
    for (area, dataflow_id), dataflow in flows(tables).items():
        structure = structures.get(
            (area, link(dataflow, "Structure")), minidom.Document()
        )
        for dimension_id, dimension in index_by_id(
            find_descendants(structure, "Dimension")
        ).items():
            codelist = index_by_id(find_descendants(structure, "Codelist")).get(
                link(dimension, "Enumeration")
            )
            key_value = index_by_id(constraints.get((area, dataflow_id), [])).get(
                dimension_id
            )
            if codelist and key_value:
                metadata = (
                    get_attribute(dataflow, "version"),
                    name(dataflow, "en"),
                    link(dataflow, "Structure"),
                    get_attribute(codelist),
                    name(codelist, "en"),
                )
                expected.extend(
                    (
                        area,
                        dataflow_id,
                        dimension_id,
                        code_id,
                        *metadata,
                        name(code, "en"),
                    )
                    for code_id, code in index_by_id(
                        find_children(codelist, "Code")
                    ).items()
                    if code_id in values(key_value)
                )
    assert_rows(queries.flatten_catalog(spark, tables), expected)


def test_code_hierarchy_paths(spark, tables):
    expected = []
    for key, structure in get_latest_documents(tables, "structure").items():
        for codelist_id, codelist in index_by_id(
            find_descendants(structure, "Codelist")
        ).items():
            parents = {
                code_id: link(code, "Parent")
                for code_id, code in index_by_id(
                    find_children(codelist, "Code")
                ).items()
            }
            for code in parents:
                path = [code]
                while parents[path[0]] in parents and len(path) <= len(parents):
                    path.insert(0, parents[path[0]])
                hierarchy_fields = (
                    (path[0], len(path) - 1, " > ".join(path))
                    if len(path) <= len(parents)
                    else (None,) * 3
                )
                expected.append((*key, codelist_id, code, *hierarchy_fields))
    assert_rows(queries.code_hierarchy_paths(spark, tables), expected)


def test_validates_series_codes_against_constraints(spark, tables):
    constraints = get_constraint_key_values(tables)
    line_ids_by_violation = {}
    for row in read_rows(tables, "series_observations"):
        dataflow_key = (row["area"], row["dataflow"])
        series_key = row["series_key"]
        if dataflow_key not in constraints:
            continue
        if series_key is None or len(series_key.split(".")) != len(
            constraints[dataflow_key]
        ):
            violations = [(0, series_key or "", "KEY")]
        else:
            pairs = enumerate(
                zip(series_key.split("."), constraints[dataflow_key]), start=1
            )
            violations = [
                (position, code, get_attribute(key_value))
                for position, (code, key_value) in pairs
                if code not in values(key_value)
            ]
        for violation in violations:
            line_ids_by_violation.setdefault((*dataflow_key, *violation), set()).add(
                row["line_id"]
            )
    assert_rows(
        queries.validate_series_codes(spark, tables),
        [(*key, len(ids)) for key, ids in line_ids_by_violation.items()],
    )
