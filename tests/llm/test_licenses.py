from __future__ import annotations

import random
import re

import pytest

from motormart.llm import licenses, queries
from motormart.llm.license_notices import TEMPLATES, Template
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    build_documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_max_containment(text, template):
    """Return the template's maximum containment over all sliding windows, computed exactly without MinHash."""
    doc_shingles = shingles(text)
    template_shingles = shingles(template.text)
    width = licenses.window_width(len(template_shingles))
    overlap_counts = (
        len(set(template_shingles) & set(doc_shingles[start : start + width]))
        for start in range(0, len(doc_shingles), width // 4)
    )
    return max(overlap_counts, default=0) / len(set(template_shingles))


def test_scan_matches_brute_force_on_edited_notices(spark):
    rng = random.Random(3)
    templates = [
        Template(f"L{size}", generate_text(rng, size))
        for size in (3, 5, 9, 20, 45, 130)
    ]
    texts = []
    for _ in range(300):
        notice = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(notice) // 8)):
            position = rng.randrange(len(notice))
            notice[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 2)
            )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 200))} {', '.join(notice).upper()}\n{generate_text(rng, rng.randint(0, 9))}"
        )
    expected = {
        (doc_id, template_id): containment
        for doc_id, text in enumerate(texts)
        for template_id, template in enumerate(templates)
        if (containment := brute_force_max_containment(text, template)) >= 0.8
    }
    matches = licenses.scan_licenses(build_documents(spark, texts), templates).collect()
    assert {
        (row.doc_id, row.template): row.containment for row in matches
    } == pytest.approx(expected)
    assert 100 < len(matches) == len(expected) < 280


def test_scan_distinguishes_similar_notices(spark):
    matches = licenses.scan_licenses(
        build_documents(
            spark, [f"One two. {template.text} Three." for template in TEMPLATES]
        )
    ).collect()
    assert {(row.doc_id, row.license) for row in matches} == set(
        enumerate(template.license for template in TEMPLATES)
    )


def test_scan_handles_edge_cases_duplicates_and_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000 + "All rights reserved.",
        "All rights reserved. " * 300,
    ]
    docs_df = add_conflicting_columns(
        build_documents(spark, texts), "shingles", "window", "license", "width"
    )
    matches_df = licenses.scan_licenses(docs_df.union(docs_df))
    assert sorted(matches_df.select("doc_id", "start_word", "end_word").collect()) == [
        (8, 200_000, 200_003),
        (9, 0, 3),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_executed_plan(matches_df)
    )
    assert licenses.scan_licenses(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("jaccard", [0.05, 0.2, 0.5, 0.9])
def test_lsh_bands_meet_target_collision_probability(jaccard):
    bands = licenses.LshBands.choose(jaccard, 1e-4)
    assert bands.collision_probability(jaccard) >= 1 - 1e-4
    assert (bands.rows > 1) == (jaccard >= 0.5)


@pytest.mark.parametrize("templates", [[], [Template("short", "two words")]])
def test_scan_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        licenses.scan_licenses(build_documents(spark, ["text"]), templates)


def test_license_query_finds_verbatim_notices(spark, medium_tables):
    license_shingles = [
        (template.license, set(shingles(template.text))) for template in TEMPLATES
    ]
    rows = queries.read_table(spark, medium_tables, "documents").collect()
    shingles_by_doc = {row.doc_id: set(shingles(row.text)) for row in rows}
    expected = {
        (doc_id, name)
        for doc_id, doc_shingles in shingles_by_doc.items()
        for name, template_shingles in license_shingles
        if template_shingles <= doc_shingles
    }
    assert (
        {row[:2] for row in queries.license_matches(spark, medium_tables).collect()}
        == expected
        != set()
    )
