"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from motormart.llm import queries, randomness, secret_scan
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    build_documents,
    get_executed_plan,
    table,
    add_conflicting_columns,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def pattern_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def key(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def collect_secret_spans(docs_df):
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_ordered_by_id(secret_scan.find_secrets(docs_df), "secrets")
    ]


def test_pattern_spans_and_redaction_match_python_reference(spark):
    rng = random.Random(10)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "\u017fecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
    ]
    fragments += [
        "AKIA",
        "AB12CD",
        "\ufeff",
        "token=",
        "abcdef0123456789",
        "\U0001f9ff",
        "\n",
        "é.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    docs_df = build_documents(spark, texts)
    spans_by_doc = collect_secret_spans(docs_df)
    assert [
        [span for span in spans if span[0] != "random"] for spans in spans_by_doc
    ] == list(map(pattern_spans, texts))
    assert {span[0] for spans in spans_by_doc for span in spans} >= {
        "assign",
        "access",
        "hex",
    }
    for text, spans, redacted in zip(
        texts,
        spans_by_doc,
        collect_ordered_by_id(secret_scan.redact(docs_df, placeholder="#"), "text"),
    ):
        unredacted_chars = [
            char
            for offset, char in enumerate(text)
            if not any(start <= offset < end for _, start, end in spans)
        ]
        assert redacted.replace("#", "") == "".join(unredacted_chars) and (
            "#" in redacted
        ) == bool(spans)


def test_randomness_p_values_are_calibrated_across_key_lengths(spark):
    rng = random.Random(11)
    cases = [("hex", 20), ("base32", 32), ("base62", 20), ("base64", 200)]
    tokens_df = table(
        spark,
        [(key(rng, *case), case[0]) for case in cases for _ in range(800)],
        "key string, code string",
    )
    scored_df = tokens_df.withColumn(
        "p",
        randomness.p_value(
            randomness.compute_randomness_scores(tokens_df.key, tokens_df.code)
        ),
    )
    for _, p_values in scored_df.groupBy("code").agg(F.collect_list("p")).collect():
        assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
            [0.1, 0.5, 0.9], abs=0.07
        )


def test_each_randomness_score_detects_its_target_pattern(spark):
    tokens_df = build_documents(
        spark, ["07f8" * 10, "01234567" * 4 + "89abcdef" * 4, "0f1e2d3c4b5a6978" * 3]
    )
    scored_df = tokens_df.withColumn(
        "scores",
        randomness.compute_randomness_scores(
            tokens_df.text, randomness.infer_encoding(tokens_df.text)
        ),
    )
    few_symbols, two_runs, alternating = collect_ordered_by_id(scored_df, "scores")
    assert (
        few_symbols["uniformity"] > 5
        and two_runs["runs"] < -5
        and alternating["serial"] < -4
    )


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    rng = random.Random(12)
    keys = [
        key(rng, encoding, length)
        for encoding in randomness.ALPHABETS
        for length in (24, 31, 40, 64) * 5
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "31415926535897932384626433",
    ]
    non_secrets += [
        "usr/local/lib/python3/site-packages",
        "2024-03-05-minutes-of-the-meeting",
        "A1" * 20,
        "-" * 40,
    ]
    spans_by_doc = collect_secret_spans(
        build_documents(
            spark, [f"é {token}, and so on" for token in (*keys, *non_secrets)]
        )
    )
    assert (
        np.mean(
            [
                [span[1:] for span in spans] == [(2, 2 + len(secret))]
                for secret, spans in zip(keys, spans_by_doc)
            ]
        )
        > 0.96
    )
    assert spans_by_doc[len(keys) :] == [[]] * len(non_secrets)


def test_fdr_cutoff_is_higher_for_strata_with_many_non_secrets(spark):
    rng = np.random.default_rng(13)
    secret_p_values = rng.random(300)
    non_secret_p_values = rng.random(5000) ** 2 / 50
    rows = [("clean", p) for p in secret_p_values] + [
        ("crowded", p) for p in (*secret_p_values, *non_secret_p_values)
    ]
    cutoffs = randomness.compute_fdr_cutoffs(
        table(spark, rows, "stratum string, p double"), max_fdr=0.05
    )
    false_positives, true_positives = (
        np.sum(p > cutoffs["crowded"]) for p in (non_secret_p_values, secret_p_values)
    )
    assert (
        cutoffs["clean"] < 0.005
        and true_positives > 270
        and false_positives <= 0.05 * (true_positives + false_positives)
    )


def test_handles_edge_cases_and_long_documents(spark):
    docs_df = add_conflicting_columns(
        build_documents(spark, [*EDGE_CASE_TEXTS, "é token=abcdefgh\n" * 20_000]),
        "secrets",
        "token",
    )
    spans_by_doc = collect_secret_spans(docs_df)
    assert (
        spans_by_doc[:8] == [[]] * 8
        and len(spans_by_doc[8]) == 20_000
        and spans_by_doc[8][-1] == ("assign", 339_991, 339_999)
    )
    redacted_df = secret_scan.redact(docs_df)
    assert (
        collect_ordered_by_id(redacted_df, "text")
        == [*EDGE_CASE_TEXTS, "é token=[SECRET]\n" * 20_000]
        and redacted_df.columns == docs_df.columns
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(redacted_df))
        and collect_secret_spans(docs_df.limit(0)) == []
    )


def test_secret_findings_query_lists_and_hashes_spans(spark, medium_tables):
    texts = collect_ordered_by_id(
        queries.read_table(spark, medium_tables, "documents"), "text"
    )
    for text, row in zip(
        texts,
        sorted(queries.secret_findings(spark, medium_tables).collect()),
        strict=True,
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in pattern_spans(text, whole_matches=True)
        )
        counts = [serialized_spans.count(kind) for kind, *_ in PATTERNS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_secret_findings_query_includes_assignment_name_and_checks_only_value_length(
    spark, tmp_path
):
    expected = {
        "\U0001f9ff Token = 'abcdefgh'": "assign:2:19",
        "password = 'abcdefg'": "",
        f"secret:{'ab' * 16}": "assign:0:39,hex:7:39",
        "AKIA01234567TOKEN=abcdefgh": "access:0:17,assign:12:26",
    }
    build_documents(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, serialized_spans in zip(rows, expected.values(), strict=True):
        counts = [serialized_spans.count(kind) for kind, *_ in PATTERNS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
