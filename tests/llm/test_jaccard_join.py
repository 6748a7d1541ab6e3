from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import pyarrow as pa
import pytest

from motormart.llm import jaccard_join, queries, shingles
from motormart.llm.components import connected_components
from motormart.llm.jaccard_join import SimilarityConfig
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    build_documents,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)


def shingle_set(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    )


def brute_force_links(shingle_sets, threshold):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and Fraction(len(a & b), len(a | b)) >= threshold
    }


def find_connected_components(node_count, edges):
    component_ids = list(range(node_count))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def apply_random_edits(rng, tokens, edit_count):
    edited_tokens = list(tokens)
    for _ in range(edit_count):
        position = rng.randrange(len(edited_tokens) + 1)
        edited_tokens[position : position + rng.randint(0, 2)] = words(
            rng, rng.randint(0, 2)
        )
    return edited_tokens


def generate_near_duplicates(seed):
    """Generate chains and clusters of near-duplicates around the similarity threshold, many with shared boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = words(rng, 30), []
    for size in (3, 8, 25, 60, 60, 150, 400):
        variants = [words(rng, size) + boilerplate * rng.randint(0, 1)]
        for _ in range(35):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 50)
                )
            )
        texts += [" ".join(tokens) for tokens in variants]
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, "X", "É", "é", "a b", "a\x0bb", "A  b"]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, block_size=4),
        SimilarityConfig(),
        SimilarityConfig(1, 0.5),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.shingle_words)
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    component_ids = find_connected_components(
        len(shingle_sets), brute_force_links(shingle_sets, similarity.fraction)
    )
    clusters_df = jaccard_join.cluster_near_duplicates(
        build_documents(spark, texts), similarity
    )
    assert sorted(clusters_df.collect()) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids)
    )


def test_pairs_match_brute_force_and_threshold_is_inclusive(spark):
    boundary_texts = [" ".join(map(str, range(size))) for size in (12, 11, 10)]
    texts = [*boundary_texts, *generate_near_duplicates(7)]
    shingle_sets = [shingle_set(text, 3) for text in texts]
    pairs_df, duplicates_df = jaccard_join.find_similar_pairs(
        build_documents(spark, texts), SimilarityConfig(3, 0.9, block_size=5)
    )
    duplicate_to_original = {
        doc_id: shingle_sets.index(doc_shingles)
        for doc_id, doc_shingles in enumerate(shingle_sets)
        if doc_shingles and shingle_sets.index(doc_shingles) != doc_id
    }
    expected = sorted(
        pair
        for pair in brute_force_links(shingle_sets, Fraction(9, 10))
        if not set(pair) & set(duplicate_to_original)
    )
    assert (
        sorted(row[:2] for row in pairs_df.collect()) == expected
        and dict(duplicates_df.collect()) == duplicate_to_original
    )
    assert (0, 1) in expected and (1, 2) not in expected


@pytest.mark.parametrize("group_bytes", [shingles.MAX_GROUP_BYTES, 1000])
def test_prefixes_contain_shingles_with_lowest_document_frequency(spark, group_bytes):
    rng = random.Random(21)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(400)]
    shingle_sets = [
        doc_shingles.tolist()
        for doc_shingles in shingles.iter_shingle_sets(pa.array(texts), 1)
    ]
    doc_frequency = Counter(itertools.chain(*shingle_sets))
    signatures_df = shingles.signatures(
        build_documents(spark, texts), 1, Fraction(1, 5), group_bytes
    )
    for doc_shingles, prefix in zip(
        shingle_sets, collect_ordered_by_id(signatures_df, "prefix"), strict=True
    ):
        lowest_frequencies = sorted(doc_frequency[shingle] for shingle in doc_shingles)[
            : len(prefix)
        ]
        assert prefix and [
            doc_frequency[shingle] for shingle in prefix
        ] == pytest.approx(lowest_frequencies, rel=1 / 8)


def test_signatures_include_duplicate_rows_and_empty_texts(spark):
    rows = [(1, "a b c d")] * 3000 + [(2, None), (2, None), (3, ""), (None, "a b c")]
    signatures_df = shingles.signatures(
        table(spark, rows, "doc_id long, text string"), 3, Fraction(9, 10)
    )
    signature_counts = Counter(
        map(tuple, signatures_df.select("doc_id", "n_shingles").collect())
    )
    assert signature_counts == {(1, 2): 3000, (2, 0): 2, (3, 0): 1, (None, 1): 1}


def test_large_cluster_avoids_quadratic_and_repeated_comparisons(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._JaccardJoin.verified

    def verify_and_record(join, pairs_df):
        verified_df = original_verify(join, pairs_df)
        verified_pairs.extend(row[:2] for row in verified_df.collect())
        return verified_df

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", verify_and_record)
    rng = random.Random(14)
    base_tokens = words(rng, 200)
    docs_df = build_documents(
        spark, [" ".join(apply_random_edits(rng, base_tokens, 1)) for _ in range(1500)]
    )
    assert set(
        collect_ordered_by_id(
            jaccard_join.cluster_near_duplicates(docs_df), "component_id"
        )
    ) == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * 1500


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(random.Random(15), 100_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " and more"]),
        (3, "x"),
        (None, "same text twice"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "component_id",
        "n_shingles",
        "salt",
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        *"01234568",
        "None",
    ]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(16).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
        (None, 8),
        (5000, 1000),
    ]
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 100)] + [
        (n, 1000) for n in (*range(1001, 3000), 5000)
    ]


def test_near_duplicate_query_matches_reference_sql(spark, medium_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert sorted(
        queries.near_duplicate_classes(spark, medium_tables).collect()
    ) == sorted(expected)
