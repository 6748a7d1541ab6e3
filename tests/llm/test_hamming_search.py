from __future__ import annotations

import random

import duckdb
import pytest

from motormart.llm import hamming_search, queries
from tests.llm.building import collect_ordered_by_id, table, add_conflicting_columns

CODES_SCHEMA = "id long, code array<long>"


def build_codes_df(spark, codes, n_bits):
    def split_into_longs(code):
        return [
            ((code >> shift) + (1 << 63)) % (1 << 64) - (1 << 63)
            for shift in range(0, n_bits, 64)
        ]

    return table(
        spark,
        [(code_id, split_into_longs(code)) for code_id, code in enumerate(codes)],
        CODES_SCHEMA,
    )


def brute_force_top_k(query_codes, codes, k):
    return [
        (query_id, rank, code_id, distance)
        for query_id, query in enumerate(query_codes)
        for rank, (distance, code_id) in enumerate(
            sorted(
                ((query ^ code).bit_count(), code_id)
                for code_id, code in enumerate(codes)
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("n_bits", "k"), [(64, 10), (70, 3), (5, 60)])
def test_matches_brute_force_with_skewed_codes_and_ties(spark, n_bits, k):
    rng = random.Random(n_bits)
    hot_code = rng.getrandbits(n_bits)
    codes = [rng.getrandbits(n_bits) for _ in range(500)] + [hot_code] * 500
    codes += [
        hot_code ^ 1 << rng.randrange(n_bits) ^ 1 << rng.randrange(n_bits)
        for _ in range(500)
    ]
    rng.shuffle(codes)
    query_codes = [*codes[:30], hot_code ^ ((1 << n_bits) - 1)]
    neighbors_df = hamming_search.find_nearest_neighbors(
        *(build_codes_df(spark, side, n_bits) for side in (query_codes, codes)),
        n_bits,
        k,
        part_size=50,
    )
    assert sorted(neighbors_df.collect()) == brute_force_top_k(query_codes, codes, k)


def test_handles_edge_cases_and_corpus_smaller_than_k(spark):
    rows = [(1, [0]), (1, [0]), (2, [7]), (3, None), (None, [1]), (4, []), (5, [None])]
    codes_df = add_conflicting_columns(
        table(spark, rows, CODES_SCHEMA), "key", "segment", "query_id"
    )
    assert sorted(
        hamming_search.find_nearest_neighbors(codes_df, codes_df, 3).collect()
    ) == [
        *((1, 1, 1, 0), (1, 2, 2, 3)),
        *((2, 1, 2, 0), (2, 2, 1, 3)),
    ]
    assert (
        hamming_search.find_nearest_neighbors(codes_df, codes_df.limit(0), 3).collect()
        == []
    )
    assert (
        hamming_search.find_nearest_neighbors(codes_df.limit(0), codes_df, 3).collect()
        == []
    )


def test_only_positive_elements_set_bits(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0], [1.0] * 70]
    vectors_df = table(spark, enumerate(vectors), "doc_id long, vector array<float>")
    codes = collect_ordered_by_id(
        vectors_df.withColumn("code", hamming_search.sign_code(vectors_df.vector, 66)),
        "code",
    )
    assert codes == [None, None, [33, 0], [-1, 3]]


def test_nearest_codes_query_has_full_recall(spark, medium_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_tables}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.NEAREST_CODES_SQL).fetchall()
    assert sorted(queries.nearest_codes(spark, medium_tables).collect()) == sorted(
        expected
    )
