from __future__ import annotations

import gc
import hashlib
import os
import pickle
import random
import sys
import weakref

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from motormart.llm import queries, tokenizer
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    build_documents,
    get_executed_plan,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return tokenizer.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def assert_same_ids(model, library, text):
    assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(
        text, add_bos=True, add_eos=True
    ), text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text(" ▁\n\t-=.*_aeinst", max_size=80))
def test_encode_matches_sentencepiece(model, library, text):
    assert_same_ids(model, library, text)


def test_merge_order_matches_sentencepiece_for_repeated_and_concatenated_pieces(
    model, library
):
    rng = random.Random(1)
    for symbol in (" ", "-", "a", "=", "ab", " .", "<s>", "<0x41>"):
        for count in range(70):
            assert_same_ids(model, library, f"{symbol * count}the{symbol * count}")
    for _ in range(20_000):
        assert_same_ids(
            model,
            library,
            "".join(library.id_to_piece(rng.choices(range(259, 32_000), k=3))),
        )


def test_decode_matches_sentencepiece(model, library):
    rng = random.Random(2)
    id_pools = [
        range(32_000),
        range(3),
        range(131, 259),
        [259, 28705, 35, 264],
        [229, 153, 132],
    ]
    for _ in range(5000):
        ids = [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(0, 6))]
        assert model.decode(np.array(ids, int)) == library.decode(ids), ids


def test_full_caches_do_not_affect_encoding(monkeypatch, library):
    monkeypatch.setattr(tokenizer, "_CACHED_WORDS", 8)
    monkeypatch.setattr(tokenizer, "_CACHED_PAIRS", 200)
    assert_same_ids(tokenizer.PieceModel.load(), library, tokenizer.__doc__ * 2)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_handles_edge_cases_and_long_documents(spark, model, packed):
    texts = [*EDGE_CASE_TEXTS, "a" * 300_000, "long text " * 300_000]
    docs_df = add_conflicting_columns(build_documents(spark, texts), "ids", "decoded")
    round_trip_df = tokenizer.round_trip(docs_df, model, packed)
    two_step_df = tokenizer.decode(tokenizer.encode(docs_df, model, packed), model)
    assert (
        collect_ordered_by_id(round_trip_df, "decoded")
        == collect_ordered_by_id(two_step_df, "decoded")
        == [text or "" for text in texts]
    )
    assert (
        round_trip_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(round_trip_df)
    )
    assert tokenizer.round_trip(docs_df.limit(0), model, packed).collect() == []


def test_invalid_ids_decode_to_null(spark, model):
    ids_df = table(
        spark,
        enumerate([None, [1, None], [32_000], [-1], []]),
        "doc_id long, ids array<int>",
    )
    assert collect_ordered_by_id(tokenizer.decode(ids_df, model), "decoded") == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_token_digests_query_matches_sentencepiece(spark, medium_tables, library):
    texts = collect_ordered_by_id(
        queries.read_table(spark, medium_tables, "documents"), "text"
    )
    expected = [
        (
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (np.array(ids, "<u4"), library.decode(ids).encode())
            ),
        )
        for ids in library.encode(
            [text or "" for text in texts], add_bos=True, add_eos=True
        )
    ]
    assert [
        row[1:] for row in sorted(queries.token_digests(spark, medium_tables).collect())
    ] == expected


def test_unpickled_model_is_garbage_collected_after_use():
    unpickled = pickle.loads(pickle.dumps(tokenizer.PieceModel.load()))
    assert unpickled.encode("some words") == tokenizer.PieceModel.load().encode(
        "some words"
    )
    unpickled = weakref.ref(unpickled)
    gc.collect()
    assert unpickled() is None


def test_word_cache_memory_is_bounded_for_large_entries():
    cache = tokenizer._WordCache(lambda word: word.encode() * 4)
    for index in range(60_000):
        word = f"{index:\U0001f9ff>64}"
        assert cache[word] == word.encode() * 4
    assert 0 < sum(map(sys.getsizeof, (*cache, *cache.values()))) < 33 << 20
