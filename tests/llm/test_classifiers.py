from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motormart.llm import language, queries, subword_model, toxicity, words
from motormart.llm.sampling import sample_labelled_docs
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    build_documents,
    get_executed_plan,
    generate_text,
    table,
    add_conflicting_columns,
)

# Synthetic insults and languages.
INSULTS = ["scrunchwit", "blatherox", "quexling"]
LANGUAGES = {
    f"l{i}": [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    for i, consonants in enumerate(
        ["bcd", "dfg", "ghj", "jkl", "lmn", "npq", "qrs", "stv", "vwx", "xzж"]
    )
}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.choices(INSULTS, k=2 * (doc_id % 4 == 0)))}"
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(390)] + [
        (0, 0),
        (391, None),
        (None, 1),
        (9999, 1),
    ]
    return toxicity.train(
        build_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        table(spark, labels, "doc_id long, toxic int"),
    )


@pytest.fixture(scope="module")
def labelled_languages(spark):
    rng = random.Random(5)
    rows = [
        (generate_text(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(15)
    ]
    rows += [(None, "l0"), ("", "l1"), ("no label", None)]
    return table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = build_documents(
        spark, [f"text {i:015d}" for i in range(1000)] + ["a copy"] * 500
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") < 20).alias("label"))
    sample_df, class_counts = sample_labelled_docs(
        docs_df, labels_df, max_rows=100, max_bytes=10_000, max_classes=2
    )
    assert class_counts == {False: 981, True: 20}
    assert Counter(row.label for row in sample_df.collect()) == {False: 80, True: 20}
    small_sample_df, _ = sample_labelled_docs(
        docs_df.repartition(7), labels_df, max_rows=100, max_bytes=1400, max_classes=2
    )
    assert len(sampled_rows := set(small_sample_df.collect())) in (
        69,
        70,
    ) and sampled_rows < set(sample_df.collect())


def test_ngrams_are_independent_of_chunk_boundaries(monkeypatch):
    def count_ngrams():
        chunks = words.character_ngrams(
            pa.array(["abcdefghijkl", "", "é", "xy"]), (2, 4)
        )
        return Counter(
            pair
            for chunk in chunks
            for pair in zip(chunk.word + chunk.words.start, chunk.hashes)
        )

    expected = count_ngrams()
    monkeypatch.setattr(words, "_CHARACTERS_AT_ONCE", 5)
    assert count_ngrams() == expected and expected.total() == (13 + 11) + 2 + (3 + 1)


def test_toxicity_flags_unseen_misspellings_but_not_clean_texts(spark, toxicity_model):
    rng = random.Random(6)
    misspellings = [
        "scrunchwitt",
        "blatherrox",
        "QUEXLINGS!",
        "s.c.r.u.n.c.h.w.i.t",
        "bl4therox",
    ]
    texts = [f"{generate_text(rng, 15)} {word}" for word in misspellings] + [
        generate_text(rng, size) for size in (1, 15, 60, 5000)
    ]
    assert (
        collect_ordered_by_id(
            toxicity.score(build_documents(spark, texts), toxicity_model), "predicted"
        )
        == [1] * 5 + [0] * 4
    )


@pytest.mark.parametrize("one_in", [2, 10, 100])
def test_training_is_robust_to_label_noise_and_class_imbalance(one_in):
    rng = random.Random(10)
    toxic_mask = np.arange(3000) % one_in == 0
    texts = pa.array(
        [
            f"{generate_text(rng, 60)} {' '.join(rng.choices(INSULTS, k=3 * int(is_toxic)))}"
            for is_toxic in toxic_mask
        ]
    )
    mislabelled_mask = np.arange(3000) % (10 * one_in) == 1

    def fit_and_score_held_out(config):
        model = subword_model.fit(
            texts[:2000],
            (toxic_mask | mislabelled_mask)[:2000].astype(int),
            [False, True],
            config,
        )
        return model.posteriors(model.bags(texts[2000:]))[:, 1]

    scores = fit_and_score_held_out(toxicity.TRAINING)
    baseline_scores = fit_and_score_held_out(replace(toxicity.TRAINING, label_noise=0))
    assert np.array_equal(scores >= toxicity.THRESHOLD, toxic_mask[2000:])
    assert (
        scores[~toxic_mask[2000:]].mean() < baseline_scores[~toxic_mask[2000:]].mean()
    )


def test_toxicity_handles_edge_cases_and_long_documents(spark, toxicity_model):
    text_with_toxic_suffix = (
        generate_text(random.Random(7), 400_000) + " quexling" * 40_000
    )
    docs_df = add_conflicting_columns(
        build_documents(spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix]),
        "score",
        "predicted",
    )
    scored_df = toxicity.score(docs_df, toxicity_model)
    scores = collect_ordered_by_id(scored_df, "score")
    assert (
        scores[:3] == [0, 0, 0]
        and scores[6] == scores[7]
        and max(scores[:8]) < 0.5 < scores[8]
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert (
        collect_ordered_by_id(
            toxicity.drop_toxic_documents(docs_df, toxicity_model), "score"
        )
        == ["theirs"] * 8
    )


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_toxicity_scores_are_zero_without_positive_labels(spark, labels):
    docs_df = build_documents(spark, EDGE_CASE_TEXTS)
    model = toxicity.train(docs_df, table(spark, labels, "doc_id long, toxic int"))
    assert collect_ordered_by_id(toxicity.score(docs_df, model), "score") == [0] * 8
    assert toxicity.score(docs_df.limit(0), model).collect() == []


def test_toxicity_accuracy_on_held_out_documents(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 10 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 150 * confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("slot_bits", [20, 12])
def test_language_detection_tolerates_high_filter_false_positive_rates(
    spark, labelled_languages, slot_bits
):
    rng = random.Random(8)
    filters = language.train(
        labelled_languages, language.TrainingConfig(slot_bits=slot_bits)
    )
    unseen_df = build_documents(
        spark,
        [generate_text(rng, 30, syllables).title() for syllables in LANGUAGES.values()],
    )
    assert collect_ordered_by_id(
        language.detect_language(unseen_df, filters), "lang_pred"
    ) == list(LANGUAGES)
    assert (filters.false_positive_rates().min() > 0.2) == (slot_bits == 12)
    unknown_language_text = generate_text(
        rng, 20_000, [chr(code_point) for code_point in range(0x4E00, 0x6000)]
    )
    assert np.abs(filters.coverage(pa.array([unknown_language_text]))).max() < 0.02


def test_language_detection_handles_edge_cases_and_long_documents(
    spark, labelled_languages
):
    filters = language.train(
        add_conflicting_columns(
            labelled_languages.union(labelled_languages), "label", "n"
        )
    )
    mostly_l4_text = generate_text(
        random.Random(9), 100_000, LANGUAGES["l0"]
    ) + generate_text(random.Random(9), 400_000, LANGUAGES["l4"])
    docs_df = add_conflicting_columns(
        build_documents(spark, [None, "", "42 !? \u0301", "語", mostly_l4_text]),
        "lang_pred",
        "score",
    )
    predictions_df = language.detect_language(docs_df, filters)
    assert collect_ordered_by_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "l0",
        "l4",
    ]
    assert (
        collect_ordered_by_id(predictions_df, "score")[:4] == [0, 0, 0, 0]
        and predictions_df.columns == docs_df.columns
    )
    assert (
        collect_ordered_by_id(
            language.detect_language(
                docs_df, language.train(labelled_languages.limit(0))
            ),
            "lang_pred",
        )
        == ["und"] * 5
    )
    assert language.detect_language(docs_df.limit(0), filters).collect() == []


def test_language_detection_accuracy_on_held_out_documents(spark, medium_tables):
    docs_df = queries.read_table(spark, medium_tables, "documents")
    rows = (
        queries.language_predictions(spark, medium_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
