from __future__ import annotations

import random

import pytest

import corpus_pipeline
from motormart.llm import queries
from motormart.storage.scratch import materialize
from tests.llm.building import generate_text, table, add_conflicting_columns


@pytest.fixture
def folder(spark, tmp_path):
    """Input directory with 40 toxic documents, 100 clean ones and edge cases. The toxic word and secret are fake."""
    rng = random.Random(19)
    texts = [
        generate_text(rng, 80) + " blatherox" * 3 * (doc_id < 40)
        for doc_id in range(140)
    ]
    texts += [
        texts[50],
        texts[51] + " more",
        f"{generate_text(rng, 60)} token=abcd1234efgh.",
        None,
        "",
        generate_text(rng, 50_000),
    ]
    rows = [
        (doc_id, text, "xx" if text else None, None, len(text) if text else None)
        for doc_id, text in enumerate(texts)
    ]
    table(spark, [*rows, rows[60]], queries.TABLES["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, 1, int(doc_id < 40)) for doc_id in range(0, 140, 2)]
    table(spark, labels, queries.TABLES["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = add_conflicting_columns(
        queries.read_table(spark, folder, "documents"),
        "score",
        "component_id",
        "quality",
        "rate",
    )
    columns, stage_rows = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        stage_rows[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    assert {row.doc_id for row in stage_rows["toxicity"]} == set(range(40, 146))
    assert [row.doc_id for row in stage_rows["near_duplicates"]] == [
        *range(40, 140),
        *range(142, 146),
    ]
    (redacted,) = (
        new
        for old, new in zip(stage_rows["near_duplicates"], stage_rows["secrets"])
        if old.text != new.text
    )
    assert redacted.text.endswith(" token=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert (
        stage_rows["mixing"] == stage_rows["secrets"]
        and len(stage_rows["tokens"]) == 104
    )
    assert all(
        row.round_trips and row.ids[0] == 1 and len(row.ids) == row.n_tokens
        for row in stage_rows["tokens"]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], queries.TABLES[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.collect() == [] and "ids" in result_df.columns
