"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.llm import jaccard_join, mixing, secret_scan, tokenizer, toxicity
from motormart.llm.expressions import null_to_empty
from motormart.llm.queries import fit_mixture, read_table
from motormart.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return toxicity.drop_toxic_documents(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Null and empty texts are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain mixture. Each id appears zero to four times in the output."""
    return mixing.resample(
        docs, fit_mixture(docs, read_table(spark, sf_dir, "labels")).rates
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and flag whether they round-trip. Null text is treated as empty."""
    encoded = tokenizer.round_trip(docs, tokenizer.PieceModel.load())
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.col("decoded") == null_to_empty("text"),
    }
    return encoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
