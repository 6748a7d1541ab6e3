"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.storage.scratch import materialize

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_SHARE = 1 / 64


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, max_classes: int
) -> tuple[DataFrame, dict[object, int]]:
    """Sample ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents and ``max_bytes`` of total text.

    Sampling is class-balanced, so rare classes are included in full. Documents are deduplicated by text and label;
    null labels, null ids, and empty or oversized texts are excluded. Also returns the number of eligible texts per
    class, in descending order.
    """
    text_stats = docs.groupBy("doc_id").agg(
        F.min(F.xxhash64("text")).alias("text_hash"),
        F.sum(F.octet_length("text")).alias("n_bytes"),
    )
    valid_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
    eligible = materialize(
        text_stats.where(F.col("n_bytes").between(1, max_bytes * _MAX_SHARE))
        .join(valid_labels, "doc_id")
        .groupBy("label", "text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"))
    )
    class_counts = (
        eligible.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_classes + 1)
        .toArrow()
    )
    if len(class_counts) > max_classes:
        raise ValueError(f"the labels have more than {max_classes} classes")

    spark = docs.sparkSession
    candidates = (
        eligible.join(F.broadcast(spark.createDataFrame(class_counts)), "label")
        .orderBy(deterministic_uniform("text_hash") * F.col("count"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    selected = candidates.select(["doc_id", "label"])[
        : np.sum(np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes)
    ]
    sample = docs.select("doc_id", "text").join(
        F.broadcast(spark.createDataFrame(selected)), "doc_id"
    )
    return sample, dict(
        zip(class_counts["label"].to_pylist(), class_counts["count"].to_pylist())
    )
