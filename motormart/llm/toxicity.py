"""Toxicity scoring with a bag-of-subwords classifier trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm import subword_model
from motormart.llm.batches import map_column
from motormart.llm.subword_model import SubwordModel, TrainingConfig

THRESHOLD = 0.5
# Allow for label noise: annotators disagree, and a label can go stale when the text changes.
TRAINING = TrainingConfig(label_noise=0.1)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING
) -> SubwordModel:
    """Train a text-only classifier for ``labels.toxic`` (0 or 1, by ``doc_id``) on a sample bounded by ``config``.

    Null labels and labels for unknown documents are ignored. A document with conflicting labels counts as toxic.
    """
    return subword_model.train(
        docs, labels.select("doc_id", (F.col("toxic") != 0).alias("label")), config
    )


def _scores(docs: DataFrame, model: SubwordModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    is_toxic = np.array(model.classes, float)

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = broadcast_model.value.bags(texts)
        return pa.array(
            broadcast_model.value.posteriors(bags) @ is_toxic * (bags.lengths() > 0)
        )

    return map_column(F.col("text"), score_batch, "double")


def score(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (0 or 1).

    Null, empty or blank text scores 0, as does every text if the model was trained without toxic examples. A score at
    or above ``threshold`` predicts 1. Preserves all rows, including duplicates, without a shuffle.
    """
    scored_df = docs.withColumn("score", _scores(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input schema unchanged."""
    return docs.where(_scores(docs, model) < threshold)
