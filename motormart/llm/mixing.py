"""Corpus resampling to target domain weights, using soft domain assignments.

A domain classifier trained on a labelled table gives each document a posterior. A document of n tokens sampled at
rate r is then expected to contribute r * n * p(d) tokens to domain d. The sampling rates are fitted by projected
gradient descent on the squared residuals between those totals and the targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import subword_model
from motormart.llm.batches import map_batches, map_column
from motormart.llm.expressions import with_fields
from motormart.llm.sampling import deterministic_uniform
from motormart.llm.subword_model import SubwordModel, TrainingConfig
from motormart.storage.scratch import materialize

# Most words and the punctuation carry domain signal, so a small sample and short n-grams are enough.
DOMAIN_TRAINING = TrainingConfig(
    max_bytes=3 << 20,
    ngram_sizes=(1, 2, 3),
    ignored=None,
    with_shape=True,
    steps=30,
    learning_rate=0.12,
)
# Each pass tries these multiples of the guaranteed-descent step, plus Newton steps with these damping factors.
_STEP_SIZES = 4.0 ** np.arange(3)
_DAMPING_FACTORS = 0.3 ** np.arange(1, 10)


@dataclass(frozen=True)
class MixtureTargets:
    """Target domain weights and sampling limits.

    Domains listed in ``weights`` get that share of ``token_budget``, which defaults to the corpus size. The others
    split the remainder in proportion to their size raised to the power ``smoothing``. Shares are normalized to sum to
    1 over the domains present in the corpus. ``max_rate`` caps the expected number of copies of any document.
    """

    weights: Mapping[object, float] | None = None
    smoothing: float = 0.5
    token_budget: float | None = None
    max_rate: float = 4.0

    def tokens(self, domains: Sequence, corpus_tokens: np.ndarray) -> np.ndarray:
        """Return each domain's target token count, given its token count before resampling."""
        weights = self.weights or {}
        if min([*weights.values(), self.max_rate, self.token_budget or 0]) < 0:
            raise ValueError("weights, budget and rates cannot be negative")
        explicit_shares = np.array([weights.get(domain, 0.0) for domain in domains]) * (
            corpus_tokens > 0
        )
        smoothed_sizes = (
            np.array([domain not in weights for domain in domains])
            * (corpus_tokens > 0)
            * corpus_tokens**self.smoothing
        )
        shares = explicit_shares + max(
            1 - explicit_shares.sum(), 0
        ) * smoothed_sizes / (smoothed_sizes.sum() or 1)
        return (
            shares
            / (shares.sum() or 1)
            * (corpus_tokens.sum() if self.token_budget is None else self.token_budget)
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with each domain's ``target`` and ``expected`` token counts.

    If the targets are infeasible, the rates are the closest fit and ``matched`` is False.
    """

    rates: DataFrame
    target: dict[object, float]
    expected: dict[object, float]
    matched: bool


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DOMAIN_TRAINING
) -> SubwordModel:
    """Train a text classifier for ``labels.domain`` on a sample, joining on ``doc_id`` and ignoring nulls."""
    return subword_model.train(
        docs, labels.select("doc_id", F.col("domain").alias("label")), config
    )


def predict_domain_posteriors(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (words) and the ``posterior`` over the model's classes for each full ``text``.

    Null or empty texts have zero tokens. Duplicate rows are preserved; rows with a null ``doc_id`` are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> pa.Array:
        bags = broadcast_model.value.bags(texts)
        posteriors = pa.array(
            list(broadcast_model.value.posteriors(bags)), pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays(
            [bags.lengths(), posteriors], ["n_tokens", "posterior"]
        )

    prediction = map_column(
        F.col("text"), classify, "n_tokens long, posterior array<double>"
    )
    valid_docs = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    return with_fields(valid_docs, prediction, "n_tokens", "posterior").drop("text")


def _to_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), len(posteriors[0]))


def _compute_rates(
    posteriors: np.ndarray, steps: Sequence[np.ndarray], max_rate: float
) -> np.ndarray:
    """Recompute sampling rates by replaying the descent steps from an initial rate of 1.

    Each step holds one value per domain, so per-document rates never need to be stored or transferred.
    """
    rates = np.full(len(posteriors), min(1.0, max_rate))
    for step in steps:
        rates = (rates + posteriors @ step).clip(0, max_rate)
    return rates


def _evaluate_steps(
    posteriors_df: DataFrame,
    steps: Sequence[np.ndarray],
    candidate_steps: np.ndarray,
    max_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected tokens per domain and their Jacobian for each candidate applied after ``steps``, in one pass.
    The Jacobian is with respect to a further step; documents with clipped rates do not contribute to it.
    """
    shape = (
        len(candidate_steps),
        1 + candidate_steps.shape[1],
        candidate_steps.shape[1],
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            posteriors = _to_matrix(batch["posterior"])
            tokens = posteriors * batch["n_tokens"].to_numpy()[:, None]
            for acc, unclipped in zip(
                sums,
                _compute_rates(posteriors, steps, max_rate)
                + candidate_steps @ posteriors.T,
            ):
                rates = unclipped.clip(0, max_rate)
                acc += np.vstack([rates, posteriors.T * (rates == unclipped)]) @ tokens
        yield pa.record_batch({"cell": np.arange(sums.size), "tokens": sums.ravel()})

    sums = np.zeros(shape)
    partial_sums = map_batches(
        posteriors_df.select("n_tokens", "posterior"),
        aggregate_partition,
        "cell long, tokens double",
    )
    for cell, tokens in (
        partial_sums.groupBy("cell")
        .sum("tokens")
        .coalesce(len(candidate_steps))
        .collect()
    ):
        sums.flat[cell] = tokens
    return sums[:, 0], sums[:, 1:]


def _generate_candidate_steps(
    residuals: np.ndarray, domain_sizes: np.ndarray, jacobian: np.ndarray
) -> np.ndarray:
    """Return gradient and damped Newton steps; gradient steps alone converge slowly when domains overlap."""
    newton_steps = [
        np.linalg.solve(jacobian + damping * np.diag(domain_sizes), residuals)
        for damping in _DAMPING_FACTORS
    ]
    return np.vstack([_STEP_SIZES[:, None] * residuals / domain_sizes, *newton_steps])


def fit_rates(
    posteriors_df: DataFrame,
    domains: Sequence,
    targets: MixtureTargets = MixtureTargets(),
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit a sampling ``rate`` between 0 and ``targets.max_rate`` for each row from ``predict_domain_posteriors``.

    Each squared residual is normalized by domain size and each document's gradient by its length, so a step size of 1
    is safe at any scale and equal posteriors get equal rates. The descent stops when every residual is within
    ``tolerance`` relative to its target (or to the domain size if the target is zero), or when no step reduces the
    remaining error by more than that fraction.
    """
    posteriors_df = materialize(posteriors_df)
    (corpus_tokens,), (jacobian,) = _evaluate_steps(
        posteriors_df, [], np.zeros((1, len(domains))), np.inf
    )
    target = targets.tokens(domains, corpus_tokens)
    domain_sizes = np.maximum(corpus_tokens, 1)
    steps, expected, error = [], corpus_tokens * min(1.0, targets.max_rate), np.inf
    while not (
        matched := bool(
            np.all(
                abs(target - expected)
                <= tolerance * np.where(target > 0, target, domain_sizes)
            )
        )
    ):
        candidate_steps = _generate_candidate_steps(
            target - expected, domain_sizes, jacobian
        )
        totals, jacobians = _evaluate_steps(
            posteriors_df, steps, candidate_steps, targets.max_rate
        )
        errors = ((target - totals) ** 2 / domain_sizes).sum(axis=1)
        if errors.min() >= error * (1 - tolerance):
            break
        best = errors.argmin()
        steps, expected, jacobian, error = (
            [*steps, candidate_steps[best]],
            totals[best],
            jacobians[best],
            errors[best],
        )

    rate = map_column(
        F.col("posterior"),
        lambda batch: pa.array(
            _compute_rates(_to_matrix(batch), steps, targets.max_rate)
        ),
        "double",
    )
    target_by_domain, expected_by_domain = (
        dict(zip(domains, tokens.tolist())) for tokens in (target, expected)
    )
    return Mixture(
        posteriors_df.withColumn("rate", rate),
        target_by_domain,
        expected_by_domain,
        matched,
    )


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace ``n_copies`` by stochastically rounding ``rate``, deterministic given ``doc_id`` and ``seed``."""
    return rates.withColumn(
        "n_copies",
        F.floor(F.col("rate") + deterministic_uniform("doc_id", F.lit(seed))).cast(
            "int"
        ),
    )


def resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` by its sampled copy count, keeping all columns. Rows without a rate appear once."""
    copy_counts = (
        with_copy_counts(rates, seed)
        .groupBy("doc_id")
        .agg(F.max("n_copies").alias("n_copies"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id", "left"
    )
    return joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.coalesce("n_copies", F.lit(1))))
    ).select("row.*")
