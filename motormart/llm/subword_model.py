"""A text classifier that feeds mean-pooled subword embeddings into a linear softmax layer.

Subwords are character n-grams hashed into a fixed number of buckets, so an unseen misspelling still shares most of
its embeddings with the correct spelling (Joulin et al., 2017). The embeddings and softmax layer are trained jointly
in NumPy on a bounded sample; all texts are then scored in batches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motormart.llm.batches import map_batches
from motormart.llm.sampling import sample_labelled_docs
from motormart.llm.words import (
    NOT_LETTERS_OR_DIGITS,
    Ngrams,
    WordBags,
    character_ngrams,
)

BUCKETS = 1 << 22
MAX_CLASSES = 64
_BIAS_FEATURE_SCALE = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample has at most ``max_rows`` labelled documents and ``max_bytes`` of text. A subword gets an embedding if its
    share in some class exceeds the base rate by ``confidence`` standard errors and it ranks in the top ``max_subwords``
    by that margin; all others map to the zero vector. Characters that match ``ignored`` are removed.
    ``with_shape`` adds length and repetition features, which mean pooling would otherwise lose.
    ``label_noise`` is the fraction of the rarest class's labels that may be unsupported by their texts.
    """

    max_rows: int = 12_000
    max_bytes: int = 24 << 20
    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7)
    ignored: str | None = NOT_LETTERS_OR_DIGITS
    with_shape: bool = False
    label_noise: float = 0.0
    confidence: float = 3.0
    max_subwords: int = 4_000
    dimensions: int = 16
    steps: int = 60
    learning_rate: float = 0.15
    seed: int = 0


def _bucket_ids(ngrams: Ngrams) -> np.ndarray:
    return (ngrams.hashes & np.uint64(BUCKETS - 1)).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_bias_features(bags: WordBags, config: TrainingConfig) -> np.ndarray:
    intercept = np.ones((bags.n_texts, 1))
    if not config.with_shape:
        return intercept
    n_words = bags.lengths() + 1
    n_distinct = bags.distinct().lengths() + 1
    # By Heaps' law, the vocabulary size of prose grows roughly as its length to this power.
    repetition = np.maximum(0.85 * np.log(n_words) - np.log(n_distinct), 0)
    return np.column_stack(
        [
            intercept,
            _BIAS_FEATURE_SCALE * repetition,
            _BIAS_FEATURE_SCALE * np.maximum(1 - n_words / 50, 0),
        ]
    )


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier.

    ``embeddings`` has one row per entry in ``buckets``; ``weights`` and ``bias`` have one column per class.
    """

    classes: list
    training: TrainingConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bags(self, texts: pa.Array) -> WordBags:
        """Tokenize texts into bags of words with the same preprocessing as in training."""
        return WordBags.of(texts, self.training.ignored)

    def posteriors(self, bags: WordBags) -> np.ndarray:
        """Return class probabilities, one row per text. A text without words is scored from the bias alone."""
        # Mean pooling is linear, so the weights can be applied to the embeddings first, which is cheaper.
        pooling = _MeanPooling(bags, self.buckets, self.training.ngram_sizes)
        logits = pooling.forward(self.embeddings @ self.weights)
        return _softmax(logits + _build_bias_features(bags, self.training) @ self.bias)


class _MeanPooling:
    """A sparse linear map that averages bucket vectors over all of a text's subwords, summing per word first."""

    def __init__(
        self, bags: WordBags, buckets: np.ndarray, ngram_sizes: tuple[int, ...]
    ):
        self._n_texts = bags.n_texts
        self._n_words = len(bags.vocabulary)
        self._n_rows = len(buckets)
        has_vector = np.zeros(BUCKETS, bool)
        bucket_to_row = np.zeros(BUCKETS, np.int32)
        has_vector[buckets], bucket_to_row[buckets] = True, np.arange(len(buckets))
        ngram_counts = np.zeros((1, self._n_words))
        word_indices = [np.empty(0, np.int64)]
        row_indices = [np.empty(0, np.int64)]
        for ngrams in character_ngrams(bags.vocabulary, ngram_sizes):
            ngram_counts[0, ngrams.words] += ngrams.sum_per_word()
            known_ngrams = ngrams.where(has_vector[_bucket_ids(ngrams)])
            word_indices.append(known_ngrams.word + known_ngrams.words.start)
            row_indices.append(bucket_to_row[_bucket_ids(known_ngrams)])
        self._owner = np.concatenate(word_indices)
        self._row = np.concatenate(row_indices)
        has_known_ngram = (np.bincount(self._owner, minlength=self._n_words) > 0)[
            bags.word
        ]
        self._word = bags.word[has_known_ngram].astype(np.int64)
        self._text = bags.text[has_known_ngram].astype(np.int64)
        self._subwords = np.maximum(bags.sum_per_text(ngram_counts)[0], 1)

    def forward(self, vectors: np.ndarray) -> np.ndarray:
        means = np.empty((self._n_texts, vectors.shape[1]))
        for dim, column in enumerate(vectors.T):
            per_word = np.bincount(self._owner, column[self._row], self._n_words)
            means[:, dim] = (
                np.bincount(self._text, per_word[self._word], self._n_texts)
                / self._subwords
            )
        return means

    def backward(self, grad_output: np.ndarray) -> np.ndarray:
        gradient = np.empty((self._n_rows, grad_output.shape[1]))
        for dim, column in enumerate(grad_output.T):
            per_word = np.bincount(
                self._word, (column / self._subwords)[self._text], self._n_words
            )
            gradient[:, dim] = np.bincount(
                self._row, per_word[self._owner], self._n_rows
            )
        return gradient


def _score_buckets(
    bags: WordBags, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Score each bucket by its largest log odds ratio of a class's share (Wilson lower bound) to its base rate."""
    distinct_bags = bags.distinct()
    z = config.confidence
    words_by_class = (
        distinct_bags.word[labels[distinct_bags.text] == label]
        for label in np.unique(labels)
    )
    counts = [
        np.bincount(words, minlength=len(bags.vocabulary)).astype(np.float32)
        for words in words_by_class
    ]

    def sum_per_bucket(word_counts: np.ndarray) -> np.ndarray:
        totals = np.zeros(BUCKETS, np.float32)
        present = word_counts > 0
        word_counts = word_counts[present]
        for ngrams in character_ngrams(
            bags.vocabulary.filter(present), config.ngram_sizes
        ):
            np.add.at(
                totals, _bucket_ids(ngrams), word_counts[ngrams.words][ngrams.word]
            )
        return totals

    total_counts = sum_per_bucket(sum(counts))
    scores = np.zeros(BUCKETS, np.float32)
    candidates = np.flatnonzero(total_counts > 1)
    for class_counts in map(sum_per_bucket, counts):
        base_rate = (class_counts.sum() + 1) / (total_counts.sum() + 2)
        hits = class_counts[candidates]
        trials = total_counts[candidates]
        lower_bound = (
            hits + z * z / 2 - z * np.sqrt(hits * (1 - hits / trials) + z * z / 4)
        ) / (trials + z * z)
        odds_ratio = np.maximum(
            lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate, 1
        )
        scores[candidates] = np.maximum(scores[candidates], np.log(odds_ratio))
    return scores


class _Adam:
    """Adam optimiser for a single parameter, producing steps of roughly unit size (Kingma and Ba, 2015)."""

    def __init__(self):
        self._mean = self._square = self._count = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._count += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        bias_correction = 1 - 0.9**self._count
        return (
            self._mean
            / bias_correction
            / (np.sqrt(self._square / bias_correction) + 1e-12)
        )


def _compute_logit_gradients(
    posteriors: np.ndarray, targets: np.ndarray, noise_rate: float
) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, allowing for label noise.

    ``noise_rate`` is the probability that a text receives any given label in error. Each example is weighted by the
    probability that its label is correct, so mislabelled examples cannot distort the model.
    """
    target_probs = (posteriors * targets).sum(axis=1, keepdims=True)
    sample_weights = target_probs / (target_probs + noise_rate) if noise_rate else 1
    return (posteriors - targets) * sample_weights / max(len(targets), 1)


def fit(
    texts: pa.Array, labels: np.ndarray, classes: list, config: TrainingConfig
) -> SubwordModel:
    """Fit a model by minimising cross-entropy with full-batch updates. ``labels`` are indices into ``classes``."""
    bags = WordBags.of(texts, config.ignored)
    scores = (
        _score_buckets(bags, labels, config) if len(set(labels)) > 1 else np.zeros(0)
    )
    buckets = np.flatnonzero(scores)
    buckets = np.sort(
        buckets[np.argsort(-scores[buckets], kind="stable")[: config.max_subwords]]
    )
    pooling = _MeanPooling(bags, buckets, config.ngram_sizes)
    # Mean pooling dilutes each subword, so predictive ones need a high learning rate; low-scoring ones get a lower one.
    lr_scale = (
        _BIAS_FEATURE_SCALE * (scores[buckets, None] / scores.max(initial=1e-9)) ** 2
    )

    embeddings = np.zeros((len(buckets), config.dimensions))
    weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, len(classes))
    )
    bias_features = _build_bias_features(bags, config)
    targets = np.eye(len(classes))[labels]
    bias = np.zeros((bias_features.shape[1], len(classes)))
    noise_rate = (
        config.label_noise * min(targets.sum(axis=0), default=0) / max(len(labels), 1)
    )
    embedding_optimiser = _Adam()
    weight_optimiser = _Adam()
    bias_optimiser = _Adam()
    for step in range(config.steps):
        logit_grads = _compute_logit_gradients(
            _softmax(pooling.forward(embeddings @ weights) + bias_features @ bias),
            targets,
            noise_rate,
        )
        bucket_grads = pooling.backward(logit_grads)
        lr = config.learning_rate * (1 - step / config.steps)
        embeddings, weights, bias = (
            embeddings
            - lr * lr_scale * embedding_optimiser.step(bucket_grads @ weights.T),
            weights - lr * weight_optimiser.step(embeddings.T @ bucket_grads),
            bias - lr * bias_optimiser.step(bias_features.T @ logit_grads),
        )
    return SubwordModel(classes, config, buckets, embeddings, weights, bias)


def train(docs: DataFrame, labels: DataFrame, config: TrainingConfig) -> SubwordModel:
    """Fit a model on a bounded sample of the ``docs`` that have a ``label`` in ``labels``, joined on ``doc_id``.

    Fitting runs on an executor, where Python memory is provisioned. Only a few thousand vectors return to the driver.
    """
    sample, class_sizes = sample_labelled_docs(
        docs, labels, config.max_rows, config.max_bytes, MAX_CLASSES
    )
    classes = sorted(class_sizes)
    if not classes:
        return fit(pa.array([], pa.string()), np.zeros(0, int), classes, config)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        label_indices = np.array(
            [classes.index(label) for label in table["label"].to_pylist()]
        )
        yield pa.record_batch(
            {
                "model": [
                    pickle.dumps(
                        fit(table["text"].chunk(0), label_indices, classes, config)
                    )
                ]
            }
        )

    (model_row,) = map_batches(
        sample.repartition(1), fit_sample, "model binary"
    ).collect()
    return pickle.loads(model_row.model)
