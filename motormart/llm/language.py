"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, with one bit per language in every slot,
so ANDing an n-gram's slots gives the bitmask of all languages that contain it. A text's hits are counted per
language and corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm.batches import map_batches, map_column
from motormart.llm.expressions import with_fields
from motormart.llm.sampling import sample_labelled_docs
from motormart.llm.words import NOT_LETTERS, WordBags, character_ngrams
from motormart.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_SIZES = (2, 3, 4, 5)
NUM_PROBES = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, which bounds
    the number of n-grams, and at least ``min_share`` of its highest frequency in any language, which excludes quoted
    foreign text.
    """

    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    min_frequency: float = 4e-6
    min_share: float = 0.2
    slot_bits: int = 20


def _compute_probe_slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Derive each probe's slot index from a separate bit range of the hash."""
    return [
        ((hashes >> (64 // NUM_PROBES * probe)) & np.uint64(n_slots - 1)).view(np.int64)
        for probe in range(NUM_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``i`` uses bit ``i % 8`` in row ``i // 8`` of ``masks``; columns are slots."""

    languages: list[str]
    masks: np.ndarray

    def _bits(self, masks: np.ndarray) -> list[np.ndarray]:
        return [(masks[i // 8] >> i % 8) & 1 for i in range(len(self.languages))]

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each filter's false positive rate from its fill ratio."""
        return (
            np.array(
                [np.count_nonzero(bits) / len(bits) for bits in self._bits(self.masks)]
            )
            ** NUM_PROBES
        )

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams (columns) in each language (rows), net of false positives."""
        bags = WordBags.of(texts, NOT_LETTERS)
        per_word = np.zeros((1 + len(self.languages), len(bags.vocabulary)))
        for ngrams in character_ngrams(bags.vocabulary, NGRAM_SIZES):
            probed = [
                self.masks.take(slots, axis=1)
                for slots in _compute_probe_slots(ngrams.hashes, self.masks.shape[1])
            ]
            for row, bits in enumerate(
                [None, *self._bits(np.bitwise_and.reduce(probed))]
            ):
                per_word[row, ngrams.words] += ngrams.sum_per_word(bits)
        per_text = bags.sum_per_text(per_word)
        fp_rates = self.false_positive_rates()[:, None]
        return (per_text[1:] / np.maximum(per_text[0], 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and ``score`` for each text."""
        coverage = np.vstack([self.coverage(texts).clip(0, 1), np.zeros(len(texts))])
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best = np.where(has_letter, coverage.argmax(axis=0), len(self.languages))
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        scores = coverage[best, np.arange(len(texts))]
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            bags = WordBags.of(
                batch["text"].filter(pc.equal(batch["label"], label)), NOT_LETTERS
            )
            word_counts = np.bincount(bags.word)
            if chunks := list(character_ngrams(bags.vocabulary, NGRAM_SIZES)):
                ngrams = pa.array(
                    np.concatenate([c.hashes for c in chunks]).view(np.int64)
                ).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices,
                    np.concatenate([word_counts[c.words][c.word] for c in chunks]),
                )
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(counts)),
                        "ngram": ngrams.dictionary,
                        "n": counts,
                    }
                )


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageFilters:
    """Build the filters from the ``text`` and ``lang`` columns, ignoring rows where either is null."""
    if not 0 < config.slot_bits <= 64 // NUM_PROBES:
        raise ValueError(f"slot_bits must be between 1 and {64 // NUM_PROBES}")
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample, label_counts = sample_labelled_docs(
        docs, labels, config.max_rows, config.max_bytes, MAX_LANGUAGES
    )
    partial_counts = map_batches(
        sample, _count_ngrams, "label string, ngram long, n double"
    )
    counts = materialize(
        partial_counts.groupBy("label", "ngram").agg(F.sum("n").alias("n"))
    )
    ngrams_by_label = (
        counts.join(
            F.broadcast(counts.groupBy("label").agg(F.sum("n").alias("total"))), "label"
        )
        .withColumn("frequency", F.col("n") / F.col("total"))
        .where(F.col("frequency") >= config.min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("ngram")))
        .where(F.col("frequency") >= config.min_share * F.col("highest"))
        .groupBy("label")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    languages = list(label_counts)
    masks = np.zeros((len(languages) // 8 + 1, 1 << config.slot_bits), np.uint8)
    for label, ngrams in zip(
        ngrams_by_label["label"].to_pylist(), ngrams_by_label["ngrams"]
    ):
        row, bit = divmod(languages.index(label), 8)
        masks[
            row,
            np.concatenate(
                _compute_probe_slots(
                    ngrams.values.to_numpy().view(np.uint64), masks.shape[1]
                )
            ),
        ] |= (
            1 << bit
        )
    return LanguageFilters(languages, masks)


def detect_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the fraction of all n-grams in ``text`` found in that language.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if no languages were trained.
    Ties go to the language with more labelled texts, then to the first by name. Keeps all rows and needs no shuffle.
    """
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = map_column(
        F.col("text"),
        lambda texts: filters_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_fields(docs, prediction, "lang_pred", "score")
