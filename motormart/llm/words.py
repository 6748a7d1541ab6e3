"""Word tokenization and character n-grams for a batch of texts, computed once per distinct word."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"

# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_CHARACTERS_AT_ONCE = 1 << 16


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit integers so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def flatten_words(word_lists: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all non-empty words as one dictionary-encoded array, and the index of each word's source text."""
    words = word_lists.flatten()
    text_idx = np.repeat(
        np.arange(len(word_lists), dtype=np.int32),
        word_lists.value_lengths().to_numpy(),
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode(), text_idx[non_empty]


@dataclass(frozen=True)
class WordBags:
    """Bags of words for a batch: occurrence ``i`` is ``vocabulary[word[i]]`` in the text at index ``text[i]``."""

    vocabulary: pa.Array
    word: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, ignored: str | None = None) -> WordBags:
        """Split on whitespace, lowercase and remove matches of the ``ignored`` regex. Null texts have no words."""
        words, text_idx = flatten_words(pc.utf8_split_whitespace(texts.fill_null("")))
        lowercased = pc.utf8_lower(words.dictionary)
        cleaned = (
            pc.replace_substring_regex(lowercased, ignored, "")
            if ignored
            else lowercased
        ).dictionary_encode()
        return cls(
            cleaned.dictionary,
            cleaned.indices.to_numpy()[words.indices.to_numpy()],
            text_idx,
            len(texts),
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def distinct(self) -> WordBags:
        """Deduplicate the words within each text."""
        pairs = np.sort(self.text.astype(np.int64) << 32 | self.word)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return WordBags(
            self.vocabulary,
            pairs.astype(np.int32),
            (pairs >> 32).astype(np.int32),
            self.n_texts,
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum each row of ``word_values`` (one column per vocabulary word) over the words in each text."""
        return np.array(
            [
                np.bincount(self.text, row[self.word], self.n_texts)
                for row in word_values
            ],
            float,
        )


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams for a chunk of words: ``hashes[i]`` comes from word ``word[i]`` within the slice ``words``."""

    words: slice
    word: np.ndarray
    hashes: np.ndarray

    def where(self, wanted: np.ndarray) -> Ngrams:
        """Return the n-grams selected by the ``wanted`` mask."""
        return Ngrams(self.words, self.word[wanted], self.hashes[wanted])

    def sum_per_word(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-n-gram ``values`` for each word, or count its n-grams if ``values`` is None."""
        return np.bincount(self.word, values, self.words.stop - self.words.start)


def character_ngrams(words: pa.Array, sizes: Collection[int]) -> Iterator[Ngrams]:
    """Yield the hashed n-grams of the space-padded words in cache-sized chunks. Empty words have no n-grams."""
    lengths = pc.utf8_length(words).to_numpy()
    padded = f" {'  '.join(words.filter(lengths > 0).to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.int32), np.where(lengths > 0, lengths + 2, 0)
    )
    for start in range(0, len(word_idx), _CHARACTERS_AT_ONCE):
        chunk = slice(start, start + _CHARACTERS_AT_ONCE + max(sizes) - 1)
        chunk_word_idx = word_idx[chunk] - word_idx[start]
        ngram_word_idx = []
        hashes = []
        rolling_hash = np.zeros(len(chunk_word_idx) + 1, np.uint64)
        for size in range(1, max(sizes) + 1):
            rolling_hash = mix_hashes(
                rolling_hash[:-1] + code_points[chunk][size - 1 :]
            )
            if size in sizes:
                valid_starts = np.flatnonzero(
                    (chunk_word_idx[: len(rolling_hash)] == chunk_word_idx[size - 1 :])[
                        :_CHARACTERS_AT_ONCE
                    ]
                )
                ngram_word_idx.append(chunk_word_idx[valid_starts])
                hashes.append(rolling_hash[valid_starts])
        yield Ngrams(
            slice(word_idx[start], word_idx[start] + chunk_word_idx[-1] + 1),
            np.concatenate(ngram_word_idx),
            np.concatenate(hashes),
        )
