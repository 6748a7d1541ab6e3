"""Word shingle sets and the signatures used to filter candidate pairs.

Each shingle is represented by its 64-bit hash. For sets of a million shingles, about one pair of sets in ten million
has a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm import rarity
from motormart.llm.batches import map_batches, map_groups, map_column, split_batches
from motormart.llm.expressions import null_to_empty
from motormart.llm.skew import explode_salts
from motormart.llm.words import flatten_words, mix_hashes, hash_words

PARITY_WORDS = 8
MAX_GROUP_BYTES = 16 << 20
# Per-row overhead added to the text size, so that groups of short texts are bounded too.
_ROW_OVERHEAD_BYTES = 64
# Bytes of text per frequency request. Every group sends a request to every hash range, so the group and range counts
# both start at the square root of the request count.
_REQUEST_BYTES = 2048


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingles, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``shingle_size`` words has one shingle; a null text or one without words has none.
    """
    words, text_idx = flatten_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    hashes = hash_words(words.dictionary)[words.indices.to_numpy()]
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        np.copyto(
            shingles[:-offset],
            mix_hashes(shingles[:-offset]) + hashes[offset:],
            where=text_idx[:-offset] == text_idx[offset:],
        )
    start = 0
    for n_words in np.bincount(text_idx, minlength=len(texts)).tolist():
        doc_shingles = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        ).view(np.int64)
        start += n_words


def _parity_bit_indices(shingles: np.ndarray) -> np.ndarray:
    """Return the index of the bit that each shingle flips in a parity bitmap."""
    return (shingles >> 32) & (64 * PARITY_WORDS - 1)


def _assign_groups(docs: DataFrame, max_group_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated rows, each with its ``n_rows`` count and ``group``, and the number of groups.

    Hashing both the id and the text avoids skew from duplicate texts or duplicate ids.
    """
    n_bytes = (
        docs.agg(
            F.sum(F.octet_length(null_to_empty("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    n_groups = math.ceil(
        max(math.sqrt(n_bytes / _REQUEST_BYTES), n_bytes / max_group_bytes)
    )
    # A window reuses the sort that grouping already needs; an aggregate would hold two more copies of the texts.
    dedup_window = Window.partitionBy("group", "doc_id", "text").orderBy("doc_id")
    numbered_df = (
        docs.select(
            "doc_id",
            "text",
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_groups))
            .cast("int")
            .alias("group"),
        )
        .repartition("group")
        .withColumns(
            {
                "n_rows": F.count("*").over(dedup_window),
                "repeat": F.row_number().over(dedup_window),
            }
        )
    )
    return numbered_df.where("repeat = 1").drop("repeat"), n_groups


def signatures(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Compute each row's signature: ``doc_id``, ``n_shingles``, a ``digest`` of the set, ``prefix`` and ``parity``.

    Shingles are sorted rarest first. ``prefix`` holds the leading shingles and ``parity`` is a bitmap of the rest.
    Any two sets that meet the similarity threshold share a prefix shingle.

    Each task holds at most about ``max_group_bytes`` of text at a time, regardless of corpus size.
    """
    deduped_df, n_groups = _assign_groups(docs, max_group_bytes)

    def build_shingle_sets(group: pa.Table) -> list[np.ndarray]:
        return [
            shingles
            for texts in split_batches(group["text"].chunks)
            for shingles in iter_shingle_sets(texts, shingle_size)
        ]

    def build_requests(group: pa.Table) -> pa.Table:
        return rarity.build_frequency_requests(
            group["group"][0].as_py(),
            build_shingle_sets(group),
            (n_groups - 1).bit_length(),
        )

    def build_signatures(group: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(group)
        prefixes = []
        parities = []
        for sorted_shingles in rarity.sort_by_rarity(shingle_sets, responses):
            prefix_len = (
                len(sorted_shingles) - math.ceil(threshold * len(sorted_shingles)) + 1
            )
            parity_bits = (
                np.bincount(
                    _parity_bit_indices(sorted_shingles[prefix_len:]),
                    minlength=64 * PARITY_WORDS,
                )
                & 1
            )
            prefixes.append(sorted_shingles[:prefix_len])
            parities.append(np.packbits(parity_bits, bitorder="little").tobytes())
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "n_rows": group["n_rows"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "parity": parities,
            }
        )

    requests_df = map_groups(
        deduped_df.groupBy("group"), build_requests, rarity.REQUEST_SCHEMA
    )
    responses_df = map_groups(
        requests_df.groupBy("range"), rarity.answer, rarity.RESPONSE_SCHEMA
    )
    schema = "doc_id long, n_rows long, n_shingles long, digest binary, prefix array<long>, parity binary"
    signatures_df = map_groups(
        deduped_df.groupBy("group").cogroup(responses_df.groupBy("group")),
        build_signatures,
        schema,
    )
    return signatures_df.withColumn("n_rows", explode_salts(F.col("n_rows"))).drop(
        "n_rows"
    )


def build_postings(signatures_df: DataFrame) -> DataFrame:
    """Emit a posting for each of a signature's ``entries``, with the parity bitmap of the ``suffix`` after ``position``.

    Each bit that differs between two bitmaps implies a shingle found in only one suffix, which gives a lower bound on
    the distance between the suffixes.
    """

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["prefix"].flatten().to_numpy()
            lengths = batch["prefix"].value_lengths().to_numpy()
            word_idx, bit_offset = np.divmod(_parity_bit_indices(shingles), 64)
            running_parity = np.zeros((len(shingles), PARITY_WORDS), np.int64)
            running_parity[np.arange(len(shingles)), word_idx] = 1 << bit_offset
            np.bitwise_xor.accumulate(running_parity, out=running_parity)

            row_idx = np.repeat(
                np.arange(len(batch)), batch["entries"].value_lengths().to_numpy()
            )
            entries = batch["entries"].flatten()
            end = np.cumsum(lengths)[row_idx]
            position = entries.field("position")
            shingle_idx = end - lengths[row_idx] + position.to_numpy()
            tail_parity = np.frombuffer(
                b"".join(batch["parity"].to_pylist()), "<i8"
            ).reshape(-1, PARITY_WORDS)
            suffixes = (
                tail_parity[row_idx]
                ^ running_parity[end - 1]
                ^ running_parity[shingle_idx]
            ).ravel()
            yield pa.record_batch(
                {
                    "list": entries.field("list"),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "n_shingles": batch["n_shingles"].take(row_idx),
                    "position": position,
                    "suffix": pa.ListArray.from_arrays(
                        np.arange(len(shingle_idx) + 1) * PARITY_WORDS, suffixes
                    ),
                }
            )

    return map_batches(
        signatures_df,
        iter_postings,
        "list long, doc_id long, n_shingles long, position int, suffix array<long>",
    )


def compute_overlap(
    first_text: Column, second_text: Column, shingle_size: int
) -> Column:
    """Return the intersection size ``n_shared`` and union size ``n_union`` of two texts' shingle sets."""

    def compare_pairs(pairs: pa.StructArray) -> pa.Array:
        intersection_sizes, union_sizes = [], []
        for first, second in zip(
            *(iter_shingle_sets(texts, shingle_size) for texts in pairs.flatten())
        ):
            intersection_sizes.append(
                len(np.intersect1d(first, second, assume_unique=True))
            )
            union_sizes.append(len(first) + len(second) - intersection_sizes[-1])
        return pa.StructArray.from_arrays(
            [intersection_sizes, union_sizes], ["n_shared", "n_union"]
        )

    pair = F.struct(first_text.alias("first"), second_text.alias("second"))
    return map_column(pair, compare_pairs, "n_shared long, n_union long")
