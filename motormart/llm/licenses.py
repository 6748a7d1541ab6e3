"""License detection in native Spark expressions: MinHash LSH finds candidates, shingle containment verifies them.

A notice is a small part of its document, so texts are scanned with overlapping windows whose widths are derived from
the template lengths. A window that meets the containment threshold then has a known lower bound on its Jaccard
similarity to the template, and the LSH bands are chosen so that the two collide with high probability. No text is
shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from motormart.llm.expressions import let, null_to_empty, positions_where
from motormart.llm.license_notices import TEMPLATES, Template
from motormart.operators.frames import with_computed_columns

SHINGLE_WORDS = 3
MAX_TEMPLATE_CHARS = 1 << 20
# Number of windows of each width that cover a given shingle.
_WINDOW_OVERLAP_FACTOR = 4
# A notice still fits in one window after insertions have increased its length by this factor.
_TEMPLATE_LENGTH_FACTOR = 1.25
_MINHASH_BUDGET = 128


@dataclass(frozen=True)
class LshBands:
    """LSH banding parameters: ``count`` bands of ``rows`` MinHash values each."""

    count: int
    rows: int

    @classmethod
    def choose(cls, jaccard: float, miss_probability: float) -> LshBands:
        """Return the most selective banding that meets ``miss_probability`` at the given Jaccard similarity.

        Falls back to one row per band if no option fits the MinHash budget.
        """
        options = [
            cls(math.ceil(math.log(miss_probability) / math.log1p(-(jaccard**r))), r)
            for r in range(1, 9)
        ]
        return [
            options[0],
            *(
                bands
                for bands in options
                if bands.count * bands.rows <= _MINHASH_BUDGET
            ),
        ][-1]

    def collision_probability(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.count

    def signature(self, shingles: Column) -> Column:
        """Return an array with one bucket key per band."""

        def minhash(seed: Column) -> Column:
            return F.array_min(
                F.transform(shingles, lambda shingle: F.xxhash64(shingle, seed))
            )

        def hash_band(band: Column) -> Column:
            return F.xxhash64(
                band, *(minhash(band * self.rows + row) for row in range(self.rows))
            )

        return F.transform(F.sequence(F.lit(1), F.lit(self.count)), hash_band)


def window_width(n_shingles: int) -> int:
    """Return the smallest power-of-two width whose window overlap fits a template, allowing for insertions."""
    return max(
        _WINDOW_OVERLAP_FACTOR,
        1
        << math.ceil(
            math.log2(
                n_shingles
                * _TEMPLATE_LENGTH_FACTOR
                * _WINDOW_OVERLAP_FACTOR
                / (_WINDOW_OVERLAP_FACTOR - 1)
            )
        ),
    )


def _hash_shingles(text: Column) -> Column:
    """Return the shingle hashes of a text in order. Words are lowercased runs of letters and digits."""

    def build_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            return F.xxhash64(
                first_word,
                *(words[index + offset] for offset in range(1, SHINGLE_WORDS)),
            )

        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))),
            hash_shingle,
        )

    return let(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{N}]+"), 0),
        build_shingles,
    )


def _build_template_rows(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> list[Row]:
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"expected some templates, with at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    texts = F.lit([template.text for template in templates])
    (template_shingles,) = (
        spark.range(0, 1, 1, 1).select(F.transform(texts, _hash_shingles)).first()
    )
    if not all(template_shingles):
        raise ValueError(f"every template needs {SHINGLE_WORDS} words or more")
    return [
        Row(
            template=index,
            license=template.license,
            width=window_width(len(shingles)),
            wanted=sorted(set(shingles)),
            needed=math.ceil(round(threshold * len(set(shingles)), 6)),
        )
        for index, (template, shingles) in enumerate(zip(templates, template_shingles))
    ]


def _build_template_table(spark: SparkSession, template_rows: list[Row]) -> DataFrame:
    """Build the table from a literal; ``createDataFrame`` would start Python workers to deserialize the rows."""
    schema = "array<struct<template: int, license: string, width: int, wanted: array<long>, needed: int>>"
    literal = F.from_json(
        F.lit(json.dumps([template.asDict() for template in template_rows])), schema
    )
    return spark.range(0, 1, 1, 1).select(F.inline(literal))


def _build_candidate_windows(docs: DataFrame, template_rows: list[Row]) -> DataFrame:
    """Return the ``doc_id``, ``width``, ``start`` and shingles of each ``window`` that could contain a template.

    A window with fewer template shingles than any template of its width requires cannot pass verification, so it is
    pruned before signatures are computed. This skips nearly all ordinary text without losing matches.
    """
    shingle_literals = ", ".join(
        f"{shingle}L"
        for shingle in sorted({value for row in template_rows for value in row.wanted})
    )
    shingles = F.col("shingles")
    is_known = F.col("is_known")

    def build_windows(width: int) -> Column:
        stride = width // _WINDOW_OVERLAP_FACTOR
        min_shared = min(
            template.needed for template in template_rows if template.width == width
        )

        def get_covering_starts(offset: Column) -> Column:
            return F.sequence(
                F.greatest(offset - width + stride, F.lit(0)), offset, F.lit(stride)
            )

        def could_match(start: Column) -> Column:
            return (
                F.size(
                    F.filter(
                        F.sequence(start, start + width - 1),
                        lambda i: F.get(is_known, i),
                    )
                )
                >= min_shared
            )

        def slice_window(start: Column) -> Column:
            indices = F.sequence(start, F.least(start + width, F.size(shingles)) - 1)
            window_shingles = F.transform(indices, lambda i: shingles[i])
            return F.struct(
                F.lit(width).alias("width"),
                start.alias("start"),
                window_shingles.alias("window"),
            )

        stride_offsets = F.array_distinct(
            F.transform("known_at", lambda i: i - i % stride)
        )
        starts = F.array_distinct(
            F.flatten(F.transform(stride_offsets, get_covering_starts))
        )
        return F.transform(F.filter(starts, could_match), slice_window)

    df = with_computed_columns(
        docs.select("doc_id", "text"), shingles=_hash_shingles(F.col("text"))
    )
    df = with_computed_columns(
        df, is_known=F.expr(f"transform(shingles, one -> one IN ({shingle_literals}))")
    )
    df = with_computed_columns(
        df.where(F.array_contains(is_known, True)),
        known_at=positions_where(is_known, lambda x: x),
    )
    return df.select(
        "doc_id",
        F.inline(
            F.concat(*map(build_windows, sorted({row.width for row in template_rows})))
        ),
    )


def _find_lsh_candidates(
    windows: DataFrame, templates: DataFrame, bands: LshBands
) -> DataFrame:
    """Join each window to the templates of the same width that share an LSH bucket with it, one row per pair."""
    signatures = templates.withColumn("template_keys", bands.signature(F.col("wanted")))
    buckets = signatures.select(
        "template", "width", F.explode("template_keys").alias("key")
    )
    band_matches = F.zip_with(
        "keys", "template_keys", lambda key, template_key: key == template_key
    )
    return (
        with_computed_columns(windows, keys=bands.signature(F.col("window")))
        .select("*", F.posexplode("keys").alias("band", "key"))
        .join(F.broadcast(buckets), ["width", "key"])
        .join(F.broadcast(signatures.drop("width")), "template")
        .where(F.array_position(band_matches, True) == F.col("band") + 1)
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that are mostly covered by a better one, since similar templates can match the same passage."""

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other.end_word, match.end_word) - F.greatest(
            other.start_word, match.start_word
        )
        ranks_higher = F.array(other.containment, other.n_shared) > F.array(
            match.containment, match.n_shared
        )
        return ranks_higher & (2 * overlap > match.end_word - match.start_word)

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Find templates whose shingle containment is at least ``threshold`` in some window of the full ``text``.

    Returns one row per ``doc_id`` and ``template`` (its index in ``templates``) with the ``license``, ``containment``,
    ``start_word`` and exclusive ``end_word`` of the best occurrence, or the earliest on a tie. Templates that tie on a
    passage are all reported. Null, empty and unmatched texts produce no rows, duplicate rows count once, and other
    columns are not read. A true match is missed with at most ``miss_probability``; there are no false positives.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold must be in (0, 1] and the miss probability in (0, 1)"
        )
    template_rows = _build_template_rows(docs.sparkSession, templates, threshold)
    min_jaccard = min(
        row.needed / (row.width + len(row.wanted) - row.needed) for row in template_rows
    )
    templates_df = _build_template_table(docs.sparkSession, template_rows)
    candidates = _find_lsh_candidates(
        _build_candidate_windows(docs, template_rows),
        templates_df,
        LshBands.choose(min_jaccard, miss_probability),
    )

    shared = F.col("shared")
    first_pos, last_pos = (
        F.col("start") + F.array_position("window", F.element_at(shared, i)) - 1
        for i in (1, -1)
    )
    match = F.struct(
        (F.size(shared) / F.size("wanted")).alias("containment"),
        F.size(shared).alias("n_shared"),
        first_pos.alias("start_word"),
        (last_pos + SHINGLE_WORDS).alias("end_word"),
        "template",
        "license",
    )
    return (
        with_computed_columns(candidates, shared=F.array_intersect("window", "wanted"))
        .where(F.size(shared) >= F.col("needed"))
        .groupBy("doc_id", "template")
        .agg(
            F.min_by(match, F.struct(-F.size(shared), first_pos, last_pos)).alias(
                "match"
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
        .select("doc_id", F.inline(_suppress_overlapping_matches(F.col("matches"))))
        .select(
            "doc_id", "license", "template", "containment", "start_word", "end_word"
        )
    )
