"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., 2008), and near-duplicate clustering.

Documents with identical shingle sets are deduplicated first. Each set is sorted rarest shingle first, and sets are
joined on their prefix shingles. Length, positional and suffix filters prune most pairs before any text is fetched.
Each remaining pair is verified once, regardless of how many shingles it matched on.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle becomes a single shingle.
Rows with null or blank text, or a null ``doc_id``, never match. Rows with the same ``doc_id`` are treated as one
document. Columns other than ``doc_id`` and ``text`` are never read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm import shingles
from motormart.llm.components import connected_components
from motormart.llm.sampling import deterministic_uniform
from motormart.llm.skew import (
    explode_salts,
    salted_join,
    assign_salt,
    collect_salts,
    with_group_aggregates,
)
from motormart.session import settings
from motormart.storage.scratch import materialize

# Verification needs few texts, so a Bloom filter on their ids is worthwhile regardless of scan size.
_BLOOM_FILTER_CONFIG = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    Sets that share a shingle are compared in blocks of about ``block_size``, which does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or self.block_size < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "shingles and blocks cannot be empty, and the threshold must be in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _JaccardJoin:
    """Stages of a Jaccard self-join. Intermediate tables are narrow and materialized to shared storage."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self.similarity = config
        self.docs = docs.select(F.col("doc_id").cast("long"), "text")
        self.signatures = materialize(
            shingles.signatures(self.docs, config.shingle_words, config.fraction)
        )
        self._linkable = self.signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        signature_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "prefix", "parity")
        ]
        self._sets = materialize(
            self._linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("n_rows"),
                collect_salts("doc_id"),
                *signature_aggs,
            )
        )
        self._postings = materialize(self._shared_postings())

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to its ``original``, the smallest id with the same shingle set."""
        originals = self._sets.where("n_rows > 1").select(
            "digest", "salts", F.col("doc_id").alias("original")
        )
        members = salted_join(
            self._linkable.select("digest", "doc_id"), originals, ["digest"], "doc_id"
        )
        return members.where("doc_id <> original").select("doc_id", "original")

    def _bands(self) -> Column:
        """Return the one or two set-size bands of a prefix entry. Each shingle has one posting list per band.

        Two sets are joined in the band of the larger one, so a set is also indexed in the band of the largest match
        its position allows. Band boundaries are offset per shingle so that no group is always split at the same size.
        """
        band_width = math.log(1.01 / self.similarity.threshold**2)
        sizes = (F.col("n_shingles"), F.greatest("n_shingles", "largest_partner"))
        return F.sequence(
            *(
                F.floor(F.log(size) / band_width + deterministic_uniform("shingle"))
                for size in sizes
            )
        )

    def _shared_postings(self) -> DataFrame:
        """Build postings for lists that can yield a pair. Most cannot, and are pruned while rows are still narrow."""
        numer, denom = self.similarity.fraction.as_integer_ratio()
        entries = (
            self._sets.select(
                "doc_id",
                "n_shingles",
                F.posexplode("prefix").alias("position", "shingle"),
            )
            .withColumn(
                "largest_partner",
                F.expr(
                    f"(n_shingles * {denom} - position * {denom + numer}L) DIV {numer}"
                ),
            )
            .withColumn("band", F.explode(self._bands()))
            .withColumn("list", F.xxhash64("shingle", "band"))
        )
        can_pair = (F.count("*") > 1) & F.bool_or(
            F.col("largest_partner") >= F.col("n_shingles")
        )
        shared_lists = (
            entries.groupBy("list")
            .agg(can_pair.alias("can_pair"), collect_salts("doc_id"))
            .where("can_pair")
        )
        shared_entries = salted_join(entries, shared_lists, ["list"], "doc_id")
        doc_entries = shared_entries.groupBy("doc_id").agg(
            F.collect_list(F.struct("list", "position")).alias("entries")
        )
        sets = self._sets.select("doc_id", "n_shingles", "prefix", "parity").join(
            doc_entries, "doc_id"
        )
        posting = F.struct("position", "n_shingles", "doc_id", "suffix")
        return shingles.build_postings(sets).select(
            "list", "doc_id", posting.alias("posting")
        )

    def _filtered(self, pairs: DataFrame) -> DataFrame:
        """Apply length, positional and suffix filters to ``posting`` and ``other``, and return the distinct id pairs.

        The filters assume the joined shingle is the first one the sets share; a true match always passes on that one.
        """
        a, b = F.col("posting"), F.col("other")
        numer, denom = self.similarity.fraction.as_integer_ratio()
        total_size = a.n_shingles + b.n_shingles
        max_overlap = F.least(a.n_shingles - a.position, b.n_shingles - b.position)
        suffix_distance = sum(
            F.bit_count(a.suffix[i].bitwiseXOR(b.suffix[i]))
            for i in range(shingles.PARITY_WORDS)
        )
        min_distance = (a.position + b.position + suffix_distance).cast("long")

        length_filter = denom * F.least(
            a.n_shingles, b.n_shingles
        ) >= numer * F.greatest(a.n_shingles, b.n_shingles)
        positional_filter = (denom + numer) * max_overlap >= numer * total_size
        suffix_filter = (denom + numer) * min_distance <= (denom - numer) * total_size
        return (
            pairs.where(
                (a.doc_id != b.doc_id)
                & length_filter
                & positional_filter
                & suffix_filter
            )
            .select(
                F.least(a.doc_id, b.doc_id).alias("first_id"),
                F.greatest(a.doc_id, b.doc_id).alias("second_id"),
            )
            .distinct()
        )

    def pivot_candidates(self) -> DataFrame:
        """Return at most one candidate per posting: its list's pivot, the set with the fewest rarer shingles.

        The pivot is the most representative set in the list, so these pairs already connect most near-duplicates.
        """
        return self._filtered(
            with_group_aggregates(
                self._postings, ["list"], "doc_id", other=F.min("posting")
            )
        )

    def candidates(self, components: DataFrame | None = None) -> DataFrame:
        """Return all candidate pairs, except those already connected in ``components``.

        The largest component in a posting list is never self-joined, which avoids quadratic cost on large clusters.
        """
        members = self._postings.withColumn("component", F.col("doc_id"))
        if components is not None:
            members = _assign_components(members, components)
        list_stats = materialize(
            members.groupBy("list", "component")
            .agg(F.count("*").alias("n"), collect_salts("doc_id"))
            .groupBy("list")
            .agg(
                F.max_by("component", "n").alias("largest"),
                F.ceil(F.sum("n") / self.similarity.block_size).alias("columns"),
                F.ceil((F.sum("n") - F.max("n")) / self.similarity.block_size).alias(
                    "rows"
                ),
                F.bit_or("salts").alias("salts"),
            )
            .where(F.col("rows") > 0)
        )
        postings = materialize(salted_join(members, list_stats, ["list"], "doc_id"))
        other_postings = postings.where("component <> largest").select(
            "list",
            assign_salt("doc_id", F.col("rows")).alias("row"),
            explode_salts(F.col("columns")).alias("column"),
            F.col("posting").alias("other"),
            F.col("component").alias("other_component"),
        )
        all_postings = postings.withColumn("row", explode_salts(F.col("rows")))
        all_postings = all_postings.withColumn(
            "column", assign_salt("doc_id", F.col("columns"))
        )
        pairs = all_postings.join(other_postings, ["list", "row", "column"])
        return self._filtered(
            pairs.where("component = largest OR component < other_component")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's ``jaccard`` index and ``linked`` flag, fetching both texts in a single shuffle."""

        def get_text(id_col: str) -> Column:
            return F.max(F.when(F.col("doc_id") == F.col(id_col), F.col("text")))

        sides = materialize(pairs).selectExpr(
            "*", "stack(2, first_id, second_id, second_id, first_id) (doc_id, mate)"
        )
        candidate_ids = materialize(sides.groupBy("doc_id").agg(collect_salts("mate")))
        # Spark only builds a runtime Bloom filter from a join side with a predicate, so add one that is always true.
        texts = self.docs.join(candidate_ids.where("salts <> 0"), "doc_id")
        numer, denom = self.similarity.fraction.as_integer_ratio()
        scored_pairs = (
            salted_join(sides, texts, ["doc_id"], "mate")
            .groupBy("first_id", "second_id")
            .agg(
                get_text("first_id").alias("first"),
                get_text("second_id").alias("second"),
            )
            .withColumn(
                "sizes",
                shingles.compute_overlap(
                    F.col("first"), F.col("second"), self.similarity.shingle_words
                ),
            )
            .selectExpr(
                "first_id",
                "second_id",
                "sizes.n_shared / sizes.n_union AS jaccard",
                f"{denom} * sizes.n_shared >= {numer} * sizes.n_union AS linked",
            )
        )
        with settings(self.docs.sparkSession, _BLOOM_FILTER_CONFIG):
            return materialize(scored_pairs)


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``doc_id``, defaulting to the id itself."""
    joined = df.drop("component").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _links(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.where("linked").select("first_id", "second_id")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches between distinct shingle sets (``first_id``, ``second_id``, ``jaccard``) and the duplicates.

    Each set is identified by its smallest id. The second DataFrame maps every other ``doc_id`` to that ``original``.
    """
    join = _JaccardJoin(docs, config)
    return (
        join.verified(join.candidates()).where("linked").drop("linked"),
        join.copies().distinct(),
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Pairs already known to be connected skip verification, which does not change the resulting components.
    """
    join = _JaccardJoin(docs, config)
    pivot_pairs = join.verified(join.pivot_candidates())
    pivot_components = connected_components(_links(pivot_pairs))
    other_pairs = join.verified(
        join.candidates(pivot_components).join(
            pivot_pairs, ["first_id", "second_id"], "left_anti"
        )
    )
    components = connected_components(
        materialize(pivot_components.union(_links(other_pairs)).union(join.copies()))
    )
    sizes = join.signatures.select("doc_id", "n_shingles")
    return _assign_components(sizes, components).withColumnRenamed(
        "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Repeated rows are deduplicated."""
    duplicates = (
        cluster_near_duplicates(docs, config)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])
