"""Exact top-k Hamming search over binary codes using incremental multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments and indexed by each of them. A code within m * (r + 1) - 1 bits of a query differs
from it by at most r bits in some segment, so each iteration increases the probe radius by one bit and verifies the
full distance of the candidates. A query is complete once the searched range covers its kth distance, as no closer
code can remain.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm.expressions import bit_mask
from motormart.llm.skew import explode_salts, salted_join, assign_salt, collect_salts
from motormart.operators.frames import union_by_name
from motormart.storage.scratch import materialize

_CODES_PER_BUCKET = 4
# Only the N largest buckets are split; any other bucket holds less than 1/N of the index.
_MAX_SPLIT_BUCKETS = 10_000


def sign_code(vector: Column, n_bits: int) -> Column:
    """Pack the signs of a vector's first ``n_bits`` elements into 64-bit words. Only positive elements set a bit;
    zero, null, NaN and missing elements do not. Return null for a null or empty vector.
    """

    def pack_word(start: int) -> Column:
        elements = F.slice(vector, start + 1, min(64, n_bits - start))
        bits = F.transform(
            elements,
            lambda value, i: F.when(
                (value > 0) & ~F.isnan(value), bit_mask(i)
            ).otherwise(0),
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.when(F.size(vector) > 0, F.array(*map(pack_word, range(0, n_bits, 64))))


@dataclass(frozen=True)
class _Segment:
    word: int
    shift: int
    width: int

    def of(self, code: Column) -> Column:
        return F.shiftrightunsigned(code[self.word], self.shift).bitwiseAND(
            (1 << self.width) - 1
        )


def _plan_segments(n_bits: int, n_codes: int) -> list[_Segment]:
    """Size segments so that each bucket holds a few codes and probing all buckets costs no more than a full scan."""
    max_width = max(math.log2(max(n_codes, 1) / _CODES_PER_BUCKET), 8)
    segments = []
    for word, start in enumerate(range(0, n_bits, 64)):
        length = min(64, n_bits - start)
        n_segments = math.ceil(length / max_width)
        boundaries = [length * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word, low, high - low)
            for low, high in itertools.pairwise(boundaries)
        ]
    return segments


class _SegmentIndex:
    """Index of codes by segment value, with large buckets salted to limit skew."""

    def __init__(self, codes: DataFrame, segments: list[_Segment], part_size: int):
        self.segments = segments
        entries = codes.select("id", "code", self._keys("code"))
        buckets = entries.groupBy("segment", "key").agg(
            F.ceil(F.count("*") / part_size).alias("parts")
        )
        self._large = materialize(
            buckets.where("parts > 1")
            .orderBy(F.desc("parts"))
            .limit(_MAX_SPLIT_BUCKETS)
        )
        salted = (
            self._with_parts(entries)
            .withColumn("part", assign_salt("id", F.col("parts")))
            .drop("parts")
        )
        # Force a sort-merge join: Spark's size estimates ignore the probe fan-out, so it would broadcast all probes.
        self._entries = salted.hint("merge")

    def _keys(self, code_col: str) -> Column:
        return F.posexplode(
            F.array(*(seg.of(F.col(code_col)) for seg in self.segments))
        ).alias("segment", "key")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._large), ["segment", "key"], "left").fillna(
            {"parts": 1}
        )

    def search(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return the codes within each query's ``bound`` that are first found at this radius.

        Probing segment j at radius r is step r * m + j. A code first found at step s has a distance of at least s.
        """
        n_segments = len(self.segments)
        step = radius * n_segments + F.col("segment")
        probes = queries.select("query_code", "bound", self._keys("query_code")).where(
            step <= F.col("bound")
        )
        probes = probes.withColumn(
            "flipped", F.lit([seg.width for seg in self.segments])[F.col("segment")]
        )
        for remaining_flips in range(radius, 0, -1):
            lower_bits = F.sequence(F.lit(remaining_flips - 1), F.col("flipped") - 1)
            probes = probes.where(F.col("flipped") >= remaining_flips).withColumn(
                "flipped", F.explode(lower_bits)
            )
            probes = probes.withColumn(
                "key", F.col("key").bitwiseXOR(bit_mask(F.col("flipped")))
            )

        distances = [
            F.bit_count(seg.of(F.col("query_code")).bitwiseXOR(seg.of(F.col("code"))))
            for seg in self.segments
        ]
        first_step = F.least(
            step, *(distance * n_segments + i for i, distance in enumerate(distances))
        )
        return (
            self._with_parts(probes)
            .withColumn("part", explode_salts(F.col("parts")))
            .join(self._entries, ["segment", "key", "part"])
            .where((sum(distances) <= F.col("bound")) & (first_step == step))
            .select(
                "query_code",
                F.struct(sum(distances).alias("distance"), "id").alias("hit"),
            )
        )


def _top_n_per_key(df: DataFrame, key: str, order_by: Column, n: int) -> DataFrame:
    """Keep the top ``n`` rows per key. Spark applies the limit per task before the shuffle, so hot keys stay small."""
    ranked = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.where(F.col("number") <= n).drop("number")


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    n_bits: int,
    k: int = 10,
    part_size: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest ``corpus`` rows as ``query_id``, ``rank`` (1-based), ``id`` and ``distance``.

    Both inputs need ``id`` and ``code`` columns; other columns are not read. Only the first ``n_bits`` of a code are
    compared. Ties go to the smaller id, and a query present in the corpus matches itself. Rows with a null id or a
    null or incomplete code are dropped, duplicate rows count once, and a corpus of fewer than ``k`` rows is returned
    in full.
    """
    if k < 1 or n_bits < 1:
        raise ValueError("k and n_bits must be positive")
    is_valid = f"id IS NOT NULL AND size(array_compact(code)) = size(code) AND size(code) >= {math.ceil(n_bits / 64)}"
    valid_queries = materialize(
        queries.where(is_valid)
        .selectExpr("id AS query_id", "code AS query_code")
        .distinct()
    )
    # Among identical codes, only the k smallest ids can reach the top k.
    codes = materialize(
        _top_n_per_key(
            corpus.where(is_valid).select("id", "code").distinct(),
            "code",
            F.col("id"),
            k,
        )
    )
    n_codes = codes.count()
    index = _SegmentIndex(codes, _plan_segments(n_bits, n_codes), part_size)

    kth_distance = F.coalesce(
        F.get("best", min(k, n_codes) - 1).distance, F.lit(n_bits if n_codes else 0)
    )
    pending = valid_queries.select(
        "query_code", F.lit(n_bits).alias("bound"), F.array().alias("best")
    ).distinct()
    completed = []
    for radius in itertools.count():
        prev_hits = pending.select("query_code", F.explode_outer("best").alias("hit"))
        hits = _top_n_per_key(
            index.search(pending, radius).union(prev_hits),
            "query_code",
            F.asc_nulls_last("hit"),
            k,
        )
        top_k = hits.groupBy("query_code").agg(
            F.sort_array(F.collect_list("hit")).alias("best")
        )
        state = materialize(top_k.withColumn("bound", kth_distance))
        is_complete = F.col("bound") < (radius + 1) * len(index.segments)
        completed.append(state.where(is_complete))
        pending = state.where(~is_complete)
        if not pending.count():
            break

    results = (
        valid_queries.groupBy("query_code")
        .agg(collect_salts("query_id"))
        .join(union_by_name(completed), "query_code")
    )
    ranked = salted_join(valid_queries, results, ["query_code"], "query_id").select(
        "query_id", F.posexplode("best")
    )
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.id", "col.distance")
