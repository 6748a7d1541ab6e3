"""Document fingerprints as Merkle trees with three levels: root, sections and paragraphs.

Equal root hashes mean equal texts; otherwise only the differing subtrees need to be traversed to locate the
edits. A paragraph is a line plus its trailing line breaks. Sections use content-defined chunking: each starts at a
Markdown heading or at about every eighth paragraph, selected by hash, so an insertion does not shift later sections.
Paragraphs also store short sentence hashes, so similarity can be scored even for single-paragraph texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm.expressions import (
    let,
    null_to_empty,
    positions_where,
    prefix_scan,
    total,
)

_PARAGRAPH_PATTERN = r"[^\n]*\n+"
_SENTENCE_PATTERN = r"[^\s.!?。][^\n.!?。]*"
# The low 16 bits of a sentence's hash store its length.
_LENGTH_MASK = 0xFFFF


def _hash_sentence(text: Column) -> Column:
    return (
        F.xxhash64(text)
        .bitwiseAND(~_LENGTH_MASK)
        .bitwiseOR(F.least(F.length(text), F.lit(_LENGTH_MASK)))
    )


def _build_paragraph_node(text: Column) -> Column:
    return F.struct(
        F.sha2(text, 256).alias("hash"),
        F.length(text).alias("n_chars"),
        text.startswith("#").alias("is_heading"),
        F.transform(
            F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), _hash_sentence
        ).alias("sentences"),
    )


def _parent_hash(children: Column) -> Column:
    return F.sha2(F.array_join(children["hash"], ""), 256)


def _build_section_node(paragraphs: Column) -> Column:
    n_chars = total(paragraphs["n_chars"]).cast("int")
    return F.struct(
        _parent_hash(paragraphs).alias("hash"),
        n_chars.alias("n_chars"),
        paragraphs.alias("paragraphs"),
    )


def _split_sections(paragraphs: Column) -> Column:
    def build_sections(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(paragraphs))
        index_ranges = F.zip_with(
            starts, ends, lambda start, end: F.sequence(start, end - 1)
        )
        return F.transform(
            index_ranges,
            lambda indices: let(
                F.transform(indices, lambda idx: paragraphs[idx]), _build_section_node
            ),
        )

    boundaries = positions_where(
        paragraphs,
        lambda paragraph: paragraph["is_heading"] | (paragraph["hash"] < "2"),
    )
    return let(F.array_union(F.array(F.lit(0)), boundaries), build_sections)


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: its ``root`` (a SHA-256 hex digest) and ``sections``. Null is treated as empty.

    A line break is appended first, so the last paragraph hashes the same as it would in any other position.
    """
    lines = F.regexp_extract_all(
        F.concat(null_to_empty(text), F.lit("\n")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    sections = let(F.transform(lines, _build_paragraph_node), _split_sections)
    return let(
        sections,
        lambda bound: F.struct(
            _parent_hash(bound).alias("root"), bound.alias("sections")
        ),
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace ``tree`` and its root hash, ``fingerprint``. Does not deduplicate or shuffle."""
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def sentence_similarity(left: Column, right: Column) -> Column:
    """Compute the length-weighted Dice coefficient of two trees' distinct sentences.

    Returns 1 for equal roots, and otherwise 0 if neither text has a sentence.
    """

    def get_sentence_hashes(tree: Column) -> Column:
        return F.array_distinct(
            F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
        )

    def sum_lengths(sentences: Column) -> Column:
        return total(
            F.transform(sentences, lambda sentence: sentence.bitwiseAND(_LENGTH_MASK))
        )

    def compute_dice(pair: Column) -> Column:
        return F.try_divide(
            2 * sum_lengths(F.array_intersect(pair[0], pair[1])),
            sum_lengths(F.flatten(pair)),
        )

    similarity = F.coalesce(
        let(
            F.array(get_sentence_hashes(left), get_sentence_hashes(right)), compute_dice
        ),
        F.lit(0.0),
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def first_edit_offset(left: Column, right: Column) -> Column:
    """Return the zero-based code point offset of two trees' first differing paragraph; null for equal roots."""

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        hash_matches = F.zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda a, b: a.eqNullSafe(b)
        )
        return F.array_position(hash_matches, False).cast("int") - 1

    def count_chars_before(nodes: Column, idx: Column) -> Column:
        return F.coalesce(total(F.slice(nodes["n_chars"], 1, idx)), F.lit(0))

    def compute_offset(section_idx: Column) -> Column:
        left_paragraphs, right_paragraphs = (
            F.get(tree["sections"], section_idx)["paragraphs"] for tree in (left, right)
        )
        return count_chars_before(left["sections"], section_idx) + count_chars_before(
            left_paragraphs, find_first_mismatch(left_paragraphs, right_paragraphs)
        )

    offset = let(
        find_first_mismatch(left["sections"], right["sections"]), compute_offset
    )
    return F.when(left["root"] != right["root"], offset.cast("long"))


def _explode_children(parents: DataFrame, children_column: str) -> DataFrame:
    """Explode child nodes into rows, computing each ``start`` offset from its parent's."""
    end_offsets = prefix_scan(F.col(children_column)["n_chars"], lambda a, b: a + b)
    nodes_with_offsets = F.zip_with(
        children_column,
        end_offsets,
        lambda node, end: F.struct(node.alias("node"), end.alias("end")),
    )
    children = parents.select("doc_id", "start", F.inline(nodes_with_offsets))
    return children.selectExpr(
        "doc_id", "node.hash", "node", "start + end - node.n_chars AS start"
    )


def _find_unmatched_nodes(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    join_key = ["doc_id", "hash"]
    return old.join(new.select(*join_key), join_key, "left_anti"), new.join(
        old.select(*join_key), join_key, "left_anti"
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fingerprinted versions of a corpus at paragraph level, without reading their text.

    Each row has ``doc_id``, ``change`` (``removed`` or ``added``) and the paragraph's ``start`` and ``end`` code point
    offsets in its own version, excluding its final line break. A document missing from one version is reported in
    full. Paragraphs that only moved within the changed sections are ignored, and the output is deduplicated.
    """
    node_dfs = [
        version.dropna(subset=["doc_id"]).selectExpr(
            "doc_id", "tree.root AS hash", "tree AS node", "0 AS start"
        )
        for version in (before, after)
    ]
    for level in ("node.sections", "node.paragraphs"):
        node_dfs = [
            _explode_children(df, level) for df in _find_unmatched_nodes(*node_dfs)
        ]
    removed, added = (
        df.selectExpr(
            "doc_id",
            f"'{change}' AS change",
            "start",
            "start + node.n_chars - 1 AS end",
        )
        for df, change in zip(_find_unmatched_nodes(*node_dfs), ("removed", "added"))
    )
    return removed.union(added).distinct()
