"""Main-text extraction using shallow text features (Kohlschütter et al., 2010).

A page is parsed into a flat list of text blocks. A decision tree classifies each block as content or boilerplate from
its word count and link density, those of its two neighbours, and any hints in the enclosing markup. Only block
parsing runs in Python; feature extraction, prediction and text concatenation are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from motormart.llm import decision_tree
from motormart.llm.batches import map_column
from motormart.llm.decision_tree import Tree
from motormart.llm.expressions import let, null_to_empty, total
from motormart.llm.html_blocks import IN_ARTICLE, IN_WRAPPER, text_blocks

_BLOCKS_SCHEMA = """array<struct<text: string, n_words: int, link_density: double,
    marking: int, in_furniture: boolean, is_headline: boolean>>"""


def extract_blocks(html: Column | str) -> Column:
    """Parse a full page into an array of ``html_blocks.Block`` structs; null input gives an empty array."""
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))
    return map_column(
        null_to_empty(html),
        lambda pages: pa.array(map(text_blocks, pages.to_pylist()), arrow_type),
        _BLOCKS_SCHEMA,
    )


def _article_markup_level(blocks: Column) -> Column:
    """Return the strongest markup flag that identifies the article, or 0 if none does.

    The flagged blocks must include a headline with body text, or more than half of the page's non-link words. This
    excludes teasers and bylines that are marked up as articles.
    """

    def count_non_link_words(subset: Column) -> Column:
        return total(
            F.transform(
                subset, lambda block: block["n_words"] * (1 - block["link_density"])
            )
        )

    def select_level(eligible: Column) -> Column:
        def is_article(flagged: Column) -> Column:
            has_headline_and_body = F.array_contains(
                flagged["is_headline"], True
            ) & F.array_contains(flagged["is_headline"], False)
            return has_headline_and_body | (
                2 * count_non_link_words(flagged) > count_non_link_words(eligible)
            )

        def flag_if_article(flag: int) -> Column:
            flagged = F.filter(
                eligible, lambda block: block["marking"].bitwiseAND(flag) > 0
            )
            return F.when(let(flagged, is_article), flag)

        return F.coalesce(
            flag_if_article(IN_ARTICLE), flag_if_article(IN_WRAPPER), F.lit(0)
        )

    return let(
        F.filter(blocks, lambda block: block["is_headline"] | ~block["in_furniture"]),
        select_level,
    )


def _map_block_features(
    blocks: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply ``func`` to each block's text and features, returning an array. A missing neighbour counts as empty."""

    def map_blocks(article_flag: Column) -> Column:
        def apply_to_block(block: Column, index: Column) -> Column:
            in_article = block["marking"].bitwiseAND(article_flag) > 0
            outside_content = block["in_furniture"] | ((article_flag > 0) & ~in_article)
            features = {"set_apart": outside_content, "in_article": in_article}
            features |= {name: block[name] for name in ("in_furniture", "is_headline")}
            for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
                for name in ("link_density", "n_words"):
                    features[prefix + name] = F.coalesce(
                        F.get(blocks, index + offset)[name], F.lit(0)
                    )
            return func(
                block["text"],
                {name: value.cast("double") for name, value in features.items()},
            )

        return F.transform(blocks, apply_to_block)

    return let(_article_markup_level(blocks), map_blocks)


def train(
    labelled_pages: DataFrame,
    max_blocks: int = 200_000,
    max_depth: int = 9,
    min_leaf: int = 3,
) -> Tree:
    """Fit the tree on pages with ``html`` and main ``text``; a block is labelled content if it is a line of that text.

    Larger inputs are sampled down to the ``max_blocks`` blocks with the lowest hashes. Empty input produces a tree
    that keeps every block.
    """

    def build_example(text: Column, features: dict[str, Column]) -> Column:
        is_content = F.array_contains(F.col("lines"), text)
        return F.struct(
            is_content.alias("wanted"),
            *(value.alias(name) for name, value in features.items()),
        )

    lines = F.split(null_to_empty("text"), "\n")
    pages = labelled_pages.select(
        F.xxhash64("html").alias("page"),
        extract_blocks("html").alias("blocks"),
        lines.alias("lines"),
    )
    examples = pages.select(
        "page", F.posexplode(_map_block_features(F.col("blocks"), build_example))
    )
    table = (
        examples.orderBy(F.xxhash64("page", "pos"))
        .limit(max_blocks)
        .select("col.*")
        .toArrow()
    )
    features = {name: table[name].to_numpy() for name in table.column_names}
    labels = features.pop("wanted")
    return decision_tree.fit(features, labels, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace ``text`` with the blocks of the full ``html`` classified as content, one per line in page order.

    The text is empty for null or empty pages and for pages with no content blocks. All rows are preserved, including
    duplicates, and no shuffle is needed.
    """
    content_lines = _map_block_features(
        F.col("text"),
        lambda text, features: F.when(decision_tree.predict(tree, features), text),
    )
    return pages.withColumn("text", extract_blocks("html")).withColumn(
        "text", F.array_join(content_lines, "\n")
    )
