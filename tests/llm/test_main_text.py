from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from motormart.llm import decision_tree, main_text, queries
from motormart.llm.html_blocks import text_blocks
from motormart.llm.labelled_pages import generate_labelled_pages
from tests.llm.building import (
    collect_ordered_by_id,
    get_executed_plan,
    table,
    add_conflicting_columns,
)

# All pages in this module are synthetic.
LONG_PARAGRAPH = (
    "The council met on Tuesday to discuss the new bridge, which has now been delayed for a third time. "
    * 3
)
MENU_HTML = "<ul>" + '<li><a href="/">Section</a>' * 5 + "</ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train(generate_labelled_pages(spark))


def extract_texts(spark, tree, *pages):
    pages_df = add_conflicting_columns(
        table(spark, enumerate(pages), "doc_id long, html string"), "text", "blocks"
    )
    return collect_ordered_by_id(main_text.extract_main_text(pages_df, tree), "text")


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c\n&nbsp; d<br>e<P>f</p>g", ["a bc d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F9FF; &nope; 1 < 2",
            ["<p> &amp; é\U0001f9ff &nope; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>c --><!-->a',
            ["a"],
        ),
        (
            '<p title="a>b" x=it\'s>a<svg><text>s</text></svg><i hidden>h</i><button>b</button>',
            ["a"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<a href='cut",
            ["a", "b", "c", "d"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a\ufffd"]),
    ],
    ids=range(7),
)
def test_text_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in text_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", "<a ", '<a b="', "<!--", "<", "<b class=x>"]
)
def test_pathological_html_parses_in_linear_time(piece):
    assert len(text_blocks(piece * 100_000)) <= 1


def test_decision_tree_learns_two_feature_rule(spark):
    x, y = np.random.default_rng(0).integers(0, 10, (2, 500)).astype(float)
    fitted_tree = decision_tree.fit(
        {"x": x, "y": y}, (x > 3) & (y < 7), max_depth=4, min_leaf=1
    )
    grid_df = table(spark, itertools.product(range(10), repeat=2), "x int, y int")
    positive_df = grid_df.where(
        decision_tree.predict(fitted_tree, {"x": grid_df.x, "y": grid_df.y})
    )
    assert sorted(positive_df.collect()) == list(
        itertools.product(range(4, 10), range(7))
    )


def test_removes_boilerplate_and_keeps_article(spark, tree):
    semantic_page = f"""<body class="sidebar-left"><form><header><h1>Site</h1>{MENU_HTML}</header><div id="cookieBar">{LONG_PARAGRAPH}</div>
        <div class="has-sidebar"><article><header><h1>Bridge</h1></header><p>{LONG_PARAGRAPH}<p>No.<div class="ad top">Buy</div>
        <h2>Next</h2><ul><li>One<li>Two <a href="/">see</a> here</ul><form>Your mail <input></form></article>
        <section id="comments"><article>{LONG_PARAGRAPH}</article></section><aside>{LONG_PARAGRAPH}</aside></div><footer>{LONG_PARAGRAPH}"""
    plain_page = f"<div>{MENU_HTML}</div><div><h1>Bridge is late once again</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>{MENU_HTML}<div>(c) Us</div>"
    paragraph = LONG_PARAGRAPH.strip()
    assert extract_texts(spark, tree, semantic_page, plain_page) == [
        f"Bridge\n{paragraph}\nNo.\nNext\nOne\nTwo see here",
        f"Bridge is late once again\n{paragraph}\n{paragraph}",
    ]


def test_extracts_article_with_partial_semantic_markup(spark, tree):
    boilerplate = (
        "<div><p>"
        + "I have lived here for thirty years and never seen the like of it. " * 4
        + "</div>"
    )
    title = "<h1>Bridge is late once again</h1>"
    body = f"<p>{LONG_PARAGRAPH}<h2>Next</h2><p>No.<p>{LONG_PARAGRAPH}"
    layouts = [
        f"{boilerplate}{MENU_HTML}<article>{title}{body}</article>{boilerplate * 5}<div>(c) Us</div>",
        f"<nav>{MENU_HTML}</nav><main><article>{title}{body}</article>{boilerplate * 2}</main>",
        f"<div id=content>{boilerplate}<article>{title}{body}</article>{MENU_HTML}{boilerplate}</div>",
        f"{MENU_HTML}{title}<div class=story-body>{body}</div>{boilerplate}",
        f"<nav>{MENU_HTML}</nav><div>{title}{body}</div><aside>{boilerplate}</aside><footer>{boilerplate}</footer>",
        f"<nav>{MENU_HTML}</nav><div>{title.replace('<h1', '<h1 class=post-title')}{body}</div><footer>(c) Us</footer>",
        f"<main>{title}{body}</main><article><a href='/'>Another story</a></article>",
        f"<main><div class=gdpr>{boilerplate}</div>{title}{body}<div id=disqus_thread>{boilerplate}</div></main>",
    ]
    expected = f"Bridge is late once again\n{LONG_PARAGRAPH.strip()}\nNext\nNo.\n{LONG_PARAGRAPH.strip()}"
    assert [
        index
        for index, actual in enumerate(extract_texts(spark, tree, *layouts))
        if actual != expected
    ] == []


def test_semantic_block_classification_is_independent_of_length(spark, tree):
    word_counts = list(itertools.product((0, 1, 2, 5, 12, 30, 400), repeat=4))
    layout = "<nav>{}</nav><div class=ad>{}</div><article><h1>{}</h1><p>{}<p>{}</article><footer>{}</footer>"
    pages = [
        layout.format(
            MENU_HTML * (c % 2), "x " * a, "m " * b, "m " * c, "m " * d, "x " * a
        )
        for a, b, c, d in word_counts
    ]
    expected = [
        "\n".join(" ".join("m" * count) for count in counts[1:] if count)
        for counts in word_counts
    ]
    assert extract_texts(spark, tree, *pages) == expected


def test_accuracy_on_held_out_pages(spark, tree):
    held_out_df = generate_labelled_pages(spark, 300, first_seed=10_000).withColumn(
        "wanted", F.col("text")
    )
    assert (
        main_text.extract_main_text(held_out_df, tree).where("text = wanted").count()
        > 270
    )


def test_handles_edge_cases_and_long_pages(spark, tree):
    long_page = "<article>" + "<p>Again and again." * 50_000
    assert extract_texts(
        spark, tree, None, "", MENU_HTML, LONG_PARAGRAPH, LONG_PARAGRAPH, long_page
    ) == [
        *("", "", ""),
        *[LONG_PARAGRAPH.strip()] * 2,
        "\n".join(["Again and again."] * 50_000),
    ]
    assert extract_texts(spark, tree) == []
    assert main_text.train(generate_labelled_pages(spark, 1).limit(0)) is True


def test_page_texts_query_extracts_articles_without_shuffle(spark, tables_root):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    input_dir = str(tables_root / "sf0.1")
    pages = queries.read_table(spark, input_dir, "pages").collect()
    result_df = queries.page_texts(spark, input_dir)
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert sorted(result_df.collect()) == sorted(
        expected
    ) and "Exchange" not in get_executed_plan(result_df)
