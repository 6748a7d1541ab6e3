"""Split an HTML page into flat text blocks in a single pass that tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "a": {"a"}, "p": _BLOCK_TAGS}

# Tags and class, id or role keywords that indicate article content or boilerplate.
_ARTICLE_TAGS = {"article", "main"}
_CONTAINER_TAGS = set("div section table td".split())
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav search".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply respond share sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Prefixes of modifier classes, such as "has-sidebar" or "category-social", which do not indicate an element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
# Bit flags for ``Block.marking``: the block is inside a wrapper such as <main>, or inside an <article> element.
IN_WRAPPER, IN_ARTICLE = 1, 2

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A run of text between block-level tags. ``link_density`` is the fraction of its characters inside links."""

    text: str
    n_words: int
    link_density: float
    marking: int
    in_furniture: bool
    is_headline: bool


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    An article may be nested in a ``frame`` (a form), but never in ``furniture`` (boilerplate).
    """

    tag: str = ""
    marking: int = 0
    furniture: bool = False
    frame: bool = False
    headline: bool = False
    link: bool = False
    unseen: bool = False


@lru_cache(1024)
def _build_child_context(
    outer: _ElementContext, tag: str, labels: str, hidden: bool
) -> _ElementContext:
    names = (
        ()
        if tag in ("html", "body")
        else [
            name for name in labels.split() if not name.startswith(_MODIFIER_PREFIXES)
        ]
    )
    words = {
        word.lower()
        for name in names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }
    is_boilerplate = tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_KEYWORDS)
    is_article = not is_boilerplate and (
        tag in _ARTICLE_TAGS
        or (tag in _CONTAINER_TAGS and bool(words & _ARTICLE_KEYWORDS))
    )
    flags = (
        IN_ARTICLE
        if is_article and tag == "article"
        else IN_WRAPPER if is_article or tag == "main" else 0
    )
    return _ElementContext(
        tag,
        marking=outer.marking | flags,
        furniture=tag != "main" and (outer.furniture or is_boilerplate),
        frame=tag == "form" or (outer.frame and not is_article),
        headline=outer.headline or tag == "h1",
        link=outer.link or tag == "a",
        unseen=outer.unseen or hidden or tag in _IGNORED_TAGS,
    )


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._pieces.append(
                (
                    unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text)),
                    self._open[-1],
                )
            )

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            lengths = [len(text.strip()) for text, _ in fragments]
            link_density = sum(
                length for length, (_, ctx) in zip(lengths, fragments) if ctx.link
            ) / sum(lengths)
            block_ctx = fragments[lengths.index(max(lengths))][1]
            is_boilerplate = block_ctx.furniture or block_ctx.frame
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    block_ctx.marking,
                    is_boilerplate,
                    block_ctx.headline,
                )
            )

    def start(self, tag: str, raw_attrs: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self.close(self._open[-1].tag)
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        labels = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        hidden = (
            "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        )
        if (
            labels
            or hidden
            or tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or "href" in attrs
            or self._open_tags[tag]
        ):
            self._open.append(_build_child_context(self._open[-1], tag, labels, hidden))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1


def text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, decoding entities and collapsing whitespace and ``<br>`` to a space."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in _BLOCK_TAGS:
            parser.end_block()
        if tag == "br":
            parser.add_text(" ")
        elif markup[1]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not markup[3].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        elif tag:
            parser.start(tag, markup[3])
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks
