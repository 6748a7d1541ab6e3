"""Default training data for the block classifier: a small set of pages labelled with their main text.

The pages are synthetic: common layouts filled with placeholder words, since the classifier only uses a block's
structural features. A quarter each use semantic elements, class names, bare ``div`` elements, or a mix of these.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page part to its semantic element and typical class name.
_PAGE_PARTS = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "article": ("article", "post-content"),
    "related": ("aside", "related"),
    "comments": ("aside", "comments"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "footer": ("footer", "site-footer"),
}
_MARKUP_STYLES = ("elements", "classes", "bare")


class _PageGenerator:
    def __init__(self, number: int):
        self._random = random.Random(number)
        styles = _MARKUP_STYLES[number % 4 : number % 4 + 1] or _MARKUP_STYLES
        self._style = {name: self._random.choice(styles) for name in _PAGE_PARTS}
        self.main_text: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["word"]
            * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_text.append(self._words(min_words, max_words).replace("word", "main"))
        return self.main_text[-1]

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _filler(self, name: str, min_words: int) -> str:
        """Generate boilerplate text, keeping it short unless the markup distinguishes it from the article."""
        return self._words(
            min_words,
            12 if self._style[name] == self._style["article"] == "bare" else 150,
        )

    def _part(self, name: str, content: str, style: str | None = None) -> str:
        (element, class_name), style = _PAGE_PARTS[name], style or self._style[name]
        if style == "elements":
            return f"<{element}>{content}</{element}>"
        return (
            f'<div class="{class_name}">{content}</div>'
            if style == "classes"
            else f"<div>{content}</div>"
        )

    def _some_of(self, parts: dict[str, str]) -> str:
        return "".join(
            self._part(name, content)
            for name, content in parts.items()
            if self._maybe(0.6)
        )

    def _links(self, max_words: int) -> str:
        items = (
            f'<li><a href="/">{self._words(1, max_words)}</a></li>'
            for _ in range(self._random.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _article(self) -> str:
        has_markup = self._style["article"] != "bare"
        prefix = ""
        fragments = [f"<h1>{self._main(1 if has_markup else 4, 14)}</h1>"]
        if has_markup and self._maybe(0.4):
            fragments = [
                self._part(
                    "masthead",
                    f"{fragments[0]}<p>{self._words(2, 10)}</p>",
                    self._style["article"],
                )
            ]
        elif has_markup and self._maybe(0.2):
            prefix = fragments[0]
            fragments = [f"<p>{self._main(20, 200)}</p>" for _ in range(4)]
        for _ in range(self._random.randint(1, 9)):
            if self._maybe(0.15):
                fragments.append(f"<h2>{self._main(1, 8)}</h2>")
            if self._maybe(0.15):
                fragments.append(f"<p>{self._main(1, 18)}</p>")
            text = self._main(1 if has_markup else 18, 200)
            link_length = int(len(text) * self._random.choice([0, 0, 0, 0, 0.1, 0.3]))
            fragments.append(
                f'<p><a href="/">{text[:link_length]}</a>{text[link_length:]}</p>'
            )
            if has_markup and self._maybe(0.1):
                fragments.append(
                    f'<p><a href="/">{self._main(1, 20)}</a></p><p>{self._main(1, 80)}</p>'
                )
            elif has_markup and self._maybe(0.15):
                fragments.append(self._part("advert", self._words(1, 60)))
        return prefix + self._part(
            "article", "".join(fragments) + self._links(5) * self._maybe(0.25)
        )

    def _comment(self) -> str:
        author = f'<div><a href="/">{self._words(1, 2)}</a></div>' * self._maybe(0.7)
        return author + "".join(
            f"<p>{self._filler('comments', 2)}</p>"
            for _ in range(self._random.choice([1, 1, 3]))
        )

    def html(self) -> str:
        top_parts = {
            "notice": f'{self._filler("notice", 5)} <a href="/">{self._words(1, 3)}</a>',
            "masthead": (
                f'<h1><a href="/">{self._words(1, 4)}</a></h1>'
                if self._maybe(0.5)
                else self._words(1, 6)
            ),
            "menu": self._links(3),
            "advert": self._filler("advert", 1),
        }
        bottom_parts = {
            "related": self._links(10),
            "comments": "".join(
                self._comment() for _ in range(self._random.randint(1, 3))
            ),
            "sidebar": f"<h{self._random.choice('13')}>{self._words(1, 3)}</h1></h3>{self._links(6)}",
            "form": f"{self._words(2, 10)}<input><button>word</button>",
            "footer": f"{self._links(2) * self._maybe(0.5)}{self._filler('footer', 2)}",
        }
        top = self._some_of(top_parts)
        bottom = self._some_of(bottom_parts)
        return f"<html><body>{top}{self._article()}{bottom}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, count: int = 600, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with their ``html`` and main ``text``. Each page is deterministic given its seed."""
    generators = [
        _PageGenerator(seed) for seed in range(first_seed, first_seed + count)
    ]
    pages = [
        {"html": generator.html(), "text": "\n".join(generator.main_text)}
        for generator in generators
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))
