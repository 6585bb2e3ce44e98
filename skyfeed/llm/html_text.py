"""Main text of web pages by boosted trees over the elements of a page.

Every block element gets the odds that it belongs to the article; decoding
chooses the likeliest set of elements in which nothing inside a dropped element
is kept.  The trees are fitted to composed layouts whose parts are known: the
usual menus, banners, side columns, forms and comment sections around and
inside an article, under many element and class names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfeed.llm.boosted_trees import Trees, fit_trees
from skyfeed.llm.html_nodes import decode, features, parse
from skyfeed.llm.text import slices

#: Marks elements of the article in composed pages; no feature reads it.
_MARK = "data-article"


class _Layouts:
    """Composes pages at random; texts are syllables, as only their lengths,
    marks and links matter."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def pick(self, *choices: str) -> str:
        return choices[self.rng.integers(len(choices))]

    def chance(self, share: float) -> bool:
        return bool(self.rng.random() < share)

    def words(self, least: int, most: int) -> str:
        made = ["ba" * self.rng.integers(1, 6) + self.pick("", "", "", "", ",", ".")
                for _ in range(self.rng.integers(least, most + 1))]
        return " ".join(made) + self.pick(".", "")

    def tag(self, name: str, body: str, names: str = "", article: bool = False) -> str:
        named = f' {self.pick("class", "class", "id")}="{names}"' if names else ""
        return f"<{name}{named}{f' {_MARK}' if article else ''}>{body}</{name}>"

    def links(self, least: int, most: int) -> str:
        return self.tag("ul", "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>'
                                      for _ in range(self.rng.integers(least, most + 1))))

    def part(self, kind: str) -> str:
        """A part that is not the article."""
        p, t, w = self.pick, self.tag, self.words
        if kind == "menu":
            return t(*p(("nav", self.links(2, 9), p("", "menu")), ("div", self.links(3, 9), p("nav", "main-menu", "breadcrumbs"))))
        if kind == "header":
            return t(p("header", "header", "div"), p(f"<h1>{w(1, 4)}</h1>", f"<p>{w(1, 12)}</p>", w(1, 9)) + p("", self.part("menu")), p("site-header", "masthead", "header", "top-header"))
        if kind == "footer":
            return t(*p(("footer", f"&copy; {w(2, 25)}", p("", "", "site-footer")), ("div", f"<p>{w(3, 25)}</p>", p("footer", "copyright"))))
        if kind == "side":
            return t(*p(("aside", f"<h3>{w(1, 4)}</h3>" + p(self.links(2, 7), f"<p>{w(4, 60)}</p>"), p("", "sidebar")), ("div", f"<h3>{w(1, 4)}</h3><p>{w(4, 60)}</p>" + self.links(2, 5), p("sidebar", "widget", "side-column"))))
        if kind == "advert":
            tag = p("div", "div", "section", "p")  # a paragraph ends where another begins
            return t(tag, p(w(2, 30), w(2, 30) if tag == "p" else f"<p>{w(2, 30)}</p>", f'<a href="/x">{w(2, 12)}</a>'), p("ad", "ad", "ads", "advert", "sponsored", "ad-banner", "promo"))
        if kind == "notice":
            tag = p("div", "section", "p")
            return t(tag, w(4, 40) if tag == "p" else p(w(4, 40), f"<p>{w(4, 40)}</p><button>{w(1, 2)}</button>"), p("cookie-notice", "notice", "consent", "alert", "gdpr-popup", "privacy-notice"))
        if kind == "form":
            return t("form", f"<label>{w(1, 4)}</label><input><p>{w(1, 15)}</p><button>{w(1, 3)}</button>", p("", "newsletter", "search", "login-form"))
        if kind == "related":
            return t(p("div", "section"), f"<h3>{w(1, 4)}</h3>" + self.links(2, 6), p("related", "share", "social-links", "more-stories"))
        remarks = "".join(t(p("div", "li", "article"), p(f"<p>{w(3, 60)}</p>", w(3, 60)), p("comment", "comment", "reply", "comment-body"))
                          for _ in range(self.rng.integers(1, 6)))
        return t(p("section", "div", "ol"), p("", f"<h2>{w(1, 3)}</h2>") + remarks, p("comments", "comment-list", "discussion", "responses"))

    def block(self) -> str:
        """A part of the article."""
        t, w = self.tag, lambda a, b: self.words(a, b)
        kind = self.rng.integers(12)
        if kind == 0:
            return t("ul", "".join(t("li", w(2, 25), article=True) for _ in range(self.rng.integers(1, 6))), article=True)
        if kind == 1:
            return t("blockquote", t("p", w(3, 60), article=True), article=True)
        if kind == 2:
            return t(self.pick("h2", "h3"), w(1, 9), article=True)
        if kind == 3:
            return t("figure", t("figcaption", w(2, 20), article=True), article=True)
        if kind == 4:
            return t("p", f'{w(2, 30)} <a href="/x">{w(1, 5)}</a> {w(2, 30)}', article=True)
        return t("p", w(1, 12) if self.chance(0.3) else w(8, 250), article=True)

    def page(self) -> str:
        p = self.pick
        inside = [self.block() for _ in range(self.rng.integers(0, 3 if self.chance(0.4) else 14))]
        for kind in ("advert", "related", "form", "comments", "notice"):
            if self.chance(0.25):
                inside.insert(int(self.rng.integers(len(inside) + 1)), self.part(kind))
        title = self.tag("h1", self.words(1, 12), article=True) if self.chance(0.85) else ""
        name, names = p(("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"),
                        ("div", "post-body"), ("div", "entry-content"), ("section", "story"), ("div", ""), ("div", "article-text"))
        body = self.tag(name, title + "".join(inside), names, True)
        if self.chance(0.3):
            body = self.tag(p("div", "main"), body + (self.part("side") if self.chance(0.4) else ""), p("", "wrapper", "page", "main"), True)
        before = [self.part(k) for k in ("header", "notice", "menu", "advert", "side", "form") if self.chance(0.4)]
        after = [self.part(k) for k in ("comments", "related", "side", "advert", "form", "notice", "menu") if self.chance(0.25)]
        foot = [self.part("footer")] if self.chance(0.85) else []
        return f"<html {_MARK}><body {_MARK}>{''.join(before)}{body}{''.join(after + foot)}</body></html>"


def composed_pages(n: int, seed: int) -> Iterator[tuple[str, np.ndarray]]:
    """Pages made for training, each with the elements that belong to its article."""
    layouts = _Layouts(seed)
    for _ in range(n):
        source = layouts.page()
        yield source, np.array([not k or _MARK in x.attributes
                                for k, x in enumerate(parse(source).nodes)])


@cache
def article_trees(pages: int = 600, seed: int = 11) -> Trees:
    """Trees that tell elements of an article from all others."""
    made = list(composed_pages(pages, seed))
    return fit_trees(np.concatenate([features(parse(s)) for s, _ in made]),
                     np.concatenate([kept for _, kept in made]).astype(float), n_trees=60)


def main_text(source: str, trees: Trees) -> str:
    """The article of one page; empty when there is none."""
    page = parse(source)
    return page.text(decode(page, trees.log_odds(features(page))))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to pages.

    The article is taken from the whole page; character references are decoded,
    white space becomes single spaces.  A null or empty page has an empty text.
    Own columns stay, except ones with these names, which are replaced."""
    pages = pages.select(*[F.col(c) for c in pages.columns if c not in ("text", "n_chars")])
    trees = article_trees()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            parsed = [parse(s or "") for s in batch.column(html_col).to_pylist()]
            rows = [features(page) for page in parsed]
            odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            texts = [page.text(decode(page, o)) for page, o in zip(parsed, odds)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*batch.schema.names, "text", "n_chars"])

    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return pages.mapInArrow(extract, schema)
