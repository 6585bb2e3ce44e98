"""Web pages as trees of block elements with features for a classifier."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
                  re.S)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "select"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
         "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_TAG_KINDS = ["article main", "section", "div", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl menu",
              "li dt dd", "nav", "header", "footer", "aside", "form fieldset button input",
              "table tbody thead tr td th", "blockquote pre figure figcaption", "html body"]
_KIND_OF = {tag: k for k, tags in enumerate(_TAG_KINDS) for tag in tags.split()}
#: Words in class, id and role attributes, by what they say about an element.
_ATTRIBUTE_WORDS = [
    "article content post entry story main text body prose copy",
    "comment comments reply replies discussion disqus responses thread",
    "ad ads advert adverts advertisement sponsor sponsored promo banner promotion",
    "nav navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
    "header masthead topbar logo branding head",
    "footer copyright legal bottom colophon foot",
    "sidebar side aside widget rail complementary secondary",
    "notice cookie cookies consent gdpr alert popup modal warning privacy overlay",
    "form search login signup subscribe newsletter register contact",
    "related share social recommended tags trending popular more"]
_WORD_OF = {word: k for k, words in enumerate(_ATTRIBUTE_WORDS) for word in words.split()}
_N_KINDS, _N_WORDS = len(_TAG_KINDS) + 1, len(_ATTRIBUTE_WORDS)
N_FEATURES = 2 * _N_KINDS + 2 * _N_WORDS + 13
#: Columns that say that an element, or one around it, is something beside the article:
#: kinds of tag from nav to form, and all attribute words but the first group.
_BESIDE = [start + k for start in (0, _N_KINDS) for k in range(_KIND_OF["nav"], _KIND_OF["form"] + 1)]
_BESIDE += [2 * _N_KINDS + start + k for start in (0, _N_WORDS) for k in range(1, _N_WORDS)]


@dataclass
class Node:
    tag: str
    parent: int
    attributes: str = ""
    kind: int = len(_TAG_KINDS)
    words: frozenset[int] = frozenset()
    children: list[int] = field(default_factory=list)
    own: int = 0          # characters of text directly inside
    linked: int = 0       # of these, inside links
    marks: int = 0        # of these, sentence marks


@dataclass
class Page:
    """Nodes in page order (the first is the root) and pieces of text, each with
    its node."""

    nodes: list[Node]
    pieces: list[tuple[int, str]]

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept nodes, white space as single spaces."""
        return " ".join("".join(t for k, t in self.pieces if k < 0 or kept[k]).split())


def parse(source: str) -> Page:
    """Read a page.  Unclosed and misplaced tags are forgiven; plain inline
    elements belong to the block around them."""
    nodes, pieces = [Node("", -1)], []
    open_nodes, links, at = [0], 0, 0

    def add_text(raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        node, n = nodes[open_nodes[-1]], len(text.strip())
        pieces.append((open_nodes[-1], text))
        node.own += n
        node.linked += n * (links > 0)
        node.marks += text.count(".") + text.count(",")

    end = len(source)
    while at < end:
        tag = _TAG.search(source, at)
        stop = tag.start() if tag else end
        if stop > at:
            add_text(source[at:stop])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "svg" and attributes.endswith("/"):
            continue
        if name in _RAW and not closing:
            done = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
            at = done.end() if done else end
            continue
        if name == "a":
            links = 0 if closing else 1
        named = _NAMES.findall(attributes) if attributes and not closing else ()
        inline = name in _INLINE
        if not inline:
            pieces.append((-1, " "))
        if closing:
            for k in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[k]].tag == name:
                    del open_nodes[k:]
                    break
        elif name not in _VOID and (named or not inline):
            if name in _ENDS and nodes[open_nodes[-1]].tag in _ENDS[name]:
                open_nodes.pop()
            tokens = {t.lower() for x in named for t in _TOKEN.findall("".join(x))}
            parent = open_nodes[-1]
            nodes[parent].children.append(len(nodes))
            nodes.append(Node(name, parent, attributes, _KIND_OF.get(name, len(_TAG_KINDS)),
                              frozenset(_WORD_OF[t] for t in tokens if t in _WORD_OF)))
            open_nodes.append(len(nodes) - 1)
    return Page(nodes, pieces)


def features(page: Page) -> np.ndarray:
    """A row for each node: its kind of tag and attribute words, those of its
    ancestors, how many of all these name something beside the article, depth,
    place among its siblings, and how dense its subtree is in text, links, sentence
    marks and elements."""
    n = len(page.nodes)
    rows = np.zeros((n, N_FEATURES))
    sums = np.array([(x.own, x.linked, x.marks, 1) for x in page.nodes], float)
    for k in range(n - 1, 0, -1):
        sums[page.nodes[k].parent] += sums[k]
    above, words = 2 * _N_KINDS, 2 * _N_KINDS + _N_WORDS
    depth = np.zeros(n)
    for k, node in enumerate(page.nodes):
        row, parent = rows[k], node.parent
        if parent >= 0:
            row[_N_KINDS:2 * _N_KINDS] = np.maximum(rows[parent, _N_KINDS:2 * _N_KINDS],
                                                    rows[parent, :_N_KINDS])
            row[words:words + _N_WORDS] = np.maximum(rows[parent, words:words + _N_WORDS],
                                                     rows[parent, above:words])
            depth[k] = depth[parent] + 1
        row[node.kind] = 1
        for w in node.words:
            row[above + w] = 1
        for place, child in enumerate(node.children):
            rows[child, -1] = place
            rows[child, -2] = len(node.children)
    rows[:, -13] = rows[:, _BESIDE].sum(axis=1)
    text, linked, marks, elements = sums.T
    some = np.maximum(text, 1)
    parents = np.array([max(x.parent, 0) for x in page.nodes])
    rows[:, -12:-2] = np.column_stack([
        depth, np.log1p(text), linked / some, marks / some, elements / some, np.log1p(elements),
        text / some[0], text / some[parents], np.log1p(sums[:, 0] / elements),
        np.arange(n) / n])
    return rows


def decode(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep.  Dropping a node drops all that is inside it; among
    all choices that respect this, the likeliest one is taken."""
    n = len(page.nodes)
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    for k in range(n - 1, 0, -1):
        parent = page.nodes[k].parent
        keep[parent] += max(keep[k], drop[k])
        drop[parent] += drop[k]
    kept = np.ones(n, bool)
    for k in range(1, n):
        kept[k] = kept[page.nodes[k].parent] and keep[k] >= drop[k]
    return kept
