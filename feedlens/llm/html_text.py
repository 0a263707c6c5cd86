"""Main-text extraction from web pages by scoring the element tree.

Each paragraph earns points for its length and commas and passes them to its ancestors, halved
at every level.  Points are discounted by the share of text inside links.  The container with
the most points is kept with everything around it that also holds prose; menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that never hold article text.
DROPPED = {
    "applet", "aside", "audio", "button", "canvas", "datalist", "dialog", "embed", "footer", "form", "head",
    "iframe", "input", "menu", "nav", "noscript", "object", "option", "script", "select", "style", "svg",
    "template", "textarea", "title", "video",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html",
    "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr",
    "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open element whose end tag was left out.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# Class, id and role names of page furniture.  A name counts whole, or with a word before it that
# says which one it is ("site-footer"); "no-sidebar" and "related-work" are no furniture.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "recommended", "replies",
    "respond", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe", "subscription", "toolbar", "widget",
    "ad-slot", "ad-unit", "comment-list", "comment-section", "cookie-bar", "related", "related-articles", "related-posts",
    "share", "share-buttons", "share-links", "skip-link", "social-links",
}
DENIALS = {"no", "not", "has", "with", "without", "is", "hide", "hidden", "after", "before", "full"}


def is_furniture(names: str) -> bool:
    """Whether one of the space-separated names is page furniture; a number at its end is ignored."""
    for name in names.lower().replace("_", "-").split():
        name = re.sub(r"-*\d+$", "", name)
        first, _, last = name.rpartition("-")
        if name in FURNITURE or last in FURNITURE and not DENIALS & set(first.split("-")):
            return True
    return False


class Node:
    __slots__ = ("tag", "parent", "children", "drop", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, drop: bool = False):
        self.tag, self.parent, self.drop = tag, parent, drop
        self.children: list[Node | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", None)

    def handle_starttag(self, tag, attrs):
        if tag == "body" and any(n.tag == "body" for n in self._open()):
            return
        if tag in BLOCKS:
            self._close({"p"}, within=BLOCKS - {"p"})
        if tag in ENDS:
            self._close(ENDS[tag], within={"ul", "ol", "dl", "table", "select"})
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs) or any(
            k == "style" and v and re.search(r"display\s*:\s*none", v) for k, v in attrs
        )
        furniture = tag not in ("html", "body", "article", "main") and is_furniture(names)
        header = tag == "header" and not any(n.tag in ("article", "main") for n in self._open())
        node = Node(tag, self.at, tag in DROPPED or hidden or furniture or header)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        # An end tag inside a cell or an article does not close what lies around it.
        self._close({tag}, within={"td", "th", "article"} - {tag})

    def handle_data(self, data):
        self.at.children.append(data)

    def _open(self) -> Iterator[Node]:
        node = self.at
        while node.parent is not None:
            yield node
            node = node.parent

    def _close(self, tags: set[str], within: set[str]) -> None:
        for node in self._open():
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in within:
                return


def _nodes(root: Node) -> list[Node]:
    """Every kept node, parents before children."""
    found, rest = [], [root]
    while rest:
        node = rest.pop()
        if not node.drop:
            found.append(node)
            rest += [c for c in node.children if isinstance(c, Node)]
    return found


def _measure(nodes: list[Node]) -> None:
    """Text and link characters of every subtree, then the points of paragraphs."""
    commas: dict[int, int] = {}
    for node in reversed(nodes):
        texts = [c for c in node.children if isinstance(c, str)]
        below = [c for c in node.children if isinstance(c, Node) and not c.drop]
        node.chars = sum(len(t.strip()) for t in texts) + sum(c.chars for c in below)
        node.linked = node.chars if node.tag == "a" else sum(c.linked for c in below)
        commas[id(node)] = sum(t.count(",") for t in texts) + sum(commas[id(c)] for c in below)
    for node in nodes:
        direct = node.tag in BLOCKS and any(
            isinstance(c, str) and c.strip() or isinstance(c, Node) and c.tag not in BLOCKS and c.chars
            for c in node.children
        )
        if direct and node.chars >= 25 and node.tag not in HEADINGS:
            points = 1 + commas[id(node)] + min(node.chars / 100, 3)
            above = node.parent if node.tag in ("p", "pre", "td", "li", "dd", "blockquote") else node
            while above is not None and points > 0.01:
                above.score += points
                above, points = above.parent, points / 2


def _plain(node: Node) -> float:
    """Share of the node's text outside links."""
    return 1 - node.linked / node.chars if node.chars else 0.0


def _chosen(root: Node, nodes: list[Node]) -> Node:
    """The best container, widened to the common ancestor of all prose around it."""
    best = max(nodes, key=lambda n: n.score * _plain(n))
    if best.score <= 0:
        return next((n for n in nodes if n.tag in ("article", "main") and n.chars), root)
    around = best
    while around is not None:  # an article is kept whole
        if around.tag in ("article", "main"):
            best = around
        around = around.parent
    if best.tag in ("article", "main"):
        return best
    found = best
    while best.parent is not None:
        for node in best.parent.children:
            if node is best or isinstance(node, Node) and (node.drop or not node.chars):
                continue
            if isinstance(node, Node) and node.tag not in HEADINGS and _plain(node) < 0.5:
                node.drop = True  # links around the text
            elif isinstance(node, Node) or node.strip():
                found = best.parent
        best = best.parent
    return found


def _blocks(node: Node) -> list[str]:
    """Texts of the node's blocks in page order, white space unified, empty ones left out."""
    lines, line = [], []
    rest: list[Node | str | None] = [node]
    while rest:
        item = rest.pop()
        if item is None:
            lines.append("".join(line))
            line = []
        elif isinstance(item, str):
            line.append(item)
        elif not item.drop:
            if item.tag == "br":
                line.append(" ")
            edge = [None] if item.tag in BLOCKS else []
            rest += [*edge, *reversed(item.children), *edge]
    lines.append("".join(line))
    return [text for text in (" ".join(x.split()) for x in lines) if text]


def main_text(html: str | None) -> str:
    """Main text of one page, one line per block; '' for NULL, empty or furniture-only pages."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = _nodes(tree.root)
    _measure(nodes)
    return "\n".join(_blocks(_chosen(tree.root, nodes)))


def extract(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of each whole page; an existing column named ``out_col`` is replaced."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pd.Series([main_text(h) for h in pages_html], dtype=object)

    return pages.withColumn(out_col, run(F.col(html_col)))
