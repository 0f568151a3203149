"""Main text of web pages by line-block distribution.

Markup is stripped to one line of text for each block of the page. Lengths
outside of links are summed over a sliding window of lines; where they dive to
zero a region of text ends, and every region with a surge is main text, short
lines included. Parts that HTML or their own names mark as page furniture leave
no lines, so text around an advert stays together. Elements that mark an article
are evidence: what they hold is weighed against the regions outside of them,
so teasers and posts marked as articles don't displace the story.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in a window, and the length at which a window outside of an article is a surge.
WINDOW = 3
SURGE = 120

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block's text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, roles and words in a class or id that mark page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset", "svg", "object", "canvas", "audio", "video", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu", "menubar", "note"}
NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "submenu", "breadcrumb", "breadcrumbs", "pagination", "pager", "header", "masthead", "footer", "foot",
    "sidebar", "aside", "side", "widget", "related", "recommended", "share", "sharing", "social", "tags",
    "comment", "comments", "commentlist", "reply", "replies", "respond", "disqus", "discussion",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "overlay", "alert", "newsletter", "subscribe", "subscription",
    "signup", "login", "search", "copyright", "legal", "disclaimer", "hidden",
}
#: Names that parts of a text have as well, and words for the shape of an element.
ORDINARY = {"discussion", "search", "legal", "related", "notice", "notices", "side", "tags", "reply", "replies", "respond", "alert", "disclaimer", "foot"}
SHAPES = {"area", "bar", "block", "box", "btn", "button", "buttons", "container", "icons", "inner", "item", "items", "links", "list", "outer", "section", "slot", "unit", "wrap", "wrapper"}
#: Names that always mark furniture, on sections and inside articles too, unless a word tells that an element only goes with it.
CLEAR = {"comments", "commentlist", "disqus", "sidebar", "cookie", "cookies", "gdpr", "advert", "adverts", "advertisement", "newsletter"}
BESIDE = {"has", "with", "no", "without", "hide", "next"}
#: An article belongs to the main text if it has at least this part of the longest one's text.
PART = 1 / 3
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_furniture(tag: str, attributes: str, inside: bool) -> bool | None:
    """Whether an element is page furniture; None if only its links can tell.

    ``inside`` an article, and on sections anywhere, ids are anchors made of
    titles, and a class counts only if all of it names furniture. Names say
    nothing about headings. Names like ``comments`` and ``sidebar`` are clear everywhere.
    """
    if tag in FURNITURE:
        return True
    if tag in ("body", "html", *ARTICLE) and "comment" not in attributes.lower():
        return False
    unsure = False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in ROLES:
            return True
        if name not in ("class", "id") or tag in HEADINGS:
            continue
        for part in value.split():
            words = {word.lower() for word in NAME_PART.findall(part)}
            if words & BESIDE:
                continue
            if words & CLEAR and tag not in INLINE:
                return True
            strict = inside or tag == "section"
            if words & (NAMES - ORDINARY) and (not strict or name == "class" and words <= NAMES | SHAPES):
                return True
            unsure = unsure or not words.isdisjoint(NAMES)
    return None if unsure and tag not in INLINE else False


class Line(NamedTuple):
    """A block's text, its length outside of links, the article it is in (0: none, ``MAIN``: only in ``<main>``), and whether it is a page's title."""

    text: str
    size: int
    article: int
    title: bool


MAIN = -1


def text_lines(page: str) -> list[Line]:
    """All blocks of a page; furniture gives no lines."""
    # The element, whether it is furniture, the article it is in, and its first line if its links decide.
    opened: list[tuple[str, bool, int, int | None]] = []
    lines: list[Line] = []
    text: list[str] = []
    linked, at, articles = 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        lines.append(Line(whole, max(0, len(whole) - linked), opened[-1][2] if opened else 0, any(tag == "h1" for tag, *_ in opened[-3:])))
        text.clear()
        linked = 0

    def close(k: int) -> None:
        """Close the elements from the k-th on; those whose text is mostly links go."""
        for *_, first in opened[k:]:
            if first is not None and 2 * sum(line.size for line in lines[first:]) < sum(len(line.text) for line in lines[first:]):
                del lines[first:]
        del opened[k:]

    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        match = TAG.match(page, start) if start < len(page) else None
        if match is None and start < len(page):
            start += 1  # a plain "<" is text
        hidden = bool(opened) and opened[-1][1]
        if start > at and not hidden:
            text.append(page[at:start])
            if any(tag == "a" for tag, *_ in opened[-3:]):
                linked += start - at
        at = start
        if match is None:
            continue
        at = match.end()
        closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE and text:
            end_line()
        if closing:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag:
                    close(k)
                    break
                if opened[k][0] in ARTICLE and tag not in ("body", "html"):
                    break  # a stray end tag does not close an article
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            above = opened[-1] if opened else ("", False, 0, None)
            if tag in ("p", "li") and above[0] == tag:
                close(len(opened) - 1)
                above = opened[-1] if opened else ("", False, 0, None)
            inside = above[2]
            if tag == "article" and inside < 1:
                inside = articles = articles + 1
            elif tag == "main" and not inside:
                inside = MAIN
            found = is_furniture(tag, attributes, bool(above[2])) and not (tag == "header" and above[2])
            opened.append((tag, above[1] or bool(found), inside, len(lines) if found is None else None))
    if text:
        end_line()
    close(0)
    return lines


def regions(lines: list[Line]) -> list[Line]:
    """The lines of all regions with a surge of text."""
    windows = [sum(line.size for line in lines[k:k + WINDOW]) for k in range(len(lines))]
    found, at = [], 0
    while at < len(lines):
        if not lines[at].size:
            at += 1
            continue
        stop = at
        while stop < len(lines) and windows[stop]:
            stop += 1
        if max(windows[at:stop], default=0) >= SURGE:
            found += lines[at:stop]
        at = stop
    return found


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines of the main text: the regions outside of articles, or the long articles if they hold more."""
    sizes = Counter()
    for line in lines:
        sizes[line.article] += line.size
    longest = max((size for article, size in sizes.items() if article > 0), default=0)
    # Where a page says which part is its main one, what lies outside of it is no rival.
    around = [line for line in lines if line.article == MAIN] if sizes[MAIN] else [line for line in lines if line.article == 0]
    outside = around if sizes[MAIN] else regions(around)
    if sum(line.size for line in outside) > longest:
        kept = {id(line) for line in outside}
    else:
        kept = {id(line) for line in lines if line.article > 0 and sizes[line.article] >= PART * longest}
    if not kept:
        # Without a surge, all that is not furniture is the text.
        return lines
    first = next(k for k, line in enumerate(lines) if id(line) in kept)
    # A title may stand before the element that holds the text.
    title = next((k for k in range(max(0, first - WINDOW), first) if lines[k].title), first)
    return lines[title:first] + [line for line in lines if id(line) in kept]


def main_text(page: str | None) -> str:
    """The blocks of the main text with an empty line between each two; '' if there is none."""
    return "\n\n".join(line.text for line in main_lines([line for line in text_lines(page or "") if line.text]))


def main_text_of(page: Column) -> Column:
    """The main text of a column of web pages; null pages and pages without text give ''."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(page)
