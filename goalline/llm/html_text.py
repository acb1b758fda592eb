"""Main text of web pages, found by agreement among the pages of a host.

Every page names the container that holds most of its running text, as a path of
tags and classes without numbers.  The pages of a host vote, and every page is
then read at its host's winning path, so that a short or odd page follows its
siblings.  Pages without that path use their own container.

Null and empty html give empty text; pages without an address stand alone.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from goalline.llm.storage import written

# Comments and elements whose content is no markup; declarations; tags with their attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|iframe|textarea|svg|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<[!?][^>]*>
    |<(/?)([a-z][^\s/<>]*)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""",
    re.S | re.X | re.I,
)
_ATTRIBUTES = re.compile(r"""([^\s"'=<>/]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
# Blocks of running text; a container is never one of these.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl table thead tbody tr td th".split())
CLOSED_BY_BLOCK = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
LEFT_OUT = frozenset("head nav footer aside button select dialog menu".split())
# Classes, ids and roles of such blocks, whole or with words for a place before and for a part after them: "site-footer",
# "related-posts".  A name with any other word, as "notice-board" or "with-sidebar", says nothing.
_PLACE = "site main top bottom left right global primary secondary"
_PART = (
    "area articles author avatar bar block body box button buttons container content count date form group icons inner item "
    "items link links list meta panel posts section signup slot text thread title unit wrap wrapper"
)
_SURROUNDING = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
_OF_READERS = "comment comments commentlist disqus respond replies"


def _names(words: str) -> re.Pattern:
    place, word, part = (v.replace(" ", "|") for v in (_PLACE, words, f"{words} {_PART}"))
    return re.compile(rf"(?:(?:{place})[-_]+)*+(?:{word})(?:[-_]*\d+|[-_]+(?:{part}))*+")


SURROUNDING, OF_READERS, ON_TOP = _names(_SURROUNDING), _names(_OF_READERS), _names("banner header masthead")
PATH_LEVELS = 8


@dataclass
class Page:
    """Open structure of a page: parent, path, tag and text length of elements, and text blocks."""

    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    tags: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _named(attributes: str) -> tuple[str, list[str]]:
    """The first class (or the id) without numbers, and every class, id and role."""
    found = {k.lower(): a or b or c for k, a, b, c in reversed(_ATTRIBUTES.findall(attributes))}
    first = (found.get("class") or found.get("id") or "").split()
    names = " ".join(found.get(k, "") for k in ("class", "id", "role")).lower().split()
    return re.sub(r"\d+", "#", first[0].lower()) if first else "", names


def read_page(source: str) -> Page:
    """Split a page into text blocks, leaving out menus, notices, adverts and the like."""
    page = Page()
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, left out
    open_tags: Counter = Counter()
    parts: list[str] = []
    links = 0

    def flush() -> None:
        nonlocal links
        text = " ".join(references.unescape("".join(parts)).split()) if parts else ""
        if text:
            page.blocks.append((next(e for t, e, _ in reversed(stack) if t not in INLINE), text, links))
        parts.clear()
        links = 0

    def close(tag: str) -> None:
        while True:
            name = stack.pop()[0]
            open_tags[name] -= 1
            if name == tag:
                return

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1][2]:
            parts.append(text)
            if open_tags["a"]:
                links += len(text)

    doubted: list[int] = []
    at = 0
    for found in _MARKUP.finditer(source):
        add(source[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            if tag in INLINE:
                if open_tags[tag] and next(t for t, _, _ in reversed(stack) if t == tag or t not in INLINE) == tag:
                    close(tag)
            else:
                flush()
                if open_tags[tag]:
                    close(tag)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                add(" ")
            continue
        if tag not in INLINE:
            flush()
            if open_tags["head"] and tag != "head":
                close("head")
            if open_tags["p"] and tag in CLOSED_BY_BLOCK:
                close("p")
            elif tag == "li" and open_tags["li"] and next(t for t, _, _ in reversed(stack) if t in ("li", "ul", "ol", "")) == "li":
                close("li")
        name, names = _named(found[4]) if "=" in found[4] else ("", [])
        _, parent, out = stack[-1]
        inside = open_tags["article"] or open_tags["main"]
        named = tag == "form"
        if names and tag not in ("html", "body", "main"):
            out = out or any(map(OF_READERS.fullmatch, names))
            # inside an article, a header holds its title
            named = named or tag != "article" and any(SURROUNDING.fullmatch(n) and not (inside and ON_TOP.fullmatch(n)) for n in names)
        out = out or tag in LEFT_OUT or tag == "header" and not inside or named and tag in INLINE
        element = parent
        if tag not in INLINE:
            element = len(page.parents)
            page.parents.append(parent)
            page.paths.append((*page.paths[parent][1 - PATH_LEVELS :], f"{tag}.{name}" if name else tag))
            page.tags.append("" if out else tag)
            if named and not out:
                doubted.append(element)
        stack.append((tag, element, out))
        open_tags[tag] += 1
    add(source[at:])
    flush()
    if doubted:
        _leave_out(page, doubted)
    return page


def _text_sizes(page: Page) -> list[int]:
    """Characters outside links in every element."""
    size = [0] * len(page.parents)
    for element, text, links in page.blocks:
        size[element] += max(0, len(text) - links)
    for element in range(len(size) - 1, 0, -1):
        size[page.parents[element]] += size[element]
    return size


def _running(page: Page) -> list[int]:
    """Blocks of running text that lie directly in every element."""
    running = [0] * len(page.parents)
    for element, text, links in page.blocks:
        running[element] += page.tags[element] in TEXT_BLOCKS and 2 * links < len(text)
    return running


def _leave_out(page: Page, doubted: list[int]) -> None:
    """Drop the text of these elements, unless they turn out to be wrapped around the article.

    That is so if they hold an article and there is none elsewhere.  On pages without articles,
    it is so for elements with most of the text: forms always, others if no running text lies
    outside of all of them.
    """
    size = _text_sizes(page)
    within = [False] * len(size)
    for element in doubted:
        within[element] = True
    for element in range(1, len(size)):
        within[element] = within[element] or within[page.parents[element]]
    articles = [int(tag in ("article", "main")) for tag in page.tags]
    elsewhere = any(a and not w for a, w in zip(articles, within))
    alone = not any(n and not w for n, w in zip(_running(page), within))
    for element in range(len(size) - 1, 0, -1):
        articles[page.parents[element]] += articles[element]
    out = [False] * len(size)
    for element in doubted:
        if articles[0]:
            out[element] = elsewhere or not articles[element]
        else:
            out[element] = 2 * size[element] <= size[0] or not alone and page.tags[element] != "form"
    for element in range(1, len(out)):
        out[element] = out[element] or out[page.parents[element]]
    page.blocks = [block for block in page.blocks if not out[block[0]]]


def main_container(page: Page) -> int:
    """The deepest container with more than half of the page's text outside links, but none inside an article.

    A step inwards leaves no article behind and, where there is none, no headings or running text.
    """
    size = _text_sizes(page)
    articles = [int(tag in ("article", "main")) for tag in page.tags]
    running = _running(page)
    for element in range(len(size) - 1, 0, -1):
        articles[page.parents[element]] += articles[element]
        running[page.parents[element]] += running[element]
    best = 0
    for element in range(1, len(size)):
        if page.parents[element] != best or page.tags[best] in ("article", "main"):
            continue
        whole = articles[element] == articles[best] if articles[best] else running[element] == running[best]
        if whole and 2 * size[element] > size[0] and page.tags[element] not in TEXT_BLOCKS:
            best = element
    return best


def text_at(page: Page, path: str | None) -> str:
    """All blocks under the elements with this path, else under the page's own container."""
    for chosen in ({i for i, p in enumerate(page.paths) if path and "/".join(p) == path}, {main_container(page)}):
        inside = [i in chosen for i in range(len(page.parents))]
        for element in range(1, len(inside)):
            inside[element] = inside[element] or inside[page.parents[element]]
        text = " ".join(t for element, t, _ in page.blocks if inside[element])
        if text:
            return text
    return ""


@F.pandas_udf(StringType())
def container_path(pages: pd.Series) -> pd.Series:
    """The path of the main container of every page; null without text."""

    def path(source: str | None) -> str | None:
        page = read_page(source or "")
        return "/".join(page.paths[main_container(page)]) if page.blocks else None

    return pages.map(path, na_action=None)


@F.pandas_udf(StringType())
def _text_of(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([text_at(read_page(source or ""), path) for source, path in zip(pages, paths)], dtype=object)


def host_of(url: str = "url") -> Column:
    """The host of an address in lower case; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.lower(F.when(host != "", host))


def winning_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each ``host`` name; ties go to the later path in text order."""
    votes = (
        pages.select(host_of().alias("host"), container_path("html").alias("path"))
        .groupBy("host", "path")
        .count()
        .where("host is not null and path is not null")
    )
    return votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    winners = written(winning_paths(pages), "host-paths")
    joined = pages.select("page_id", "url", "html", host_of().alias("host")).join(winners, "host", "left")
    texts = joined.select("page_id", "url", _text_of("html", "path").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
