"""Main text of web pages, by the containers that the pages of a host agree on.

1. Every page is split into blocks of text. Blocks in menus, headers, footers,
   sidebars, notices, adverts, forms and comments are left out, by element and
   by their class, id and role, but not elements around the main text, whose
   classes often name what the page has. The deepest container that holds
   most of the remaining text, links counting little, shows where the main text
   is. The article or main element around it gets the page's vote, or else the
   largest container around it that adds no lists of links, so that titles and
   leads beside the body stay.
2. Votes are counted by host and container path. A path names elements with
   their classes, without digits, so that pages of one template agree.
3. Every page is read again: its text is that of the containers on the host's
   most voted path that the page has, or else of the page's own choice.

Null pages and pages without text give an empty text. Pages without a host use
their own choice.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termsim.llm.tables import broadcast_if_small, free_name, other_columns
from termsim.operators.skew import materialize

MIN_SHARE = 0.8  # of a page's text that its container must hold
MIN_VOTES = 0.02  # of a host's pages that must vote for a path; so a host has at most 50
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_SKIPPED = frozenset("head button select dialog menu object video audio canvas".split())
_SKIPPED_PARTS = frozenset("nav footer aside".split())  # unless the article is inside
_SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
_DISCUSSION = frozenset("comment comments disqus replies respond".split())
_STATES = frozenset("has have no not with without is hide show".split())  # has-sidebar tells of the page, not of the element
_MAIN = frozenset(("article", "main"))
# A start tag ends an open element of its own kind, as their end tags may be left out.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = frozenset("ul ol dl table div section article main body blockquote".split())


@dataclass
class _Doubtful:
    """An element that is left out unless it turns out to be around the main text."""

    sure: bool  # its own name says what it is, so holding most of the text does not save it
    discussion: bool
    text: int = 0
    articles: int = 0


def _doubtful(tag: str, named: dict[str, str], inside_main: bool) -> _Doubtful | None:
    tokens = {token for value in named.values() for token in value.lower().split()}
    words = {word for token in tokens if (parts := _WORDS.findall(token)) and parts[0] not in _STATES for word in parts}
    names = _SKIPPED_NAMES if inside_main else _SKIPPED_NAMES | {"header"}
    sure = tag in _SKIPPED_PARTS or bool(tokens & names) or (tag == "header" and not inside_main)
    if sure or tag == "form" or words & names:
        return _Doubtful(sure, bool(tokens & _DISCUSSION))
    return None


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Path of containers, text and number of characters in links of every block that may be content."""
    found = list(_all_blocks(page))
    total = articles = 0
    for _, text, linked, around, outside in found:
        worth = max(0, len(text) - 2 * linked)
        total += worth
        for element in around:
            element.text += worth
        if outside is not None and not any(element.discussion for element in outside):
            articles += worth
            for element in outside:
                element.articles += worth

    def left_out(element: _Doubtful) -> bool:
        has_article = 2 * element.articles > articles
        return element.discussion or not (has_article or (not element.sure and 2 * element.text > total))

    return [(path, text, linked) for path, text, linked, around, _ in found if not any(map(left_out, around))]


def _all_blocks(page: str) -> Iterator[tuple]:
    """Path, text and linked characters of every block, the doubtful elements around it, and those around its article."""
    # Tag, container name, skipped, doubtful elements around the text, and around the article or main element.
    stack: list[tuple[str, str | None, bool, tuple[_Doubtful, ...], tuple[_Doubtful, ...] | None]] = []
    parts: list[str] = []
    linked = position = 0

    def block() -> tuple | None:
        text = " ".join("".join(parts).split())
        around, outside = stack[-1][3:] if stack else ((), None)
        return (tuple(name for _, name, *_ in stack if name), text, linked, around, outside) if text else None

    end = len(page)
    while position < end:
        found = _MARKUP.search(page, position)
        stop = found.start() if found else end
        if stop > position and not (stack and stack[-1][2]):
            text = html.unescape(page[position:stop])
            parts.append(text)
            if any(tag == "a" for tag, *_ in stack):
                linked += len(text)
        if not found:
            break
        position = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
        elif (done := block()) is not None:
            yield done
            parts, linked = [], 0
        else:
            parts, linked = [], 0
        if found["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, position)
            position = close.end() if close else end
            continue
        if tag in _VOID:
            continue
        if tag in _CLOSES:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _CLOSES[tag]:
                    del stack[i:]
                    break
                if stack[i][0] in _SCOPE:
                    break
        named = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(found["attributes"])}
        skipped, around, outside = stack[-1][2:] if stack else (False, (), None)
        skipped = skipped or tag in _SKIPPED
        if tag in _MAIN:
            outside = around
        if tag not in ("html", "body") and (doubt := _doubtful(tag, named, outside is not None)):
            if tag in _INLINE:
                skipped = True
            else:
                around = (*around, doubt)
        container = None
        if tag not in _INLINE and tag not in ("p", "li", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"):
            container = ".".join([tag, *_WORDS.findall(named.get("class", "").lower())])
        stack.append((tag, container, skipped, around, outside))
    if (done := block()) is not None:
        yield done


def _whole(path: tuple[str, ...], found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The container on a path that has all content around the path's end."""
    mains = [depth for depth, name in enumerate(path, 1) if name.split(".")[0] in _MAIN]
    top = mains[0] if mains else 1
    best = depth = mains[-1] if mains else len(path)
    while depth > top:
        added = [block for block in found if block[0][: depth - 1] == path[: depth - 1] and block[0][:depth] != path[:depth]]
        if any(2 * linked >= len(text) for _, text, linked in added):
            break
        depth -= 1
        if added:
            best = depth
    return path[:best]


def best_container(page: str) -> str:
    """Path of the container with the page's main text, or '' for a page without text."""
    return _best_of(blocks(page))


def _best_of(found: list[tuple[tuple[str, ...], str, int]]) -> str:
    held: Counter[tuple[str, ...]] = Counter()
    total = 0
    for path, text, linked in found:
        worth = max(0, len(text) - 2 * linked)
        total += worth
        for depth in range(1, len(path) + 1):
            held[path[:depth]] += worth
    chosen = [path for path, worth in held.items() if total and worth >= MIN_SHARE * total]
    return "/".join(_whole(max(chosen, key=len, default=()), found))


def main_text(page: str, paths: list[str]) -> str:
    """Blocks inside the first of the paths that the page has, else inside its own best container, one a line."""
    every = blocks(page)
    found = [("/".join(path) + "/", text) for path, text, _ in every]
    for path in paths:
        if inside := [text for own, text in found if own.startswith(path + "/")]:
            return "\n".join(inside)
    best = _best_of(every) + "/"
    return "\n".join([text for own, text in found if own.startswith(best)] or [text for _, text in found])


@F.pandas_udf(StringType())
def _vote(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(best_container)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
    chosen = [[] if p is None else list(p) for p in paths]
    return pd.Series([main_text(page, p) for page, p in zip(pages.fillna(""), chosen, strict=True)], dtype=object)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, paths`` from pages with ``host, html``: container paths by falling number of votes."""
    votes = pages.where(F.col("host").isNotNull()).select("host", _vote("html").alias("path"))
    votes = materialize(votes.where(F.col("path") != "").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    hosts = votes.groupBy("host").agg(F.sum("votes").alias("pages"))
    enough = votes.join(hosts, "host").where(F.col("votes") >= MIN_VOTES * F.col("pages"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path")))
    return enough.groupBy("host").agg(F.transform(ranked, lambda r: r["path"]).alias("paths"))


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """`pages` with the html column replaced by ``text``; another column of that name is replaced too."""
    host, of, paths = (free_name(pages, name) for name in ("_host", "_of", "_paths"))
    hosted = pages.withColumn(host, F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))))
    found = host_paths(hosted.select(F.col(host).alias("host"), F.col(page).alias("html")))
    found = materialize(found.select(F.col("host").alias(of), F.col("paths").alias(paths)))
    joined = hosted.join(broadcast_if_small(found, 20_000), F.col(host) == F.col(of), "left")
    return joined.select(*other_columns(pages, page.lower(), "text"), _extract(page, paths).alias("text"))
