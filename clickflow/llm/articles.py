"""The main text of web pages, by what the pages of a host agree on.

Each page scores its containers by the running text in them and votes for the
path of the best, written as tags and classes without numbers.  The path with the
most votes on a host is then extracted from all of its pages; a page without it
uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import PARTS, with_group

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("article body div main section td".split())
_BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end an open paragraph.
_ENDS_P = _BLOCKS - {"html", "body", "tr", "tbody", "thead", "tfoot"}
_SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BESIDES = frozenset("nav header footer aside form dialog menu head".split())
#: Parts of class names, ids and roles that tell what stands beside the article.
_BESIDES_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related replies search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Parts that tell that an element holds the article.
_ARTICLE_WORDS = frozenset("article body content entry post story text".split())
#: Parts that tell nothing.
_PLAIN_WORDS = frozenset(
    "area bar block bottom box button buttons col column container form global group icons inner item items left link links list main "
    "outer page panel primary reader right row secondary section side site thread top user wrap wrapper".split()
)


def _is_beside(names: str) -> bool:
    """Whether an element's names say that it isn't part of the article.

    A name counts only if each of its parts is known: ``share-buttons`` does, but neither
    ``share-price`` nor ``has-sidebar``.  A name for the article outweighs others.
    """
    beside = False
    for name in names.lower().split():
        parts = {x for x in re.split(r"[-_\d]+", name) if x} - _PLAIN_WORDS
        if parts and parts <= _ARTICLE_WORDS:
            return False
        beside |= bool(parts & _BESIDES_WORDS) and parts <= _BESIDES_WORDS | _ARTICLE_WORDS
    return beside


class _Open(NamedTuple):
    tag: str
    path: str
    besides: bool
    number: int


def _value(m: re.Match | None) -> str:
    return next((x for x in m.groups() if x), "") if m else ""


def _walk(page: str) -> Iterator[tuple[str, list[_Open], str]]:
    """(event, open elements, text): ``text`` for text, ``block`` where a block begins or ends."""
    stack: list[_Open] = [_Open("", "", False, 0)]
    at, number = 0, 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "text", stack, page[at : m.start()]
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in ("br", "td", "th"):
            yield "text", stack, " "
        elif tag in _BLOCKS:
            yield "block", stack, ""
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if tag in ("p", "b", "i", "a", "em", "strong", "span") and stack[k].tag in _CONTAINERS:
                    break  # a stray end tag closes no container
            continue
        if tag in _VOID:
            continue
        ended = {"p"} if tag in _ENDS_P else _SAME_LEVEL.get(tag)
        if ended:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ended:
                    del stack[k:]
                    break
                if stack[k].tag in _CONTAINERS - {"td"} or stack[k].tag in ("ul", "ol", "dl", "table"):
                    break
        number += 1
        attributes = m[4] or ""
        path = stack[-1].path
        if tag in _CONTAINERS:
            kinds = sorted({re.sub(r"\d+", "#", c) for c in _value(_CLASS.search(attributes)).lower().split()})
            path = f"{path}/{'.'.join([tag, *kinds])}"
        names = " ".join(next(x for x in (*g, "") if x or x == "") for g in _NAMES.findall(attributes)) if attributes else ""
        besides = stack[-1].besides or tag in _BESIDES or (tag not in ("html", "body", "article", "main") and (_is_beside(names) or bool(_HIDDEN.search(attributes))))
        stack.append(_Open(tag, path, besides, number))
    if at < len(page):
        yield "text", stack, page[at:]


def best_path(page: str) -> tuple[str, float]:
    """The generalised path of the container with the most running text, and its score.

    Text counts in full for the nearest container and half as much for each one
    around it; text in links counts against it.
    """
    scores: dict[int, float] = {}
    paths: dict[int, str] = {}
    for event, stack, text in _walk(page):
        if event != "text" or stack[-1].besides or not (size := len(text.strip())):
            continue
        value = -size if any(x.tag == "a" for x in stack) else size
        for x in reversed(stack):
            if x.tag in _CONTAINERS:
                scores[x.number] = scores.get(x.number, 0.0) + value
                paths[x.number] = x.path
                value *= 0.5
    if not scores:
        return "", 0.0
    number = max(scores, key=lambda n: (scores[n], -n))
    return paths[number], max(0.0, scores[number])


def main_text(page: str, path: str) -> str:
    """Blocks of text within the containers at ``path``, or in the page's best one if it has none there."""
    blocks, now, found = [], [], False
    for event, stack, text in _walk(page):
        if event == "block":
            if now:
                blocks.append("".join(now))
                now = []
        elif not stack[-1].besides and (stack[-1].path == path or stack[-1].path.startswith(f"{path}/")):
            now.append(text)
            found = True
    blocks.append("".join(now))
    if not found and path:
        own = best_path(page)[0]
        return main_text(page, own) if own != path else ""
    return "\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_path(x or "") for x in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array([x[0] for x in found]), pa.array([x[1] for x in found])], ["host", "path", "score"])


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages give an empty text.  Pages without a readable host vote
    together.  Repeated rows stay.  Where pages have to move to meet their host's path,
    those of one host are spread over many tasks.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).alias("part")
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"), part)
    votes = pages.select("host", "html").mapInArrow(_voted, "host string, path string, score double").where("path != ''")
    tally = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    winners = tally.groupBy("host").agg(F.max_by("path", F.struct("votes", F.round("score"), "path")).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page or "", path or "") for page, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    ids = pages.select("page_id", "url").schema
    chosen = with_group(pages, winners, ["host"]).select("page_id", "url", "html", "path")
    return chosen.mapInArrow(run, ids.add("text", "string")).withColumn("n_chars", F.length("text").cast("long"))
