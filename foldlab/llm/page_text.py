"""Main text of web pages, by a chain model over the blocks of each page."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foldlab.llm.chains import Chain, best_labels, fitted, with_neighbours
from foldlab.llm.page_layouts import labelled_pages
from foldlab.session import Steps
from foldlab.llm.words import slices

#: Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|iframe|textarea|title|svg|select|object"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S | re.I,
)
#: What hides the rest of a page if it is not ended.
_HIDING = re.compile(rf"<!--|<(?:{_SKIPPED})\b", re.I)
#: Elements inside a line of text; all others start and end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split(),
)
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: An element of these ends an open one of the same group.
_CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}

#: Features of a block from the elements around it, by tag name or by words of class, id and role.
_TAGS = [
    {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "label", "fieldset", "dialog"}, {"article"}, {"main"}, {"section"},
    {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"p"}, {"li", "dt", "dd"}, {"table"}, {"blockquote", "pre"}, {"figure", "figcaption"},
]
_NAMES = [re.compile(words) for words in (
    r"\b(nav|menu|breadcrumb|toolbar|pagination)", r"\b(header|masthead|topbar)", r"\b(footer|copyright|legal)", r"\b(sidebar|widget|rail|related|recommend)",
    r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner)\b", r"(cookie|consent|notice|gdpr|popup|modal|overlay|alert|dialog)", r"\b(comments?|replies|reply|disqus|respond)\b",
    r"\b(share|social|newsletter|subscribe|signup|login|search)", r"\b(article|content|post|entry|story|body|text|main)\b",
)]


class Block(NamedTuple):
    text: str
    features: list[float]
    main: bool


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order: what stands between two block elements, white space made single."""
    found: list[Block] = []
    # Each open element with the features and the mark of all elements around its content.
    open_tags: list[tuple[str, int, bool]] = [("", 0, False)]
    depths: defaultdict[str, list[int]] = defaultdict(list)
    text: list[str] = []
    linked, in_link = 0, False

    def finish() -> None:
        nonlocal linked, in_link
        content = " ".join(html.unescape("".join(text)).split())
        if content:
            _, around, main = open_tags[-1]
            n = len(content)
            words = content.count(" ") + 1
            bits = [float(around >> k & 1) for k in range(len(_TAGS) + len(_NAMES))]
            found.append(Block(content, [
                *bits, min(linked / n, 1.0), min(words, 60) / 60, float(words < 4), float(content[-1] in ".!?:;\"”»"),
                sum(map(content.count, ".,;")) / words, float("©" in content), float("|" in content or "·" in content),
            ], main))
        text.clear()
        linked, in_link = 0, False

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) if in_link else 0

    def close(depth: int) -> None:
        while len(open_tags) > depth:
            depths[open_tags.pop()[0]].pop()

    at = 0
    # With the added ">", a tag that the page does not end is found once, not again at every "<" in it.
    for markup in _MARKUP.finditer(page + ">"):
        if markup.end() > len(page) and not _HIDING.match(page, markup.start()):
            break
        add(page[at:markup.start()])
        at = markup.end()
        tag = (markup[3] or markup[6] or "").lower()
        closing, attributes = markup[2] or markup[5], markup[4] or markup[7] or ""
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag in ("br", "img"):
                text.append(" ")
            continue
        finish()
        if closing:
            if depths[tag]:
                close(depths[tag][-1])
        elif tag not in _EMPTY:
            if len(open_tags) > 1 and (open_tags[-1][0] == "p" or _CLOSED_BY_NEXT.get(open_tags[-1][0], "") == _CLOSED_BY_NEXT.get(tag)):
                close(len(open_tags) - 1)
            named = " ".join(re.findall(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", attributes, re.I)).lower().replace("_", " ")
            flags = sum(1 << k for k, tags in enumerate(_TAGS) if tag in tags)
            flags |= sum(1 << k for k, pattern in enumerate(_NAMES, len(_TAGS)) if named and pattern.search(named))
            depths[tag].append(len(open_tags))
            _, around, main = open_tags[-1]
            open_tags.append((tag, flags | around, main or "data-main" in attributes))
    hidden = _HIDING.search(page, at)
    add(page[at:hidden.start() if hidden else len(page)])
    finish()
    return found


def _features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.append(0, np.cumsum([len(p) for p in pages]))
    width = len(_TAGS) + len(_NAMES) + 7
    return with_neighbours(np.array([b.features for p in pages for b in p], np.float32).reshape(-1, width), bounds), bounds


def fit_main_text(pages: list[str]) -> Chain:
    """Learn from pages whose article blocks lie in elements with the attribute ``data-main``."""
    parsed = [blocks(p) for p in pages]
    features, bounds = _features(parsed)
    return fitted(features, bounds, np.array([b.main for p in parsed for b in p], np.int64))


def main_text(pages: list[str | None], chain: Chain) -> list[str]:
    """The article of each page: its blocks in page order, one per line."""
    parsed = [blocks(p or "") for p in pages]
    features, bounds = _features(parsed)
    labels = best_labels(chain, features, bounds)
    return ["\n".join(b.text for b, main in zip(p, labels[start:], strict=False) if main) for p, start in zip(parsed, bounds, strict=False)]


def extracted_text(pages: DataFrame, chain: Chain | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, and its length ``n_chars``.

    The blocks of a page form a chain. Each is labelled by the elements around it, its
    own text and its neighbours, and the likeliest labelling of the whole page decides.
    Character references are decoded. Null and empty pages give an empty text. Columns
    ``text`` and ``n_chars`` that ``pages`` has already are replaced.
    """
    Steps(pages.sparkSession, "page-text")
    chain = chain or fit_main_text(labelled_pages())
    pages = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                yield part.append_column("text", pa.array(main_text(part["html"].to_pylist(), chain), pa.string()))

    schema = StructType([*pages.schema, StructField("text", StringType())])
    return pages.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
