"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut at its block-level tags into a flat list of text blocks. Each block has its
word count and link density, those of its neighbours, and whether it stands in an article
or in a container for menus, adverts, comments and the like. A decision tree, fitted on a
few labelled pages, says which blocks are the article's.

Every page is handled on its own inside Arrow batches: no shuffle, memory for one page.

Defined cases: null or empty markup, and pages without an article, give an empty text;
unclosed and cut-off tags end with the page; repeated rows are extracted each; other
columns pass through, and ``text`` and ``n_chars`` replace input columns of those names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.block_examples import LABELLED_PAGES, pieces_with_words
from candela.llm.columns import free_name, read_corpus

# Comments and elements whose content is not page text, or else one tag.
# Quoted attribute values may hold ">"; elements such as <svg/> may be empty.
INSIDE_TAG = r"""(?:[^>=]|=(?:\s*"[^"]*"|\s*'[^']*')?)*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|iframe|object)\b{INSIDE_TAG}(?<=/)>"
    r"|<(script|style|title|template|noscript|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)({INSIDE_TAG})(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OPTIONAL_END = frozenset("p li dt dd td th tr".split())
CONTAINERS = frozenset("article aside div footer form header main nav section ul ol table dialog button fieldset".split())
APART = frozenset("aside footer nav dialog button fieldset".split())
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_APART_NAME = (
    r"(?:ads?|advert[^\W_]*|banner|sponsor[^\W_]*|promo[^\W_]*|side-?bar|menu|nav[^\W_]*|foot(?:er)?|masthead|comments?(?:[-_]?(?:list|body|content|text|author|meta|thread))?|respond|replies|disqus|cookies?"
    r"|consent|notice|alert|pop-?up|modal|share|social|related|recommend[^\W_]*|newsletter|subscribe|breadcrumbs?|pagination"
    r"|complementary|contentinfo|search)"
)
# A whole name such as "sidebar", "cookie-notice" or "site-footer", but not "has-sidebar".
APART_NAMES = re.compile(
    rf"(?:(?:site|page)[-_])?{_APART_NAME}(?:[-_]{_APART_NAME})*(?:[-_](?:area|box|buttons|form|links|list|posts|section))?", re.I
)
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after",
            "in an article", "set apart")


def hidden_and_named(attributes: str, telling: tuple[str, ...] = ("class", "id", "role")) -> tuple[bool, bool]:
    """Is the element hidden, and does a ``telling`` attribute name something beside the text?"""
    hidden = named = False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        hidden = hidden or name == "hidden" or (name == "style" and bool(HIDDEN_STYLE.search(value)))
        named = named or (name in telling and any(map(APART_NAMES.fullmatch, value.split())))
    return hidden, named


@dataclass
class Container:
    """An open element; ``apart`` holds whatever it encloses, ``named`` only without the article.

    A form is set apart too, unless it encloses the page.
    """

    name: str
    apart: bool
    named: bool
    form: bool = False

    @property
    def beside(self) -> bool:
        return self.apart or self.named or self.form


def text_blocks(html: str) -> list[tuple[str, int, int, float, bool]]:
    """``(text, words, words in links, in an article, set apart)`` of every block with text.

    "In an article" is 1 or 0, or 0.5 outside articles on a page that marks none of its own.

    A form or a telling name does not set apart an article or main element, nor what encloses
    the page's first one. Later articles in such a place are comments or teasers. A form
    around all the page's text, or around its header, menu or footer, is the page itself.

    A link goes on over the blocks inside it. Left open, it ends with the element it began in.
    """
    blocks: list[tuple] = []
    open_tags: list[Container] = []
    article_seen = False
    parts: list[str] = []
    linked = at = 0
    link: int | None = None  # blocks opened inside the current link

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, linked, any(x.name in ("article", "main") for x in open_tags), tuple(open_tags)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link is not None:
            linked += len(text.split())

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if name in INLINE:
            if name == "a":
                link = None if closing else 0
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        if name in EMPTY:
            continue
        if link is not None:
            link = link + 1 if not closing else link - 1 if link else None
        if closing:
            if any(x.name == name for x in open_tags):
                while open_tags.pop().name != name:
                    pass
            continue
        while open_tags and open_tags[-1].name in OPTIONAL_END and open_tags[-1].name in ("p", name):
            open_tags.pop()
        if name in ("html", "body"):
            continue
        telling = ("class", "role") if name in HEADINGS else ("class", "id", "role")  # a heading's id repeats its words
        hidden, named = hidden_and_named(tag[4], telling) if tag[4] else (False, False)
        if name not in CONTAINERS:
            if hidden or named:
                open_tags.append(Container(name, hidden, named))
            continue
        inside = any(x.name in ("article", "main") for x in open_tags)
        if name in ("header", "nav", "footer", "main", "article"):
            for x in open_tags:
                x.form = False
        if name in ("article", "main"):
            named = False
            if not article_seen and not hidden and not any(x.apart for x in open_tags):
                article_seen = True
                for x in open_tags:
                    x.named = False
        apart = hidden or name in APART or (name == "header" and not inside)
        open_tags.append(Container(name, apart, named, name == "form"))
    add(html[at:])
    close_block()
    for x in blocks[0][4] if blocks else ():
        if x.form and all(any(x is y for y in b[4]) for b in blocks):
            x.form = False
    placed = [(*b[:4], any(x.beside for x in b[4])) for b in blocks]
    outside = 0.0 if any(inside and not beside for *_, inside, beside in placed) else 0.5
    return [(*b[:3], float(b[3]) or outside, b[4]) for b in placed]


def block_features(blocks: list[tuple]) -> np.ndarray:
    """One row per block, in the order of ``FEATURES``; a missing neighbour has no words."""
    words = np.array([0, *[b[1] for b in blocks], 0], float)
    density = np.array([0, *[b[2] / b[1] for b in blocks], 0], float)
    flags = np.array([b[3:] for b in blocks], float).reshape(-1, 2)
    return np.column_stack([words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:], flags])


def fitted_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree as nested ``(feature, threshold, at most, above)``, by Gini impurity."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold, low)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, fitted_tree(x[low], y[low], depth - 1), fitted_tree(x[~low], y[~low], depth - 1)


def labelled_table(pages=LABELLED_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of the labelled pages."""
    x, y = [], []
    for page in pages:
        blocks = text_blocks("".join(markup for markup, _ in pieces_with_words(page)))
        x.append(block_features(blocks))
        y.extend("main" in b[0] for b in blocks)
    return np.concatenate(x), np.array(y)


def is_main(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The article's blocks in page order, one per line."""
    blocks = text_blocks(html or "")
    return "\n".join(b[0] for b, row in zip(blocks, block_features(blocks).tolist()) if is_main(tree, row))


def _extract(batches: Iterator[pa.RecordBatch], markup: str, tree: tuple | bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), tree) for html in batch.column(markup)]
        names = [n for n in batch.schema.names if n != markup]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in names], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            [*names, "text", "n_chars"],
        )


def extracted_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows with the page's main ``text`` and its length ``n_chars``, without the markup."""
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    schema = T.StructType([*pages.select(*kept).schema.fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    tree = fitted_tree(*labelled_table())
    markup = free_name(pages, "_html")
    return pages.select(*kept, F.col(html).alias(markup)).mapInArrow(partial(_extract, markup=markup, tree=tree), schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted_pages(read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html"))
