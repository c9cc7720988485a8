"""Extract the main text of web pages with a decision tree over flat text blocks.

A page is cut into blocks at its block-level tags. Each block is described by its words and the
share of them inside links, by the same figures of its neighbours, and by the kind of section it
stands in. A small decision tree, trained when the job starts on the table below, tells the
article from menus, notices and other surroundings.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import table, whole_text

# Blocks labelled by hand. Section: 1 article, 0 not marked, -1 surroundings. Pages also have values in
# between, for blocks in an element whose name marks surroundings but which holds much of the page.
# words, link share, words before, link share before, words after, link share after, section, is text
LABELLED = np.array([
    (1, 0.0, 40, 0.0, 35, 0.0, 1, 1), (3, 0.0, 0, 0.0, 60, 0.0, 1, 1), (8, 0.0, 1, 1.0, 90, 0.1, 1, 1),
    (60, 0.1, 8, 0.0, 45, 0.0, 1, 1), (150, 0.0, 60, 0.0, 12, 0.0, 1, 1), (2, 1.0, 30, 0.0, 25, 0.0, 1, 1),
    (5, 0.8, 2, 1.0, 2, 1.0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1), (25, 0.0, 90, 0.0, 6, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (12, 0.0, 1, 1.0, 7, 0.0, -1, 0),
    (45, 0.0, 5, 0.0, 80, 0.0, -1, 0), (90, 0.0, 30, 0.0, 30, 0.1, -1, 0), (14, 0.1, 70, 0.0, 0, 0.0, -1, 0),
    (4, 0.5, 60, 0.0, 3, 1.0, -1, 0), (30, 0.0, 45, 0.0, 20, 0.0, -1, 0), (2, 0.0, 2, 0.0, 2, 0.0, -1, 0),
    (50, 0.0, 8, 0.0, 60, 0.0, 0, 1), (120, 0.1, 40, 0.0, 50, 0.0, 0, 1), (22, 0.0, 70, 0.0, 65, 0.0, 0, 1),
    (6, 0.0, 80, 0.0, 90, 0.0, 0, 1), (9, 0.0, 2, 1.0, 70, 0.0, 0, 1), (35, 0.2, 30, 0.0, 4, 0.5, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 4, 0.8, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0),
    (4, 0.0, 6, 1.0, 40, 0.0, 0, 1), (3, 0.0, 2, 1.0, 55, 0.0, 0, 1), (2, 0.0, 2, 1.0, 70, 0.0, 0, 1), (5, 0.0, 50, 0.0, 0, 0.0, 0, 1), (4, 0.0, 30, 0.0, 5, 0.0, 0, 1),
    (3, 0.0, 2, 1.0, 4, 1.0, 1, 1), (4, 0.0, 3, 1.0, 1, 0.0, 1, 1), (6, 1.0, 2, 1.0, 3, 0.0, 1, 1), (2, 0.0, 3, 0.5, 5, 0.0, 1, 1),
    (2, 0.0, 3, 0.5, 5, 0.0, 0, 0), (20, 0.9, 3, 1.0, 4, 1.0, 0, 0), (5, 0.0, 4, 0.0, 2, 1.0, 0, 0),
])

# Elements that are part of a line of text; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mrow ms msqrt msub msup mtext semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SURROUNDINGS = frozenset("nav footer aside header menu dialog button select".split())
# Words in a class, id or role that mark surroundings.
MARKERS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disclaimer|disqus|footer|header|menu|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])",
    re.IGNORECASE)
# Words that mark an element within a line of text as no part of it.
ASIDES = re.compile(r"""(?<![^\s"'])(ads?|advert\w*|promo\w*|sponsor\w*)(?![a-z])""", re.IGNORECASE)
# Names that start so belong to comments, however long these are.
COMMENTS = re.compile(r"""(?<![^\s"'])(comments?|replies|respond|disqus)(?![a-z])""", re.IGNORECASE)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = "script|style|noscript|template|svg|title|textarea|iframe|object|canvas"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})(?![\w-])[^>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z""", re.DOTALL | re.IGNORECASE)

Block = tuple[str, int, int, float]


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order: text, words, words inside links, section."""
    blocks: list[tuple[str, int, int, int, int]] = []
    parts: list[tuple[str, bool]] = []
    # name, section, and the innermost element whose name marks surroundings, -1 if there is none
    open_tags: list[tuple[str, int, int]] = []
    open_names: Counter[str] = Counter()
    # of each such element: the one around it, its words, and whether an article begins in it
    marked: list[list[int]] = []
    in_link, skipped = False, None

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(p).split()) for p, link in parts if link)
            section, mark = open_tags[-1][1:] if open_tags else (0, -1)
            blocks.append((text, len(text.split()), linked, section, mark))
            if mark >= 0:
                marked[mark][1] += blocks[-1][1]
        parts.clear()

    def end(name: str) -> None:
        """Close the innermost element of this name and all within it."""
        while open_names[name]:
            last = open_tags.pop()[0]
            open_names[last] -= 1
            if last == name:
                break

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at and not skipped:
            parts.append((page[at:m.start()], in_link))
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            parts.append((" ", False))
        if not name:
            continue
        if name in INLINE:
            if m[2]:
                skipped = None if name == skipped else skipped
            elif not skipped and name not in VOID and any(map(ASIDES.search, _NAMED.findall(m[4]))):
                skipped = name
            continue
        close()
        skipped = None
        if m[2]:
            end(name)
        elif name not in VOID:
            # these end where the next one or, for a paragraph, any block begins
            for open_ended in ("p", "li") if name == "li" else ("p",):
                if open_tags and open_tags[-1][0] == open_ended:
                    end(open_ended)
            section, mark = open_tags[-1][1:] if open_tags else (0, -1)
            if name in ("article", "main"):
                section = 1 if section >= 0 else section
                if mark >= 0:
                    marked[mark][2] = True
            elif name not in ("html", "body") and not (section == 1 and name == "header"):
                named = _NAMED.findall(m[4])
                if name in SURROUNDINGS or any(map(COMMENTS.search, named)):
                    section = -1
                elif name == "form" or MARKERS.search(" ".join(named)):
                    marked.append([mark, 0, False])
                    mark = len(marked) - 1
            open_tags.append((name, section, mark))
            open_names[name] += 1
    if not skipped:
        parts.append((page[at:], in_link))
    close()
    for around, words, holds_article in reversed(marked):
        if around >= 0:
            marked[around][1] += words
            marked[around][2] |= holds_article
    total = sum(b[1] for b in blocks)
    has_article = any(b[3] == 1 for b in blocks)

    def placed(section: int, mark: int) -> float:
        """Between the section itself and surroundings, by how much of the page the marked element lacks.

        What is marked within or beside an article is always surroundings.
        """
        if mark < 0:
            return section
        _, words, holds_article = marked[mark]
        share = words / total if holds_article or not has_article else 0
        return section - (1 + section) * (1 - share)

    return [(text, words, linked, placed(section, mark)) for text, words, linked, section, mark in blocks]


def block_features(blocks: list[Block]) -> np.ndarray:
    own = np.array([(words, linked / words) for _, words, linked, _ in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    section = np.array([b[3] for b in blocks], dtype=float).reshape(-1, 1)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], section])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A tree of (feature, threshold, below, above) with booleans as leaves, by Gini impurity."""
    if depth == 0 or y.min() == y.max():
        return bool(y.mean() >= 0.5)
    best = None
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, j] <= cut
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, j, cut, low
    if best is None:
        return bool(y.mean() >= 0.5)
    _, j, cut, low = best
    return j, float(cut), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def classify(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    j, cut, below, above = tree
    return np.where(x[:, j] <= cut, classify(below, x), classify(above, x))


def main_text(page: str | Column, labelled: np.ndarray = LABELLED) -> Column:
    """The text of a page's article, its blocks joined by line breaks.

    Pages without an article, null and empty pages give an empty text. Markup that is cut off or
    left open is read as far as it goes.
    """
    tree = grow_tree(labelled[:, :-1], labelled[:, -1])

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for page in batch:
                blocks = text_blocks(page.as_py())
                wanted = classify(tree, block_features(blocks)) if blocks else ()
                texts.append("\n".join(b[0] for b, keep in zip(blocks, wanted) if keep))
            yield pa.array(texts, pa.string())

    extract.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string")(whole_text(page))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
