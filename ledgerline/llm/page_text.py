"""Main text of web pages as the best-scoring stretch of words and tags.

A page is a row of words and tags. Words count for the article, tags mostly
against it; how much is learnt from pages that mark their article. One scan
finds the contiguous stretch with the greatest sum. Weights depend on what a
word stands in (links, lists, plain lines). Elements that look like furniture, such
as navigation or an advert, are rows of their own: what they hold is left out of the
text around them, and counts itself only if it outweighs what speaks against them.
So an article is still found inside a wrapper that is named after its sidebar.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.sampling import first_in_hash_order

#: Labelled pages that the weights are learnt from at most.
SAMPLE_PAGES = 2_000

#: Log-odds that speak against an element that looks like furniture at most, and without any evidence.
AGAINST = -3.0
#: Words that such an element must hold for each unit of its log-odds.
LEAST_WORDS = 10
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas", "math", "select", "textarea"}
#: Elements that look like furniture, whatever their names.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "label"}
#: Words in class, id or role that name furniture, as whole parts of the name.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|sidebar|side-bar|aside|breadcrumbs?|"
    r"comments?|replies|disqus|respond|cookies?|consent|notice|alert|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommended|widget|toolbar|pagination|pager|search|form|contentinfo|complementary|navigation)(?=$|[\s_-])", re.I)
#: Elements that stand in a line of text and don't end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that mark the article itself.
ARTICLE = {"article", "main"}

# A quote opens a value only right after an equals sign; any other is part of a name or value.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*)|[^>=]|=)*+)>?|[^<]+|<", re.S)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WHITE = re.compile(r"\s+")


class Within(NamedTuple):
    """The innermost element that looks like furniture: where it starts, how many are open, and how many of each kind."""

    start: int
    depth: int
    kinds: tuple[tuple[str, int], ...]


_NOTHING = Within(0, 0, ())


@dataclass
class Block:
    """A line of text with what it stands in.

    ``within`` tells what looks like furniture around it. ``labelled`` tells whether a marked article is nearer than those.
    ``tags`` counts the tags since the last block within the same elements, with whether each stood in a marked article.
    """

    text: str
    place: str
    within: Within
    labelled: bool
    tags: Counter


def blocks(page: str | None) -> Iterator[Block]:
    """The lines of text of a page in order, white space made single.

    Broken mark-up is read as far as it goes: elements left open end with those around them.
    """
    open_tags: list[tuple[str, str]] = []
    # Of the open elements: how many have each name and state, how deep articles lie, and how deep and what looks like furniture.
    names_open, states = Counter(), Counter()
    articles: list[int] = []
    looks: list[tuple[int, Within]] = []
    pieces: list[tuple[str, str, Within, bool]] = []
    tags: defaultdict[Within, Counter] = defaultdict(Counter)
    page = page or ""
    at = 0

    def flush() -> Iterator[Block]:
        # Furniture inside a line is cut out of it; a line of nothing else is a block of its own.
        outer = min((piece for piece in pieces if piece[0].strip()), key=lambda piece: piece[2].depth, default=("", "", _NOTHING, False))
        own = [piece for piece in pieces if piece[2].depth <= outer[2].depth]
        text = _WHITE.sub(" ", html.unescape("".join(piece[0] for piece in own))).strip()
        if text:
            linked = sum(len(piece[0]) for piece in own if piece[1] == "link") > 0.5 * sum(len(piece[0]) for piece in own)
            where = "link" if linked else "list" if any(piece[1] == "list" for piece in own) else "body"
            yield Block(text, where, outer[2], outer[3], tags.pop(outer[2], Counter()))
        pieces.clear()

    def marked() -> bool:
        return bool(articles) and articles[-1] >= (looks[-1][0] if looks else 0)

    def within() -> Within:
        return looks[-1][1] if looks else _NOTHING

    def close() -> str:
        name, state = open_tags.pop()
        names_open[name] -= 1
        states[state] -= 1
        for inner in (articles, looks):
            while inner and (inner[-1] if inner is articles else inner[-1][0]) >= len(open_tags):
                inner.pop()
        return name

    def count(tag: str) -> None:
        tags[within()][tag, marked() or tag in ARTICLE] += 1

    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if token[0][:2] not in ("<!", "<?") and not states["silent"]:
                pieces.append((token[0], "link" if states["link"] else "list" if states["list"] else "body", within(), marked()))
            continue
        if tag not in INLINE:
            yield from flush()
        if token[1]:
            count(tag)
            if names_open[tag]:
                while close() != tag:
                    pass
        elif tag in VOID or token[3].endswith("/"):
            count(tag)
        else:
            if tag in ("script", "style", "textarea", "title", "noscript"):
                count(tag)
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags and open_tags[-1][0] == tag:
                close()
            names = [] if tag in {"body", "html", *ARTICLE} else [NAMED.search(a or b or c) for a, b, c in _NAME.findall(token[3])]
            kind = next((name[0].strip().strip("_-").lower() for name in names if name), "")
            if not kind and tag in FURNITURE and not (tag == "header" and marked()):
                kind = f"<{tag}>"
            if kind:
                kinds = Counter(dict(within().kinds)) + Counter([kind])
                looks.append((len(open_tags), Within(at, within().depth + 1, tuple(sorted(kinds.items())))))
            if tag in ARTICLE:
                articles.append(len(open_tags))
            state = "silent" if tag in SILENT else "" if kind else {"a": "link", "ul": "list", "ol": "list"}.get(tag, "")
            open_tags.append((tag, state))
            names_open[tag] += 1
            states[state] += 1
            count(tag)
    yield from flush()


def _words(block: Block) -> tuple[str, int]:
    """The kind of words of a block, by the length of the line and what it stands in, and their number."""
    words = block.text.count(" ") + 1
    return f"word in {'short' if words < 4 else 'middle' if words < 12 else 'long'} {block.place}", words


def learn_weights(pages: DataFrame, key: str, page: str = "html", most: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log-odds of each kind of word, tag and element to stand in or hold the article, from pages that mark theirs.

    Reads at most ``most`` pages in hash order of ``key``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for text in batch["page"]:
                found = list(blocks(text))
                if any(block.labelled for block in found):
                    for block in found:
                        name, words = _words(block)
                        for kind in (name, *{f"in {kind}" for kind, _ in block.within.kinds}):
                            (inside if block.labelled else outside)[kind] += words
                        for (tag, labelled), times in block.tags.items():
                            (inside if labelled else outside)[f"<{tag}>"] += times
            names = sorted(inside | outside)
            if names:
                yield pd.DataFrame({"name": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]})

    sample = first_in_hash_order(pages, key, most).select(F.col(page).alias("page"))
    rows = (sample.mapInPandas(count, "name string, inside long, outside long")
            .groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    # A single word says less than a tag. What looks like furniture never speaks for an article.
    limits = {r["name"]: (AGAINST, 0.0) if r["name"].startswith("in ") else (-3.0, 3.0) if r["name"][0] == "<" else (-1.0, 1.0) for r in rows}
    return {r["name"]: float(np.clip(np.log((r["inside"] + 0.5) / (r["outside"] + 0.5)), *limits[r["name"]])) for r in rows}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch of a page, one to a line.

    Each element that looks like furniture is a row of its own. Kinds of words and tags
    without a weight speak for and against the article.
    """
    rows: dict[Within, list[Block]] = {}
    for block in blocks(page):
        rows.setdefault(block.within, []).append(block)
    most, text = 0.0, []
    for within, found in rows.items():
        best, here = (0.0, 0, 0), (0.0, 0)
        for i, block in enumerate(found):
            name, words = _words(block)
            score = words * weights.get(name, 1.0)
            # Tags stand before the words; a stretch can start behind them.
            joined = here[0] + sum(n * weights.get(f"<{tag}>", -0.5) for (tag, _), n in block.tags.items())
            here = (joined + score, here[1]) if min(here[0], joined) > 0 else (score, i)
            if here[0] >= best[0]:
                best = (here[0], here[1], i + 1)
        against = sum(n * weights.get(f"in {kind}", AGAINST) for kind, n in within.kinds)
        score = (best[0] + LEAST_WORDS * against) * math.exp(against)
        if score > most:
            most, text = score, found[best[1]:best[2]]
    return "\n".join(block.text for block in text)


def extract_text(pages: DataFrame, weights: dict[str, float], page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each whole page; empty for NULL and for pages without text.

    A column named ``text`` is replaced; all others but ``page`` are kept.
    """
    kept = pages.drop(*({text} - {page}))
    schema = T.StructType([f for f in kept.schema.fields if f.name != page] + [T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(content.as_py(), weights) for content in batch.column(page)], pa.string())
            columns = {name: batch.column(name) for name in batch.schema.names if name != page}
            yield pa.RecordBatch.from_pydict(columns | {text: found})

    return kept.mapInArrow(run, schema)
