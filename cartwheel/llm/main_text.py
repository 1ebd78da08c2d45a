"""The article of a web page as its best-scoring run of tags and words."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import Sent

# Pages that weights are learned from.
TRAINING_PAGES = 300

# Comments, elements whose content is not text, then single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements and names of parts that never belong to an article.
ASIDE = frozenset("head nav header footer aside form button dialog menu iframe".split())
ASIDE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|"
                        r"nav\w*|newsletter|notice|popup|promo\w*|related|reply|replies|share|sharing|sidebar|social|sponsor\w*|"
                        r"subscribe|widget)(?:$|[\s_-])", re.I)

# Elements that hold the page or its article, whatever their names say.
WHOLE = frozenset(("html", "body", "main"))

Item = tuple[str, str]  # what a weight belongs to, and text for words


def items(page: str) -> Iterator[Item]:
    """Tags and pieces of text in page order.

    A tag is named with its class, a text after the block that holds it and the
    block around that; texts in a part that is no article are ``aside`` texts.
    A part that holds most of the page's text is a wrapper and no aside, unless
    its element is one by itself (a menu, say) and holds no article.
    """
    parts = [Part(0, True)]  # the page, then each element that may be an aside
    found = list(tagged(page, parts))
    for part in reversed(parts[1:]):
        parts[part.around].size += part.size
        parts[part.around].article |= part.article
    for part in parts[1:]:
        part.aside = parts[part.around].aside or 2 * part.size <= parts[0].size or not (part.wraps or part.article)
    for kind, text, part in found:
        yield "aside" if parts[part].aside and kind[0] != "<" and kind != "space" else kind, text


@dataclass
class Part:
    """An element that may be an aside: the part around it, whether it can be a wrapper without an article, and what it holds."""
    around: int
    wraps: bool
    size: int = 0
    article: bool = False
    aside: bool = False


def tagged(page: str, parts: list[Part]) -> Iterator[tuple[str, str, int]]:
    """Tags and pieces of text with the number of their part; new parts are added to ``parts``."""
    open_: list[tuple[str, str, int]] = []  # element, name with class, part
    at = 0

    def words(text: str) -> Iterator[tuple[str, str, int]]:
        if text and not text.isspace():
            blocks = [label for tag, label, _ in open_[-6:] if tag not in INLINE]
            part = open_[-1][2] if open_ else 0
            parts[part].size += len(text)
            yield " ".join(["in", *blocks[-2:]]), html.unescape(text) if "&" in text else text, part
        elif text:
            yield "space", text, 0

    for found in MARKUP.finditer(page):
        yield from words(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        names = " ".join(filter(None, (x for m in CLASS.findall(found[4]) for x in m))) if found[4] else ""
        if found[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None:
                del open_[depth:]
            yield f"</{tag}>", "", 0
            continue
        if tag not in INLINE and (depth := next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == "p"), None)) is not None:
            del open_[depth:]  # a block ends an open paragraph, and what was left open in it
        yield f"<{tag}>", "", 0
        if tag not in VOID:
            part = open_[-1][2] if open_ and tag not in WHOLE else 0
            if tag in ("article", "main"):
                parts[open_[-1][2] if open_ else 0].article = True
            # An article's name counts only within another part, as that of a comment does.
            if tag in ASIDE or names and tag not in WHOLE and (tag != "article" or part) and ASIDE_NAME.search(names):
                parts.append(Part(part, tag not in ASIDE or tag == "form"))
                part = len(parts) - 1
            open_.append((tag, f"{tag}.{names}" if names else tag, part))
    yield from words(page[at:])


def learn(pages: list[str]) -> dict[str, float]:
    """Weights from pages that mark their article with a single <article> element.

    The weight of a kind of text is the log-odds that its words are inside; a
    tag costs more the less often it stands inside.
    """
    inside: Counter[str] = Counter()
    total: Counter[str] = Counter()
    for page in pages:
        if len(re.findall(r"<article\b", page, re.I)) != 1:
            continue
        within = False
        for kind, text in items(page):
            if kind in ("<article>", "</article>"):
                within = kind == "<article>"
                continue
            n = len(text.split()) if text else 1
            total[kind] += n
            inside[kind] += n * within
    odds = {k: math.log((inside[k] + 0.5) / (n - inside[k] + 0.5)) for k, n in total.items()}
    return {k: min(-0.1, 0.2 * x - 0.5) if k[0] == "<" else max(-2.0, min(1.0, x)) for k, x in odds.items()}


def extract(page: str, weights: dict[str, float]) -> str:
    """Text of the contiguous run of tags and words with the largest sum of weights."""
    found = list(items(page))
    best = total = 0.0
    first = low = high = 0
    for i, (kind, text) in enumerate(found):
        if kind[0] == "<":
            total += weights.get(kind, -0.5)
        elif kind != "space":
            total += len(text.split()) * (-1.0 if kind == "aside" else weights.get(kind, 1.0))
        if total <= 0:
            total, first = 0.0, i + 1
        elif total > best:
            best, low, high = total, first, i + 1
    blocks: list[list[str]] = [[]]
    for kind, text in found[low:high]:
        if kind[0] == "<":
            tag = kind.strip("</>")
            if tag == "br":
                blocks[-1].append(" ")
            elif tag not in INLINE:
                blocks.append([])
        elif kind == "space" or kind != "aside" and weights.get(kind, 1.0) > 0:
            blocks[-1].append(text)
    return "\n".join(filter(None, (" ".join("".join(x).split()) for x in blocks)))


def train(pages: DataFrame, html_col: str = "html", rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights learned from at most ``rows`` pages with an <article>, picked by a hash of the page."""
    sample = (pages.where(F.col(html_col).rlike("(?i)<article\\b")).select(F.col(html_col).alias("page"))
              .orderBy(F.xxhash64("page"), "page").limit(rows).collect())
    return learn([x.page for x in sample])


def main_text(pages: DataFrame, weights: dict[str, float], into: str = "text", html_col: str = "html") -> DataFrame:
    """Add the article of each page: one line per block, empty if there is none.

    Null pages give an empty text.  A column named ``into`` is replaced.
    """
    sent = Sent(pages.sparkSession, weights)

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = sent.value()
        for column in columns:
            yield pa.array((extract(x.as_py() or "", weights) for x in column), pa.string(), size=len(column))

    return pages.withColumn(into, run(F.col(html_col)))
