"""Extract the main text of web pages as the best-scoring contiguous stretch of words and tags.

Every word scores by the section it stands in and every tag costs something; one linear scan finds
the stretch with the highest sum. The scores are log-odds learned from labelled pages: those that
mark their main text with an ``article`` or ``main`` element. Sections are the elements around a word
that HTML gives a meaning (``nav``, ``footer``, ...) or that carry a class or id. A section that no
labelled page has scores by the well-known names for page furniture, or else as the one around it.
Furniture inside the stretch is left out of the text. The html and body elements hold the whole page, so
their class and id say nothing about a part of it; what was learned of words directly in them holds only
beside marked main text.

Blocks are joined by one line feed, white space in a block becomes one space, and character
references are decoded once.

Defined cases: a NULL or empty page, or one without any word that scores above zero, has an empty
text. Broken markup is read as far as it goes: a tag that never ends is text, an element that never
closes ends with its parent. Repeated pages get equal texts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARN_PAGES = 2_000  # labelled pages that the scores are learned from at most
# Quotes count only at the start of an attribute's value. Possessive parts keep broken tags from being
# tried over and over.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?([a-zA-Z][a-zA-Z0-9:-]*+)"
                   r"((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s<>\"'][^\s<>]*+)?+)*+)>|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"']++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|\S++))?+")
NAMING = {"class", "id", "role"}
# Elements whose content is never text of the page; it ends only at their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "select", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track",
        "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose end tag may be left out, with the start tags that end them, and the elements that such an
# ending doesn't reach out of.
BLOCKS = {"address", "article", "aside", "blockquote", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul"}
ROWS = {"tbody", "tfoot", "thead"}
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
            "td": {"td", "th", "tr"} | ROWS, "th": {"td", "th", "tr"} | ROWS, "tr": {"tr"} | ROWS,
            **dict.fromkeys(ROWS, ROWS), "head": {"body"}}
ENDING = set().union(*ENDED_BY.values())
CLOSED = {"ul", "ol", "menu", "dl", "table", "td", "th", "button", "caption", "object", "article", "section",
          "aside", "nav", "main"}
MAIN = {"article", "main"}
SECTIONS = MAIN | {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head", "body"}
# Names of page furniture, as elements, classes and ids commonly give them.
FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "aside", "banner", "breadcrumb",
             "breadcrumbs", "button", "comment", "comments", "consent", "cookie", "cookies", "dialog",
             "disqus", "footer", "form", "head", "masthead", "menu", "modal", "nav", "navbar",
             "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
             "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
             "toolbar", "widget"}
# Words of a compound name that say where or how a part is shown, not what it is.
PLACING = {"area", "bar", "block", "body", "bottom", "box", "container", "content", "global", "group", "inner",
           "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "right", "section",
           "site", "slot", "top", "unit", "wrap", "wrapper"}
ABSENT = {"has", "no", "with", "without"}  # "has-sidebar" names what stands beside, not the part itself
WHOLE = {"html", "body"}  # elements that hold the main text, whatever their class and id
PAGE_ONLY = {"header"}  # furniture of the page, but part of an article that holds it


def _element(section: str) -> str:
    return section.split(" ", 1)[0]


@lru_cache(maxsize=100_000)
def _names(section: str) -> frozenset[str]:
    """Names that tell what part of a page a section is.

    Of a compound name such as ``site-footer`` or ``comments-list`` that is the last word that doesn't merely place
    it: a ``notice-board-history`` is a history, not a notice.
    """
    if _element(section) in WHOLE:
        return frozenset()
    found = set()
    for name in section.split():
        words = re.findall("[a-z]+", name)
        telling = [w for w in words if w not in PLACING]
        found.update(telling[-1:] or words[-1:])
        if len(telling) == 2 and telling[0] in ABSENT:
            found.discard(telling[1])
    return frozenset(found)


class Scores:
    """Log-odds of a word per section, and what a tag costs."""

    def __init__(self, sections: dict[str, float], tag: float = -0.5):
        self.sections, self.tag = sections, tag

    def of(self, section: str, around: float) -> float:
        if section in self.sections:
            return self.sections[section]
        names = _names(section)
        if names & FURNITURE or (names & PAGE_ONLY and around <= 1):
            return -4.0
        if names & MAIN:
            return 4.0
        return around


def _close(open_: list[tuple[str, str | None]], ends: Callable[[str], bool], inner: bool) -> bool:
    """Close the innermost open element that ``ends`` accepts, with all inside it; with ``inner``, none beyond
    an element that keeps its content to itself."""
    for place in range(len(open_) - 1, -1, -1):
        tag = open_[place][0]
        if ends(tag):
            del open_[place:]
            return True
        if inner and tag in CLOSED:
            return False
    return False


def read_page(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """``kind, value, sections`` of each token: text, a block's edge, or an inline tag."""
    open_: list[tuple[str, str | None]] = []
    path: tuple[str, ...] = ()
    at, size = 0, len(page)
    while at < size:
        token = TOKEN.match(page, at)
        if token is None:
            yield "text", page[at], path
            at += 1
            continue
        at = token.end()
        if token[3]:
            yield "text", token[3], path
            continue
        if not token[1]:
            continue
        tag = token[1].lower()
        edge = "inline" if tag in INLINE else "block"
        if token[0][1] == "/":
            if _close(open_, tag.__eq__, tag in ENDED_BY):
                path = tuple([s for _, s in open_ if s])
            yield edge, tag, path
            continue
        if tag in ENDING:
            while _close(open_, lambda held: tag in ENDED_BY.get(held, ()), True):
                path = tuple([s for _, s in open_ if s])
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            yield edge, tag, path
            continue
        if tag not in VOID:
            named = " ".join(value.strip("\"'") for name, value in ATTRIBUTE.findall(token[2])
                             if name.lower() in NAMING).lower() if "=" in token[2] else ""
            section = f"{tag} {named}".strip() if tag in SECTIONS or named else None
            open_.append((tag, section))
            if section:
                path = (*path, section)
        yield edge, tag, path


def learn_scores(pages: list[str]) -> Scores:
    """Log-odds of the main text in the words of each section, over pages that mark it."""
    inside, outside = Counter(), Counter()
    tags = [0, 0]
    for page in pages:
        for kind, value, path in read_page(page):
            main = any(_element(s) in MAIN for s in path)
            if kind != "text":
                tags[main] += 1
            elif path:
                furniture = any(_names(s) & FURNITURE for s in path)
                (inside if main and not furniture else outside)[path[-1]] += len(value.split())
    both = {s for s in inside | outside if inside[s] + outside[s] >= 20}
    sections = {s: float(np.clip(np.log((inside[s] + 1) / (outside[s] + 1)), -4, 4)) for s in both}
    return Scores(sections, -min(2.0, max(0.1, float(np.log1p(tags[0] / max(1, tags[1]))))))


def best_stretch(gains: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, in one pass; the first of equals, and an
    empty one if nothing gains."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for place, gain in enumerate(gains):
        total += gain
        if total <= 0:
            total, start = 0.0, place + 1
        elif total > best:
            best, found = total, (start, place + 1)
    return found


def main_text(page: str | None, scores: Scores) -> str:
    if not page:
        return ""
    tokens = list(read_page(page))
    marked = any(_element(s) in MAIN for path in {path for _, _, path in tokens} for s in path)
    known: dict[tuple[str, ...], float] = {(): 1.0}

    def score(path: tuple[str, ...]) -> float:
        if path not in known:
            around = score(path[:-1])
            element = _element(path[-1])
            own = around if element in WHOLE and not marked else scores.of(path[-1], around)
            # Furniture stays furniture, whatever lies inside it, but for a main element.
            free = around > 0 or element in MAIN or _element(path[-2]) in WHOLE
            known[path] = own if free else min(own, around)
        return known[path]

    def gain(path: tuple[str, ...]) -> float:
        """What a word adds to a stretch: furniture within marked main text doesn't end the stretch."""
        own = score(path)
        return 0.0 if own < 0 and any(score(path[:i]) > 1 for i in range(1, len(path))) else own

    first, end = best_stretch([gain(path) * len(value.split()) if kind == "text" else scores.tag
                               for kind, value, path in tokens])
    blocks, block = [], []
    for kind, value, path in tokens[first:end]:
        if kind == "text":
            if score(path) > 0:
                block.append(value)
        elif kind == "block":
            blocks.append("".join(block))
            block = []
        elif value == "br":
            block.append(" ")
    blocks.append("".join(block))
    clean = [" ".join(html.unescape(b).split()) for b in blocks]
    return "\n".join([b for b in clean if b])


def labelled_pages(pages: DataFrame, limit: int = LEARN_PAGES) -> DataFrame:
    """``html`` of the pages with the smallest id hashes among all that mark their main text.

    They are chosen by id alone, so that tasks only pass on the html of pages that are used.
    """
    content = F.xxhash64("html")
    chosen = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
              .select(F.col("page_id").alias("id_"), content.alias("content_"))
              .orderBy(F.xxhash64("id_"), "id_", "content_").limit(limit))
    return (pages.select("page_id", content.alias("content"), "html")
            .join(F.broadcast(chosen), F.col("page_id").eqNullSafe(F.col("id_"))
                  & (F.col("content") == F.col("content_")), "left_semi")
            .dropDuplicates(["page_id", "content"]).select("html"))


def extract(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``."""
    learned = learn_scores([r["html"] for r in labelled_pages(pages).collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, learned) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long")
