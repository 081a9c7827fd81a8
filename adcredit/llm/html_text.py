"""Main text of web pages by line-block distribution.

The markup is stripped into lines, one for each block of the page. Lines of
menus, forms, adverts and the like have no text left, so text lengths summed
over a sliding window of lines surge where the article begins and dive where it
ends. The lines between those points are kept, and short ones beside them in the
same container. An article or main element marks where the article ends, unless
more text stands in one run outside of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adcredit.llm.common import slices

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Their content is text up to their own end tag, whatever it looks like.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
DROPPED = frozenset("nav header footer aside form head button select menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts that a name may have besides a word that marks a block; with any other, as in has-sidebar, it says something else.
PARTS = r"site|page|main|top|bottom|left|right|global|mobile|box|block|body|wrap|wrapper|container|bar|slot|area|unit|inner|list|item|links|posts|form|signup|text|\d+"


def _names(words: str) -> re.Pattern:
    """Finds whole names made of ``words`` and PARTS, with one of ``words`` at least."""
    return re.compile(rf"(?<!\S)(?:(?:{PARTS})[_-]+)*(?:{words})(?:[_-]+(?:{words}|{PARTS}))*(?!\S)", re.IGNORECASE)


#: Names in class, id or role that mark a block as no part of the article.
MARKED = _names(
    r"ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|notices?|popup|modal|sidebar|comments?|respond|replies"
    r"|nav|navbar|navigation|menu|footer|header|masthead|breadcrumbs?|share|social|related|newsletter|subscribe|widget|contentinfo|complementary"
)
#: An article element is only dropped if it is a reader's comment.
REPLIES = _names(r"comments?|respond|reply|replies")
#: Elements that hold text and no menu. They end a dropped element that the page never closes.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 article section blockquote".split())
UNREAD = re.compile(rf"<({'|'.join(sorted(RAW))})\b.*?</\1\s*>|<[^>]*>|\s+", re.DOTALL | re.IGNORECASE)
#: Elements whose lines belong together.
CONTAINERS = frozenset("body main article section div td blockquote".split())
WINDOW = 3
SURGE = 80


class Line(NamedTuple):
    """A block's text, its innermost container and the outermost article or main element around it (0: none)."""

    text: str
    container: int = 0
    element: int = 0


def _end_of(page: str, at: int, tag: str) -> int | None:
    """Where the element ``tag`` that was opened before ``at`` is closed; null if never."""
    depth = 1
    for found in re.compile(rf"<(/?){tag}\b", re.IGNORECASE).finditer(page, at):
        depth += -1 if found[1] else 1
        if not depth:
            return found.start()
    return None


def _holds_most(page: str, at: int, end: int | None) -> bool:
    """Whether most of the page's text lies between two places."""
    return 2 * len(UNREAD.sub("", page[at:end])) > len(UNREAD.sub("", page))


def blocks(page: str) -> list[Line]:
    """The page's lines in order. A dropped container and the border of an article or main element leave WINDOW empty ones.

    A container that is dropped for its name ends where the page's first article
    element starts in it, unless it holds comments. A form is only dropped if most
    of the page's text lies outside.
    """
    lines: list[Line] = []
    text: list[str] = []
    opened: list[tuple[str, int]] = []
    dropped, depth, inside, element, wrapper, unclosed = "", 0, 0, 0, False, False

    def end_line() -> None:
        if text:
            lines.append(Line(" ".join(html.unescape("".join(text)).split()), opened[-1][1] if opened else 0, element if inside else 0))
            text.clear()

    at = 0
    while found := TOKEN.search(page, at):
        if not dropped:
            text.append(page[at : found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in RAW and not closing:
            if end := re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at):
                at = end.end()
            else:
                at = len(page)
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found[3])) if found[3] and not closing else ""
        if dropped:
            article = tag == "article" and wrapper and not element and not REPLIES.search(names)
            if (tag in ("main", "body") or article or unclosed and tag in TEXT) and not closing:
                dropped = ""
            else:
                if tag == dropped:
                    depth += -1 if closing else 1
                    if depth == 0:
                        dropped = ""
                continue
        if not tag or tag in INLINE and not found[3]:
            continue
        if not closing and tag not in VOID and tag not in ("html", "body", "main"):
            unwanted = REPLIES if tag == "article" else MARKED
            if tag in DROPPED and not (tag == "header" and inside) or names and unwanted.search(names):
                end = _end_of(page, at, tag)
                if tag != "form" or not _holds_most(page, at, end):
                    end_line()
                    lines.extend([Line("")] * WINDOW)
                    dropped, depth, wrapper, unclosed = tag, 1, tag not in DROPPED and not REPLIES.search(names), end is None
                    continue
        if tag not in INLINE:
            end_line()
        if tag in CONTAINERS and not closing:
            opened.append((tag, at))
        elif tag in CONTAINERS and (same := [i for i, (name, _) in enumerate(opened[-50:], max(0, len(opened) - 50)) if name == tag]):
            del opened[same[-1] :]
        if tag in ("article", "main"):
            before, inside = inside, max(0, inside + (-1 if closing else 1))
            if not before or not inside:
                lines.extend([Line("")] * WINDOW)
                element = at
    if not dropped:
        text.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article's text: white space inside a block is one space, blocks are joined by one space.

    A run of lines surges if some window of it holds ``surge`` characters, or
    half of the page's fullest window if that is less. All runs from the first
    surge to the last are kept, and those that share a container with one. If an
    article or main element holds at least as much text as the longest run
    outside, the text of these elements is the article.
    """
    lines = blocks(page or "")
    if not lines:
        return ""
    lengths = np.array([len(line.text) for line in lines] + [0] * window)
    sums = np.convolve(lengths, np.ones(window, np.int64))[: len(lengths)]
    runs, start = [], 0
    for dive in np.flatnonzero(sums == 0):
        if dive > start:
            runs.append((start, dive))
        start = dive + 1
    inside, outside = Counter(), 0
    for first, last in runs:
        size, element = int(lengths[first:last].sum()), next(line.element for line in lines[first:last] if line.text)
        if element:
            inside[element] += size
        else:
            outside = max(outside, size)
    if inside and max(inside.values()) >= outside:
        return " ".join(line.text for line in lines if line.text and line.element)
    least = max(1, min(surge, sums.max() / 2))
    surging = [i for i, (first, last) in enumerate(runs) if sums[first:last].max() >= least]
    beside = {line.container for i in surging for line in lines[slice(*runs[i])] if line.text}
    kept = []
    for i, (first, last) in enumerate(runs):
        run = [line for line in lines[first:last] if line.text]
        between = surging[0] < i < surging[-1] and not run[0].element
        if i in surging or between or any(line.container in beside for line in run):
            kept += run
    return " ".join(line.text for line in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Null and empty pages, and pages without an article, have an empty text.
    Repeated rows have one result each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
