"""The main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one per block element, leaving out
elements that never hold the article. Each line's ratio of text to tags is
smoothed with its neighbours' by a Gaussian, and two clusters of ratios are
told apart by the threshold halfway between their means. The lines above it
decide which article and main elements are content: teasers of other stories,
with short texts and many tags, have none. Those that are content are returned
whole, so that short paragraphs and headings are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import common

# Elements whose text is never part of an article.
APART = frozenset(
    "head title script style noscript template nav header footer aside form menu button select option textarea "
    "iframe object svg canvas audio video dialog".split()
)
# Words in class, id or role that mark such parts on other elements.
APART_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside complementary contentinfo banner cookie cookies consent notice "
    "alert popup modal overlay dialog newsletter subscribe signup login share sharing social related recommended "
    "comment comments reply replies disqus form search pagination pager".split()
)
# Words that say nothing of what an element holds. Inside an article only names made of these and
# the words above mark such parts, so that "related-links" does and "related-work" does not.
PLAIN_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content extra fixed group holder inline inner item items "
    "label left links list main module more outer panel posts region right section site slot small stories thread top "
    "unit widget wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a line of text.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary hr center fieldset legend".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never left out for their class: they hold the page or a heading.
WHOLE = HEADINGS | {"html", "body", "main", "article"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_apart(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in APART:
        return True
    for name, value in attrs:
        if name == "hidden":
            return True
        if name in ("class", "id", "role") and value:
            for given in value.split():
                words = [w.lower() for w in NAME.findall(given)]
                if in_article and not APART_NAMES.union(PLAIN_NAMES).issuperset(words):
                    continue
                # "with-sidebar" describes what surrounds a sidebar.
                if APART_NAMES.intersection(words) and words[0] not in ("has", "with", "no"):
                    return tag not in WHOLE or bool({"comment", "comments", "reply"}.intersection(words))
    return False


class PageLines(HTMLParser):
    """Collects (text, tags, region) per line; a region is an outermost article or main element, 0 the rest."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self._open: list[str] = []
        self._count: Counter[str] = Counter()
        self._apart = 0  # depth at which left-out content began, 0 if none
        self._header = 0  # depth of an article's own header, 0 if none; only its headings count
        self._regions: list[tuple[int, int]] = []  # depth and number of the regions that are open
        self._last_region = 0
        self._text: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append((text, self._tags, self._regions[0][1] if self._regions else 0))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if not self._apart:
            if tag in BLOCKS:
                self.end_line()
            elif tag == "br":
                self._text.append(" ")
        if tag in VOID:
            return
        self._open.append(tag)
        self._count[tag] += 1
        if self._apart:
            return
        # An article inside an article is a reader's comment on it.
        nested = tag == "article" and self._count[tag] > 1
        if tag == "header" and self._regions and not self._header:
            self._header = len(self._open)
        elif nested or _is_apart(tag, attrs, bool(self._count["article"])):
            self._apart = len(self._open)
        elif tag in ("article", "main"):
            self._last_region += 1
            self._regions.append((len(self._open), self._last_region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if not self._apart and tag in BLOCKS:
            self.end_line()
        if not self._count[tag]:
            return
        while True:
            closed = self._open.pop()
            self._count[closed] -= 1
            if self._apart > len(self._open):
                self._apart = 0
            if self._header > len(self._open):
                self._header = 0
            while self._regions and self._regions[-1][0] > len(self._open):
                self.end_line()
                self._regions.pop()
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._apart and (not self._header or any(self._count[h] for h in HEADINGS)):
            self._text.append(data)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios averaged with their neighbours' by a Gaussian; the ends repeat."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def split_level(values: np.ndarray) -> float:
    """The threshold halfway between the means of the two clusters it makes."""
    level = float(values.mean())
    for _ in range(100):
        low, high = values[values < level], values[values >= level]
        if not len(low) or not len(high):
            break
        moved = float(low.mean() + high.mean()) / 2
        if moved == level:
            break
        level = moved
    return level


def content_regions(lines: list[tuple[str, int, int]]) -> set[int]:
    """The regions that hold the page's content; 0 alone if no article or main element does.

    Ratios are smoothed within each region, so that a long last paragraph doesn't lift the teasers after it,
    and compared by their logarithms, so that a few very long paragraphs don't make the others look like teasers.
    """
    ratios = np.log1p([len(text) / max(1, tags) for text, tags, _ in lines])
    regions = np.array([region for _, _, region in lines])
    for region in np.unique(regions):
        ratios[regions == region] = smoothed(ratios[regions == region])
    return set(regions[(ratios >= split_level(ratios)) & (regions > 0)].tolist()) or {0}


def main_text(html: str) -> str:
    """The articles of a page: their blocks in page order, one per line; empty if there is none."""
    page = PageLines()
    cut = re.compile(r"<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    page.feed(html[: cut.start()] if cut else html)  # without the tag in which a page was cut off
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    chosen = content_regions(page.lines)
    lines = [text for text, _, region in page.lines if region in chosen]
    if chosen == {0}:
        ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, region in page.lines if not region]))
        content = np.flatnonzero(ratios >= split_level(ratios))
        lines = lines[content[0] : content[-1] + 1]
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    The whole html is read. A null or empty page, or one without an article,
    gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long"), pages["url"], pages["html"]).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page; see ``extract_text``. An empty table gives no rows."""
    return extract_text(common.read_table(spark, tables_dir, "pages"))
