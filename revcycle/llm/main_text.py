"""The main text of web pages.

A page is read as a stream of parser events that become lines, one for each
block of text. Lines in footers, adverts and the like are set aside, and so are
runs of lines that are hardly more than short links, inside articles too.
The rest are weighed by the ratio of text to tags, smoothed along the page by
a Gaussian and split into content and other lines by a two-cluster threshold;
lines that are prose by themselves are content beside much longer ones too. The
main region is what the page marks as article or main, or else the innermost
element that holds all prose and nearly all content. All of its lines are kept,
short ones too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.text import blocks

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("aside button dialog fieldset footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Classes, ids and roles that mark such elements, alone or with words that only say where or what kind of box it is.
ASIDE_NAMES = frozenset("ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BOX_NAMES = frozenset("area bar block bottom box button buttons container footer global group head header icons inner item items left links list main mobile outer page panel posts primary reader right secondary section site text thread title top user wrap wrapper".split())
#: Elements that hold one block of text and end where the next block begins.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li td th".split())
#: Elements that belong to the text around them, and so are never the main region.
TEXT_GROUPS = frozenset("blockquote details dl figure ol pre table tbody tfoot thead tr ul".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: HTML's white space, and what parts the words of a class or id.
SPACE = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")
#: Text in links beyond this share makes a line a menu entry, if its links are short.
LINKED = 0.8
#: Lines at this distance still weigh 0.6 of the line itself.
SIGMA = 1.0
#: With so many characters a tag, a line is prose whatever the page's other lines are like.
PROSE = 20
#: Articles are the main region if they hold this share of the content together.
ARTICLE_SHARE = 0.6
#: Another element is it only with this share, as short lines beside the text can pass for content.
REGION_SHARE = 0.95


def names_aside(value: str) -> bool:
    """Whether one of the names in a class, id or role marks an element without main text:
    ``comment-list`` and ``siteFooter`` do, ``comments-on-law`` and ``related-works`` do not."""
    for name in value.split():
        parts = [p.lower() for p in NAME_PARTS.split(name) if p]
        if any(p in ASIDE_NAMES for p in parts) and all(p in ASIDE_NAMES or p in BOX_NAMES or not p.isalpha() for p in parts):
            return True
    return False


class Lines(HTMLParser):
    """Collects lines: text, number of tags, and the elements that hold each. ``menus`` says
    for each line how many short links it consists of, 0 for other lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.elements = 1
        self.articles: set[int] = set()
        self.parts: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.links = self.linked = 0
        self.menus: list[int] = []

    def _end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, tuple(n for t, n, _ in self.open if t not in INLINE and t not in TEXT_BLOCKS and t not in TEXT_GROUPS)))
            self.menus.append(self.links if self.linked >= LINKED * len(text) and self.linked < PROSE * self.links else 0)
        self.parts, self.tags, self.links, self.linked = [], 0, 0, 0

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new item the one before, with any inline elements left open in it."""
        depth = len(self.open) - 1
        while self.open[depth][0] in INLINE:
            depth -= 1
        if self.open[depth][0] == "p" and tag in ENDS_PARAGRAPH or tag in TEXT_BLOCKS and self.open[depth][0] == tag:
            del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self._end_line()
        self.tags += 1
        self.links += tag == "a"
        if tag in VOID:
            return
        if tag not in INLINE:
            self._close_implied(tag)
        aside = self.open[-1][2] or tag in ASIDE or tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open)
        if not aside and tag not in ("html", "body", "article", "main"):
            aside = any(names_aside(v) for k, v in attrs if v and k in ("class", "id", "role"))
        self.open.append((tag, self.elements, aside))
        if tag in ("article", "main"):
            self.articles.add(self.elements)
        self.elements += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if self.open[depth][0] not in INLINE and tag in INLINE:
                break

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.links and any(tag == "a" for tag, _, _ in self.open[-4:]):
                self.linked += len(data.strip())

    def finish(self) -> list[tuple[str, int, tuple[int, ...]]]:
        self.close()
        self._end_line()
        return self.lines


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines are content: above the threshold between two clusters of the smoothed ratios."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 3), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(50):
        above = smooth >= (low + high) / 2
        if above.all():
            break
        moved = smooth[~above].mean(), smooth[above].mean()
        if moved == (low, high):
            break
        low, high = moved
    return above


def without_menus(lines: list, menus: list[int]) -> list:
    """The lines without runs of menu entries. A single short link is text: the article may end with one."""
    kept, at = [], 0
    while at < len(lines):
        end = at
        while end < len(lines) and menus[end]:
            end += 1
        if sum(menus[at:end]) < 2:
            end = max(end, at + 1)
            kept += lines[at:end]
        at = end
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by a space."""
    parser = Lines()
    parser.feed(html or "")
    lines = parser.finish()
    lines = without_menus(lines, parser.menus)
    if not lines:
        return ""
    sizes = np.array([len(t) for t, _, _ in lines], float)
    ratios = sizes / np.array([1 + n for _, n, _ in lines])
    prose = ratios >= PROSE
    weight = sizes * (content_lines(ratios) | prose)
    in_article = np.array([not parser.articles.isdisjoint(inside) for _, _, inside in lines])
    if weight[in_article].sum() >= ARTICLE_SHARE * weight.sum():
        return " ".join(t for (t, _, _), kept in zip(lines, in_article) if kept)
    held: dict[int, tuple[float, int]] = {}
    for w, p, (_, _, inside) in zip(weight.tolist(), prose.tolist(), lines):
        for element in inside:
            content, n = held.get(element, (0.0, 0))
            held[element] = content + w, n + p
    region = max(e for e, (content, n) in held.items() if content >= REGION_SHARE * weight.sum() and n == prose.sum())
    inside_region = [(t, inside) for t, _, inside in lines if region in inside]
    if len(inside_region) == 1:  # one block of text is no region: take what holds it
        above = inside_region[0][1]
        region = above[max(above.index(region) - 1, 0)]
    return " ".join(t for t, _, inside in lines if region in inside)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, one row per page.

    A page without main text, an empty or a null page gives the empty text.
    Unclosed elements and cut-off pages are read as far as they go. Repeated
    rows stay; columns outside ``keep`` are ignored."""
    chosen = pages.select(*[pages[c] for c in keep], pages[html_column].alias("_html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "_html")

    def read(batches):
        for batch in blocks(batches, "_html"):
            text = pa.array([main_text(h) for h in batch.column("_html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], text], [*keep, "text"])

    return chosen.mapInArrow(read, schema + ", text string")


def text_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
