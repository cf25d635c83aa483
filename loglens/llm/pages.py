"""The main text of web pages.

A page is read as parser events. Each block of text is a line with a text-to-tag
ratio. Ratios are smoothed over neighbouring lines and split into two clusters. The
dense cluster shows where the main text lies. If article elements hold most of it, they
are the content region, else the smallest element around all dense lines is, whatever
its tag. Lines in menus, adverts, comments and the like never count. Of the others in
the region all are kept, short ones too.

Names such as "has-sidebar" also stand on elements around the whole article, and
forms may enclose a whole page. So an element is not dropped for its name, or for
being a form, if next to no other text would be left.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.words import with_text_columns

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CLOSED_BY_BLOCK = frozenset("p".split())
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A dense text alone in one of these brings in what stands beside it, but not in these.
LAYOUT = frozenset(" html body table tbody tr".split(" "))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DROPPED = frozenset("head title script style noscript template svg math iframe object canvas nav footer aside button select textarea dialog menu audio video".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?|pagination|"
    r"sidebar|footer|masthead|site-?header|page-?header|comments?|respond|disqus\w*|replies|share|sharing|social|related|recommended|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
SPREAD = 1.0  # of the smoothing, in lines
#: A named element or form stays if it holds so many times the text, links aside, that is left without it.
WRAPS = 10
#: An article element counts if it holds so much of the text that the largest one holds.
ARTICLE_SHARE = 0.1


class Place(NamedTuple):
    """An open element, or where a line stands."""

    tag: str = ""
    block: int = 0
    box: int = 0
    story: int = 0  # the outermost article around it, or minus the outermost main, or 0
    link: bool = False


class PageReader(HTMLParser):
    """Collects lines: text, tags before it, characters in links, and place.

    A block is an element that isn't inline. A box is a named element or form that may
    have to be dropped. 0 is none, and -1 stands for elements that always are.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Place()]
        self.is_open: Counter[str] = Counter()
        self.blocks = [("", 0)]  # tag and parent
        self.boxes = [(0, 0)]  # the box and story around each
        self.lines: list[tuple[str, int, int, Place]] = []
        self.pieces: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append((text, self.tags, self.linked, self.open[-1]))
            self.tags = 0
        self.linked = 0
        self.pieces.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.close_until(CLOSED_BY_BLOCK | SELF_CLOSING.get(tag, set()))
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        around = self.open[-1]
        named = dict(attrs)
        drops = tag in DROPPED or tag == "header" and not self.is_open["article"] or (named.get("role") or "").lower() in DROPPED_ROLES
        box, block, story = around.box, around.block, around.story
        if box >= 0 and tag not in ("html", "body", "article", "main"):
            drops = drops or "hidden" in named
            if not drops and (tag == "form" or DROPPED_NAMES.search(f"{named.get('class') or ''} {named.get('id') or ''}")):
                self.boxes.append((box, story))
                box = len(self.boxes) - 1
        if drops:
            box = -1
        if box != around.box and tag in INLINE:
            self.end_line()
        if tag not in INLINE:
            self.blocks.append((tag, block))
            block = len(self.blocks) - 1
        if tag == "article" and story <= 0 or tag == "main" and not story:
            story = block if tag == "article" else -block
        self.is_open[tag] += 1
        self.open.append(Place(tag, block, box, story, around.link or tag == "a"))

    def close(self, at: int = 0) -> None:
        """End the open elements from position `at` on; without one, the page."""
        if not at:
            return super().close()
        self.is_open.subtract(x.tag for x in self.open[at:])
        del self.open[at:]

    def close_until(self, tags: frozenset[str] | set[str]) -> None:
        """Close an open element of these tags whose end is implied, looking up to the next block."""
        if not any(self.is_open[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                return self.close(i)
            if tag not in INLINE and tag != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag) if self.is_open[tag] else 0
        if tag not in INLINE or at and self.open[at].box != self.open[at - 1].box:
            self.end_line()
        if at:
            self.close(at)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.open[-1].link:
            self.linked += len(data)


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines are dense themselves and lie in the denser of two clusters of smoothed ratios, on a log scale."""
    ratios = np.log1p(ratios)
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    cut = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < cut], smooth[smooth >= cut]
        new = (low.mean() + high.mean()) / 2 if len(low) and len(high) else cut
        if new == cut:
            break
        cut = new
    return (smooth >= cut) & (ratios >= cut)


def kept_boxes(boxes: list[tuple[int, int]], of_line: np.ndarray, stories: np.ndarray, weight: np.ndarray) -> list[int]:
    """0 and the boxes that enclose the article, from the outermost inwards."""
    inside = np.bincount(np.maximum(of_line, 0), weight * (of_line >= 0), len(boxes))
    own = inside.copy()
    within = defaultdict(list)
    for box, (around, _) in enumerate(boxes[1:], 1):
        within[around].append(box)
    for box in range(len(boxes) - 1, 0, -1):  # children come after their parents
        inside[boxes[box][0]] += inside[box]
    kept = [0]
    while inner := within[kept[-1]]:
        box = max(inner, key=lambda i: inside[i])
        left = np.isin(of_line, kept) & (weight > 0)
        elsewhere = left & (stories != 0) & (stories != boxes[box][1])  # in an article of its own
        if not inside[box] or inside[box] < WRAPS * own[kept].sum() or elsewhere.any():
            break
        kept.append(box)
    return kept


def region_around(blocks: list[tuple[str, int]], of_line: np.ndarray, dense: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which lines stand in the smallest element around all dense ones.

    If that is a single paragraph, the element around it is taken, and so is one that
    only adds headings.
    """
    inside = np.zeros(len(blocks), int)
    more = np.zeros(len(blocks), int)  # lines that are neither dense nor headings
    heading = np.array([blocks[b][0] in HEADINGS for b in of_line])
    np.add.at(inside, of_line[dense], 1)
    np.add.at(more, of_line[others & ~dense & ~heading], 1)
    leaf = np.ones(len(blocks), bool)
    for block in range(len(blocks) - 1, 0, -1):  # children come after their parents
        parent = blocks[block][1]
        inside[parent] += inside[block]
        more[parent] += more[block]
        leaf[parent] = False
    region = int(np.flatnonzero(inside == inside[0]).max())
    while region:
        parent = blocks[region][1]
        if not (leaf[region] or more[parent] == more[region]) or blocks[parent][0] in LAYOUT:
            break
        region = parent
    within = np.zeros(len(blocks), bool)
    within[region] = True
    for block in range(region + 1, len(blocks)):
        within[block] = within[blocks[block][1]]
    return within[of_line]


def main_text(html: str) -> str:
    """The main text's blocks, joined by empty lines."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    if not reader.lines:
        return ""
    texts, tags, linked, places = zip(*reader.lines)
    blocks, boxes, stories = (np.array([getattr(p, x) for p in places]) for x in ("block", "box", "story"))
    sizes = np.array([len(t) for t in texts])
    dense, links = dense_lines(sizes / np.maximum(1, tags)), 2 * np.array(linked) > sizes
    kept = boxes == 0
    if len(reader.boxes) > 1:
        kept = np.isin(boxes, kept_boxes(reader.boxes, boxes, stories, sizes * ~links))
    if not kept.any():
        return ""
    if not (dense & kept).any():
        dense = kept
    dense = dense & kept
    names, of_line = np.unique(stories, return_inverse=True)
    held, whole = np.bincount(of_line, sizes * dense), np.bincount(of_line, sizes * kept)
    for tagged in (names > 0, names < 0):  # articles first, then main elements
        if held[tagged].sum() > 0.5 * held.sum():
            region = (tagged & (whole >= ARTICLE_SHARE * whole[tagged].max()))[of_line]
            break
    else:
        region = region_around(reader.blocks, blocks, dense, kept & ~links)
        if region[kept].all():  # the whole page: lists of links in it are menus
            region &= dense | ~links
    return "\n\n".join(t for t, inside in zip(texts, region & kept) if inside)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """pages with `text`, the main text of each whole page; empty if there is none or html is null."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array([main_text(x or "") for x in batch.column(html).to_pylist()], pa.string())}

    return with_text_columns(pages, "text string", compute, html)
