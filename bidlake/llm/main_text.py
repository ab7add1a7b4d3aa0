"""The main text of web pages, without menus, advertising and other clutter.

The standard library's parser streams through a page once. Its events give
the lines of text (one for each block element), the elements they lie in and
how many tags each took. Elements that declare themselves clutter, by tag, role
or name, are left out. Of the remaining lines, those with much text for their
tags are content: the ratio of text to tags is smoothed over neighbouring lines
by a Gaussian, and lines above its standard deviation form the content
clusters. The element that holds these clusters is the main one, and all of its
lines are kept, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that a region of content can be.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An element of the first kind ends an open one of the second, if no element of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
}
CLUTTER_TAGS = set("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split())
CLUTTER_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in the class or id of clutter.
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related "
    "replies respond share sharebar sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as `no-sidebar` tell what the element has, not what it is.
ABOUT = ("has", "have", "is", "no", "not", "with", "without")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNENDED = re.compile(r"<[a-zA-Z/!?].*", re.DOTALL)
SHARE = 0.9  # of the clustered text that the main element holds
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def named_clutter(attributes: dict[str, str | None]) -> bool:
    """Whether an element's own attributes say that it is clutter or hidden."""
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or (attributes.get("role") or "").lower() in CLUTTER_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or "", re.IGNORECASE):
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in NAME_WORDS.findall(name)]
        if words and words[0] not in ABOUT and "with" not in words and not CLUTTER_NAMES.isdisjoint(words):
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page: `text`, number of `tags`, innermost container, and whether each is a heading.

    `elements` lists the tag of each container and the container around it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, int]] = [("html", -1)]
        self.open: list[tuple[str, int, str]] = [("html", 0, "")]  # tag, container, the clutter it is part of
        self.times = Counter(["html"])  # how many open elements have each tag
        self.lines: list[tuple[str, int, int, bool]] = []
        self.pieces: list[str] = []
        self.tags = 0
        # A tag that never ends is no tag, and browsers drop it. The parser would look for its end again and again.
        last = html.rfind(">") + 1
        self.feed(html[:last] + UNENDED.sub("", html[last:]))
        self.close()
        self.end_line()

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1], any(tag in HEADINGS for tag, _, _ in self.open[-3:])))
            self.tags = 0
        self.pieces.clear()

    def end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of `tags`, unless one of `within` lies inside it."""
        if not any(self.times[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.times.subtract(tag for tag, _, _ in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip a section such as `<![if IE]>`; browsers take it for a comment."""
        return self.rawdata.find(">", start) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.end_open({"p"}, CONTAINERS | {"table", "li"})
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        _, container, clutter = self.open[-1]
        inside_article = self.times["article"] or self.times["main"]
        if tag in ("html", "body"):
            clutter = ""
        elif clutter == "form" and tag in ("article", "main"):
            clutter = ""  # a form around the whole page
        elif not clutter and (tag in CLUTTER_TAGS or (tag == "header" and not inside_article) or named_clutter(dict(attrs))):
            clutter = tag
        if tag in CONTAINERS:
            self.elements.append((tag, container))
            container = len(self.elements) - 1
        self.open.append((tag, container, clutter))
        self.times[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag not in ("html", "body"):  # what follows them still belongs to the page
            self.end_open({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)


def main_lines(page: PageLines) -> list[str]:
    """The lines of the element that holds the content clusters."""
    if not page.lines:
        return []
    texts, tags, owners, heads = zip(*page.lines)
    lengths = np.array([len(text) for text in texts], float)
    ratios = lengths / np.maximum(tags, 1)
    middle = slice(len(KERNEL) // 2, len(KERNEL) // 2 + len(ratios))
    smooth = np.convolve(ratios, KERNEL)[middle] / np.convolve(np.ones(len(ratios)), KERNEL)[middle]
    content = smooth >= smooth.std()

    parents = [parent for _, parent in page.elements]
    clustered = np.bincount(owners, lengths * content, len(parents))
    count = np.bincount(owners, minlength=len(parents))
    for own in range(len(parents) - 1, 0, -1):  # inner elements come after the outer ones
        clustered[parents[own]] += clustered[own]
        count[parents[own]] += count[own]
    main = max(np.flatnonzero((clustered >= SHARE * clustered[0]) & (count >= min(2, len(texts)))).tolist())
    around = [main]
    while parents[around[-1]] >= 0:
        around.append(parents[around[-1]])
    main = next((own for own in around if page.elements[own][0] in ("article", "main")), main)

    inside = [own == main for own in range(len(parents))]
    for own in range(main + 1, len(parents)):
        inside[own] = inside[parents[own]]
    kept = np.array([inside[own] for own in owners])
    if page.elements[main][0] in ("html", "body"):  # nothing but the clusters sets the content apart
        places = np.flatnonzero(content)
        kept[: places[0]] = kept[places[-1] + 1 :] = False
    first = int(kept.argmax())
    while first > 0 and heads[first - 1] and page.elements[main][0] not in ("article", "main"):
        first -= 1  # headings right above the content belong to it
        kept[first] = True
    return [text for text, keep in zip(texts, kept) if keep]


def main_text(html: str) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    return "\n".join(main_lines(PageLines(html)))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Replace column `html` by the main `text` of each page and its length `n_chars` in code points.

    A null page counts as empty. Repeated rows stay.
    """
    others = [name for name in pages.columns if name not in ("html", "text", "n_chars")]

    def start():
        return lambda texts: ((main_text(text.decode()),) for text in texts)

    found = map_texts(pages.select(*others, F.col("html").alias("text")), "main string", start)
    return found.select(*others, F.col("main").alias("text"), F.length("main").cast("long").alias("n_chars"))


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
