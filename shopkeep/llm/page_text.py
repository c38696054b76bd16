"""The main text of web pages by composite text density.

Every block element gets a density: characters per tag, lowered where much of the text sits in
links. Articles are runs of dense paragraphs, so the element whose child blocks have the highest
summed density holds the article. The lowest density on the way from there up to the root is the
threshold that other parts of the page must reach to count as content as well; of such a part, the
element with the highest sum is kept.

Page furniture is left out first, by tag, role or words in class names and ids. Wrappers of a whole
page often carry such words too, so one that holds an article or most of the text is not furniture.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.session import ship_package

# Elements that start a new block of text.
BLOCKS = frozenset("html body main article section div header footer nav aside form fieldset table thead tbody tfoot "
                   "tr td th caption ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address "
                   "details summary hr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template svg iframe object button select textarea nav footer "
                   "aside dialog menu".split())
HIDDEN_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# Words in class names and ids of page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation "
                      "breadcrumb breadcrumbs header footer sidebar aside widget cookie cookies consent notice alert "
                      "popup modal overlay comment comments disqus replies share sharing social related recommended "
                      "newsletter subscribe signup login search pagination".split())
# Names of elements that hold articles of their own beside the page's: readers' comments and teasers.
SIDE_ARTICLES = frozenset("comment comments disqus replies related recommended".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An opening tag on the left ends an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


class Part:
    """An article, or an element that looks like furniture: its place among the start tags and in the text."""

    def __init__(self, number: int, before: int, names: frozenset[str] | None):
        self.number, self.before, self.names = number, before, names  # an article has no names
        self.last, self.after = number, before


class Page(HTMLParser):
    """The block elements of a page as flat lists; a parent always precedes its children. Elements
    in ``wrappers``, by the number of their start tag, are not furniture."""

    def __init__(self, html: str, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags = [0], ["html"]
        self.chars, self.link_chars, self.inner_tags, self.link_tags = [0], [0], [0], [0]
        self.open: list[tuple[str, int, str]] = [("html", 0, "")]
        self.links = 0
        self.wrappers, self.started, self.read = wrappers, 0, 0
        self.parts: list[Part] = []
        self.open_parts: list[tuple[int, Part]] = []  # with the number of elements open around each
        self.blocks: list[tuple[int, str]] = []
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.end_parts(0)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((self.open[-1][1], text))

    def end_parts(self, at: int) -> None:
        """End the parts whose elements are at place ``at`` or later among the open ones."""
        while self.open_parts and self.open_parts[-1][0] >= at:
            part = self.open_parts.pop()[1]
            part.last, part.after = self.started, self.read

    def furniture_with_content(self) -> frozenset[int]:
        """Elements that look like furniture but hold an article or most of the page's text. Beside an
        article, much text alone does not count: a notice can be longer than a short article."""
        articles = [p for p in self.parts if p.names is None]
        main = max(articles, key=lambda p: p.after - p.before, default=None)
        found = set()
        for part in self.parts:
            if part.names is None:
                continue
            aside = main is not None and bool(part.names & SIDE_ARTICLES)
            within = main is None or any(a.number < part.number <= a.last for a in articles)
            most = within and not aside and 2 * (part.after - part.before) > self.read
            if most or any(part.number < a.number <= part.last for a in ([main] if aside else articles)):
                found.add(part.number)
        return frozenset(found)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        closes = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        if closes:
            self.close_open(closes, within=BLOCKS - closes - {"p"})
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID or tag in ("html", "body") and any(t == tag for t, _, _ in self.open[1:2]):
            return
        _, node, hidden = self.open[-1]
        self.started += 1
        if hidden != "unseen":
            attrs = dict(attrs)
            names = self.furniture_names(tag, attrs)
            if self.is_unseen(tag, attrs):
                hidden = "unseen"
            elif names or tag in ("article", "main"):
                part = Part(self.started, self.read, names or None)
                self.parts.append(part)
                self.open_parts.append((len(self.open), part))
                if names and self.started not in self.wrappers:
                    hidden = hidden or "furniture"
        if tag in BLOCKS and not hidden:
            self.parent.append(node)
            self.tags.append(tag)
            for counts in (self.chars, self.link_chars, self.inner_tags, self.link_tags):
                counts.append(0)
            node = len(self.parent) - 1
        elif tag == "a" and not hidden:
            self.links += 1
            self.inner_tags[node] += 1
            self.link_tags[node] += 1
        self.open.append((tag, node, hidden))

    def inside_article(self) -> bool:
        return any(t in ("article", "main") for t, _, _ in self.open)

    def is_unseen(self, tag: str, attrs: dict) -> bool:
        """Whether an element is not shown, or is furniture by its tag alone."""
        if tag in ("html", "body", "main", "article"):
            return False
        style = (attrs.get("style") or "").replace(" ", "").lower()
        return (tag in HIDDEN or tag == "header" and not self.inside_article() or "hidden" in attrs
                or attrs.get("aria-hidden") == "true" or "display:none" in style)

    def furniture_names(self, tag: str, attrs: dict) -> frozenset[str]:
        """What makes an element look like furniture. The header of an article holds its title."""
        if tag in ("html", "body", "main", "article"):
            return frozenset()
        found = {tag} & {"form"} | {attrs.get("role")} & HIDDEN_ROLES
        if attrs.get("class") or attrs.get("id"):
            named = NAME_PARTS.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
            found |= FURNITURE.intersection(part.lower() for part in named)
        return frozenset(found - {"header"} if "header" in found and self.inside_article() else found)

    def close_open(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element among ``tags``, unless one of ``within`` lies inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                if any(t in BLOCKS for t, _, _ in self.open[at:]):
                    self.end_block()
                self.links -= sum(t == "a" and not hidden for t, _, hidden in self.open[at:])
                self.end_parts(at)
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag never ends the block around it.
        self.close_open({tag}, within=frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        _, node, hidden = self.open[-1]
        if hidden == "unseen":
            return
        size = len(data) - data.count(" ")
        self.read += size
        if hidden:
            return
        self.words.append(data)
        self.chars[node] += size
        self.link_chars[node] += size if self.links else 0


def content_nodes(page: Page) -> list[bool]:
    """For every element of the page, whether its text belongs to the main text."""
    count = len(page.parent)
    for node in range(count - 1, 0, -1):
        up = page.parent[node]
        page.chars[up] += page.chars[node]
        page.link_chars[up] += page.link_chars[node]
        page.inner_tags[up] += page.inner_tags[node] + 1
        page.link_tags[up] += page.link_tags[node]
    page_links = page.link_chars[0] / max(1, page.chars[0])

    def density(node: int) -> float:
        chars, links = page.chars[node], page.link_chars[node]
        if not chars:
            return 0.0
        base = math.log(chars / max(1, chars - links) * links + page_links * chars + math.e)
        spread = chars / max(1, links) * max(1, page.inner_tags[node]) / max(1, page.link_tags[node])
        return chars / max(1, page.inner_tags[node]) * math.log(max(spread, 1.0)) / max(base, 1.0)

    densities = [density(node) for node in range(count)]
    sums = [0.0] * count
    for node in range(1, count):
        sums[page.parent[node]] += densities[node]
    sums = [total or own for total, own in zip(sums, densities)]
    # The element with the highest sum within each element, itself included.
    top = list(range(count))
    for node in range(count - 1, 0, -1):
        up = page.parent[node]
        top[up] = max(top[up], top[node], key=lambda n: (sums[n], page.chars[n], -n))
    best = top[0]
    threshold, node = densities[best], best
    while node:
        if page.tags[node] in ("article", "main"):
            best = node
        node = page.parent[node]
        threshold = min(threshold, densities[node])
    chosen = {best} | {top[node] for node in range(count) if densities[node] >= threshold and top[node] != top[0]}
    inside = [False] * count
    for node in range(count):
        inside[node] = node in chosen or node > 0 and inside[page.parent[node]]
    return inside


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, one a line, white space folded."""
    page = Page(html)
    if wrappers := page.furniture_with_content():
        page = Page(html, wrappers)
    inside = content_nodes(page)
    return "\n".join(text for node, text in page.blocks if inside[node])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): its id, url, main ``text`` and
    ``n_chars`` (code points).

    A NULL or empty page, or one without text, has an empty text. Broken markup is read as
    far as it goes. Repeated rows each get a row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], schema=out)

    source = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).alias("html"))
    return source.mapInArrow(extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
