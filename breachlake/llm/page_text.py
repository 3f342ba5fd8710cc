"""The main text of web pages, found by tag-path ratios.

Every piece of text of a page has a tag path, the tags from the root down to it. Pieces of
an article share a few paths with much text and punctuation per piece; menus, notices
and the like have paths with little of both. Per page, the two ratios of each path are
smoothed over the neighbouring pieces, multiplied, and compared with the page's own
spread. The paths above that threshold are content, and the container of most of it tells
which headings and short paragraphs belong to the same article.

Parts that never belong to an article, such as menus, scripts and reader comments, are
left out by their tag, class, id or role. The names of an element around the whole article,
such as "has-sidebar", or a form around it, do not count.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[a-zA-Z/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Tags inside a line of text; they neither start a block nor belong to a path.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is not HTML.
RAW = frozenset("script style textarea title xmp".split())
#: Tags that never hold the text of an article.
OUTSIDE = frozenset("head nav footer aside script style noscript template title textarea select button dialog menu iframe object svg canvas".split())
#: Words in a class, id or role that mark a part as not being the article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner\w*|cookies?|consent|gdpr|notices?|popup|modal|overlay|alert|menu\w*|nav|navbar|"
    r"navigation|breadcrumbs?|sidebar\w*|side|aside|complementary|footer|contentinfo|masthead|siteheader|toolbar|search\w*|comments?|commentlist|respond|"
    r"disqus\w*|replies|reply|share|sharing|social|related|recommend\w*|subscribe|newsletter|signup|login|pagination|pager|skip|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Tags and names of the frame of a page; an element that holds such a part is more than an article.
FRAME = frozenset("nav footer aside header".split())
FRAME_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|main)[_-]?)?(?:menu|nav|navbar|navigation|sidebar|footer|contentinfo|masthead|header)(?:$|\s)", re.IGNORECASE)
#: Tags of parts of an article, which never hold a whole one.
PARTS = frozenset("address blockquote dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
#: Tags that close an open one of the same group.
CLOSES = {t: frozenset(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}
BLOCKS_THAT_END_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


#: Elements that a stray end tag of a paragraph, a list item or a table cell does not close.
BARRIERS = frozenset("article main body table".split())
#: Parts of a list, where text that is all links is a menu.
LIST_PARTS = frozenset("li ul ol menu td".split())


class Piece(NamedTuple):
    """A block of text, the number of the element that holds it, and the share of it that is links."""

    element: int
    text: str
    link_share: float


class Page:
    """The elements of a page and its blocks of text, without those in parts that never hold an article.

    Elements are numbered from the root, 0, in the order in which they begin, and each knows
    only its parent, so deep nesting costs no more than its tags. A mark is a form, or an element whose
    names mark it as not being the article.
    """

    def __init__(self, page: str):
        self.tags, self.parents, self.outside = [""], [0], [False]
        self.paths: list[int] = [0]  # of each element: its tag path with names, as a number
        self.marks: list[int] = [0]  # of each element: the innermost mark around it, itself included; 0 for none
        self.mark_depth = {0: 0}
        self.after_text: set[int] = set()  # marks that begin after a sentence outside of them
        self.articles: list[int] = []  # the innermost mark around each article element
        self.framed: set[int] = set()  # elements that hold a part of the page's frame
        self.pieces: list[Piece] = []
        self._path_numbers: dict[tuple[int, str], int] = {}
        self._told = {0: False}  # of each mark: whether a sentence came before, in it or around it
        self._stack, self._open = [0], {}
        self._read(page)

    def _end(self, depth: int) -> None:
        """Close all elements from this depth on."""
        while len(self._stack) > depth:
            tag = self.tags[self._stack.pop()]
            self._open[tag].pop()
            if tag in BARRIERS:
                self._open["barrier"].pop()

    def _begin(self, tag: str, names: str) -> None:
        parent, number = self._stack[-1], len(self.tags)
        outside = self.outside[parent] or tag in OUTSIDE or tag == "header" and not (self._open.get("article") or self._open.get("main"))
        named = bool(names and OUTSIDE_NAMES.search(names))
        if tag == "article" and not named and not self.outside[parent]:
            self.articles.append(self.marks[parent])
        if tag in FRAME or names and FRAME_NAMES.search(names):
            around = parent
            while around not in self.framed:
                self.framed.add(around)
                around = self.parents[around]
        mark = self.marks[parent]
        if tag == "form" or named and tag not in ("html", "body", "article", "main"):
            self.mark_depth[number] = self.mark_depth[mark] + 1
            self._told[number] = self._told[mark]
            if self._told[mark]:
                self.after_text.add(number)
            mark = number
        path = (self.paths[parent], f"{tag}.{names}" if names else tag)
        self.tags.append(tag)
        self.parents.append(parent)
        self.outside.append(outside)
        self.paths.append(self._path_numbers.setdefault(path, len(self._path_numbers) + 1))
        self.marks.append(mark)
        self._open.setdefault(tag, []).append(len(self._stack))
        if tag in BARRIERS:
            self._open.setdefault("barrier", []).append(len(self._stack))
        self._stack.append(number)

    def _read(self, page: str) -> None:
        block: list[str] = []
        linked = in_link = at = 0

        def ended() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(block)).split())
            if text:
                piece = Piece(self._stack[-1], text, min(1.0, linked / len(text)))
                self.pieces.append(piece)
                if piece.link_share < 0.5 and text.rstrip("\"')”’»").endswith((".", "!", "?", "。", "！", "？", "…")):
                    self._told[self.marks[piece.element]] = True
            block.clear()
            linked = 0

        while match := TOKEN.match(page, at):
            at = match.end()
            if (text := match["text"]) is not None:
                if not self.outside[self._stack[-1]]:
                    block.append(text)
                    linked += len(text.strip()) if in_link else 0
                continue
            if match["tag"] is None:
                continue
            tag, closes = match["tag"].lower(), bool(match["close"])
            if tag in INLINE:
                in_link = not closes if tag == "a" else in_link
                continue
            if tag == "br":
                block.append(" ")
                continue
            ended()
            if closes:
                depth = (self._open.get(tag) or [0])[-1]
                barrier = (self._open.get("barrier") or [0])[-1]
                if depth and not (tag in ("p", "li", "td", "tr", "th") and barrier > depth):
                    self._end(depth)
                continue
            in_link = 0
            for group in (tag in BLOCKS_THAT_END_P and ("p",), CLOSES.get(tag)):
                if group and self.tags[self._stack[-1]] in group:
                    self._end(len(self._stack) - 1)
            if tag in EMPTY or match["attributes"].endswith("/") and tag not in RAW and "=" not in match["attributes"][-2:]:
                continue
            if tag in RAW:  # its content ends at its own end tag, whatever is in it
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
                continue
            self._begin(tag, " ".join(a or b or c for a, b, c in NAMES.findall(match["attributes"])) if "=" in match["attributes"] else "")
        ended()


def pieces_to_read(page: Page) -> list[Piece]:
    """The pieces of a page that are in no marked element, but for marked elements around the article.

    These hold most of the page's text and the one article element with the fewest marks
    around it, or nearly all of the text with no sentence before them. Reader comments are
    many, and follow the text that they are about.
    """
    if len(page.mark_depth) == 1:
        return page.pieces
    size = dict.fromkeys(page.mark_depth, 0.0)
    for piece in page.pieces:
        size[page.marks[piece.element]] += len(piece.text) * (1 - piece.link_share)
    outer = {mark: page.marks[page.parents[mark]] for mark in size if mark}
    for mark in sorted(outer, reverse=True):
        size[outer[mark]] += size[mark]
    fewest = min((page.mark_depth[mark] for mark in page.articles), default=0)
    first, *others = [mark for mark in page.articles if page.mark_depth[mark] == fewest] or [0]
    around = set()
    while first and not others:
        around.add(first)
        first = outer[first]
    total, open_marks = size[0], {0}
    for mark in sorted(outer):
        holds_article = size[mark] > 0.5 * total and mark in around or size[mark] >= 0.9 * total and mark not in page.after_text
        if holds_article and outer[mark] in open_marks:
            open_marks.add(mark)
    return [p for p in page.pieces if page.marks[p.element] in open_marks]


def smoothed(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, which count half."""
    around = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(around, around[1:], around[2:])]


def text_within(page: Page, pieces: list[Piece]) -> list[float]:
    """How much text of these pieces, links left out, each element of the page holds."""
    held = [0.0] * len(page.tags)
    for piece in pieces:
        held[piece.element] += len(piece.text) * (1 - piece.link_share)
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    return held


def container(page: Page, pieces: list[Piece], chosen: list[Piece]) -> int:
    """The number of the element that holds the article, given its pieces of content.

    It is the only outermost article element with text, if that is a quarter of all or
    more. Otherwise it is the largest element around nearly all of the content which holds no part of the page's frame.
    """
    held, in_article, articles = text_within(page, pieces), [False] * len(page.tags), []
    for element, tag in enumerate(page.tags):
        if tag == "article" and not in_article[page.parents[element]] and held[element]:
            articles.append(element)
        in_article[element] = tag == "article" or in_article[page.parents[element]]
    if len(articles) == 1 and held[articles[0]] >= held[0] / 4:
        return articles[0]
    content = text_within(page, chosen)
    inner = max(e for e, size in enumerate(content) if size >= 0.9 * content[0])
    while inner and (page.tags[inner] in PARTS or page.parents[inner] not in page.framed):
        inner = page.parents[inner]
    return inner


def main_text(text: str) -> str:
    """The main text of one page; empty if it has none."""
    page = Page(text)
    pieces = pieces_to_read(page)
    if not pieces:
        return ""
    paths = [page.paths[p.element] for p in pieces]
    totals: dict[int, list[float]] = {}
    for path, piece in zip(paths, pieces):
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += len(piece.text) * (1 - piece.link_share)
        total[1] += sum(map(piece.text.count, ".,;:!?"))
        total[2] += 1
    lengths = smoothed([totals[p][0] / totals[p][2] for p in paths])
    marks = smoothed([totals[p][1] / totals[p][2] for p in paths])
    fused = [length * (1 + mark) for length, mark in zip(lengths, marks)]
    by_path: dict[int, list[float]] = {}
    for path, score in zip(paths, fused):
        by_path.setdefault(path, []).append(score)
    mean = sum(fused) / len(fused)
    spread = (sum((f - mean) ** 2 for f in fused) / len(fused)) ** 0.5
    content = {path for path, scores in by_path.items() if sum(scores) / len(scores) >= min(spread, mean)}
    chosen = [p for path, p in zip(paths, pieces) if path in content and p.link_share < 0.5]
    if not chosen:
        return " ".join(p.text for p in pieces if p.link_share < 0.5)
    article = container(page, pieces, chosen)
    inside = [False] * len(page.tags)
    inside[article] = True
    for element in range(article + 1, len(inside)):
        inside[element] = inside[page.parents[element]]
    is_menu = lambda path, p: p.link_share >= 0.5 and path not in content and page.tags[p.element] in LIST_PARTS
    return " ".join(p.text for path, p in zip(paths, pieces) if inside[p.element] and not is_menu(path, p))


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page) if page else "" for page in pages.to_pylist()], pa.string())


def extract_text(page: Column | str) -> Column:
    """The main text of each HTML page: white space as one space, blocks joined by one, character references decoded.

    Null and empty pages, and pages without an article, give an empty text. Pages may be
    cut off or badly nested. Each page is read whole and by itself.
    """
    return _main_text(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every one of ``pages``, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.select("*", F.length("text").cast("long").alias("n_chars"))
