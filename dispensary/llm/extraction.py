"""The main text of web pages, by scoring the element tree.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the further out they are and fewer the more of it is links. The
best container is kept, and so is all text beside it in the same parent that is
not mostly links: titles, paragraphs, and sections however short.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out beforehand, by element and by class or id. Lists of
links count as menus unless a heading or a colon introduces them.

Layout wrappers can have such a class or id too. An element around the main
element or the only article therefore always stays. If leaving out by name would
take most of the articles, or of a page without any, the names that hold the most
of it stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import annotate, read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var br img wbr".split())
LEFT_OUT = frozenset("head nav header footer aside form script style noscript template iframe object svg math canvas "
                     "button select textarea dialog menu audio video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p li td pre blockquote dd dt".split()) | HEADINGS
UNWANTED = re.compile(
    r"(?:(?!has|with|no)\w+[-_])*(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promo(?:s|tions?)?|banner|comments?|"
    r"disqus|replies|respond|side-?bar|widgets?|nav(?:bar|igation)?|menu|breadcrumbs?|pagination|header|masthead|footer|"
    r"cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscri(?:be|ption)|sign-?up|login|related|"
    r"recommend(?:ed|ations)?|share|sharing|social|toolbar|skip(?:-link)?)(?:[-_](?:\w+|\d+))*", re.IGNORECASE)
#: Names of what can be longer than the article beside it, so that its length does not make it the article.
BESIDE_ARTICLE = re.compile(
    r"(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|respond|cookies?|consent|newsletter|"
    r"subscri\w+|related|recommend\w*)(?:[-_].*)?|side-?bar|nav|menu|footer", re.IGNORECASE)
#: Names of adverts within a line of text.
ADVERT = re.compile(r"(?:\w+[-_])*(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promo(?:s|tions?)?)(?:[-_]\w+)*", re.IGNORECASE)
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
ARTICLES = frozenset(["article", "main"])
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a page that ends within a tag
LEAST_LEFT = 0.5  # of the articles' points, when elements are left out by name
SIBLING_SHARE = 0.2
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)  # of a block's points, for the elements around it from the inside out
LINK_LIST = 0.8
LEAST_TEXT = 80  # characters from which a block outside any paragraph counts as text even if it ends no sentence


def points(text: str, linked: int) -> float:
    """What a block is worth by its length and commas, less the share of it that is links."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, linked / len(text)))


class Element:
    """``names`` are its unwanted classes and ids."""

    __slots__ = ("tag", "parent", "out", "names", "article", "spared", "last", "given", "letters", "linked")

    def __init__(self, tag: str, parent: Element | None, out: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.out, self.names = tag, parent, out, names
        self.article = tag in ARTICLES or bool(parent and parent.article)
        self.spared = False
        self.last = 0.0  # the number of the last name that has to stay for this element's text to stay
        self.given = [0.0] * len(SHARES)  # points of the text in it, by the number of elements between
        self.letters, self.linked = 0, 0

    @property
    def score(self) -> float:
        return sum(map(mul, self.given, SHARES))

    @property
    def density(self) -> float:
        return self.linked / max(1, self.letters)


class Tree(HTMLParser):
    """Elements with their scores, and the text blocks in page order with the element around each.

    Scores and names are passed along the tree once for all blocks, so that deeply nested pages take no longer.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None, False)
        self.elements = [self.root]  # each after the one around it
        self.at, self.links = self.root, 0
        self.open: Counter[str] = Counter()
        self.advert, self.advert_depth, self.advert_in = "", 0, self.root  # an inline advert's tag, and the element around it
        self.mains: list[Element] = []
        self.articles: list[Element] = []  # those not inside another one or the main element
        self.blocks: list[tuple[Element, str, int]] = []  # with the number of linked characters
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        least = self.names_that_stay()
        self.blocks = [b for b in self.blocks if b[0].last < least]
        self.give_points()

    def enter(self, element: Element) -> None:
        self.elements.append(element)
        self.open[element.tag] += 1
        self.at = element

    def leave(self, element: Element) -> None:
        """Close an element and those still open within it."""
        end = element.parent
        while self.at is not end:
            self.open[self.at.tag] -= 1
            if self.at is self.advert_in:
                self.advert = ""
            self.at = self.at.parent

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        linked, self.parts, self.linked = self.linked, [], 0
        if text and not self.at.out:
            self.blocks.append((self.at, text, linked))

    def names_that_stay(self) -> float:
        """Number the unwanted names, those that hold most of the article first, and say how many have to stay.

        An element stays if one of its names does, it holds some of the article and the elements around it stay;
        ``last`` becomes the number for that.
        """
        for element in self.mains or (self.articles if len(self.articles) == 1 else []):
            while element and not element.spared:
                element.spared, element.names = True, frozenset()
                element = element.parent
        beside, worth = {self.root.parent: False}, Counter()
        for e in self.elements:
            beside[e] = beside[e.parent] or any(map(BESIDE_ARTICLE.fullmatch, e.names))
        blocks = [(e, points(text, linked)) for e, text, linked in self.blocks if not beside[e]]
        if any(e.article for e, _ in blocks):
            blocks = [(e, p) for e, p in blocks if e.article]
        for e, p in blocks:
            worth[e] += p or 1e-9  # links alone are some of the article, too
        for e in reversed(self.elements[1:]):
            worth[e.parent] += worth[e]
        held: Counter[str] = Counter()
        path: list[tuple[Element, frozenset[str]]] = []  # the elements around with names, and what each adds to them
        around: set[str] = set()
        for e in self.elements:
            while path and path[-1][0] is not e.parent:
                around -= path.pop()[1]
            path.append((e, e.names - around))
            around |= e.names
            for name in path[-1][1]:
                held[name] += worth[e]
        ranked = sorted((n for n in held if held[n]), key=lambda n: (held[n], n), reverse=True)
        number = {name: i for i, name in enumerate(ranked, 1)}
        for e in self.elements:
            e.last = min([number.get(n, float("inf")) if worth[e] else float("inf") for n in e.names], default=0.0)
            if e.parent:
                e.last = max(e.last, e.parent.last)
        left, least = LEAST_LEFT * sum(p for _, p in blocks), 0.0
        for last, p in sorted((e.last, p) for e, p in blocks):
            if left <= 0:
                break
            left, least = left - p, last
        return least + 0.5

    def give_points(self) -> None:
        for e, text, linked in self.blocks:
            e.letters, e.linked = e.letters + len(text), e.linked + linked
            (e.parent if e.tag in PARAGRAPHS else e).given[0] += points(text, linked)
        for e in reversed(self.elements[1:]):
            around = e.parent
            around.letters, around.linked = around.letters + e.letters, around.linked + e.linked
            if e.letters:
                for level, p in enumerate(e.given):
                    around.given[min(level + 1, len(SHARES) - 1)] += p

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in VOID:
            self.links += tag == "a"
            if tag == "hr":
                self.end_block()
            if self.advert:
                self.advert_depth += tag == self.advert
            elif tag not in VOID and any(ADVERT.fullmatch(n) for k, v in attrs if k in ("class", "id") for n in (v or "").split()):
                self.advert, self.advert_depth, self.advert_in = tag, 1, self.at
            return
        self.end_block()
        self.links = 0
        if tag in ("html", "body"):
            return
        closes = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"),
                  "dd": ("dt", "dd"), "option": ("option",)}.get(tag, ())
        if self.at.tag == "p" or self.at.tag in closes:  # these end where the next block begins
            self.leave(self.at)
        if self.at.tag in closes:
            self.leave(self.at)
        if self.at.out or self.advert or tag == "header" and self.at.article:  # an article's header holds its title
            self.enter(Element(tag, self.at, self.at.out or bool(self.advert)))
            return
        given, inside = dict(attrs), self.at.article
        out = tag in LEFT_OUT or (given.get("role") or "").lower() in UNWANTED_ROLES or "hidden" in given
        names = f"{given.get('class') or ''} {given.get('id') or ''}".split()
        self.enter(Element(tag, self.at, out, frozenset(  # without numbers, which tell apart elements of one kind
            re.sub(r"\d+", "", n.lower()) for n in names if UNWANTED.fullmatch(n))))
        if tag == "main" and not out:
            self.mains.append(self.at)
        elif tag == "article" and not out and not inside:
            self.articles.append(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            self.links -= tag == "a" and self.links > 0
            if tag == self.advert:
                self.advert_depth -= 1
                self.advert = self.advert if self.advert_depth else ""
            return
        if not self.open[tag]:
            return
        self.end_block()
        around = self.at
        while around.tag != tag:
            around = around.parent
        self.leave(around)
        self.links = 0

    def handle_data(self, data: str) -> None:
        if self.at.out or self.advert:
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def is_text(tag: str, text: str) -> bool:
    """Whether a block is part of a text, rather than a label."""
    return tag in PARAGRAPHS or len(text) >= LEAST_TEXT or text.rstrip("\"'”’»)")[-1:] in tuple(".!?:…。！？।؟")


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blank lines; empty if a page has none."""
    tree = Tree(CUT_TAG.sub("", html or ""))
    found: dict[int, Element] = {}
    with_text: set[int] = set()
    for element, text, _ in tree.blocks:
        around = element
        while around and id(around) not in found:
            found[id(around)] = around
            around = around.parent
        around = element if is_text(element.tag, text) else None
        while around and id(around) not in with_text:
            with_text.add(id(around))
            around = around.parent
    if not found:
        return ""

    best = max(found.values(), key=lambda e: e.score * (1 - e.density))
    around = best
    while around:  # an article's parts belong together
        if around.tag in ARTICLES:
            best = around
        around = around.parent
    least = best.score * SIBLING_SHARE
    kept, parent = {id(best)}, None
    if best.tag not in ARTICLES:
        parent = best.parent
        kept |= {i for i, e in found.items()
                 if e.parent is parent and (e.score >= least or i in with_text) and e.density < 0.5}
    introduced = lists_with_heading(tree)
    stays, listed = {None: False}, {None: False}
    for e in tree.elements:
        listed[e] = listed[e.parent] or e in introduced
        menu = e.tag in ("ul", "ol") and e.density > LINK_LIST and not listed[e]
        stays[e] = (id(e) in kept or stays[e.parent]) and not menu
    return "\n\n".join(text for element, text, linked in tree.blocks if stays[element] or (
        element is parent and linked < len(text) / 2 and is_text(element.tag, text)))


def lists_with_heading(tree: Tree) -> set[Element]:
    """Lists right behind a heading, or a text that ends in a colon, beside them: such as an article's sources."""
    found, before, ends = set(), None, ""
    for element, text, _ in tree.blocks:
        if before and (before.tag in HEADINGS or ends == ":"):
            around = element if element.tag in ("ul", "ol") else element.parent
            if around and around.tag in ("ul", "ol") and around.parent is before.parent:
                found.add(around)
        before, ends = element, text[-1]
    return found


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every row; a missing page has an empty text, and repeated rows stay."""
    found = annotate(pages.select(id_col, url_col, html_col), [html_col], "text string", [pa.string()],
                     lambda: lambda pages: [[main_text(p) for p in pages]], 4 << 20).df
    return found.select(F.col("in0").alias(id_col), F.col("in1").alias(url_col), "text",
                        F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, location, "pages"))
