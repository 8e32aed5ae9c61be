"""Extract the main text of web pages with two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides what it can:

* blocks inside menus, page headers and footers, sidebars, notices, adverts, forms and
  comment sections are boilerplate, whatever they say, unless such an element holds the
  page's article or most of its text, as a form around a whole page does;
* blocks inside the page's article are text; those that are mostly links stay undecided;
* elsewhere, link density, length and the share of stop words tell text from boilerplate,
  and short blocks stay undecided. On a page that has hardly any known stop words, as in a
  language without a list here, links and length decide alone.

In the second pass an undecided block takes the label of the nearest decided block; if
the nearest on both sides differ and are equally far, it counts as boilerplate.

Each page is handled alone, in one pass over its markup, so the job has no shuffle and its
time grows with the length of the pages.

Defined cases: null or empty html gives empty text; unclosed and stray tags are
tolerated; an unclosed comment, script or style reaches to the end of the page, and an
unclosed tag there counts as text; repeated rows have equal texts.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attributes of a tag. Quotes count only after an equals sign, as browsers have it.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b" + _ATTRIBUTES + r"(?:>.*?(?:</\1\s*>|\Z)|(\Z))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)" + _ATTRIBUTES + r"(?:>|(\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I)

#: Tags that run on within a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end a paragraph whose own end tag was left out.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                           "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre search section "
                           "table ul".split())
#: Elements whose start ends an open one of these, if that lies within the same of those.
ENDS_SIBLING = {"li": ("li", "ul ol menu table"), "dt": ("dt dd", "dl table"), "dd": ("dt dd", "dl table"),
                "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS_SIBLING = {tag: tuple(map(str.split, rule)) for tag, rule in ENDS_SIBLING.items()}
#: Elements whose content is never main text.
OUTSIDE = frozenset("head nav header footer aside form button dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Words in class, id or role that mark an element as boilerplate.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored sponsors promo promotion nav "
                  "navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent "
                  "notice popup modal newsletter subscribe share sharing social comment comments disqus related widget "
                  "widgets complementary contentinfo".split())
#: Words that may stand beside them in one name. Any other makes it the name of something else, like "share-price".
BESIDE_MARKS = frozenset("site page main top bottom left right center wrapper wrap container box list bar block area section "
                         "inner outer item items group row button buttons btn icon icons link links global primary secondary "
                         "fixed sticky mobile desktop form overlay text posts articles thread slot unit".split())
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*|[^a-zA-Z\s_-]+")


def marked(attributes: str) -> bool:
    """Whether a whole name in class, id or role says that the element is boilerplate."""
    for quoted in _NAMES.findall(attributes):
        for name in "".join(quoted).split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words & MARKS and all(w in MARKS or w in BESIDE_MARKS or w.isdigit() for w in words):
                return True
    return False


#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his i if in is it its more "
    "no not of on one or our she so that the their there they this to was we were what when which who will "
    "with would you your "
    "aber als am auch auf aus bei bin das dem den der des die dies ein eine einem einen einer es für haben hat "
    "ich im ist mit nach nicht oder sein sich sie sind so über um und uns von vor war was wie wir zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas "
    "pour qu que qui sa se ses son sont sur un une vous "
    "al como con del el ella en era es esta este ha hay la las lo los más me mi muy no nos o para pero por "
    "porque que se sin su sus también un una y ya".split())

TEXT, BOILERPLATE, UNDECIDED = 1, 0, None


class _Blocks:
    """Blocks of a page in order, and the elements around them that count as boilerplate."""

    def __init__(self, page: str):
        #: Raw text, characters in links, whether in the article.
        self.blocks: list[tuple[str, int, bool]] = []
        #: First block, block after the last, whether the article or its heading lies within.
        self.outside: list[tuple[int, int | None, int]] = []
        self._stack: list[tuple[str, int | None]] = []
        self._open: dict[str, list[int]] = defaultdict(list)     # places in the stack, by tag
        self._parts: list[str] = []
        self._linked, self._links, self._articles = 0, False, 0
        at = 0
        for m in _TOKEN.finditer(page):
            self._text(page[at:m.start()])
            at = m.start() if m[3] is not None or m[7] is not None else m.end()
            if at < m.end():
                break                                             # a tag without an end is text
            if m[5]:
                self._tag(m[5].lower(), bool(m[4]), m[6])
        self._text(page[at:])
        self._end_block()
        self._close(0)

    def _text(self, piece: str) -> None:
        if piece:
            self._parts.append(piece)
            if self._links:
                self._linked += len(piece)

    def _end_block(self) -> None:
        if self._parts:
            self.blocks.append(("".join(self._parts), self._linked, bool(self._open["article"] or self._open["main"])))
            self._parts, self._linked = [], 0

    def _last(self, tags: list[str]) -> int:
        return max((self._open[t][-1] for t in tags if self._open[t]), default=-1)

    def _close(self, place: int) -> None:
        """End the element at this place of the stack and all within it."""
        while len(self._stack) > place:
            tag, outside = self._stack.pop()
            self._open[tag].pop()
            if outside is not None:
                first, _, articles = self.outside[outside]
                self.outside[outside] = (first, len(self.blocks), self._articles > articles)

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self._links = not ends
        if tag in INLINE:
            return
        if tag == "br" and self._parts and self._parts[-1] != "\n":
            self._parts.append("\n")                              # one line break is white space, two end the block
            return
        self._end_block()
        if ends:
            if self._open[tag]:
                self._close(self._open[tag][-1])
            self._links = False
            return
        if tag in ENDS_SIBLING:
            siblings, within = ENDS_SIBLING[tag]
            if self._last(siblings) > self._last(within):
                self._close(self._last(siblings))
        if tag in ENDS_PARAGRAPH and self._stack and self._stack[-1][0] == "p":
            self._close(len(self._stack) - 1)
        self._articles += tag in ARTICLE or tag == "h1"
        if tag in VOID or attributes.endswith("/"):
            return
        named = tag not in ("body", "html") and marked(attributes)
        # A header inside the article holds its title.
        within_article = tag == "header" and (self._open["article"] or self._open["main"])
        number = None
        if named or tag in OUTSIDE and not within_article:
            number = len(self.outside)
            self.outside.append((len(self.blocks), None, self._articles))
        self._open[tag].append(len(self._stack))
        self._stack.append((tag, number))


def _first_pass(block: str, linked: float, outside: bool, article: bool, known: bool) -> int | None:
    """Label of a block; ``known`` says whether the page is in a language with a list of stop words."""
    if outside:
        return BOILERPLATE
    if article:
        return TEXT if linked <= 0.5 else UNDECIDED
    if linked > 0.5:
        return BOILERPLATE
    words = block.lower().split()
    if len(words) < 10 and (known or len(block) < 60):
        return UNDECIDED
    if linked > 0.2:
        return BOILERPLATE
    if not known:
        return TEXT
    stop = sum(w in STOP_WORDS for w in words) / len(words)
    if stop >= 0.2:
        return TEXT
    return UNDECIDED if stop >= 0.1 or len(words) < 30 else BOILERPLATE


def _second_pass(labels: list[int | None]) -> list[int]:
    """Give undecided blocks the label of the nearest decided one; a tie of unlike ones is boilerplate."""
    def nearest(order: range) -> list[tuple[float, int]]:
        out: dict[int, tuple[float, int]] = {}
        label, distance = BOILERPLATE, float("inf")
        for k in order:
            distance += 1
            if labels[k] is not UNDECIDED:
                label, distance = labels[k], 0
            out[k] = (distance, label)
        return [out[k] for k in range(len(labels))]

    n = len(labels)
    both = zip(nearest(range(n)), nearest(range(n - 1, -1, -1)))
    if all(x is UNDECIDED for x in labels):
        return [TEXT] * n
    return [min(a, b)[1] for a, b in both]


def _in_boilerplate(page: _Blocks, texts: list[str]) -> list[bool]:
    """For each block whether it lies in an element that is boilerplate."""
    plain = [0]
    for text, (raw, linked, _) in zip(texts, page.blocks):
        plain.append(plain[-1] + (len(text) if 2 * linked <= len(raw) else 0))

    def inside(elements: list[tuple]) -> list[bool]:
        edge = [0] * (len(texts) + 1)
        for first, end, _ in elements:
            edge[first] += 1
            edge[end] -= 1
        return [depth > 0 for depth in accumulate(edge[:-1])]

    out = inside(page.outside)
    other = any(not o and t and (article or len(t) >= 60 and 5 * linked <= len(raw))
                for o, t, (raw, linked, article) in zip(out, texts, page.blocks))
    # An element with most of the text is no boilerplate if the article is in it, or no text is left elsewhere.
    kept = [e for e in page.outside if 2 * (plain[e[1]] - plain[e[0]]) <= plain[-1] or not e[2] and other]
    return inside(kept) if len(kept) < len(page.outside) else out


def main_text(page: str | None) -> str:
    """Main text of one page, one line per block."""
    page = _Blocks(page or "")
    texts = [" ".join(html.unescape(raw).split()) if not raw.isspace() else "" for raw, _, _ in page.blocks]
    blocks = [(text, linked / len(raw), outside, article)
              for text, outside, (raw, linked, article) in zip(texts, _in_boilerplate(page, texts), page.blocks) if text]
    words = [w for text, _, outside, article in blocks if not outside and not article for w in text.lower().split()]
    known = 20 * sum(w in STOP_WORDS for w in words) >= len(words)
    labels = _second_pass([_first_pass(*b, known) for b in blocks])
    return "\n".join(b[0] for b, keep in zip(blocks, labels) if keep)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) for every page."""
    @F.pandas_udf("string")
    def text_of(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return (pages.select("page_id", "url", text_of("html").alias("text"))
            .select("*", F.length("text").cast("long").alias("n_chars")))
