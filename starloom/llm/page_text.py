"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one for each block element.  Text lengths are summed over a window
that slides over the lines.  Where the sum surges, a body of text begins; where it dives to
nothing, the body ends; the lines in between are kept.  Elements that hold no article text
(menus, forms, adverts, comments and the like) leave empty lines, at which the sum dives.  What
follows them in the same container as a body of text is kept with it, however short.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
# A body of text is kept if its highest sum is this share of the page's highest, at least.
SURGE_SHARE = 0.3

# Elements that never hold article text.
DROPPED = frozenset("head script style noscript template nav footer aside form button select "
                    "textarea iframe object svg canvas audio video dialog menu".split())
# Words in a class, id or role that mark an element without article text.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent "
    "notice alert popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "header masthead comment comments disqus share sharing social related newsletter subscribe "
    "signup login search widget complementary contentinfo pagination".split())
# What may stand beside such a word in a longer name, as in "share-buttons"; "share-price" is text.
_BESIDE = frozenset(
    "area articles bar block body bottom box btn button buttons column container content desktop field footer form global "
    "group head icons inner input item items js left link links list local main mobile module outer overlay page panel post "
    "posts primary right secondary section site slot small sticky stories text thread toggle top unit widget wrap wrapper".split())
_ALL_NAMES = DROPPED_NAMES | _BESIDE
# Names that say what a layout has beside the text, such as "has-sidebar".
_LAYOUT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
# Elements that hold pieces of a text; any other block element is a container of such pieces.
PIECES = frozenset("html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption "
                   "table thead tbody tfoot tr td th section".split())

# Start tags that end an open element whose end tag may be left out: which, and up to where.
_CELLS = frozenset(("td", "th"))
_ENDS = {"li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
         **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
         **dict.fromkeys(_CELLS, (_CELLS, frozenset(("tr", "table")))),
         "tr": (_CELLS | {"tr"}, frozenset(("table",))), "body": (frozenset(("head",)), frozenset())}
_ENDS_P = frozenset("address article aside blockquote center details dialog div dl dt dd fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre search section "
                    "table ul".split())
_P = (frozenset(("p",)), frozenset(("button", "object", "table", "td", "th")))


class _Element(NamedTuple):
    tag: str
    dropped: bool
    article: int  # 2 in an article element, 1 if that lies in an element that is left out
    container: int


class _Line(NamedTuple):
    text: str
    article: int
    container: int


_EMPTY = _Line("", 0, -1)


class _Lines(HTMLParser):
    """Strips markup to lines of text; each knows its container and whether it lies in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.open = [_Element("", False, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.bounds = [0]  # open elements that an inline element does not reach beyond
        self.around = [0]  # the container around each container; the first is the page

    def break_line(self, empty: int = 0) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append(_Line(text, self.open[-1].article, self.open[-1].container))
        self.lines += [_EMPTY] * empty

    def _push(self, element: _Element) -> None:
        self.places[element.tag].append(len(self.open))
        if element.tag not in INLINE and element.tag not in PIECES:
            self.bounds.append(len(self.open))
        self.open.append(element)

    def _enter(self, tag: str, article: int) -> None:
        container = self.open[-1].container
        if tag not in PIECES:
            self.around.append(container)
            container = len(self.around) - 1
        self._push(_Element(tag, False, article, container))

    def _leave(self, at: int) -> None:
        """Closes the open elements from a place on."""
        if not self.open[-1].dropped and any(e.tag not in INLINE for e in self.open[at:]):
            self.break_line(WINDOW_LINES * self.open[at - 1].dropped)
        for element in self.open[at:]:
            self.places[element.tag].pop()
        while self.bounds[-1] >= at:
            self.bounds.pop()
        del self.open[at:]

    def _end_before(self, tags: frozenset[str], bounds: frozenset[str]) -> None:
        bound = max((self.places[tag][-1] for tag in bounds if self.places[tag]), default=0)
        first = [own[at] for own in map(self.places.__getitem__, tags) if (at := bisect(own, bound)) < len(own)]
        if first:
            self._leave(min(first))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_P:
            self._end_before(*_P)
        if tag in _ENDS:
            self._end_before(*_ENDS[tag])
        now = self.open[-1]
        if tag in VOID:
            if tag == "br" and not now.dropped:
                self.parts.append(" ")
            elif tag not in INLINE and not now.dropped:
                self.break_line()
        elif now.dropped and tag in ARTICLE and not now.article and not self._drops(tag, attrs):
            self._enter(tag, 2 if tag == "main" else 1)
        elif now.dropped:
            self._push(now._replace(tag=tag))
        elif self._drops(tag, attrs):
            self.break_line(WINDOW_LINES)
            self._push(now._replace(tag=tag, dropped=True))
        elif tag in INLINE:
            self._push(now._replace(tag=tag))
        else:
            self.break_line()
            self._enter(tag, now.article or 2 * (tag in ARTICLE))

    def _drops(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or (tag == "header" and not self.open[-1].article):
            return True
        if tag in ("html", "body", *ARTICLE) and not any("comment" in (v or "") for _, v in attrs):
            return False
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        named = _LAYOUT.sub("", named)
        # The last word says what it is ("reader-comments"), unless it may stand beside any other.
        for words in (re.findall("[a-z]+", name) for name in named.split()):
            if words and (words[-1] in DROPPED_NAMES or DROPPED_NAMES.intersection(words) and _ALL_NAMES.issuperset(words)):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif not self.open[-1].dropped and tag not in INLINE:
            self.break_line()

    def handle_endtag(self, tag: str) -> None:
        own = self.places[tag]
        if own and (tag not in INLINE or own[-1] > self.bounds[-1]):
            self._leave(own[-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.parts.append(data)

    def homes(self) -> list[_Line]:
        """The lines; a container of one line only counts as a piece of the one around it."""
        held = Counter(line.container for line in self.lines)
        return [line._replace(container=self.around[line.container])
                if line.text and held[line.container] == 1 and self.around[line.container] else line
                for line in self.lines]


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks joined by one space; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.break_line()
    lines = page.homes()
    if any(line.article == 2 for line in lines):  # then what lies outside is no article text
        lines = [line if line.article == 2 else _EMPTY for line in lines]
    elif any(line.article for line in lines):  # the story, or teasers and the like beside it
        most = [max((len(line.text) for line in lines if line.article == n), default=0) for n in (0, 1)]
        if most[1] < most[0]:
            lines = [_EMPTY if line.article else line for line in lines]
    sums = [sum(len(line.text) for line in lines[max(0, i - WINDOW_LINES + 1): i + 1]) for i in range(len(lines))]
    sums.append(0)
    bar = SURGE_SHARE * max(sums)
    kept, begin = set(), None  # the containers of all bodies of text
    for i, total in enumerate(sums):
        if begin is None and total:
            begin = i
        elif begin is not None and not total:
            if max(sums[begin:i]) >= bar or any(line.article for line in lines[begin:i]):
                kept.update(line.container for line in lines[begin:i] if line.text)
            begin = None
    return " ".join(line.text for line in lines if line.text and line.container in kept)


def extract(html: Column | str) -> Column:
    """The main text of a column of web pages; null and empty pages give empty texts."""
    def texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pages:
            yield pa.array([main_text(page.as_py()) for page in part], pa.string())

    return F.arrow_udf(texts, "string")(html)
