"""Extract the main text of web pages from the distribution of text over their blocks.

Markup is stripped into blocks, one line each.  Text in menus, forms,
adverts and the like, and text that is mostly links, weighs nothing.  If most
of the weight lies in an article or main element, that is the main text, whole
but for adverts and the like; smaller articles beside it are teasers.
Elsewhere, the weights are summed over a sliding window of lines: main text
begins where the sums surge from nothing and ends where they dive to nothing.
Of several such stretches the heaviest is kept, with those that weigh a fair
share of it, short lines and links inside them included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines in a window: shorter interruptions, such as an advert between two paragraphs, don't end the main text.
WINDOW = 5
#: Share of a line's text inside links from which it counts as a menu line.
LINKED = 0.6
#: Elements that begin a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video textarea select button".split())
#: Elements around the main text, and those that only are if they hold neither an article nor most of the page.
AROUND, OFTEN_AROUND = frozenset("nav aside footer menu dialog".split()), frozenset(("form", "header"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
IN_HEAD = frozenset("title script style noscript template base link meta object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark what surrounds the main text.
MARKS = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|sidebar|side|menu|nav\w*|"
    r"breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|newsletter|subscribe|login|search)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
#: The same for readers' comments, however long they are.
COMMENTS = re.compile(r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.IGNORECASE)
MAIN = frozenset(("article", "main"))
#: Stretches, and articles, that weigh less than this share of the heaviest are left out.
FAIR_SHARE = 0.25
#: A tag that another one begins in.  In pages with more than ``BROKEN`` of them, they are text, or parsing would take a page's length squared.
UNCLOSED, BROKEN = re.compile(r"<(?=[^<>]*(?:<|\Z))"), 100
_ROWS = ("caption", "colgroup", "thead", "tbody", "tfoot")
#: What the start of an element ends, as end tags may be left out, and the elements that keep it from reaching further out.
ENDED = {
    "p": (("p",), BLOCKS - {"p"}),
    "li": (("li",), frozenset(("ul", "ol", "menu"))),
    "dt": (("dt", "dd"), frozenset(("dl",))),
    "dd": (("dt", "dd"), frozenset(("dl",))),
    "option": (("option",), frozenset(("select", "datalist"))),
    "optgroup": (("option", "optgroup"), frozenset(("select",))),
    "td": (("td", "th"), frozenset(("table",))),
    "th": (("td", "th"), frozenset(("table",))),
    "tr": (("tr", "caption", "colgroup"), frozenset(("table",))),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("tr", *_ROWS), frozenset(("table",)))),
    "body": (("head",), frozenset()),
}


@dataclass(frozen=True)
class Line:
    text: str
    linked: int  # characters inside links
    mark: int  # the innermost marked element, -1 for none
    article: int  # the article, counted from 1, or 0
    main: bool  # inside a main element


class _Lines(HTMLParser):
    """Collects ``lines``, and the ``marks``: elements that may surround the main text.

    A mark is a list of the mark around it (-1 for none) and whether it is one for certain.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.marks: list[list] = []
        self.open: list[tuple[str, int]] = []  # element, and how it counts: 2 hidden, 1 marked, 0 plain
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each element is
        self.hidden = self.articles = self.linked = 0
        self.mark = -1
        self.text: list[str] = []

    def inside(self, *tags: str) -> bool:
        return any(self.places[tag] for tag in tags)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.linked, self.mark, self.articles if self.inside("article") else 0, self.inside("main")))
        self.text, self.linked = [], 0

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether an element surrounds the main text for certain; None if nothing says so."""
        named = [v for k, v in attrs if v and k in ("class", "id", "role")]
        if tag in AROUND or tag not in HEADINGS and any(map(COMMENTS.search, named)):
            return True
        if self.inside(*MAIN):  # there, ids name the parts of the text
            named = [v for k, v in attrs if v and k in ("class", "role")]
        elif tag in OFTEN_AROUND:
            return False
        return False if tag not in HEADINGS and any(map(MARKS.search, named)) else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.places["head"] and tag not in IN_HEAD:
            self.end("head", frozenset())
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        ended, barriers = ENDED.get(tag, ((), frozenset()))
        for other in ended:
            self.end(other, barriers)
        kind = 2 if tag in HIDDEN else 0
        if not kind and tag not in ("html", "body", "main"):
            certain = self.marked(tag, attrs)
            if certain is not None and (certain or tag != "article"):
                self.marks.append([self.mark, certain])
                self.mark, kind = len(self.marks) - 1, 1
        if tag in MAIN:
            self.articles += tag == "article" and not self.places["article"]
            around = self.mark
            while around >= 0 and self.marks[around][1] is False:
                self.marks[around][1] = None  # holds an article: no mark
                around = self.marks[around][0]
        self.places[tag].append(len(self.open))
        self.open.append((tag, kind))
        self.hidden += kind == 2

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.end(tag, frozenset())

    def end(self, tag: str, barriers: frozenset[str]) -> None:
        """End the innermost open ``tag`` and all inside it, unless one of ``barriers`` lies between."""
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if any(self.places[b][-1] > at for b in barriers if self.places[b]):
            return
        while len(self.open) > at:
            name, kind = self.open.pop()
            self.places[name].pop()
            self.hidden -= kind == 2
            if kind == 1:
                self.mark = self.marks[self.mark][0]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.places["a"]:
                self.linked += len(data.strip())


def _weights(lines: list[Line], marks: list[list]) -> list[int]:
    """Characters of each line, 0 if it is mostly links, and -1 if it surrounds the main text."""
    plain = [0 if line.linked >= LINKED * len(line.text) else len(line.text) for line in lines]
    held = [0] * len(marks)
    for line, weight in zip(lines, plain):
        if line.mark >= 0:
            held[line.mark] += weight
    for i in range(len(marks) - 1, -1, -1):  # marks inside come after those around them
        if marks[i][0] >= 0:
            held[marks[i][0]] += held[i]
    most, around = sum(plain) / 2, []
    for (outer, certain), weight in zip(marks, held):
        around.append(bool(certain or certain is False and weight <= most or outer >= 0 and around[outer]))
    return [-1 if line.mark >= 0 and around[line.mark] else weight for line, weight in zip(lines, plain)]


def _stretches(weights: list[int]) -> list[range]:
    """From each surge of the window sums to the next dive, without what weighs nothing at both ends."""
    sums = [0, *accumulate(max(w, 0) for w in weights)]
    found, start = [], None
    for i, weight in enumerate(weights):
        if weight <= 0:
            continue
        if start is None:
            start = i
        if sums[min(i + WINDOW, len(weights) - 1) + 1] == sums[i + 1]:  # nothing in the window after it
            found.append(range(start, i + 1))
            start = None
    return found


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty for null and for pages without any."""
    if not html:
        return ""
    if len(UNCLOSED.findall(html)) > BROKEN:
        html = UNCLOSED.sub("&lt;", html)
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines, weights = parser.lines, _weights(parser.lines, parser.marks)
    articles: defaultdict[int, int] = defaultdict(int)
    for line, weight in zip(lines, weights):
        articles[line.article if line.article or not line.main else -1] += max(weight, 0)
    outside = articles.pop(0, 0)
    beside = articles.pop(-1, 0)  # in a main element, but in no article
    heaviest = max(articles.values(), default=0)
    chosen = {a for a, weight in articles.items() if weight and weight >= FAIR_SHARE * heaviest} if heaviest > max(outside, beside) else set()
    if chosen or beside > outside:
        kept = [i for i, line in enumerate(lines) if weights[i] >= 0 and (line.article in chosen if line.article else line.main)]
        return "\n".join(lines[i].text for i in kept)
    own = [-1 if line.article or line.main else weight for line, weight in zip(lines, weights)]
    stretches = _stretches(own)
    weighed = [sum(max(own[i], 0) for i in stretch) for stretch in stretches]
    kept = [i for stretch, weight in zip(stretches, weighed) if weight >= FAIR_SHARE * max(weighed) for i in stretch if own[i] >= 0]
    return "\n".join(lines[i].text for i in kept)


@F.pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_pages(pages: DataFrame, keys: list[str], html: str) -> DataFrame:
    """The main text of every row of ``pages``.

    Returns the key columns, ``text`` (empty when there is none) and
    ``n_chars``.  Null pages have no text; repeated rows each return a row.
    """
    return pages.select(*keys, extracted(html).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
