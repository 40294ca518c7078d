"""Main text of web pages by the best-scoring run of words and tags.

A page is a sequence of words and tags. Words score above zero; a tag scores
below it, the more so the more often labelled pages have it outside their
article. The contiguous run with the highest total is the content region. Parts
that their own markup declares to be something else (menus, adverts, comments
and the like) neither score nor appear in the text, wherever they stand."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.samples import draw

TRAIN_PAGES = 300
UNKNOWN_TAG = -0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?P<raw>script|style|textarea|title|xmp)\b(?!(?:[^>]*[\s"'])?/>)[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+)>"""
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# A slash at the end of an unquoted value belongs to the value.
_SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'=]*/\Z""")
_WORD_PARTS = re.compile("[a-z0-9]+")

# Tags that end one block of text and begin another.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
# Elements that never hold a page's own text.
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog embed footer form head iframe map menu nav noscript object select "
    "svg template video".split()
)
# Words in an element's class, id or role that say it is not part of the text.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only say which piece of such a part it is, or what holds it.
PIECE_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content div form gpt header icons inner item items left "
    "links list media outer page panel posts right section slot title top unit widgets wrapper".split()
)
# Elements whose id can name such a part; other ids are link targets, named after the text they mark.
ID_PARTS = frozenset("center div ol section table td ul".split())
# Marks what surrounds such a part and the text alike.
LAYOUT_NAME = "layout"
# The word after one of these says what the element has, not what it is.
HAVING = frozenset(("has", "with"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without content if their tag ends in a slash.
SLASH_CLOSED = frozenset("audio canvas iframe math object script style svg textarea title video xmp".split())
# Elements whose end tag may be left out: what each start tag ends. A block also ends an open paragraph.
_CELLS, _ROWS = ("td", "th"), ("caption", "colgroup", "td", "th", "tr")
_SECTIONS = (*_ROWS, "tbody", "tfoot", "thead")
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "rt": ("rt", "rp"), "rp": ("rt", "rp"),
    "td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _SECTIONS, "tfoot": _SECTIONS, "thead": _SECTIONS,
}
# A tag inside one of these does not end an element around it.
_FENCES = ("button", "caption", "object", "table", "td", "template", "th")
_FENCES_OF = {"li": (*_FENCES, "menu", "ol", "ul"), "dt": (*_FENCES, "dl"), "dd": (*_FENCES, "dl")}
_FENCES_OF |= dict.fromkeys((*_SECTIONS, "table"), ("table",))
# Their end tags also end what is still open inside.
_ENCLOSING = BLOCKS | DROPPED | {"colgroup", "html", "ruby", "td", "th"}
_OUTER = frozenset(("html", "body", "main", "article"))


class Event(NamedTuple):
    """A tag (name, with a slash in front at its end) or, without a name, a text."""

    tag: str
    text: str


class OpenElements:
    """The elements open at a place of a page, outermost first."""

    def __init__(self) -> None:
        self.names: list[str] = []  # empty for one that ended before the elements inside it
        self.places: dict[str, list[int]] = {}

    def _nearest(self, name: str) -> int:
        places = self.places.get(name)
        return places[-1] if places else -1

    def _end_from(self, place: int) -> None:
        while len(self.names) > place:
            if name := self.names.pop():
                self.places[name].pop()

    def _end_left_out(self, ended: tuple[str, ...], fences: tuple[str, ...]) -> None:
        fence = max(map(self._nearest, fences))
        self._end_from(min((p for p in map(self._nearest, ended) if p > fence), default=len(self.names)))

    def before_start(self, name: str) -> None:
        """End the elements that the start tag ``name`` ends."""
        if name in ENDED_BY:
            self._end_left_out(ENDED_BY[name], _FENCES_OF.get(name, _FENCES))
        if name in BLOCKS:
            self._end_left_out(("p",), _FENCES)

    def start(self, name: str) -> int:
        """Open an element and return its place."""
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        return len(self.names) - 1

    def end(self, name: str) -> None:
        """End the innermost open ``name``, unless it lies outside the table cell or the like."""
        place = self._nearest(name)
        if place < 0 or place < max(map(self._nearest, _FENCES_OF.get(name, _FENCES))):
            return
        if name in _ENCLOSING:
            self._end_from(place)
        else:
            self.names[place] = ""
            self.places[name].pop()

    def holds(self, place: int) -> bool:
        return place < len(self.names) and self.names[place] != ""


def _has_no_content(name: str, attributes: str) -> bool:
    if name in VOID:
        return True
    return name in SLASH_CLOSED and attributes.endswith("/") and not _SLASH_IN_VALUE.search(attributes)


def _is_dropped(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or (name == "header" and not in_article):
        return True
    if name in _OUTER or not attributes:
        return False
    values: dict[str, str] = {}
    for key, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(key.lower(), "".join(value).lower())
    if "hidden" in values or values.get("aria-hidden") == "true" or _NO_DISPLAY.search(values.get("style", "")):
        return True
    kinds = [_own_words(kind) for key in ("class", "role") for kind in values.get(key, "").split()]
    own_id = _own_words(values.get("id", ""))
    if any(LAYOUT_NAME in kind for kind in (*kinds, own_id)):
        return False
    is_section = name == "section" or {"section"} in kinds
    if name in ID_PARTS and not (is_section and in_article) and _names_dropped(own_id):
        return True
    return any(map(_names_dropped, kinds))


def _own_words(name: str) -> set[str]:
    """Words of a class or id, less those that follow "has" or "with"."""
    words = _WORD_PARTS.findall(name)
    return {word for before, word in zip(["", *words], words) if not HAVING & {before, word}}


def _names_dropped(words: set[str]) -> bool:
    """Whether a whole name, not just a word of it, stands for a part that is no text."""
    return bool(words & DROPPED_NAMES) and all(w in DROPPED_NAMES or w in PIECE_NAMES or w.isdigit() for w in words)


def read_page(page: str) -> list[Event]:
    """Texts and tags of a page in order, without the parts that declare themselves to be no content."""
    events, at, articles = [], 0, 0
    elements, dropped, dropped_name = OpenElements(), -1, ""
    for m in _TOKEN.finditer(page):
        if dropped < 0 and m.start() > at:
            events.append(Event("", html.unescape(page[at : m.start()])))
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["end"]:
            elements.end(name)
        else:
            elements.before_start(name)
        if dropped >= 0 and not elements.holds(dropped):
            dropped = -1
            if m["end"] and name == dropped_name != "p":  # the end of a paragraph also ends the text before it
                continue
        empty = not m["end"] and _has_no_content(name, m["attributes"])
        place = elements.start(name) if not m["end"] and not empty else -1
        if dropped >= 0:
            continue
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if m["end"] else 1))
        if empty and name in DROPPED | SLASH_CLOSED:
            continue
        if place >= 0 and _is_dropped(name, m["attributes"], articles > 0):
            dropped, dropped_name = place, name
            continue
        events.append(Event(("/" if m["end"] else "") + name, ""))
    if dropped < 0 and at < len(page):
        events.append(Event("", html.unescape(page[at:])))
    return events


def content_region(events: list[Event], weights: dict[str, float]) -> tuple[int, int]:
    """First event and end of the run with the highest score; an empty run if no text scores above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    unknown = weights.get("", UNKNOWN_TAG)
    for i, (tag, text) in enumerate(events):
        if total <= 0:
            total, start = 0.0, i
        total += weights.get(tag, unknown) if tag else len(text.split())
        if total > best:
            best, found = total, (start, i + 1)
    return found


def region_text(events: list[Event]) -> str:
    """The texts, one line break pair between blocks and one space for any white space within."""
    blocks, held = [], []
    for tag, text in [*events, Event("p", "")]:
        name = tag.lstrip("/")
        if name in BLOCKS:
            blocks.append(" ".join("".join(held).split()))
            held = []
        else:
            held.append(" " if name in ("br", "td", "th", "img") else text)
    return "\n\n".join(block for block in blocks if block)


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Scores of tags, learned from pages that mark their article with one ``article`` or ``main`` element.

    A tag's score is minus the logarithm of how much more often it stands outside
    the articles, times the factor that finds the marked regions best. The empty
    name holds the score of unknown tags."""
    labelled = []
    for events in map(read_page, pages):
        for name in ("article", "main"):
            if sum(e.tag == name for e in events) == 1 and sum(e.tag == "/" + name for e in events) == 1:
                tags = [e.tag for e in events]
                labelled.append((events, tags.index(name) + 1, tags.index("/" + name)))
                break
    within, without = Counter(), Counter()
    for events, a, b in labelled:
        within.update(e.tag for e in events[a:b] if e.tag)
        without.update(e.tag for e in (*events[:a], *events[b:]) if e.tag)
    odds = {t: max(0.1, float(np.log((without[t] + 0.5) / (within[t] + 0.5)))) for t in within | without}
    best, chosen = -1.0, 1.0
    for factor in (1.0, 3.0, 10.0, 30.0, 100.0):
        weights = {"": UNKNOWN_TAG} | {t: -factor * x for t, x in odds.items()}
        hit = sum(_overlap(events, (a, b), content_region(events, weights)) for events, a, b in labelled)
        if hit > best:
            best, chosen = hit, factor
    return {"": UNKNOWN_TAG} | {t: -chosen * x for t, x in odds.items()}


def _overlap(events: list[Event], marked: tuple[int, int], found: tuple[int, int]) -> float:
    """Twice the shared words over the words of both regions."""
    words = lambda a, b: sum(len(e.text.split()) for e in events[a:b])
    both = words(max(marked[0], found[0]), max(marked[0], found[0], min(marked[1], found[1])))
    return 2 * both / max(1, words(*marked) + words(*found))


def training_pages(pages: DataFrame, key: str = "page_id", page: str = "html", rows: int = TRAIN_PAGES) -> list[str]:
    """The pages with the lowest hash of their key, at most ``rows``."""
    return [r[page] for r in draw(pages.where(F.col(page).isNotNull()).select(key, page), key, rows).collect()]


def extract_text(df: DataFrame, weights: dict[str, float], page: str = "html") -> DataFrame:
    """Add ``text``, the main text of the page in ``page``, to every row.

    A null or empty page, or one without text, gives an empty text. Repeated rows
    stay; a column ``text`` in ``df`` is replaced."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for source in batch.to_pylist():
                events = read_page(source or "")
                a, b = content_region(events, weights)
                texts.append(region_text(events[a:b]))
            yield pa.array(texts, pa.string())

    return df.withColumn("text", extract.asNondeterministic()(F.col(page)))
