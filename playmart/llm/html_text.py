"""Text of web pages as a reader sees it: blocks apart, lists marked, table cells aligned.

A page is read once, tag by tag, with the stack of open elements that a browser would
have: end tags that HTML lets authors omit are implied, stray ones are ignored. Elements
that a browser doesn't show give no text. Everything visible is kept, navigation and
footers too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comment, a tag with its name and attributes, or other markup. A quote opens a value only
#: right after an equals sign; elsewhere it is a character like any other.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=] | =\s*(?:"[^"]*(?:"|\Z) | '[^']*(?:'|\Z) | [^\s>"'][^\s>]*)?)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.S | re.A | re.I | re.X,
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: An attribute's name and its value in double, single or no quotes.
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)(?:\"|\Z)|'([^']*)(?:'|\Z)|([^\s\"']\S*)))?", re.A)
_SPAN = re.compile(r"\s*\+?(\d{1,9})", re.A)
_MAY_HIDE = re.compile("hidden|display", re.I)
_DECLARED = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript noframes template iframe".split())
#: What can stand in <head>; any other start tag, or text, ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
_UNSEEN = frozenset("head script style title noscript noframes template iframe datalist object audio video canvas svg".split())
#: Elements that stand on lines of their own; those with space around them come first.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl hr figure".split())
_BLOCKS = _SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main nav option section summary tr tbody thead tfoot td th".split())
#: What an opening tag ends, if open, and the elements that such a search doesn't leave.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
_ENDS |= {x: ({"td", "th"}, {"table"}) for x in ("td", "th")} | {"tr": ({"td", "th", "tr"}, {"table"})}
_ENDS |= {x: ({"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}, {"table"}) for x in ("tbody", "thead", "tfoot")}
_ENDS_P = _BLOCKS - {"body", "html", "tr", "tbody", "thead", "tfoot", "td", "th", "option", "caption", "legend"}
_CELLS = frozenset("td th tr tbody thead tfoot caption".split())
_FENCES = frozenset({"table", "td", "th", "caption", "button"})


def _values(attributes: str) -> dict[str, str]:
    """Attributes by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(value))
    return found


def _spans(attributes: str) -> tuple[int, int]:
    """The columns and rows that a cell covers, within the bounds that HTML sets; a rowspan
    of 0 reaches to the end of the table."""
    if "span" not in attributes.lower():
        return 1, 1
    found = _values(attributes)
    across, down = (int(x[1]) if (x := _SPAN.match(found.get(name, ""))) else 1 for name in ("colspan", "rowspan"))
    return min(across or 1, 1000), min(down or 65534, 65534)


def _hides(attributes: str) -> bool:
    """Whether an element's own attributes hide it; a `display` in its style outdoes `hidden`."""
    if not _MAY_HIDE.search(attributes):
        return False
    found = _values(attributes)
    style = dict(_DECLARED.findall(unescape(found.get("style", "")).lower()))
    return style.get("display", "none" if "hidden" in found else "") == "none" or style.get("visibility") == "hidden"


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub("", attributes).endswith("/")


#: A table cell's text, and the columns and rows that it covers.
_Cell = tuple[str, int, int]


class _Page:
    """Lines written so far; `gap` line feeds and `blank` a space are due before more text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.blank, self.lead = 0, False, ""

    def leave(self, lines: int) -> None:
        self.gap, self.blank = max(self.gap, lines), False

    def write(self, text: str, indent: str = "") -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        if self.gap or not self.parts:
            self.parts.append(indent + self.lead)
            self.lead = ""
        elif self.blank:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.blank = 0, False

    def text(self) -> str:
        return "".join(self.parts)


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells as first column, column after the last, and lines. Places that cells
    of earlier rows reach down to stay free."""
    taken: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    placed = []
    for r, row in enumerate(rows):
        taken = sorted(x for x in taken if x[2] > r)
        here, at, k = [], 0, 0
        for text, across, down in row:
            while k < len(taken) and taken[k][0] <= at:
                at, k = max(at, taken[k][1]), k + 1
            here.append((at, at + across, text.split("\n")))
            at += across
        taken += [(first, end, r + down) for (first, end, _), (_, _, down) in zip(here, row) if down > 1]
        placed.append(here)
    return placed


def _aligned(rows: list[list[_Cell]]) -> str:
    """Cells side by side, each column as wide as its widest line, two blanks apart."""
    placed = [row for row, cells in zip(_placed(rows), rows) if any(text for text, _, _ in cells)]
    firsts = sorted({first for row in placed for first, _, _ in row})  # columns where no cell begins take no room
    ending: list[list[tuple[int, int]]] = [[] for _ in range(len(firsts) + 1)]
    for row in placed:
        for first, end, cell in row:
            ending[bisect_left(firsts, end)].append((first, max(map(len, cell))))
    left: dict[int, int] = {}
    edge = 0
    for k, first in enumerate(firsts):
        edge = max([edge, *(left[x] + width + 2 for x, width in ending[k])])
        left[first] = edge
    lines = []
    for row in placed:
        for k in range(max(len(cell) for _, _, cell in row)):
            line = ""
            for first, _, cell in row:
                if k < len(cell) and cell[k]:
                    line = line.ljust(left[first]) + cell[k]
            lines.append(line.rstrip())
    return "\n".join(lines)


class _Renderer:
    def __init__(self) -> None:
        self.open: list[str] = []
        self.places: dict[str, list[int]] = {}  # where in `open` each tag stands
        self.pages = [_Page()]
        self.spans: list[tuple[int, int]] = []  # of the open cells
        self.tables: list[list[list[_Cell]]] = []
        self.lists: list[int | None] = []  # the next number, or None for bullets
        self.unseen = 0  # open elements from the outermost hidden one on
        self.pre = 0
        self.begun = False  # whether the open <pre> has shown any text

    def start(self, tag: str, attributes: str) -> None:
        if self.open and tag == "head" and self.open[-1] != "html":
            return
        if self.open and self.open[-1] == "head" and tag not in _IN_HEAD:
            self.end()
        if tag in _ENDS:
            self.close(*_ENDS[tag])
        elif tag in _ENDS_P:
            self.close({"p"}, _FENCES)
        if tag in _VOID:
            if not self.unseen and tag in ("br", "hr"):
                self.pages[-1].gap = self.pages[-1].gap + 1 if tag == "br" else 2
                self.pages[-1].blank = False
            return
        if _closes_itself(attributes) and (tag == "svg" or (self.unseen and self.places.get("svg"))):
            return
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(tag)
        if self.unseen or tag in _UNSEEN or (attributes and _hides(attributes)):
            self.unseen += 1
            return
        page = self.pages[-1]
        if tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.pages.append(_Page())
            self.spans.append(_spans(attributes))
        elif tag in _BLOCKS:
            page.leave(2 if tag in _SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            page.lead = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag == "pre":
            self.pre += 1
            self.begun = False

    def close(self, tags: set[str] | frozenset[str], fences: set[str] | frozenset[str], all_: bool = True) -> None:
        """End the innermost open element of `tags` that no element of `fences` encloses,
        or the outermost one, and with it all that are open in it."""
        places = [x for tag in tags if (x := self.places.get(tag))]
        if not places:
            return
        fence = max((x[-1] for tag in fences - tags if (x := self.places.get(tag))), default=-1)
        inside = [x[bisect_right(x, fence)] if all_ else x[-1] for x in places if x[-1] > fence]
        if inside:
            last = min(inside) if all_ else max(inside)
            while len(self.open) > last:
                self.end()

    def end(self) -> None:
        tag = self.open.pop()
        self.places[tag].pop()
        if self.unseen:
            self.unseen -= 1
            return
        if tag in ("td", "th") and self.tables:
            cell = self.pages.pop().text()
            self.tables[-1][-1].append((cell, *self.spans.pop()))
            return
        if tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "table":
            if text := _aligned(self.tables.pop()):
                self.pages[-1].write(text)
        elif tag == "pre":
            self.pre -= 1
            self.pages[-1].gap = 0
        elif tag == "li":
            self.pages[-1].lead = ""
        if tag in _BLOCKS:
            self.pages[-1].leave(2 if tag in _SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def text(self, text: str) -> None:
        if self.open and self.open[-1] == "head" and _SPACE.sub("", unescape(text)):
            self.end()
        if self.unseen or not text:
            return
        page, text = self.pages[-1], unescape(text) if "&" in text else text
        if self.pre:
            self.preformatted(page, text)
            return
        bare = _SPACE.sub(" ", text)
        if bare[0] == " ":
            page.blank, bare = True, bare[1:]
        if bare:
            page.write(bare.rstrip(" "), "  " * (len(self.lists) - 1))
            page.blank = bare[-1] == " "

    def preformatted(self, page: _Page, text: str) -> None:
        """Text with its own spaces and line feeds, less the empty lines at either end of the block."""
        bare = text.lstrip("\n")
        if self.begun:
            page.gap += len(text) - len(bare)
        if bare:
            shown = bare.rstrip("\n")
            page.write(shown)
            page.gap, self.begun = len(bare) - len(shown), True


def visible_text(html: str | None) -> str:
    """The page's visible text; empty for a page that is missing or shows none.

    Any text is a page: broken markup is read as browsers do, as far as the rules above go.
    """
    html = (html or "").replace("\r\n", "\n").replace("\r", "\n")
    page, at = _Renderer(), 0
    while found := _TOKEN.search(html, at):
        page.text(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if not found[1]:
            page.start(tag, found[3])
            if tag in _RAW and page.open[-1:] == [tag]:
                last = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
                until = last.start() if last else len(html)
                page.text(html[at:until])
                at = until
        else:
            page.close({tag}, frozenset() if tag == "table" else {"table"} if tag in _CELLS else _FENCES, all_=False)
    page.text(html[at:])
    while page.open:
        page.end()
    return page.pages[0].text()


def page_text(html: Column) -> Column:
    """`visible_text` of every page."""

    @F.arrow_udf("string")
    def rendered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array((visible_text(x.as_py()) for x in pages), pa.string())

    return rendered(html)
