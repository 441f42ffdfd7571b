"""The main text of web pages, found by how text is spread over their lines.

Markup is stripped so that each block of text becomes a line and each border of
a container an empty one.  Menus, forms, adverts and the like, known by their
elements and names, leave only an empty line.  The lengths of three lines in a row
are then summed.  The text begins where this sum surges and ends where it dives
to nothing, which takes three empty lines; what lies between is kept whole, short
lines included.

Where a page marks its article, only text inside counts.  Elsewhere link texts
count nothing, so lists of links don't surge.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines whose lengths are summed, and the characters at which their sum counts as a surge.
WINDOW = 3
SURGE = 80

#: Elements whose content is no text at all.
_RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:{_RAW})\b[^>]*+>.*?(?:</(?:{_RAW})\s*+>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)

#: Elements that end a line, and those that also leave an empty one.
_LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote figcaption caption hr address summary".split())
_CONTAINERS = frozenset("html head body div section main article header footer nav aside ul ol dl table thead tbody "
                        "tfoot form fieldset figure details center".split())
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NO_TEXT = frozenset("nav aside footer form button dialog menu".split())
#: Words in an element's class, id or role that mark what surrounds an article.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget".split())


class _Page:
    """Collects a page's lines as (text, characters outside links, inside an article)."""

    def __init__(self):
        self.lines: list[tuple[str, int, bool]] = []
        self._text: list[str] = []
        self._plain = 0
        self.links = 0
        self.articles = 0

    def add(self, text: str) -> None:
        self._text.append(text)
        if not self.links:
            self._plain += len(text.strip())

    def end_line(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            self.lines.append((text, self._plain, self.articles > 0))
        self._text, self._plain = [], 0

    def gap(self) -> None:
        self.end_line()
        self.lines.append(("", 0, False))


def _is_around(name: str, rest: str, inside: bool) -> bool:
    if name in _NO_TEXT or name == "header" and not inside:
        return True
    if not rest or name in ("html", "body", "main"):
        return False
    found = " ".join(x for match in _NAMES.findall(rest) for x in match if x).lower()
    return bool(found) and not _AROUND.isdisjoint(re.split(r"[\s_-]+", found))


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The lines of a page; an element that belongs to an article's surroundings is an empty one."""
    out = _Page()
    skipped, depth, at = "", 0, 0
    for token in _TOKEN.finditer(page):
        if not skipped and token.start() > at:
            out.add(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closing = bool(token["close"])
        if skipped in ("p", "li") and (name in _LINES or name in _CONTAINERS):
            # These may lack an end tag; the next block or their parent's end is theirs too.
            own = closing and name == skipped
            skipped = ""
            if own:
                continue
        elif skipped:
            if name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if not closing and name not in _VOID and _is_around(name, token["rest"], out.articles > 0):
            out.gap()
            skipped, depth = name, 1
        elif name in ("article", "main"):
            out.gap()
            out.articles = max(0, out.articles + (-1 if closing else 1))
        elif name in _CONTAINERS:
            out.gap()
        elif name in _LINES:
            out.end_line()
        elif name == "br":
            out.add(" ")
        elif name == "a":
            out.links = 0 if closing else 1
    if not skipped:
        out.add(page[at:])
    out.end_line()
    return out.lines


def main_text(page: str | None) -> str:
    """The article of one page, a line for each of its blocks; empty if there is none."""
    lines = page_lines(page or "")
    marked = any(inside for _, _, inside in lines)
    sizes = [len(text) if inside else 0 if marked else plain for text, plain, inside in lines]
    least = 1 if marked else SURGE
    stretches, first, most = [], None, 0
    for i in range(len(lines) + 1):
        # Text goes on while any of the next lines has some.
        total = sum(sizes[i:i + WINDOW])
        if total and first is None:
            first, most = i, 0
        most = max(most, total)
        if not total and first is not None:
            stretches.append((most, first, i))
            first = None
    highest = max((most for most, _, _ in stretches), default=0)
    return "\n".join(text for most, first, end in stretches if most >= min(least, highest)
                     for text, _, inside in lines[first:end] if text and inside >= marked)


def extracted_text(page: Column) -> Column:
    """The main text of an HTML page.

    Character references are decoded, white space inside a block is one blank,
    and blocks are parted by one line feed.  A missing or empty page, and one
    without text, gives an empty text.  Every page stands for itself.
    """
    return F.pandas_udf(lambda pages: pages.map(main_text), "string")(page)
