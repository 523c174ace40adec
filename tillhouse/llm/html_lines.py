"""Parse HTML into lines (the text between two block boundaries) using Python's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

FEED_CHARS = 1 << 20

# Tags grouped by their effect on text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
CONTAINER_TAGS = frozenset("article body center div main td".split())
OTHER_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr html li"
    " ol p pre section summary table th tr ul".split()
)
BLOCK_TAGS = HEADING_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | OTHER_BLOCK_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())
# Keywords in a class, id or role that indicate boilerplate.
ADVERT_WORDS = frozenset("ad ads advert anzeige publicidad publicite werbung".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb comentario comment complementary consent contentinfo cookie dialog"
    " footer gdpr header kommentar masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe"
    " widget".split()
)
# Keywords that indicate the article, whose header is kept because it contains the title.
ARTICLE_WORDS = frozenset("article entry post story".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# These also match as substrings, as in "commentlist" or "mainmenu".
_BOILERPLATE_STEM = re.compile(
    r"advert|breadcrumb|comentario|comment(?!ar)|cookie|footer|kommentar|menu|navbar|sidebar"
)
# Classes that describe layout state or topic rather than the element's purpose.
_STATE_OR_TOPIC = re.compile(r"(?<!\S)(?:\S*\b(?:has|no|with)|category|tag)-\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of lines it contains."""

    tag: str
    parent: Element | None
    start: int
    end: int = 0
    classes: str | None = None
    is_unseen: bool = False
    is_furniture: bool = False


@dataclass
class Line:
    """A line's text, link character count, tag count since the previous line, and element."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's ordered lines and non-empty block elements, tolerating malformed HTML."""
    parser = _LineParser()
    # Overlong numeric references can exceed Python's int conversion limit and are invalid anyway.
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    for start in range(0, len(html), FEED_CHARS):
        parser.feed(html[start : start + FEED_CHARS])
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self.current = Element("", None, 0)
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close("p")
        if tag == self.current.tag and tag in CLOSED_BY_SIBLING:
            self._close(tag)
        self.tags += 1
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        element = Element(
            tag, self.current, len(self.lines), classes=attributes.get("class")
        )
        words = _extract_attribute_words(attributes)
        element.is_unseen = (
            self.current.is_unseen or tag in IGNORED_TAGS or _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            boilerplate_markers = (words & BOILERPLATE_WORDS) | (
                {tag} & BOILERPLATE_TAGS
            )
            if (
                self.open_tags["article"]
                or self.open_tags["main"]
                or words & ARTICLE_WORDS
            ):
                boilerplate_markers -= {"header"}
            element.is_furniture = bool(boilerplate_markers)
        elif words & ADVERT_WORDS:
            element.is_unseen = True
        self.current = element
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self.tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.pieces.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat marked sections as comments, as browsers do. The base class rejects unknown ones.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self.current:
            self._pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(
                Line(text, min(self.link_chars, len(text)), self.tags, self.current)
            )
            self.tags = 0
        self.pieces, self.link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and any unclosed descendants."""
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_depth >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self.current
        if element.tag in BLOCK_TAGS:
            self._end_line()
            if len(self.lines) > element.start:
                self.blocks.append(element)
        element.end = len(self.lines)
        self.open_tags[element.tag] -= 1
        self.current = element.parent


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


def _extract_attribute_words(attributes: dict) -> frozenset[str]:
    return _tokenize_names(
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )


@lru_cache(1_024)
def _tokenize_names(names: str) -> frozenset[str]:
    names = _STATE_OR_TOPIC.sub("", names)
    return frozenset(
        [
            *map(str.lower, _WORD.findall(names)),
            *_BOILERPLATE_STEM.findall(names.lower()),
        ]
    )
