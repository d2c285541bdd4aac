"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
PARAGRAPHS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
    "summary",
    "address",
}

_BLOCK_TAGS = PARAGRAPHS | frozenset(
    "html body main article section div center blockquote figure details hgroup ul ol dl hr table thead tbody"
    " tfoot tr td th header footer nav aside form fieldset menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select textarea label".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: Element | None = None
    block: Element | None = None
    is_hidden: bool = False
    is_link: bool = False


@dataclass(slots=True)
class TextBlock:
    """Visible text between two block boundaries. ``linked`` is the number of characters inside links."""

    owner: Element
    text: str
    linked: int


def parse(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (root first, parents before children) and the text blocks in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.current.block = self.current
        self.elements, self.blocks = [self.current], []
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if (
            tag in _BLOCK_TAGS
            and self.current.is_hidden == self.current.block.is_hidden
        ):
            self.end_block()
            while (
                (open_tag := self.current.block.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            if self._open[tag]:
                self._close(tag)
        elif self._open[tag, self.current.block]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.is_hidden:
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if self.current.is_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat a marked section as a comment regardless of its keyword, as HTML does."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(TextBlock(self.current.block, text, self._linked))
        self._parts, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        is_hidden = is_hidden or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.current = Element(
            tag,
            attributes,
            parent,
            parent.block,
            parent.is_hidden or is_hidden,
            is_link,
        )
        if tag in _BLOCK_TAGS:
            self.current.block = self.current
        self.elements.append(self.current)
        self._count(1)

    def _close(self, tag: str) -> None:
        """Close open elements up to and including the innermost one with this tag."""
        while True:
            closed = self.current
            if closed.block is closed and not closed.is_hidden:
                self.end_block()
            self._count(-1)
            self.current = closed.parent
            if closed.tag == tag:
                return

    def _count(self, delta: int) -> None:
        self._open[self.current.tag] += delta
        self._open[self.current.tag, self.current.block] += delta
