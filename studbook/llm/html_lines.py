"""Parsing of a page into lines of text with the standard library's streaming HTML parser.

A line is the text between two block boundaries, regardless of how the source is wrapped.
No DOM tree is built: each block element only records the range of lines that it spans.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block elements start a line, void elements have no end tag, and non-content elements never
# contain body text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
# Class or id keywords that identify an advert.
ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle adsense adslot advert advertisement advertising adverts promo promoted
    promotion sponsor sponsored""".split()
)
# Open elements that each start tag implicitly closes. Any other block only closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_OPEN_MARKUP = re.compile("<[A-Za-z/!?]")


@dataclass(eq=False)
class Element:
    """An HTML element that spans the lines from ``start`` to ``end`` (exclusive)."""

    tag: str
    names: str = ""
    """The class and id attributes, which are tokenized into ``words``."""
    words: frozenset[str] = frozenset()
    role: str = ""
    parent: "Element | None" = None
    """The nearest enclosing block."""
    silent: bool = False
    linked: bool = False
    start: int = 0
    end: int = 0

    @property
    def is_block(self) -> bool:
        """Whether the element starts a line. Custom elements (hyphenated tags) count as blocks."""
        return self.tag in BLOCK_TAGS or "-" in self.tag

    @property
    def block(self) -> "Element":
        """This element if it is a block, otherwise the nearest enclosing block."""
        return self if self.is_block else self.parent

    @property
    def lines(self) -> slice:
        """The slice of the page's lines that this element spans."""
        return slice(self.start, self.end)


@dataclass
class Line:
    """A whitespace-normalized line, its link counts and the tag count since the previous line."""

    text: str
    block: Element
    tags: int
    links: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and non-empty blocks, with parents before their children."""
    parser = _LineParser()
    # Truncate long character references, which can exceed Python's int conversion digit limit.
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BOM}")))
    parser.close()
    return parser.lines, [block for block in parser.blocks if block.end > block.start]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Element("html")]
        self.open = self.blocks[:]
        self.open_tags = Counter()
        self.parts = []
        self.tags = 0
        self.links = 0
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag)
        if tag == "a" and self.open_tags["a"]:
            self._end("a")
        if element.is_block and not self.open[-1].silent:
            self._end_line()
        if (
            element.is_block
            and tag != "br"
            and self.open[-1].tag not in NON_CONTENT_TAGS
        ):
            while self.open[-1].block.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self.open[-1].block.tag)
        self.tags += 1
        if tag in VOID_TAGS:
            return

        parent = self.open[-1]
        is_link = tag == "a" and "href" in attributes
        if attributes:
            element.role = (
                attributes.get("role") or attributes.get("itemprop", "")
            ).lower()
            names = _QUALIFIER.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            element.names = names.strip()
            element.words = frozenset(map(str.lower, _NAME_WORD.findall(names)))
        is_inline_ad = not element.is_block and not ADVERT_WORDS.isdisjoint(
            element.words
        )
        element.silent = (
            parent.silent
            or tag in NON_CONTENT_TAGS
            or is_inline_ad
            or _is_hidden(tag, attributes)
        )
        element.linked = parent.linked or is_link
        element.parent, element.start = parent.block, len(self.lines)
        self.links += is_link
        self.open.append(element)
        self.open_tags[tag] += 1
        if element.is_block:
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_tags[tag]:
            self._end(tag)
        elif tag == "p" and not self.open[-1].silent:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.open[-1].linked:
                self.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the base parser fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not _OPEN_MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        for element in self.open:
            element.end = len(self.lines)

    def _end(self, tag: str) -> None:
        """Close the innermost element with this tag and any of its unclosed descendants."""
        while True:
            if self.open[-1].is_block and not self.open[-1].silent:
                self._end_line()
            element = self.open.pop()
            element.end = len(self.lines)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            block = self.open[-1].block
            self.lines.append(Line(text, block, self.tags, self.links, self.link_chars))
            self.tags = 0
        self.parts, self.links, self.link_chars = [], 0, 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat a hidden <html> or <body> as visible, since a script is expected to reveal it.
    return tag not in ("html", "body") and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
