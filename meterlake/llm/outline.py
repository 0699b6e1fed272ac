"""Parse an HTML page into visible text blocks and the tree of elements that contain them.

Malformed markup is repaired roughly as a browser would, in linear time and without recursion.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements by category: block-level, void (no end tag), and those that render no body text.
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass
class Element:
    """A block-level element spanning the page's text blocks from ``first`` (inclusive) to ``last`` (exclusive).

    ``names`` concatenates its class, id and role. ``digest`` is a hash of the tags and text in its subtree. The hash
    excludes attributes because they vary between pages that share a template.
    """

    tag: str
    names: str
    first: int
    last: int = 0
    digest: int = 0

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.last <= self.last


@dataclass
class Outline:
    """A page's text ``blocks``, link character count per block (``linked``), and non-empty ``elements`` in order."""

    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse HTML into an outline, decoding character references and collapsing whitespace within each block."""
    builder = _OutlineBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.finish()


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text segment and the tag that follows it."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END and not slash:
            position = _RAW_TEXT_END[tag].search(html, position).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[position:], False, "", ""


class _OutlineBuilder:
    def __init__(self) -> None:
        root = Element("html", "", 0)
        self._outline = Outline(elements=[root])
        self._open_tags: list[tuple[str, bool]] = []
        self._times_open = Counter()
        self._open_blocks = [(root, xxh64())]
        self._text: list[str] = []
        self._linked = self._hidden = 0

    def add_text(self, text: str) -> None:
        if not self._hidden:
            text = unescape(
                _LONG_REFERENCE.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
            self._text.append(text)
            if self._times_open["a"]:
                self._linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID or attributes.endswith("/") and tag in _HIDDEN_TAGS:
            self._separate(tag)
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if tag in _BLOCKS:
            while (
                (open_tag := self._open_blocks[-1][0].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.end(open_tag)
            self._end_block()
            names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            element = Element(tag, names, len(self._outline.blocks))
            self._outline.elements.append(element)
            self._open_blocks.append((element, xxh64(tag.encode())))
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
        )
        self._open_tags.append((tag, is_hidden))
        self._times_open[tag] += 1
        self._hidden += is_hidden

    def end(self, tag: str) -> None:
        if not self._times_open[tag]:
            self._separate(tag)
            return
        while self._close_innermost() != tag:
            pass

    def finish(self) -> Outline:
        while self._open_tags:
            self._close_innermost()
        self._close_element()
        self._outline.elements = [
            element
            for element in self._outline.elements
            if element.last > element.first
        ]
        return self._outline

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in ("hr", "p"):
            self._end_block()

    def _close_innermost(self) -> str:
        tag, is_hidden = self._open_tags.pop()
        self._times_open[tag] -= 1
        self._hidden -= is_hidden
        if tag in _BLOCKS:
            self._close_element()
        return tag

    def _close_element(self) -> None:
        self._end_block()
        element, hasher = self._open_blocks.pop()
        element.last, element.digest = (
            len(self._outline.blocks),
            hasher.intdigest() >> 1,
        )
        if self._open_blocks and element.last > element.first:
            self._open_blocks[-1][1].update(hasher.digest())

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self._outline.blocks.append(block)
                self._outline.linked.append(min(self._linked, len(block)))
                self._open_blocks[-1][1].update(block.encode())
            self._text, self._linked = [], 0
