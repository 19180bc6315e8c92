"""Parse HTML into a tree of block-level elements and their text. Inline markup is flattened."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level HTML tags, split into prose and layout tags.
PROSE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary ul".split()
)
_LAYOUT_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
# Void elements have no content; ignored elements have no readable text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that a start tag closes when their end tags are omitted. Every block tag closes <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that mark an inline element as an ad.
_INLINE_ADVERT = re.compile(
    r"(?<!\S)(ads?|adsby\w+|advert\w*|sponsored)\b", re.IGNORECASE
)
# HTMLParser raises on overlong character references, and also on unknown marked sections.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# As in browsers, elements nested deeper than this merge into their ancestor. Their text is kept.
_MAX_DEPTH = 128


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` is its first class or id; ``names`` joins class, id and role.

    ``role`` is the element's role attribute, falling back to its tag.
    """

    tag: str
    parent: "Element | None" = None
    label: str = ""
    names: str = ""
    role: str = ""
    children: list["Element"] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.label

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Text between two block boundaries, with its enclosing element and link text length."""

    text: str
    element: Element
    linked: int


class Tree(NamedTuple):
    """A parsed page: its elements (root first) and blocks in document order, and its title."""

    elements: list[Element]
    blocks: list[Block]
    title: str

    def is_title(self, block: Block) -> bool:
        """Return whether the block matches most of the title, which often adds the site name."""
        return 2 * len(block.text) > len(self.title) and block.text in self.title


def parse(html: str) -> Tree:
    """Parse a complete HTML page into a ``Tree``.

    Character references are decoded and whitespace within a block is collapsed. A single ``<br>``
    counts as whitespace, and two in a row end a block. Malformed HTML is repaired, never rejected.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html).replace("<![", "<!"))
    builder.close()
    builder.end_block()
    return Tree(
        builder.elements, builder.blocks, " ".join("".join(builder.title).split())
    )


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unread: bool = False
    is_link: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body")]
        self.blocks = []
        self.title = []
        self._open = [_OpenElement("", self.elements[0])]
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        parent = self._open[-1]
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not parent.is_unread:
                self._break_line(ends_block=tag == "hr" or self._after_break)
        elif tag in _IGNORED_TAGS or parent.is_unread:
            self._push(parent._replace(tag=tag, is_unread=True))
        elif tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._open_block(tag, attributes, is_hidden)
        elif tag not in ("html", "body"):
            is_ignored = is_hidden or bool(
                _INLINE_ADVERT.search(attributes.get("class", ""))
            )
            if tag == "a" or is_ignored:
                self._push(
                    _OpenElement(tag, parent.element, is_ignored, "href" in attributes)
                )

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if self._open[depth - 1].element is not self._open[-1].element:
                    self.end_block()
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._open[-1].is_link
            self._after_break &= data.isspace()
        elif len(self._open) == 2 and self._open[-1].tag == "title":
            self.title.append(data)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._open[-1].element, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _break_line(self, ends_block: bool) -> None:
        if ends_block:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _open_block(
        self, tag: str, attributes: dict[str, str], is_hidden: bool
    ) -> None:
        self.end_block()
        while self._open[-1].element.tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
            self._open.pop()
        parent = self._open[-1]
        # Strip instance numbers from classes and ids so that repeated elements share a label.
        first_class = re.sub(
            r"[-_]\d+", "", "".join(attributes.get("class", "").split()[:1])
        )
        label = first_class or re.sub(r"\d+", "", attributes.get("id", ""))
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        element = Element(
            tag, parent.element, label, names, attributes.get("role") or tag
        )
        if self._push(_OpenElement(tag, element, is_hidden, parent.is_link)):
            parent.element.children.append(element)
            self.elements.append(element)

    def _push(self, open_element: _OpenElement) -> bool:
        starts_ignored_subtree = open_element.is_unread and not self._open[-1].is_unread
        if can_push := len(self._open) < _MAX_DEPTH or starts_ignored_subtree:
            self._open.append(open_element)
        return can_push
