"""Parse a web page into blocks of visible text, each linked to its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup, and elements that render no body text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Matches a comment, tag or declaration. If unterminated, the match extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A node in the element tree, spanning the block indices ``first`` to ``end`` - 1.

    ``names`` joins its class, id, role and itemprop attributes. ``anchor`` holds only the id.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    depth: int = 0
    first: int = 0
    end: int = 0
    anchor: str = ""

    @property
    def make(self) -> tuple:
        """A grouping key shared by siblings generated from the same page template."""
        return self.parent, self.tag, self.names

    def holds(self, block_idx: int) -> bool:
        """Return whether this element contains the block at ``block_idx``."""
        return self.first <= block_idx < self.end

    def distance(self, other: Element) -> int:
        """Return the number of tree edges between this element and ``other``."""
        n_edges, node = 0, self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth > other.depth
                else (node, other.parent)
            )
            n_edges += 1
        return n_edges


@dataclass
class Block:
    """The text between two block boundaries, with its enclosing element and link density (``link_share``)."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A page's text blocks and block-level elements, in document order. The first element is the root."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("html")])


def parse_page(html: str) -> Page:
    """Parse any string as HTML in a single pass, decoding character references and collapsing whitespace."""
    builder, pos = _TreeBuilder(), 0
    html = OVERLONG_CHAR_REF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    while markup := MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        raw_attributes = markup[3]
        if tag == "br":
            builder.add_text(" ")
        elif is_end_tag:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
            end_tag_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, pos
            )
            pos = end_tag_match.start() if end_tag_match else len(html)
        elif tag and tag not in ("html", "head"):
            builder.open(tag, raw_attributes)
    builder.add_text(html[pos:])
    return builder.finish()


@dataclass
class _OpenTag:
    """An open tag, its nearest block-level element, and the link and visibility state inherited by its text."""

    tag: str
    element: Element
    is_link: bool = False
    is_unseen: bool = False


class _TreeBuilder:
    """Builds a page using a stack of open tags, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        self._page = Page()
        self._open = [_OpenTag("", self._page.elements[0])]
        self._n_open: Counter[str] = Counter()
        self._n_inline: list[Counter[str]] = [Counter()]
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            self._texts.append(unescape(raw_text))
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(self._texts[-1].split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        elif tag == "a":
            self.close(tag)
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self._open[-1]
        element = parent.element
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            element = Element(
                tag, element, names, element.depth + 1, len(self._page.blocks)
            )
            element.anchor = attributes.get("id", "")
            self._page.elements.append(element)
            self._n_open[tag] += 1
            self._n_inline.append(Counter())
        else:
            self._n_inline[-1][tag] += 1
        is_link = tag == "a" and "href" in attributes
        self._open.append(
            _OpenTag(
                tag,
                element,
                parent.is_link or is_link,
                parent.is_unseen or _is_hidden(tag, attributes),
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline end tag cannot close its enclosing block."""
        if (self._n_open if tag in BLOCK_TAGS else self._n_inline[-1])[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        for open_tag in self._open:
            open_tag.element.end = len(self._page.blocks)
        return self._page

    def _pop(self) -> str:
        top = self._open[-1]
        if top.tag in BLOCK_TAGS:
            self._end_block()
            top.element.end = len(self._page.blocks)
            self._n_open[top.tag] -= 1
            self._n_inline.pop()
        else:
            self._n_inline[-1][top.tag] -= 1
        return self._open.pop().tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self._page.blocks.append(
                Block(
                    text, self._open[-1].element, min(self._link_chars / len(text), 1)
                )
            )
        self._texts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        tag in HIDDEN_TAGS
        or has_hidden_attr
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
