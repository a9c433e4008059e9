"""Parse HTML into blocks of visible text, each attached to a node in the tree of block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text extraction. All others, including custom tags, are inline.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = frozenset(HEADING_TAGS).union(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Inline wrappers that can own a block when their nearest block ancestor is a container.
WRAPPER_TAGS = frozenset(["ins", "span"])
CONTAINER_TAGS = frozenset("article body div main section".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noembed noframes noscript "
    "object select svg template video".split()
)
# Also treated as invisible. Their content is not parsed as markup until the end tag.
RAW_TEXT_TAGS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
TRANSPARENT_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, tag or declaration, even if truncated by the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Attributes that classify an element, identify a specific element, or mark an ad slot.
CLASSIFYING_ATTRIBUTES = ("class", "role", "itemprop")
NAMING_ATTRIBUTES = ("id", "aria-label", "data-component", "data-testid")
ADVERT_ATTRIBUTES = frozenset(["data-ad", "data-ad-slot", "data-ad-unit"])
# Common CSS classes for screen-reader-only text.
HIDDEN_CLASSES = frozenset(["screen-reader-text", "sr-only", "visually-hidden"])
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Text fragments are links (L), separators (S) or other text (T). A link bar has only L and S.
SEPARATORS = frozenset("|/>›»·•")
LINK_BAR_PATTERN = re.compile("L+(?:S+L+)+")
# Python rejects integers with thousands of digits; eight digits already exceed every code point.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block, wrapper or custom element containing the page's blocks in ``[start, stop)``."""

    parent: Element | None = field(repr=False)
    tag: str
    classes: tuple[str, ...] = ()
    anchors: tuple[str, ...] = ()
    start: int = 0
    stop: int = 0

    def cover(self, start: int, stop: int) -> None:
        """Extend the element's block range to include ``[start, stop)``."""
        self.start, self.stop = min(self.start, start) if self.stop else start, max(
            self.stop, stop
        )


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with its link character count.

    ``is_bar`` marks a single-line navigation bar, such as "Previous | Next".
    """

    element: Element
    text: str
    n_linked: int
    is_bar: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements containing text (parents first) and the blocks. Accepts invalid HTML."""
    state, pos = _ParserState(), 0
    while markup := MARKUP_PATTERN.search(html, pos):
        state.add_text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["slash"]:
            state.close(tag)
        elif tag in ("br", "hr"):
            state.add_break(ends_block=tag == "hr")
        elif tag and tag not in VOID_TAGS and tag not in TRANSPARENT_TAGS:
            attrs = ATTRIBUTE_PATTERN.findall(markup["rest"])
            # A trailing slash on an unquoted attribute value is part of that value.
            is_self_closing = markup["rest"].endswith("/") and not (
                attrs and attrs[-1][1].endswith("/")
            )
            if tag in RAW_TEXT_TAGS:
                pos = _find_raw_text_end(html, pos, tag, is_self_closing)
                continue
            state.open(tag, {name.lower(): value.strip("\"'") for name, value in attrs})
            if is_self_closing and tag != "a":
                state.close(tag)
    state.add_text(html[pos:])
    state.end_block()
    for element in reversed(state.elements[1:]):
        if element.stop:
            element.parent.cover(element.start, element.stop)
    return [element for element in state.elements if element.stop], state.blocks


def _find_raw_text_end(html: str, pos: int, tag: str, is_self_closing: bool) -> int:
    """Return the end offset of raw text. In XHTML the tag may be self-closing, with no end tag."""
    for match in RAW_TEXT_TAGS[tag].finditer(html, pos):
        if match[1]:
            return match.start()
        if is_self_closing:
            break
    return pos if is_self_closing else len(html)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "true" in attributes.get("aria-hidden", "")
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        or not HIDDEN_CLASSES.isdisjoint(attributes.get("class", "").split())
    )


def _create_element(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    """Create an element, treating a custom element's tag name as one of its classes."""
    classes, anchors = [tag] * ("-" in tag), []
    for name, value in sorted(attributes.items()):
        if name in CLASSIFYING_ATTRIBUTES:
            classes += value.split()
        elif name in ADVERT_ATTRIBUTES:
            classes.append(name)
        elif name in NAMING_ATTRIBUTES and value:
            anchors.append(value)
    return Element(parent, tag, tuple(classes), tuple(anchors))


def _is_form_label(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "label" and "for" in attributes


class _OpenTag(NamedTuple):
    """An open tag with its innermost ``block`` and innermost element of any kind (``holder``)."""

    tag: str
    block: Element
    holder: Element
    is_hidden: bool
    is_link: bool


class _ParserState:
    """The stack of open tags, and the elements and blocks parsed so far."""

    def __init__(self) -> None:
        root = Element(None, "body")
        self.elements = [root]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("body", root, root, False, False)]
        self._n_open: Counter[str] = Counter()
        self._n_unseen = 0
        self._parts: list[str] = []
        self._kinds: list[str] = []
        self._owner: Element | None = None
        self._n_linked = 0
        self._after_break = False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, first closing any elements that it implicitly ends."""
        is_block = tag in BLOCK_TAGS and not self._n_unseen
        is_custom = "-" in tag
        if is_block:
            self.end_block()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        _, block, holder, is_hidden, is_link = self._open[-1]
        if (
            is_block
            or is_custom
            or (tag in WRAPPER_TAGS and block.tag in CONTAINER_TAGS and attributes)
        ):
            holder = _create_element(holder, tag, attributes)
            self.elements.append(holder)
        is_hidden = is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        # Form labels are clickable, so treat them as links.
        is_link = (
            is_link
            or (tag == "a" and "href" in attributes)
            or _is_form_label(tag, attributes)
        )
        self._open.append(
            _OpenTag(tag, holder if is_block else block, holder, is_hidden, is_link)
        )
        self._n_open[tag] += 1
        self._n_unseen += tag in INVISIBLE_TAGS

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        block = self._open[-1].block
        if tag in HEADING_TAGS and block.tag in HEADING_TAGS:
            tag = block.tag
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            if self._open[-1].block is not self._open[-2].block:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._n_unseen -= closed_tag in INVISIBLE_TAGS

    def add_text(self, raw_text: str) -> None:
        """Append raw page text. An inline element owns a block only if it contains all its text."""
        current = self._open[-1]
        if raw_text and not current.is_hidden:
            text = (
                unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            if text and not text.isspace():
                self._owner = (
                    current.holder
                    if self._owner in (None, current.holder)
                    else current.block
                )
                self._n_linked += len(" ".join(text.split())) if current.is_link else 0
                kind = (
                    "L"
                    if current.is_link
                    else "S" if text.strip() in SEPARATORS else "T"
                )
                self._kinds.append(kind)
                self._after_break = False

    def add_break(self, ends_block: bool) -> None:
        """Treat a single line break as whitespace; a second consecutive one ends the block."""
        if ends_block or self._after_break:
            self.end_block()
        else:
            self._parts.append(" ")
            self._after_break = True

    def end_block(self) -> None:
        """Emit the current block if it has any text, and reset the buffer."""
        if self._owner:
            self._owner.cover(len(self.blocks), len(self.blocks) + 1)
            text = " ".join("".join(self._parts).split())
            is_bar = LINK_BAR_PATTERN.fullmatch("".join(self._kinds)) is not None
            self.blocks.append(Block(self._owner, text, self._n_linked, is_bar))
        self._parts, self._kinds = [], []
        self._owner, self._n_linked, self._after_break = None, 0, False
