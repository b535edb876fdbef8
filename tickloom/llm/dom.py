"""Parse HTML into a tree of block-level elements, flattening inline markup into text blocks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre ul ol dl table figure".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main menu nav section summary td th tr".split()
)
LINE_BREAK_TAGS = frozenset("br hr".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Consecutive siblings with these tags are merged into one node, so pages align regardless of how many they have.
REPEATING_TAGS = frozenset("p li".split())

# Deeper elements are merged into their ancestor at this depth, as in browsers. Their text is preserved.
MAX_DEPTH = 120

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]+|[0-9]{4,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class TextBlock(NamedTuple):
    """A block of text with its position in the page (``order``) and its non-link character count (``unlinked``)."""

    order: int
    text: str
    unlinked: int


@dataclass(eq=False, slots=True)
class Node:
    """A DOM element, with its direct text content in ``blocks``.

    ``kind`` is its first class or its id, with serial numbers stripped. ``names`` holds its class, id and role tokens.
    """

    tag: str
    kind: str = ""
    names: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str]:
        """The key for matching nodes. Ignores ``kind`` for ``article`` and ``main``, whose classes often name topics."""
        return self.tag, "" if self.tag in ("article", "main") else self.kind

    def all_blocks(self) -> Iterator[TextBlock]:
        return (block for node in self.walk() for block in node.blocks)

    def weight(self) -> int:
        """Return the number of non-link characters in this subtree."""
        return sum(block.unlinked for block in self.all_blocks())

    def holds(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self.walk())

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse_page(html: str | None) -> Node:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments, and on oversized numeric references.
    builder.feed(
        _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html or "").replace("<![", "<!-[")
    )
    builder.close()
    builder.close_down_to(1)
    return builder.open[0]


def _create_element(tag: str, attributes: list[tuple[str, str | None]]) -> Node:
    if not attributes:
        return Node(tag)
    attrs = dict(attributes)
    identifiers = " ".join(
        attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ).strip()
    tokens = _NAME_WORD_PATTERN.findall(_IGNORED_CLASS_PATTERN.sub("", identifiers))
    style = attrs.get("style") or ""
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(style)
    )
    kind = _SERIAL_NUMBER_PATTERN.sub("", identifiers.partition(" ")[0])
    return Node(
        tag, kind, (*map(str.lower, tokens), *(["[hidden]"] if is_hidden else []))
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Node("body")]
        self.unseen: list[str] = []
        self.too_deep = 0
        self.parts: list[str] = []
        self.in_link = False
        self.linked = 0
        self.block_count = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self.unseen or tag in NON_CONTENT_TAGS:
            self.unseen.append(tag)
        elif tag in BLOCK_TAGS:
            self._open(_create_element(tag, attributes))
        elif tag in LINE_BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unseen[-MAX_DEPTH:] or tag in self.unseen[:1]:
            while self.unseen.pop() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS and self.too_deep:
            self._end_block()
            self.too_deep -= 1
        elif tag in BLOCK_TAGS:
            matching_depths = (
                depth
                for depth in range(len(self.open) - 1, 0, -1)
                if self.open[depth].tag == tag
            )
            self.close_down_to(next(matching_depths, len(self.open)))
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self.open) > depth:
            self.unseen.clear()
            node = self.open.pop()
            siblings = self.open[-1].children
            previous = siblings[-1] if siblings and node.tag in REPEATING_TAGS else None
            if previous and (previous.tag, previous.kind, previous.names) == (
                node.tag,
                node.kind,
                node.names,
            ):
                previous.blocks += node.blocks
                previous.children += node.children
            elif node.blocks or node.children:
                siblings.append(node)

    def _open(self, node: Node) -> None:
        depth = len(self.open)
        while self.open[depth - 1].tag == "p" or self.open[
            depth - 1
        ].tag in IMPLIED_END_TAGS.get(node.tag, ()):
            depth -= 1
        self.close_down_to(depth)
        if depth < MAX_DEPTH:
            self.open.append(node)
        else:
            self.too_deep += 1

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.open[-1].blocks.append(
                TextBlock(self.block_count, text, max(len(text) - self.linked, 0))
            )
            self.block_count += 1
        self.parts, self.linked = [], 0
