"""Lenient HTML parser that builds a tree of layout elements and their text blocks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Tags grouped by layout role. All other tags are treated as inline markup.
CONTAINER_TAGS = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup main menu nav ol section table td th tr ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements implicitly closed by each start tag. Any block-level tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]+\b|[0-9]{3,}\b")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(eq=False)
class Node:
    """A container or named paragraph element. `key` identifies it across a site's pages."""

    tag: str
    # The class, id and role attributes, with page-specific serial numbers stripped.
    name: str = ""
    parent: "Node | None" = None
    key: int = 0
    # Ordered labels of all child blocks, and the subset of those blocks that are nodes.
    style: list[str] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)
    # Statistics for the node's direct text, excluding text in child nodes.
    n_chars: int = 0
    n_linked: int = 0
    has_title: bool = False

    @property
    def label(self) -> str:
        return f"{self.tag} {self.name}".rstrip()

    @property
    def name_words(self) -> list[str]:
        return [word.lower() for word in _NAME_TOKEN_PATTERN.findall(self.name)]

    def ancestry(self) -> Iterator["Node"]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


@dataclass(frozen=True)
class Page:
    """A parsed page's nodes (parents first) and (node, text) blocks, both in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]


def parse_page(html: str) -> Page:
    parser = _PageParser()
    # Browsers treat marked sections as comments, but Python's parser rejects unknown ones.
    html = html.replace("<![", "<!_")
    # It also rejects character references with thousands of digits. Truncate them to eight
    # significant digits, which already exceeds the Unicode range.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    for node in parser.page.nodes:
        _assign_child_keys(node)
    return parser.page


def _assign_child_keys(parent: Node) -> None:
    """Key each child by parent key, label, and its index and count among same-label siblings."""
    children_by_label: dict[str, list[Node]] = {}
    for child in parent.children:
        children_by_label.setdefault(child.label, []).append(child)
    for label, children in children_by_label.items():
        for index, child in enumerate(children):
            path_segment = f"{label} {index}/{len(children)}".encode()
            child.key = xxhash.xxh3_64_intdigest(path_segment, parent.key) >> 1


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Node("html")
        self.page = Page([root], [])
        # Stack of open tags, each with the node that owns its text (None if the text is hidden).
        self.open: list[tuple[str, Node | None]] = [("", root)]
        self.n_open: dict[str, int] = {}
        self.pieces: list[str] = []
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in BREAK_TAGS:
            if self.open[-1][1]:
                self._end_block()
        elif tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        elif (
            tag in SKIPPED_CONTENT_TAGS
            or attrs
            and tag not in IGNORED_TAGS
            and _is_hidden(dict(attrs))
        ):
            self._push(tag, None)

    def handle_endtag(self, tag):
        if self.n_open.get(tag):
            while self._pop() != tag:
                continue
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data):
        if node := self.open[-1][1]:
            self.pieces.append(data)
            if self.in_link and not self.n_open.get("h1"):
                node.n_linked += len(data.strip())

    def close(self):
        """Finish parsing and close any open elements, since the HTML may be truncated."""
        super().close()
        while len(self.open) > 1:
            self._pop()
        self._end_block()

    def _end_block(self) -> None:
        if self.pieces:
            text, self.pieces = " ".join("".join(self.pieces).split()), []
            if text:
                node = self.open[-1][1]
                node.n_chars += len(text)
                node.has_title |= bool(self.n_open.get("h1"))
                self.page.blocks.append((node, text))

    def _start_block(self, tag: str, attrs: dict) -> None:
        while self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        parent = self.open[-1][1]
        if parent is None or attrs and _is_hidden(attrs):
            self._push(tag, None)
            return
        self._end_block()
        name = _get_normalized_name(attrs) if attrs else ""
        block_node = parent
        if name or tag in CONTAINER_TAGS:
            block_node = Node(tag, name, parent)
            parent.children.append(block_node)
            self.page.nodes.append(block_node)
        parent.style.append(block_node.label if name else tag)
        self._push(tag, block_node)

    def _push(self, tag: str, node: Node | None) -> None:
        self.open.append((tag, node))
        self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def _pop(self) -> str:
        tag, node = self.open[-1]
        if node:
            self._end_block()
            self.in_link = False
        self.open.pop()
        self.n_open[tag] -= 1
        return tag


def _is_hidden(attrs: dict) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )


def _get_normalized_name(attrs: dict) -> str:
    raw_name = " ".join(attrs.get(attr) or "" for attr in ("class", "id", "role"))
    return " ".join(sorted(_SERIAL_NUMBER_PATTERN.sub("", raw_name).split()))
