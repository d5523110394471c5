"""Parse possibly malformed HTML into a minimal DOM tree for text extraction."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in a page.
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)

# Elements with optional end tags: start tag -> (open tags it closes, ancestors limiting the scope).
_IMPLICIT_CLOSE_RULES = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass
class Node:
    """An HTML element. Nodes are indexed in document order, with the body at index 0.

    ``article`` is the index of the closest ``<article>``, including the node itself, or 0 if none.
    ``is_furniture`` is true if the markup identifies the element as boilerplate.
    """

    number: int
    tag: str
    parent: int = 0
    article: int = 0
    in_link: bool = False
    is_furniture: bool = False
    may_wrap_page: bool = False
    has_title: bool = False
    own_chars: int = 0


Block = list[tuple[int, str]]


def parse(html: str) -> tuple[list[Node], list[Block]]:
    """Parse HTML into nodes and text blocks, each block a list of (node index, text) fragments."""
    tree = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    tree.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
            if tag in BLOCK_TAGS and tree.blocks[-1]:
                tree.blocks.append([])
            if slash:
                tree.close(tag)
            else:
                tree.open(tag, attributes)
        if text:
            tree.add_text(text)
    _unmark_content_wrappers(tree.nodes)
    return tree.nodes, tree.blocks


class _TreeBuilder:
    """Incremental DOM builder. Tracks open element depths by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self.nodes = [Node(0, "body")]
        self.blocks: list[Block] = [[]]
        self.stack = self.nodes[:]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        self.stack[-1].own_chars += len(text.strip())
        self.blocks[-1].append((self.stack[-1].number, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, scope_depth = (
                self._deepest(tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > scope_depth:
                self.close(self.stack[sibling_depth].tag)

        parent, node_idx = self.stack[-1], len(self.nodes)
        article_idx = node_idx if tag == "article" else parent.article
        node = Node(
            node_idx, tag, parent.number, article_idx, parent.in_link or tag == "a"
        )
        is_hidden, has_keyword = (
            _classify_attributes(attributes) if attributes else (False, False)
        )
        # On headings and inside code blocks, classes and ids describe the content, not the layout.
        has_keyword = (
            has_keyword and tag not in _HEADING_TAGS and not self.depths["pre"]
        )
        is_banner = tag == "header" and not self._deepest(
            ["article", "main", "section"]
        )
        is_definite_boilerplate = is_hidden or is_banner or tag in _BOILERPLATE_TAGS
        node.may_wrap_page = (
            has_keyword or tag == "form"
        ) and not is_definite_boilerplate
        node.is_furniture = is_definite_boilerplate or node.may_wrap_page
        self.nodes.append(node)

        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or attributes[-1:] != "/"
        ):
            self.depths[tag].append(len(self.stack))
            self.stack.append(node)

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. Inline end tags don't close a block."""
        if self.depths[tag] and (
            tag in BLOCK_TAGS or self.stack[-1].tag not in BLOCK_TAGS
        ):
            for _ in range(len(self.stack) - self.depths[tag][-1]):
                self.depths[self.stack.pop().tag].pop()

    def _deepest(self, tags: list[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )


def _classify_attributes(attributes: str) -> tuple[bool, bool]:
    """Return whether the attributes hide the element and whether they use a boilerplate keyword."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = _NAME_WORD.findall(_MODIFIER.sub("", names))
    return is_hidden, not _BOILERPLATE_NAMES.isdisjoint(map(str.lower, words))


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on wrappers that contain the title and most of the text.

    Examples are a page-wide form or a container with a layout class like ``sidebar-left``.
    """
    chars = [node.own_chars for node in nodes]
    for node in reversed(nodes[1:]):
        node.has_title |= node.tag in ("h1", "main")
        nodes[node.parent].has_title |= node.has_title
        chars[node.parent] += chars[node.number]
    for node in nodes:
        if node.may_wrap_page and node.has_title:
            node.is_furniture = (
                node.tag != "article" and 2 * chars[node.number] <= chars[0]
            )
