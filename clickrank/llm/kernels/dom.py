"""A lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Block tags, split into paragraph-level elements and containers of other blocks.
PARAGRAPHS = "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd caption figcaption address".split()
CONTAINERS = (
    "body div main article section header footer nav aside menu form fieldset dialog details "
    "summary figure center table thead tbody tfoot tr th td"
).split()
BLOCKS = {tag: code for code, tag in enumerate(PARAGRAPHS + CONTAINERS)}
HEADINGS = range(BLOCKS["h1"], BLOCKS["h6"] + 1)
# Void elements, and elements whose content is excluded from the page text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SKIPPED_TAGS = set(
    "script style title noscript template textarea select iframe svg".split()
)
# Open blocks that each start tag implicitly closes. Any block also closes an open `<p>`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

# Tags that are included in an element's names, and tags that contain source code.
BOILERPLATE_HINT_TAGS = set("nav aside footer form menu dialog button label".split())
CODE_TAGS = ("pre", "code")
# Names such as "has-sidebar" that describe an element's context or topic rather than its purpose.
INDIRECT_NAME = re.compile(r"(?:has|with|without|no|tag|category)[-_A-Z]")
# Maximum number of names inherited from enclosing inline elements or wrappers.
INHERITED_NAMES = 8

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse integers with thousands of digits, and these are not valid code points.
OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{99,};?")


# A (source, value) pair, where the source is "tag", "class", "id" or "role".
Name = tuple[str, str]


class Piece(NamedTuple):
    """A text run fragment, with its original whitespace and its enclosing inline elements' names."""

    text: str
    names: tuple[Name, ...]
    is_code: bool


class Node(NamedTuple):
    """An element, or a text run with its parent element's tag. Parents precede their children.

    `pieces` is only populated for runs that contain named inline elements.
    """

    parent: int
    depth: int
    tag: int
    chars: int = 0
    link_chars: int = 0
    text: str = ""
    names: tuple[Name, ...] = ()
    pieces: tuple[Piece, ...] = ()


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_at: int
    in_link: bool = False
    in_code: bool = False
    hidden: bool = False
    inline_names: tuple[Name, ...] = ()


def parse(page: str | None) -> list[Node]:
    """Parse HTML into preorder nodes under one root, decoding text and collapsing whitespace."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize(page or ""):
        builder.add_text(text)
        if tag in ("br", "hr"):
            builder.end_run()
        elif is_end_tag:
            builder.close(tag)
        elif tag and tag not in VOID:
            builder.open(tag, attributes)
    builder.end_run()
    return _collapse_wrapper_divs(builder.nodes)


def _collapse_wrapper_divs(nodes: list[Node]) -> list[Node]:
    """Replace each `div` whose only child is a container with that child, merging their names."""
    n_children = Counter(node.parent for node in nodes)
    collapsed, new_indices = nodes[:1], [0]
    for node in nodes[1:]:
        parent = collapsed[new_indices[node.parent]]
        is_container = not node.text and node.tag >= len(PARAGRAPHS)
        if (
            is_container
            and parent.tag == BLOCKS["div"]
            and n_children[node.parent] == 1
        ):
            names = node.names + parent.names[-INHERITED_NAMES:]
            collapsed[-1] = parent._replace(tag=node.tag, names=names)
        else:
            collapsed.append(
                Node(new_indices[node.parent], parent.depth + 1, *node[2:])
            )
        new_indices.append(len(collapsed) - 1)
    return collapsed


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag, attributes). Comments and skipped markup have no tag."""
    pos, unclosed = 0, set()
    while match := MARKUP.search(page, pos):
        closing, tag, attributes = match.groups("")
        text = page[pos : match.start()]
        pos = match.end()
        tag = tag.lower()
        if tag in SKIPPED_TAGS and not (
            closing or tag in unclosed or attributes.endswith("/")
        ):
            if end_tag := re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, pos):
                pos = end_tag.start()
            elif tag in ("script", "style"):
                pos = len(page)
            else:
                unclosed.add(tag)
        yield text, bool(closing), "" if tag in SKIPPED_TAGS else tag, attributes
    yield page[pos:], False, "", ""


def _describe(tag: str, attributes: str) -> tuple[tuple[Name, ...], bool]:
    """Return an element's names and whether it is hidden."""
    names = [("tag", tag)] if tag in BOILERPLATE_HINT_TAGS else []
    hidden = False
    # Ignore heading ids, which are usually generated from the heading text.
    name_attrs = (
        ("class", "role") if BLOCKS.get(tag) in HEADINGS else ("class", "role", "id")
    )
    for attr, value in ATTRIBUTE.findall(attributes):
        attr = attr.lower()
        if attr in name_attrs and tag not in ("html", "body"):
            tokens = value.strip("\"'").split()
            names += [(attr, name) for name in tokens if not INDIRECT_NAME.match(name)]
        is_display_none = attr == "style" and "display:none" in value.replace(" ", "")
        hidden |= attr == "hidden" or is_display_none
    return tuple(names), hidden


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, BLOCKS["body"])]
        self.stack = [_OpenElement("", 0, 0)]
        self.opened_at: dict[str, list[int]] = defaultdict(list)
        self.run: list[Piece] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        if text and not parent.hidden and (self.run or not text.isspace()):
            text = (
                html.unescape(OVERLONG_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self.run.append(Piece(text, parent.inline_names, parent.in_code))
            self.link_chars += len(text.strip()) if parent.in_link else 0

    def end_run(self) -> None:
        if self.run and (
            text := " ".join("".join(piece.text for piece in self.run).split())
        ):
            parent_id = self.stack[-1].node
            parent = self.nodes[parent_id]
            sizes = (len(text), min(self.link_chars, len(text)))
            pieces = tuple(self.run) if any(piece.names for piece in self.run) else ()
            self.nodes.append(
                Node(parent_id, parent.depth + 1, parent.tag, *sizes, text, (), pieces)
            )
        self.run, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        names, hidden = _describe(tag, attributes)
        if tag in BLOCKS:
            self.end_run()
            while self.stack[self.stack[-1].block_at].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop_to(self.stack[-1].block_at)
        _, node, block_index, in_link, in_code, in_hidden, inherited = self.stack[-1]
        names += inherited[:INHERITED_NAMES]
        if tag in BLOCKS:
            self.nodes.append(
                Node(node, self.nodes[node].depth + 1, BLOCKS[tag], names=names)
            )
            node = len(self.nodes) - 1
            block_index = len(self.stack)
            names = ()
        in_link = "href" in attributes.lower() if tag == "a" else in_link
        in_code = in_code or tag in CODE_TAGS
        hidden = hidden or in_hidden
        self.opened_at[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(tag, node, block_index, in_link, in_code, hidden, names)
        )

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_run()
        stack_indices = self.opened_at[tag]
        if stack_indices and (
            tag in BLOCKS or stack_indices[-1] >= self.stack[-1].block_at
        ):
            self._pop_to(stack_indices[-1])

    def _pop_to(self, size: int) -> None:
        if size <= self.stack[-1].block_at:
            self.end_run()
        while len(self.stack) > size:
            self.opened_at[self.stack.pop().tag].pop()
