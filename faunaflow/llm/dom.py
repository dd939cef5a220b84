"""Parse HTML into a tree of blocks. Inline markup is flattened, and each text run is a leaf."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_UNWRAPPED_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Limit nesting depth, as browsers do. Deeper text is attached to the deepest open element.
_MAX_DEPTH = 120
# Matches numeric character references long enough to risk Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{1000,};?")


@dataclass(eq=False)
class Node:
    """A block node with `children`, or a leaf node with `text`.

    `linked` is the number of text characters inside links. `hints` holds the tokens from the
    element's class, id and role attributes.
    """

    tag: str
    hints: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def __post_init__(self):
        self.label = f"{self.tag}.{self.hints[0]}" if self.hints else self.tag

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html))
    builder.close()
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    silent: bool
    link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_OpenElement("", Node("body"), False, False)]
        self._run, self._linked = [], 0

    def finish(self) -> Node:
        self._close_from(1)
        self._end_run()
        return self._open[0].block

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._run.append(" ")
        elif (
            tag in _BLOCK_TAGS or tag == "hr"
        ) and not self._is_inside_silent_inline():
            self._end_run()
            self._close_implied(tag)
        if tag in _VOID_TAGS or tag in _UNWRAPPED_TAGS:
            return
        if len(self._open) >= _MAX_DEPTH + (tag in _SKIPPED_TAGS):
            return
        _, block, skip_text, in_link = self._open[-1]
        attr_values = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            hint_text = " ".join(
                attr_values.get(name, "") for name in ("class", "id", "role")
            )
            hints = (
                tuple(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)))
                if attrs
                else ()
            )
            block.children.append(Node(tag, hints))
            block = block.children[-1]
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        skip_text = skip_text or is_hidden or tag in _SKIPPED_TAGS
        self._open.append(
            _OpenElement(tag, block, skip_text, in_link or "href" in attr_values)
        )

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._close_from(depth)
                return
            if (
                self._open[depth].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _SKIPPED_TAGS
            ):
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._run.append(data)
            self._linked += len(data.strip()) if self._open[-1].link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def _is_inside_silent_inline(self) -> bool:
        outermost = next((element for element in self._open if element.silent), None)
        return outermost is not None and outermost.tag not in _BLOCK_TAGS

    def _close_implied(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if (
                open_tag == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(depth)
            elif open_tag in _BLOCK_TAGS:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].silent:
                self._end_run(closing=True)
            self._open.pop()

    def _end_run(self, closing: bool = False) -> None:
        """Flush buffered text to a leaf. A closing block with no children becomes that leaf."""
        if text := " ".join("".join(self._run).split()):
            leaf = block = self._open[-1].block
            if block.children or not closing:
                block.children.append(leaf := Node("#text"))
            leaf.text, leaf.linked = text, min(self._linked, len(text))
        self._run, self._linked = [], 0
