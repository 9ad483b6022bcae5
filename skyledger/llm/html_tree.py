"""A lenient HTML tree builder that infers omitted tags.

It follows the usual rules for implied start and end tags, but does not reopen misnested formatting elements, which
do not affect plain text. Parsing time is linear in the input size, even for deeply nested or malformed HTML.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element names, grouped as in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELL_TAGS = frozenset({"td", "th"})
_ROW_GROUP_TAGS = frozenset({"tbody", "thead", "tfoot"})
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = frozenset({"textarea", "title"})
_HEAD_CONTENT_TAGS = frozenset(
    "base link meta noframes noscript script style template title".split()
)
_FOREIGN_TAGS = frozenset({"math", "svg"})
_DEFAULT_SCOPE = frozenset("button caption object table td template th".split())
_TABLE_SCOPE = frozenset({"table", "template"})
_LIST_SCOPE = _DEFAULT_SCOPE | {"dir", "menu", "ol", "ul"}

# Maps a start tag to (tags, scope). It closes the nearest open element in tags, unless a scope element is open inside.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _LIST_SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}

# Every alternative can also terminate at the end of input, so an unclosed construct is scanned only once.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page into its root ``html`` element, with a ``head`` and ``body`` even if those tags are omitted."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.text(_decode_char_references(html[position : match.start()]))
        position = match.end()
        slash, tag, rest = match.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            is_open = builder.start(
                tag, _parse_attributes(rest), self_closing=rest.endswith("/")
            )
            if is_open and tag in _RAW_TEXT_TAGS:
                raw_text = html[
                    position : _RAW_TEXT_END_PATTERNS[tag]
                    .search(html, position)
                    .start()
                ]
                builder.text(
                    _decode_char_references(raw_text)
                    if tag in _ESCAPABLE_RAW_TEXT_TAGS
                    else raw_text
                )
                position += len(raw_text)
    builder.text(_decode_char_references(html[position:]))
    return builder.root


def _decode_char_references(text: str) -> str:
    """Decode character references, replacing oversized ones first to avoid Python's integer conversion digit limit."""
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Return attribute values keyed by lowercase name, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _decode_char_references("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    def __init__(self) -> None:
        head = Element("head")
        self._body = Element("body")
        self.root = Element("html", children=[head, self._body])
        self._open = [self.root, head]
        # Index each tag's positions in the stack of open elements to avoid linear scans.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text and not text.isspace():
            self._leave_head()
        if text:
            self._open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether it leaves a new element open for content."""
        if tag not in _HEAD_CONTENT_TAGS and tag not in ("html", "head"):
            self._leave_head()
        if tag in ("html", "body"):
            element = self.root if tag == "html" else self._body
            element.attributes = attributes | element.attributes
            return False
        if tag == "head" or tag in _TABLE_PART_TAGS and not self._depth({"table"}):
            return False
        if tag in _TABLE_PART_TAGS:
            self._make_room_in_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_nearest({"p"}, _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if (
            tag in VOID_TAGS
            or self_closing
            and (tag in _FOREIGN_TAGS or self._depth(_FOREIGN_TAGS))
        ):
            self._open[-1].children.append(Element(tag, attributes))
            return False
        self._push(Element(tag, attributes))
        return True

    def end(self, tag: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close_nearest({"p"}, _DEFAULT_SCOPE):
                self._open[-1].children.append(Element("p"))
        elif tag == "template":
            self._close_nearest({tag}, ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close_nearest({tag}, _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            self._close_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _LIST_SCOPE if tag == "li" else _DEFAULT_SCOPE,
            )
        else:
            self._end_inline(tag)

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. If a block is still open inside it, this takes effect when that block closes."""
        depth = self._depth({tag})
        if not depth or depth < self._depth(_DEFAULT_SCOPE):
            return
        if depth > self._depth(BLOCK_TAGS):
            self._close_from(depth)
        else:
            self._open[depth] = Element(tag, children=self._open[depth - 1].children)

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements that cannot contain this table tag, and open any implied row group and row."""
        required_parents = [(_ROW_GROUP_TAGS, "tbody"), ({"tr"}, "tr")][
            : 2 if tag in CELL_TAGS else tag == "tr"
        ]
        depth = self._depth({"table"})
        for tags, implied_tag in required_parents:
            if self._depth(tags) < depth:
                self._close_from(depth + 1)
                self._push(Element(implied_tag))
            depth = self._depth(tags)
        self._close_from(depth + 1)

    def _leave_head(self) -> None:
        if len(self._open) == 2:
            self._open[1] = self._body

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _close_nearest(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._depth(tags)
        if in_scope := depth > 0 and depth >= self._depth(scope):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
