"""CSS style resolution from a page's ``style`` elements and inline attributes.

Tag, ID and class selectors cascade by importance, specificity and source order. Rules that depend on ancestors or
media queries cannot be evaluated, so they are applied conservatively: they may show an element but never hide one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from skyledger.llm.html_tree import Element

_HIDDEN_STYLES = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_SCREEN_MEDIA_QUERIES = ("", "all", "screen", "only screen")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([\w-]++)\s*+(!\s*important)?",
    re.IGNORECASE,
)
_COMPOUND_SELECTOR = re.compile(r"(?:[.#]?[\w-]++)++")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_COMBINATOR = re.compile(r"[\s>+~]+")


class _Declaration(NamedTuple):
    """A CSS declaration. Fields are ordered so that tuple comparison follows cascade precedence."""

    important: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


def _parse_declarations(
    block: str, specificity: tuple[int, ...], rule_idx: int
) -> list[_Declaration]:
    declarations = (
        _Declaration(
            bool(important),
            specificity,
            (rule_idx, position),
            name.lower(),
            value.lower(),
        )
        for position, (name, value, important) in enumerate(_DECLARATION.findall(block))
    )
    return list(
        {declaration.name: declaration for declaration in sorted(declarations)}.values()
    )


def _parse_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each non-print rule's selectors, its declaration block, and whether it applies to every screen."""

    def evaluate_media(applies: bool | None, media: str) -> bool | None:
        media = media.strip().lower().removeprefix("@media").strip()
        return (
            None
            if applies is None or media == "print"
            else applies and media in _SCREEN_MEDIA_QUERIES
        )

    stack = [("", evaluate_media(True, sheet.attributes.get("media", "")))]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub(" ", "".join(sheet.children))):
        if brace == "{":
            prelude = text.rpartition(";")[2]
            stack.append((prelude, evaluate_media(stack[-1][1], prelude)))
        elif len(stack) > 1:
            (selectors, _), (_, applies) = stack.pop(), stack[-1]
            if applies is not None:
                yield selectors, text, applies


def _find_style_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            yield element
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]


class StyleIndex:
    """A page's CSS rules, indexed by their rarest simple selector to limit the rules checked per element."""

    def __init__(self, root: Element):
        styles_by_selector: defaultdict[frozenset[str], dict[str, _Declaration]] = (
            defaultdict(dict)
        )
        for rule_idx, (selectors, block, applies) in enumerate(
            rule for sheet in _find_style_elements(root) for rule in _parse_rules(sheet)
        ):
            declarations = _parse_declarations(block, (), rule_idx)
            for selector in selectors.split(",") if declarations else ():
                *ancestors, subject = _COMBINATOR.split(selector.strip())
                if not _COMPOUND_SELECTOR.fullmatch(subject) or ":" in selector:
                    continue
                parts = [
                    part if part[0] in ".#" else part.lower()
                    for part in _SIMPLE_SELECTOR.findall(subject)
                ]
                specificity = (
                    0,
                    selector.count("#"),
                    selector.count("."),
                    len(_SIMPLE_SELECTOR.findall(selector)),
                )
                cascaded = styles_by_selector[frozenset(parts)]
                for decl in (
                    declaration._replace(specificity=specificity)
                    for declaration in declarations
                ):
                    unhides = (
                        decl.name in ("display", "visibility")
                        and (decl.name, decl.value) not in _HIDDEN_STYLES
                    )
                    if applies and not ancestors:
                        cascaded[decl.name] = max(decl, cascaded.get(decl.name, decl))
                    elif unhides:
                        reverted = decl._replace(value="revert")
                        cascaded[decl.name] = max(
                            reverted, cascaded.get(decl.name, reverted)
                        )
        part_counts = Counter(part for parts in styles_by_selector for part in parts)
        self._filed = defaultdict(list)
        for parts, cascaded in styles_by_selector.items():
            self._filed[min(parts, key=part_counts.get)].append(
                (parts, cascaded.values())
            )

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's cascaded values for properties that affect plain text, excluding inherited values."""
        attributes = element.attributes
        matched = (
            _parse_declarations(attributes["style"], (1,), 0)
            if "style" in attributes
            else []
        )
        if self._filed:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_parts = {element.tag, f"#{attributes.get('id', '')}", *classes}
            for parts, declarations in (
                rule for part in element_parts for rule in self._filed.get(part, ())
            ):
                if parts <= element_parts:
                    matched += declarations
        return {declaration.name: declaration.value for declaration in sorted(matched)}
